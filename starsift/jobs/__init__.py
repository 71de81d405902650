"""Job entry points for a scheduler or the CLI. Each takes its input and output paths as arguments."""
