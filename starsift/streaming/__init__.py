"""Structured Streaming: the scoring stream, its sinks and the live views."""
