"""Simulations that run the production jobs through failure and maintenance scenarios on your own tables.

Each simulation needs a dedicated working folder and returns the resulting state as seen by readers.
"""


class InjectedFailure(Exception):
    """Raised by a simulation to abort a job at a chosen point."""
