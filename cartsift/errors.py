"""Errors that stop a job before it writes anything."""


class InputError(ValueError):
    """Raised when a job's input is missing, unreadable or does not have the expected structure."""
