"""Validation errors that a job raises before modifying any data."""


class InputError(ValueError):
    """An input is unreadable or missing required data, or a parameter is out of range."""


class OutputError(ValueError):
    """An output location cannot be used safely."""
