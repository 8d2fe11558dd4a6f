"""Exceptions for errors that the caller can fix."""


class InputError(ValueError):
    """Raised when a required table, column, file or year is missing or invalid."""
