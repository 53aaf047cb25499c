"""Exceptions for problems that the caller can fix."""


class InputError(ValueError):
    """An input is missing required data or contains invalid data."""


class OutputError(ValueError):
    """An output or working directory cannot be used safely."""
