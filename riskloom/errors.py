"""Exceptions that abort a job before it publishes any output."""


class InputError(ValueError):
    """Raised when job input fails validation. The message identifies the failed check."""
