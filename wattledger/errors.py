"""Exceptions that abort a job."""


class RejectedInputError(ValueError):
    """Raised when an input file would make the published output incorrect. The message names the file."""
