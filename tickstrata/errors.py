"""Exceptions that callers may need to handle separately."""


class MissingTableError(LookupError):
    """The requested table or table version does not exist."""


class ConcurrentWriteError(RuntimeError):
    """A write conflicts with another job's concurrent change to the table."""
