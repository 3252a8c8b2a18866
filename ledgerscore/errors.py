"""Exception types that callers can handle separately."""


class LedgerscoreError(Exception):
    """Base class for errors that abort a job. The message describes the cause."""


class MissingInputError(LedgerscoreError, FileNotFoundError):
    """An input table, export directory or model artifact does not exist."""


class InvalidInputError(LedgerscoreError, ValueError):
    """An input table is missing required columns."""


class InvalidModelError(LedgerscoreError, ValueError):
    """A saved model exists but is invalid."""


class QualityCheckError(LedgerscoreError, ValueError):
    """A result failed the data quality checks required for publishing."""


class CommitConflictError(LedgerscoreError):
    """A concurrent writer committed the same table version first."""
