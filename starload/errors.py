"""Exceptions raised by starload jobs."""


class LoadError(Exception):
    """Base class for starload exceptions."""


class MissingTableError(LoadError):
    """The requested table does not exist in the source."""


class SchemaMismatchError(LoadError):
    """A declared column is missing from a source table or has a different data type."""


class ConstraintViolationError(LoadError):
    """Rows violate a constraint of the target table."""


class ConcurrentWriteError(LoadError):
    """Another writer committed to the table after this writer read it."""


class ReconciliationError(LoadError):
    """The fact table does not reconcile with staging."""
