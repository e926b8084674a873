"""Exceptions raised when a job cannot run or commit."""


class LoadError(Exception):
    """Base class for load errors. The rejected write leaves the target table unchanged."""


class SchemaMismatchError(LoadError):
    """A source, stored table or output DataFrame does not match its declared schema."""


class ConstraintViolationError(LoadError):
    """The rows to write have a null or repeated key, an unknown label or a foreign partition."""


class MissingPeriod(LoadError):
    """A required period has not been loaded."""


class InvalidPeriod(LoadError):
    """The requested period is invalid for the table, or the requested range is empty."""


class MethodConflictError(LoadError):
    """The requested load method differs from the one that populated the table."""
