"""Custom exceptions raised by the library."""


class SourceError(ValueError):
    """The source cannot be loaded in its current state. Not retryable."""


class ModelError(ValueError):
    """A star schema definition is inconsistent."""


class WarehouseError(RuntimeError):
    """A table is missing, incomplete or was modified by another job; nothing was published."""
