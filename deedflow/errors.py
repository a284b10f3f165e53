"""Errors that callers are expected to handle."""


class MissingTableError(LookupError):
    """A table from an upstream stage is missing, incomplete or stale."""


class EmptyWarehouseError(MissingTableError):
    """The warehouse contains no tables to model."""


class UnreadableFileError(ValueError):
    """A raw file cannot be decoded; the message gives the reason."""


class OversizedTableError(ValueError):
    """Expanding the row and column spans of a page's table would exceed the per-task cell limit."""


class ReconciliationError(ValueError):
    """Monthly totals do not match across the stored marts."""
