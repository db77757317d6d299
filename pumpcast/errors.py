"""Exceptions for expected job failures, always raised before a stored table is modified."""


class RunRefused(RuntimeError):
    """Raised when a load has no input: no geocoded locations, or no workbook links."""


class RejectedInput(ValueError):
    """Raised in strict mode for invalid rows that would otherwise be quarantined."""
