"""Exceptions for user-actionable job failures."""


class RatelaneError(Exception):
    """Base class for all errors explicitly raised by this library."""


class InputError(RatelaneError):
    """Raised when an input is missing, is unreadable or has insufficient data."""


class DataQualityError(RatelaneError):
    """Raised when data fails a quality check required before it is published or used."""
