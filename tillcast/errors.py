"""Exceptions that fail a job before it publishes invalid output."""


class DataQualityError(ValueError):
    """Raised when a table is missing required columns or contains invalid values."""


class LeakageError(ValueError):
    """Raised when data from a later period would leak into a step that must not use it."""
