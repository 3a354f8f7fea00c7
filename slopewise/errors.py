"""Exceptions for user-correctable errors, raised with actionable messages."""


class SlopewiseError(Exception):
    """Base class for all errors this library raises intentionally."""


class MissingInputError(SlopewiseError, FileNotFoundError):
    """Raised when a table, report or model is not found at the expected path."""


class MissingColumnError(SlopewiseError, ValueError):
    """Raised when a table is missing a required column."""


class OccupiedOutputError(SlopewiseError, FileExistsError):
    """Raised when an output path contains something other than a previous run's output."""


class NotEnoughRowsError(SlopewiseError, ValueError):
    """Raised when there are too few valid rows to split the data or fit a model."""
