"""Exceptions raised by the library."""

from __future__ import annotations


class TarnwellError(Exception):
    """Base class for all Tarnwell exceptions."""


class InvalidSetting(TarnwellError, ValueError):
    """An argument or definition is invalid; nothing was read or written."""


class AlreadyExists(TarnwellError):
    """The destination already contains data that the write is not allowed to modify."""


class NotFound(TarnwellError):
    """The requested table does not exist yet."""


class SchemaViolation(TarnwellError):
    """Rows do not conform to the target table's schema; nothing was written."""


class FeatureConflict(TarnwellError):
    """Two definitions use the same feature name."""


class ExportFailed(TarnwellError):
    """An export could not be completed; the previous export is still in place."""
