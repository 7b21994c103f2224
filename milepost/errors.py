"""Exceptions caused by missing or invalid data rather than bugs."""


class LakeError(Exception):
    """Base class for errors that the CLI reports without a stack trace."""


class MissingInputError(LakeError):
    """Raised when a source, table or required column is missing."""


class QualityError(LakeError):
    """Raised when a quality gate fails."""
