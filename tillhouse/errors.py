"""Exceptions that abort a job. Each message tells the operator what to fix."""


class TillhouseError(Exception):
    """Base class for all errors raised explicitly by the library."""


class ConfigurationError(TillhouseError):
    """A required setting is missing or invalid."""


class SourceError(TillhouseError):
    """A source is missing, lacks a required column, or contains data the job cannot process."""


class ConstraintError(TillhouseError):
    """A primary or foreign key constraint was violated, so nothing was published."""


class BatchOrderError(TillhouseError):
    """A new batch has a lower number than a previously applied batch."""
