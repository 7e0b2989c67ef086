"""Exceptions raised by jobs before any output is written."""


class ZonewattError(Exception):
    """Base class for all library-specific errors."""


class MissingColumnError(ZonewattError):
    """A table or file is missing a required column."""


class NoDataError(ZonewattError):
    """The job has no usable input: no files, no valid timestamps or no weather data."""


class InvalidModelError(ZonewattError):
    """A stored model is malformed or does not cover every hour of the day."""


class UnsafeOverwriteError(ZonewattError):
    """An output path contains files that are not part of a previous output."""


class InaccurateSearchError(ZonewattError):
    """An approximate search stopped improving before reaching its target accuracy."""
