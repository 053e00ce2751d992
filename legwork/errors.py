"""Custom exceptions raised by jobs."""


class LegworkError(Exception):
    """Base class for the library's exceptions."""


class MissingInputError(LegworkError):
    """A required folder, table, document or model is missing or empty."""


class MissingColumnsError(LegworkError):
    """An input is missing required columns."""


class VerificationError(LegworkError):
    """Data read back from storage does not match the expected result."""
