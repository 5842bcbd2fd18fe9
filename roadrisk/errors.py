"""Exception types that callers can handle separately."""


class MissingTableError(RuntimeError):
    """Raised when a required table does not exist."""


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


class NoValidInputError(ValueError):
    """Raised when a load finds no valid input. Existing tables are left unchanged."""
