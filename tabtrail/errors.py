"""Exception types raised by this package."""


class TabtrailError(Exception):
    """Base class for all errors raised by this package."""


class SettingError(TabtrailError, ValueError):
    """A parameter or a configuration entry is out of range or unknown."""


class MissingInputError(TabtrailError):
    """A table or file is missing or cannot be opened."""


class DataValidationError(TabtrailError):
    """The data exists but is invalid for the current step."""


class ModelError(TabtrailError):
    """A model cannot be fitted, loaded or applied."""


def require_setting(condition: bool, message: str) -> None:
    """Raise ``SettingError`` if ``condition`` is false, so invalid parameters fail before any Spark job starts."""
    if not condition:
        raise SettingError(message)
