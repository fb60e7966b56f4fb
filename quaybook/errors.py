"""Exceptions raised for invalid job configuration or input."""


class ConfigError(ValueError):
    """Raised when a setting or parameter is malformed or refers to an unknown name."""


class InputError(ValueError):
    """Raised when an input is missing data that the job requires."""
