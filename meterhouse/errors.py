"""Exceptions raised when invalid input causes a job to fail."""


class InputError(ValueError):
    """Base class for errors caused by invalid job input."""


class MissingInputError(InputError):
    """An export file or stored table does not exist."""


class MissingColumnsError(InputError):
    """A table or file header is missing a required column."""


class MalformedValueError(InputError):
    """A value or line could not be parsed in strict mode."""


class StaleTableError(InputError):
    """A stored fact table references dimension keys that have since been reassigned."""
