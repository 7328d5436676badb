"""Exceptions that abort a job before it modifies its output."""


class LoadError(Exception):
    """Base class for errors raised by this library."""


class SchemaMismatchError(LoadError):
    """The data does not match its declared schema."""


class UnregisteredTableError(LoadError):
    """A file routes to a table that is not in the schema registry."""


class RefusedInputError(LoadError):
    """A job in strict mode encountered input that would otherwise be quarantined."""


class UnreadableInputError(LoadError):
    """The input contains no text, or contains files that would be silently skipped."""
