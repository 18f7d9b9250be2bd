"""Custom exceptions raised by the library."""


class TallyhouseError(Exception):
    """Base class for all tallyhouse exceptions."""


class SchemaMismatch(TallyhouseError):
    """A table is missing a declared column, or a supplied column is not in its schema."""


class ConstraintViolation(TallyhouseError):
    """An entire change was rejected because its result would violate a constraint."""


class UnknownTable(TallyhouseError):
    """No table is stored or declared under the requested name."""


class CommitConflict(TallyhouseError):
    """A concurrent writer modified the warehouse after this writer opened it."""


class NoSharedFolder(TallyhouseError):
    """A cluster session is not configured with a shared folder accessible to all executors."""
