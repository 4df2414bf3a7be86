"""Exceptions raised by pricetide jobs."""


class PricetideError(Exception):
    """Base class for all pricetide exceptions."""


class SourceError(PricetideError):
    """The source does not exist or is missing a required column."""


class NoValidDateError(PricetideError):
    """No source row has a valid date, so the date dimension cannot be built."""


class LabelTooLongError(PricetideError):
    """A new dimension member's label exceeds the warehouse's maximum length."""


class ConstraintError(PricetideError):
    """A table violates a primary key, unique, not-null or foreign key constraint."""


class MissingTableError(PricetideError, KeyError):
    """The store has no published table with this name."""

    __str__ = Exception.__str__


class TableExistsError(PricetideError):
    """A table with this name already exists in the store."""


class ConcurrentWriteError(PricetideError):
    """Another writer published to the same store first."""


class ConvergenceError(PricetideError):
    """An iterative fit did not converge."""


class ConfigurationError(PricetideError):
    """The Spark session is missing a setting that the job requires."""
