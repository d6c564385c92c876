"""Exceptions that abort a job. Invalid values never raise; they are nulled or quarantined."""


class LoanflowError(Exception):
    """Base class of the errors raised by this library."""


class ConfigurationError(LoanflowError):
    """The arguments or session configuration do not allow the job to run safely."""


class MissingInputError(LoanflowError):
    """The input at a path is missing or incomplete."""


class MissingColumnsError(LoanflowError):
    """An input is missing required columns."""


class ReconciliationError(LoanflowError):
    """A job's output does not reconcile with its input."""


class LateInputError(LoanflowError):
    """Input arrived for a period that is already finalized or whose state has expired."""
