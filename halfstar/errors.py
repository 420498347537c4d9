"""Exceptions that jobs raise instead of returning unreliable results."""


class DataCheckError(RuntimeError):
    """Raised when stored data fails a data quality check that a job depends on."""


class ConvergenceError(RuntimeError):
    """Raised when an iterative fit reaches its iteration limit without converging."""
