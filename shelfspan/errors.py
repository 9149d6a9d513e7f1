"""Exceptions and warnings raised by the jobs."""


class DataQualityError(ValueError):
    """A table is empty, has duplicate keys, or contains null, infinite or NaN values."""


class ConvergenceError(ArithmeticError):
    """A fit reached its iteration limit without converging."""


class FitWarning(UserWarning):
    """A fit produced a usable model but reached one of its limits."""


class MissingOutputError(FileNotFoundError):
    """A saved table or model is absent, unfinished or damaged."""
