"""Numeric SQL expression builders, and exact rounding of a fraction of a count."""

from fractions import Fraction

from shelfspan.functions.sql_text import double

# Probabilities are clipped to this distance from 0 and 1 so that the loss is always finite.
PROBABILITY_FLOOR = 1e-15


def is_finite(value: str) -> str:
    """Check that a value is neither infinite nor NaN, which Spark orders above every number."""
    return f"abs({value}) < double('inf')"


def finite_or_null(value: str) -> str:
    """Replace NaN and infinite values with null."""
    return f"if({is_finite(value)}, {value}, NULL)"


def clip(value: str, low: float, high: float) -> str:
    """Clip a value to [low, high]. It must not be null or NaN, which would map to a bound."""
    return f"least(greatest({value}, {double(low)}), {double(high)})"


def sigmoid(margin: str) -> str:
    """Convert log-odds to a probability."""
    return f"(1D / (1D + exp(-({margin}))))"


def bernoulli_variance(margin: str) -> str:
    """Compute p * (1 - p) from log-odds, without losing precision when p is near 1."""
    return f"(0.5D / (1D + cosh({margin})))"


def log_loss(probability: str, label: str) -> str:
    """Compute the negative log-likelihood (natural log) of a 0/1 label."""
    clipped = clip(probability, PROBABILITY_FLOOR, 1 - PROBABILITY_FLOOR)
    return f"nvl2({probability}, -ln(if({label} = 1, {clipped}, 1D - {clipped})), NULL)"


def round_fraction(count: int, fraction: float) -> int:
    """Multiply `count` by a decimal fraction and round half to even, avoiding float error."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"A share must lie between 0 and 1, not {fraction}")
    return round(count * Fraction(str(fraction)))
