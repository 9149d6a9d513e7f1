"""Z-score standardisation of numeric features, and its inverse transform."""

from collections.abc import Sequence
from itertools import batched
from typing import NamedTuple

from pyspark.sql import DataFrame

from shelfspan.columns import NUMERIC_COLUMNS
from shelfspan.functions.frames import union_all
from shelfspan.functions.numeric import clip, is_finite
from shelfspan.functions.sql_text import (
    double,
    quote_identifier,
    string,
    explode_structs,
    with_expressions,
)
from shelfspan.sources.small import collect_bounded

Z_SCORE = "z_score"
CLIP_RANGE = (-6.0, 6.0)
STD_FLOOR = 1e-6
SCALING_SCHEMA = "feature string, min_stat double, max_stat double, mean_stat double, std_stat double"
# Whole-stage codegen supports up to 100 aggregation buffer fields, and each column needs eight.
_COLUMNS_PER_BATCH = 8


class FeatureStats(NamedTuple):
    """Summary statistics of one feature, computed on the training set."""

    feature: str
    min_stat: float
    max_stat: float
    mean_stat: float
    std_stat: float | None

    @property
    def spread(self) -> float:
        """The standard deviation, floored to stay positive for a constant feature or a single row."""
        return max(self.std_stat or 0.0, STD_FLOOR)

    @property
    def z_score(self) -> str:
        return f"({quote_identifier(self.feature)} - {double(self.mean_stat)}) / {double(self.spread)}"


def compute_scaling_statistics(
    train_df: DataFrame, columns: Sequence[str] = NUMERIC_COLUMNS
) -> DataFrame:
    """Compute each column's min, max, mean and sample standard deviation, sorted by column name."""

    def build_stat_exprs(name: str) -> dict[str, str]:
        value_expr = f"double({quote_identifier(name)})"
        # Use exact statistics for constant columns, as dividing by STD_FLOOR amplifies float error.
        is_constant = (
            f"count({value_expr}) > 1 AND min({value_expr}) = max({value_expr})"
        )
        return {
            "feature": string(name),
            "min_stat": f"min({value_expr})",
            "max_stat": f"max({value_expr})",
            "mean_stat": f"if({is_constant}, min({value_expr}), avg({value_expr}))",
            "std_stat": f"if({is_constant}, 0D, stddev_samp({value_expr}))",
        }

    stats_dfs = (
        train_df.selectExpr(explode_structs(map(build_stat_exprs, column_batch)))
        for column_batch in batched(columns, _COLUMNS_PER_BATCH)
    )
    return union_all(stats_dfs).coalesce(1).sortWithinPartitions("feature")


def collect_feature_stats(stats_df: DataFrame) -> list[FeatureStats]:
    """Collect the output of `compute_scaling_statistics` to the driver, sorted by feature."""
    return sorted(
        FeatureStats(*row) for row in collect_bounded(stats_df, "scaled features")
    )


def require_scaling_method(method: str) -> None:
    if method != Z_SCORE:
        raise ValueError(f"The only scaling method is {Z_SCORE!r}, not {method!r}")


def apply_scaling(
    rows: DataFrame,
    scales: Sequence[FeatureStats],
    method: str = Z_SCORE,
    clip_range: Sequence[float] | None = CLIP_RANGE,
) -> DataFrame:
    """Replace each feature with its z-score, clipped unless `clip_range` is None.

    Nulls, infinities and NaN pass through unchanged so that validation can detect them.
    """
    require_scaling_method(method)

    def build_scaled_expr(stats: FeatureStats) -> str:
        if clip_range is None:
            return stats.z_score
        column = quote_identifier(stats.feature)
        return f"if({is_finite(column)}, {clip(stats.z_score, *clip_range)}, {column})"

    return with_expressions(
        rows, {stats.feature: build_scaled_expr(stats) for stats in scales}
    )


def undo_scaling(
    rows: DataFrame,
    scales: Sequence[FeatureStats],
    method: str = Z_SCORE,
    decimals: int = 6,
) -> DataFrame:
    """Convert z-scores back to the original units. Clipped values are not recovered.

    Rounding to `decimals` places removes floating-point error, so counts are whole numbers again.
    """
    require_scaling_method(method)
    rounding_factor = double(10**decimals)
    unscaled_exprs = {
        stats.feature: f"{quote_identifier(stats.feature)} * {double(stats.spread)} + {double(stats.mean_stat)}"
        for stats in scales
    }
    # `rint` avoids converting every value to a decimal; adding 0 normalises -0.0 to 0.0.
    return with_expressions(
        rows,
        {
            name: f"rint(({expr}) * {rounding_factor}) / {rounding_factor} + 0D"
            for name, expr in unscaled_exprs.items()
        },
    )
