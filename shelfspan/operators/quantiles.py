"""Exact quantiles and box plot statistics, without shuffling a whole group to a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shelfspan.functions.numeric import is_finite
from shelfspan.functions.sql_text import double, to_aliased_columns, explode_structs
from shelfspan.operators.ordering import add_running_sums
from shelfspan.sources.scratch import stage

QUARTILES = {"q1": 0.25, "q2": 0.5, "q3": 0.75}
MOMENTS = {
    "n_rows": "count(*)",
    "mean_value": "avg(value)",
    "std_value": "stddev_samp(value)",
}


def interpolated_quantile(
    value_col: str, cumulative_count: str, n_rows: str, probability: str
) -> str:
    """Return a SQL aggregate that computes an exact quantile from a group's distinct values.

    `cumulative_count` is the number of rows up to and including each value. The quantile is
    linearly interpolated at the zero-based position (n - 1) * probability.
    """
    position = f"({n_rows} - 1) * {probability}"
    lower = f"min(if({cumulative_count} > floor({position}), {value_col}, NULL))"
    upper = f"min(if({cumulative_count} > ceil({position}), {value_col}, NULL))"
    return f"{lower} + ({upper} - {lower}) * max({position} - floor({position}))"


def compute_group_moments(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Compute the count, mean and sample standard deviation of each group's finite values.

    Booleans are cast to 0 or 1, so their mean is the rate of true values.
    """
    return (
        _select_finite_values(df, group_cols, value_col)
        .groupBy(*group_cols)
        .agg(*to_aliased_columns(MOMENTS))
    )


def compute_box_plot_stats(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    sketch_accuracy: int = 1000,
) -> DataFrame:
    """Compute the `compute_group_moments` statistics plus exact quartiles and whiskers.

    Whiskers extend to the most extreme values within 1.5 IQR of the quartiles.

    The values are scanned three times but never fully shuffled. A sketch with a bounded rank error
    brackets each quartile, the values inside the brackets are ranked exactly, and the whiskers are
    derived from the quartiles. `sketch_accuracy` affects only the bracket width, not the result.
    """
    # Pack the group columns into a struct so the joins are null-safe.
    group_struct = f"struct({', '.join(group_cols)}) AS _group"
    values_df = stage(
        _select_finite_values(df, group_cols, value_col).selectExpr(
            group_struct, "value"
        ),
        "box-values",
    )

    margin = 2 / sketch_accuracy
    bounds = [
        min(max(p + offset, 0), 1)
        for p in QUARTILES.values()
        for offset in (-margin, margin)
    ]
    sketch = f"percentile_approx(value, array({', '.join(map(double, bounds))}), {sketch_accuracy})"
    # In small groups one rank step can exceed the margin, so skip the brackets and rank all values.
    brackets = {"_brackets": f"if(count(*) > {4 * sketch_accuracy}, {sketch}, NULL)"}
    summary_df = stage(
        values_df.groupBy("_group").agg(*to_aliased_columns(MOMENTS | brackets)),
        "box-summary",
    )
    quartiles_df = stage(
        _compute_exact_quartiles(values_df, summary_df), "box-quartiles"
    )

    max_whisker_length = "1.5D * (q3 - q1)"
    whiskers = {
        "whisker_low": f"least(min(if(value >= q1 - {max_whisker_length}, value, NULL)), q1)",
        "whisker_high": f"greatest(max(if(value <= q3 + {max_whisker_length}, value, NULL)), q3)",
    }
    box_stats_df = (
        values_df.join(quartiles_df, "_group")
        .groupBy("_group", *QUARTILES)
        .agg(*to_aliased_columns(whiskers))
    )
    return summary_df.join(box_stats_df, "_group").selectExpr(
        "_group.*", *MOMENTS, *QUARTILES, *whiskers
    )


def _select_finite_values(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    return df.selectExpr(*group_cols, f"double({value_col}) AS value").filter(
        is_finite("value")
    )


def _compute_exact_quartiles(values_df: DataFrame, summary_df: DataFrame) -> DataFrame:
    """Compute exact quartiles. Bucketing the values outside a bracket preserves ranks inside it."""
    brackets_df = summary_df.selectExpr(
        "_group",
        explode_structs(
            {
                "share": double(p),
                "low": f"_brackets[{2 * i}]",
                "high": f"_brackets[{2 * i + 1}]",
            }
            for i, p in enumerate(QUARTILES.values())
        ),
    )
    bucketed_value = (
        "if(value < low, double('-inf'), if(value > high, double('inf'), value))"
    )
    counts_df = (
        values_df.join(brackets_df, "_group")
        .selectExpr("_group", "share", f"{bucketed_value} AS value")
        .groupBy("_group", "share", "value")
        .count()
    )
    ranked_df = add_running_sums(
        counts_df, ["_group", "share"], ["value"], {"so_far": "count"}
    )
    quantile = interpolated_quantile("value", "so_far", "so_far_total", "share")
    checked_quantile = (
        f"if({is_finite('q')}, q, raise_error('A quartile lies outside its bracket'))"
    )
    pivot_exprs = {
        name: f"max(if(share = {double(p)}, {checked_quantile}, NULL))"
        for name, p in QUARTILES.items()
    }
    return (
        ranked_df.groupBy("_group", "share")
        .agg(*to_aliased_columns({"q": quantile}))
        .groupBy("_group")
        .agg(*to_aliased_columns(pivot_exprs))
    )
