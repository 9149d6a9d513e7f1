"""Seeded sampling of whole runs.

A run is included when any of its rows is sampled, so longer runs are more likely to be selected.
Rows are ranked by a hash of the seed and the row key, so the sample is independent of row order
and partitioning and is stable across task retries. The panel is scanned several times and should
be materialised first.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    lit,
    row_number,
    shiftright,
    when,
    xxhash64,
)

from shelfspan.columns import GROWTH, LABEL, PANEL_KEY, PRODUCT, RUN_KEY, STATUS, WEEK
from shelfspan.functions.numeric import round_fraction
from shelfspan.functions.sql_text import to_aliased_columns
from shelfspan.operators.features import add_features
from shelfspan.operators.runs import collapse_runs
from shelfspan.sources.scratch import stage

# The leading hash bits define 2**16 uniform buckets, few enough to sum their counts in one task.
_BUCKET_BITS = 16


def sample_stratified(
    df: DataFrame, sample_size: Column, seed: int, strata: Sequence[str] = ()
) -> DataFrame:
    """Sample exactly `sample_size` rows per stratum without replacement, or all if it has fewer.

    `orderBy().limit()` would send the whole sample through one task. Instead, rows are counted per
    hash bucket, and only the buckets needed to fill the sample are ranked, each independently.
    """
    row_hash = xxhash64(lit(seed).cast("bigint"), *strata, *PANEL_KEY)
    hashed_df = df.withColumns(
        {"_ticket": row_hash, "_bucket": shiftright(row_hash, 64 - _BUCKET_BITS)}
    )
    bucket_key = [*strata, "_bucket"]
    cumulative_window = Window.partitionBy(*strata).orderBy("_bucket")
    selected_buckets = (
        hashed_df.groupBy(bucket_key)
        .count()
        .select(
            *bucket_key,
            (sample_size - F.sum("count").over(cumulative_window) + col("count")).alias(
                "_places"
            ),
        )
        .filter("_places > 0")
    )
    bucket_window = Window.partitionBy(bucket_key).orderBy("_ticket", *PANEL_KEY)
    return (
        hashed_df.join(stage(selected_buckets, "buckets"), bucket_key)
        .withColumn("_place", row_number().over(bucket_window))
        .filter("_place <= _places")
        .select(df.columns)
    )


def sample_keys_by_product_count(
    panel: DataFrame, proportion: float, seed: int
) -> DataFrame:
    """Sample panel keys, with a sample size of `proportion` times the distinct product count."""
    n_products = panel.select(PRODUCT).distinct().count()
    return sample_stratified(
        panel.select(PANEL_KEY), lit(round_fraction(n_products, proportion)), seed
    )


def expand_to_runs(panel: DataFrame, sampled_keys: DataFrame) -> DataFrame:
    """Return all rows of each run with a sampled key, flagging the sampled rows in `drawn`."""
    sampled_runs = stage(
        sampled_keys.groupBy(RUN_KEY).agg(collect_set(WEEK).alias("_weeks")),
        "drawn-runs",
    )
    return panel.join(sampled_runs, RUN_KEY).selectExpr(
        *panel.columns, f"array_contains(_weeks, {WEEK}) AS drawn"
    )


def sample_runs(panel: DataFrame, proportion: float = 0.05, seed: int = 0) -> DataFrame:
    """Sample whole runs, numbering about `proportion` times the distinct product count."""
    return expand_to_runs(panel, sample_keys_by_product_count(panel, proportion, seed))


def sample_balanced(
    panel: DataFrame, size: int = 50, balance: float = 0.5, seed: int = 0
) -> DataFrame:
    """Sample `size` labelled rows, a fraction `balance` of them discontinued, and return their runs."""
    sampled_keys = sample_stratified(
        _select_labelled_keys(panel), _class_sample_size(size, balance), seed, [LABEL]
    )
    return expand_to_runs(panel, sampled_keys)


def sample_trajectories(
    panel: DataFrame, n_draws: int = 3, size: int = 4, seed: int = 0
) -> DataFrame:
    """Return growth and status series for the runs in `n_draws` independent, balanced samples."""
    candidate_keys = _select_labelled_keys(panel).selectExpr(
        "*", f"explode(sequence(1, {n_draws}, 1)) AS draw"
    )
    count_exprs = {
        "n_drawn_true": f"int(count_if({LABEL}))",
        "n_drawn_false": f"int(count_if(NOT {LABEL}))",
    }
    sampled_keys = sample_stratified(
        candidate_keys, _class_sample_size(size, 0.5), seed, ["draw", LABEL]
    )
    sampled_runs = stage(
        sampled_keys.groupBy("draw", *RUN_KEY).agg(*to_aliased_columns(count_exprs)),
        "drawn-runs",
    )

    weekly_df = add_features(panel.join(sampled_runs, RUN_KEY, "left_semi"), [GROWTH])
    series_df = collapse_runs(
        weekly_df, constant=["domestic", "seasonal"], series=[WEEK, GROWTH, STATUS]
    )
    return sampled_runs.join(series_df, RUN_KEY).selectExpr(
        *sampled_runs.columns,
        "domestic",
        "seasonal",
        f"{WEEK} AS weeks",
        f"{GROWTH} AS growth",
        f"{STATUS} AS range_out",
    )


def _select_labelled_keys(panel: DataFrame) -> DataFrame:
    return panel.filter(f"{LABEL} IS NOT NULL").select(*PANEL_KEY, LABEL)


def _class_sample_size(size: int, balance: float) -> Column:
    n_discontinued = round_fraction(size, balance)
    return when(col(LABEL), n_discontinued).otherwise(size - n_discontinued)
