"""Build the clean panel, with one row per key, from raw weeks and product details.

Both inputs are deduplicated by key before the join, so a product has at most 24 rows per catalogue.
Large inputs are shuffled once by product, with a partition count based on their size, and the
deduplication, join and feature windows all reuse that partitioning. Skewed products with too many
raw rows are first aggregated map-side, so even a key with a billion duplicates is shuffled only
once per task.
"""

import math
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelfspan.columns import (
    ACTUALS,
    CATALOGUE,
    CATEGORICALS,
    FORECAST,
    LABEL,
    N_RAW,
    PANEL_COLUMNS,
    PANEL_KEY,
    PRODUCT,
    REJECTION_REASON,
    RUN_KEY,
    STATUS,
    WEEK,
)
from shelfspan.functions.numeric import finite_or_null
from shelfspan.functions.sql_text import to_aliased_columns, with_expressions
from shelfspan.operators.quality import filter_accepted, require_unique
from shelfspan.sources.scratch import stage
from shelfspan.sources.small import collect_bounded

# This many rows can be deduplicated, joined and sorted with all their features in a few hundred MB.
WEEKS_PER_TASK = 600_000

KEY_NOT_NULL = (
    "productkey IS NOT NULL AND catedition IS NOT NULL AND weeksout IS NOT NULL"
)

# Mappings from raw columns to panel columns. `RI` means range in and `DOM` means domestic; any other
# value, including null, is treated as the opposite. The sign of `weeksout` carries no meaning.
KEY_EXPRS = {PRODUCT: "productkey", CATALOGUE: "catedition", WEEK: "int(abs(weeksout))"}
WEEK_EXPRS = {
    "price": finite_or_null("salepriceincvat"),
    STATUS: "status IS DISTINCT FROM 'RI'",
    FORECAST: finite_or_null("forecastperweek"),
    ACTUALS: finite_or_null("actualsperweek"),
}
PRODUCT_EXPRS = {
    PRODUCT: "productkey",
    "supplier": "supplier",
    "specific_category": "hierarchylevel1",
    "broad_category": "hierarchylevel2",
    "domestic": "diordom IS NOT DISTINCT FROM 'DOM'",
    "seasonal": "seasonal",
}

_REJECTION_EXPR = """CASE WHEN product_agrees IS NULL THEN 'unknown_product'
    WHEN NOT product_agrees THEN 'conflicting_product'
    WHEN NOT week_agrees THEN 'conflicting_week' END"""


def clean_panel(weeks: DataFrame, products: DataFrame) -> DataFrame:
    """Return one labelled row per product, catalogue and week.

    Duplicates are removed, and rows with a null key or an unknown product are dropped. Keys whose
    rows conflict after cleaning are also dropped, since there is no way to tell which is correct.
    """
    return select_panel_rows(validate_weeks(weeks, products))


def select_panel_rows(validated_df: DataFrame) -> DataFrame:
    """Return the rows that passed validation, with only the panel columns."""
    return filter_accepted(validated_df).drop(N_RAW)


def validate_weeks(weeks: DataFrame, products: DataFrame) -> DataFrame:
    """Return one row per non-null key, with `n_raw` and a `rejection` reason if it is invalid."""
    cleaned_df = weeks.filter(KEY_NOT_NULL).select(
        to_aliased_columns({**KEY_EXPRS, **WEEK_EXPRS, LABEL: "discontinuedtf"})
    )
    # Keep the columns that vary least adjacent to improve shuffle compression.
    cleaned_df = cleaned_df.select(
        *PANEL_KEY, STATUS, LABEL, ACTUALS, "price", FORECAST
    )
    deduplicate = partial(_deduplicate_by_key, key=PANEL_KEY, agrees="week_agrees")
    return join_products(aggregate_by_panel_key(cleaned_df, deduplicate), products)


def num_sort_partitions(n_weeks: int) -> int:
    """Return the number of partitions needed to sort `n_weeks` rows in memory."""
    return math.ceil(n_weeks / WEEKS_PER_TASK)


def repartition_by_product(weeks: DataFrame, n_rows: int | None = None) -> DataFrame:
    """Repartition by product into partitions of bounded size, leaving small inputs unchanged.

    If `n_rows` is omitted, `weeks` is counted eagerly and should already be materialised.
    """
    n_partitions = num_sort_partitions(weeks.count() if n_rows is None else n_rows)
    if n_partitions <= 1:
        return weeks
    n_cores = weeks.sparkSession.sparkContext.defaultParallelism
    return weeks.repartition(n_cores * math.ceil(n_partitions / n_cores), PRODUCT)


def join_products(weeks: DataFrame, products: DataFrame) -> DataFrame:
    """Add product details and a `rejection` reason to cleaned weeks that have `week_agrees`.

    The product table grows with the data, so Spark broadcasts it only while it is small. IDs are
    cast to strings before the join so the feature windows can reuse a shuffle join's partitioning.
    """
    details_df = _deduplicate_by_key(
        products.select(to_aliased_columns(PRODUCT_EXPRS)), [PRODUCT], "product_agrees"
    )
    joined_df = _cast_ids_to_string(weeks, RUN_KEY).join(
        _cast_ids_to_string(details_df.drop(N_RAW), [PRODUCT, *CATEGORICALS]),
        PRODUCT,
        "left",
    )
    columns = [name for name in [*PANEL_COLUMNS, N_RAW] if name in joined_df.columns]
    return joined_df.selectExpr(*columns, f"{_REJECTION_EXPR} AS {REJECTION_REASON}")


def find_dropped_rows(
    weeks: DataFrame, validated_df: DataFrame, rows_per_salt: int = 100_000
) -> DataFrame:
    """Return the original raw rows that are excluded from the panel, each with a `reason`.

    This is the only join on keys that have not been deduplicated. Hot keys are salted in proportion
    to their raw row counts in `validated_df`. Adaptive query execution can miss this skew because
    duplicate rows compress to almost nothing.
    """
    keys_df = validated_df.selectExpr(
        *(f"bigint({name}) AS {name}" for name in RUN_KEY),
        WEEK,
        f"{REJECTION_REASON} AS reason",
        f"ceil({N_RAW} / {rows_per_salt}) AS n_salts",
    )
    keys_df = stage(keys_df.filter("reason IS NOT NULL OR n_salts > 1"), "notable-keys")
    hot_keys_df = stage(keys_df.filter("n_salts > 1").drop("reason"), "hot-keys")
    salted_reasons_df = keys_df.filter("reason IS NOT NULL").selectExpr(
        *PANEL_KEY, "reason", "explode(sequence(0, n_salts - 1)) AS salt"
    )
    rejected_df = (
        with_expressions(
            weeks.filter(KEY_NOT_NULL), {**KEY_EXPRS, "origin": "spark_partition_id()"}
        )
        .join(hot_keys_df, PANEL_KEY, "left")
        .selectExpr("*", "origin % coalesce(n_salts, 1) AS salt")
        .join(salted_reasons_df, [*PANEL_KEY, "salt"])
    )
    null_key_df = weeks.filter(f"NOT ({KEY_NOT_NULL})").selectExpr(
        "*", "'null_key' AS reason"
    )
    return rejected_df.select(null_key_df.columns).unionByName(null_key_df)


def require_unique_keys(weeks: DataFrame, products: DataFrame) -> None:
    """Raise `DataQualityError` if a product key or panel key is duplicated."""
    require_unique(products, "product_details", ["productkey"])
    require_unique(
        weeks.filter(KEY_NOT_NULL).select(to_aliased_columns(KEY_EXPRS)),
        "catalogue_weeks",
        PANEL_KEY,
    )


def aggregate_by_panel_key(
    weeks: DataFrame, aggregate_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `aggregate_fn`, an aggregation by panel key, over product partitions of bounded size.

    Nearly all keys are unique, so map-side aggregation of every key would only widen shuffled rows.
    """
    weeks = _cast_ids_to_string(weeks, [PRODUCT])
    if (n_rows := weeks.count()) <= WEEKS_PER_TASK:
        return aggregate_fn(weeks)
    hot_products_df = (
        weeks.groupBy(PRODUCT).count().filter(col("count") > WEEKS_PER_TASK)
    )
    if not (
        hot_products := [
            row[0] for row in collect_bounded(hot_products_df, "hot products")
        ]
    ):
        return aggregate_fn(repartition_by_product(weeks, n_rows))
    is_hot = col(PRODUCT).isin(hot_products)
    non_hot_df = aggregate_fn(repartition_by_product(weeks.filter(~is_hot), n_rows))
    return repartition_by_product(
        non_hot_df.union(aggregate_fn(weeks.filter(is_hot))), n_rows
    )


def _deduplicate_by_key(rows: DataFrame, key: Sequence[str], agrees: str) -> DataFrame:
    """Return one row per key, with its row count and an `agrees` flag set if all rows were equal."""
    value_cols = [name for name in rows.columns if name not in key]
    all_equal_expr = " AND ".join(
        f"min({name}) <=> max({name}) AND count({name}) IN (0, count(*))"
        for name in value_cols
    )
    aggregates = {
        agrees: all_equal_expr,
        **{name: f"max({name})" for name in value_cols},
        N_RAW: "count(*)",
    }
    return rows.groupBy(*key).agg(*to_aliased_columns(aggregates))


def _cast_ids_to_string(rows: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    return with_expressions(rows, {name: f"string({name})" for name in id_cols})
