"""Data quality audits of the raw history: duplicate keys, inconsistent runs, dropped rows, counts."""

from pyspark.sql import DataFrame

from shelfspan.columns import (
    CATALOGUE,
    LABEL,
    N_RAW,
    PANEL_KEY,
    REJECTION_REASON,
    RUN_KEY,
    WEEK,
)
from shelfspan.functions.frames import union_all
from shelfspan.functions.sql_text import to_aliased_columns, with_expressions
from shelfspan.operators.features import add_features
from shelfspan.operators.panel import KEY_NOT_NULL, KEY_EXPRS, validate_weeks
from shelfspan.operators.quality import (
    filter_accepted,
    filter_rejected,
    flag_invalid_rows,
)
from shelfspan.sources.small import create_local_df

# Sketches keep 2**14 hashes: exact up to that many keys, with about 0.8% error above that.
_SKETCH_LG_NOM_ENTRIES = 14


def find_duplicate_product_keys(
    weeks_df: DataFrame, products_df: DataFrame
) -> DataFrame:
    """Return duplicate product keys and the number of weekly rows that would fan out in a join."""
    duplicates_df = (
        products_df.groupBy(products_df.columns)
        .count()
        .groupBy("productkey")
        .agg(*to_aliased_columns({"n_rows": "sum(count)", "n_versions": "count(*)"}))
        .filter("n_rows > 1")
    )
    return duplicates_df.join(
        weeks_df.groupBy("productkey").count(), "productkey", "left"
    ).selectExpr(*duplicates_df.columns, "zeroifnull(count) AS n_week_rows")


def find_duplicate_week_keys(weeks_df: DataFrame) -> DataFrame:
    """Return weeks that occur more than once in a run.

    This covers exact duplicates, conflicting versions and `weeksout` recorded with both signs.
    """
    key_cols = ["productkey", "catedition", WEEK]
    value_cols = [
        name for name in weeks_df.columns if name not in (*key_cols, "weeksout")
    ]
    versions_df = (
        with_expressions(weeks_df.filter(KEY_NOT_NULL), {WEEK: KEY_EXPRS[WEEK]})
        .groupBy(*key_cols, *value_cols)
        .agg(
            *to_aliased_columns(
                {"n": "count(*)", "n_negative": "count_if(weeksout < 0)"}
            )
        )
    )
    agg_exprs = {
        "n_rows": "sum(n)",
        "n_versions": "count(*)",
        "both_signs": "sum(n_negative) NOT IN (0, sum(n))",
    }
    return (
        versions_df.groupBy(key_cols)
        .agg(*to_aliased_columns(agg_exprs))
        .filter("n_rows > 1")
    )


def find_inconsistent_runs(panel_df: DataFrame) -> DataFrame:
    """Return runs that lack a single distinct price or label, or that have unlabelled weeks."""
    agg_exprs = {
        "n_weeks": "int(count(*))",
        "n_prices": "size(collect_set(price + 0D))",
        "min_price": "min(price)",
        "max_price": "max(price)",
        "n_labels": f"size(collect_set({LABEL}))",
        "n_unlabelled": f"int(count_if({LABEL} IS NULL))",
    }
    runs_df = panel_df.groupBy(RUN_KEY).agg(*to_aliased_columns(agg_exprs))
    return runs_df.filter("n_prices != 1 OR n_labels != 1 OR n_unlabelled > 0")


def find_rejected_feature_rows(panel_df: DataFrame) -> DataFrame:
    """Return the keys of rows rejected from the feature table, with their invalid columns."""
    return filter_rejected(flag_invalid_rows(add_features(panel_df))).selectExpr(
        *PANEL_KEY,
        f"size(split({REJECTION_REASON}, ',')) AS n_bad_columns",
        f"{REJECTION_REASON} AS bad_columns",
    )


def reconcile_panel_counts(weeks_df: DataFrame, products_df: DataFrame) -> DataFrame:
    """Count, per catalogue, the raw rows that reach the feature table and the rest by drop reason."""
    validated_df = validate_weeks(weeks_df, products_df)
    null_key_df = weeks_df.filter(f"NOT ({KEY_NOT_NULL})").selectExpr(
        f"coalesce(string(catedition), 'unknown') AS {CATALOGUE}",
        f"1L AS {N_RAW}",
        "'null_key' AS fate",
    )
    rejected_df = filter_rejected(validated_df).selectExpr(
        CATALOGUE,
        N_RAW,
        f"if({REJECTION_REASON} = 'unknown_product', 'orphan', 'conflicting') AS fate",
    )
    panel_df = flag_invalid_rows(
        add_features(filter_accepted(validated_df))
    ).selectExpr(
        CATALOGUE, N_RAW, f"if({REJECTION_REASON} IS NULL, 'kept', 'invalid') AS fate"
    )
    count_exprs = {
        N_RAW: f"sum({N_RAW})",
        "n_null_key": f"sum(if(fate = 'null_key', {N_RAW}, 0))",
        "n_orphan": f"sum(if(fate = 'orphan', {N_RAW}, 0))",
        "n_conflicting": f"sum(if(fate = 'conflicting', {N_RAW}, 0))",
        "n_copies": f"sum(if(fate IN ('invalid', 'kept'), {N_RAW} - 1, 0))",
        "n_invalid": "count_if(fate = 'invalid')",
        "n_kept": "count_if(fate = 'kept')",
    }
    return (
        union_all([null_key_df, rejected_df, panel_df])
        .groupBy(CATALOGUE)
        .agg(*to_aliased_columns(count_exprs))
    )


def estimate_distinct_keys(weeks_df: DataFrame) -> DataFrame:
    """Estimate distinct products, runs and week keys per catalogue and overall (`all`) in one scan.

    Theta sketches depend only on the set of keys, so duplicates and row order do not affect the
    estimates.
    """
    key_exprs = {
        "approx_products": "productkey",
        "approx_runs": "xxhash64(productkey, catedition)",
        "approx_week_keys": "xxhash64(productkey, catedition, abs(weeksout))",
    }
    sketch_exprs = {
        name: f"theta_sketch_agg({key}, {_SKETCH_LG_NOM_ENTRIES})"
        for name, key in key_exprs.items()
    }
    estimate_exprs = {
        name: f"theta_sketch_estimate(theta_union_agg({name}, {_SKETCH_LG_NOM_ENTRIES}))"
        for name in key_exprs
    }
    zero_total_df = create_local_df(
        weeks_df.sparkSession, [("all", 0)], f"{CATALOGUE} string, n_rows bigint"
    )
    return (
        weeks_df.filter(KEY_NOT_NULL)
        .groupBy("catedition")
        .agg(*to_aliased_columns({"n_rows": "count(*)", **sketch_exprs}))
        .selectExpr("*", f"explode(array(string(catedition), 'all')) AS {CATALOGUE}")
        .unionByName(zero_total_df, allowMissingColumns=True)
        .groupBy(CATALOGUE)
        .agg(*to_aliased_columns({"n_rows": "sum(n_rows)", **estimate_exprs}))
    )
