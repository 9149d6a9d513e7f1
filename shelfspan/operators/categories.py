"""Selection of frequent supplier and category levels, and binning of rare ones.

A rare level can identify a single product, which would let a model memorise that product's label.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, desc, lit

from shelfspan.columns import CATEGORICALS, OTHER_LEVEL
from shelfspan.functions.sql_text import (
    any_of,
    quote_identifier,
    to_aliased_columns,
    string,
    explode_structs,
)
from shelfspan.operators.ordering import add_running_sums
from shelfspan.sources.scratch import stage
from shelfspan.sources.small import create_local_df

# Maximum fraction of training rows that the retained levels of each column may cover.
LEVEL_COVERAGE_THRESHOLDS = {
    "supplier": 0.7,
    "specific_category": 0.95,
    "broad_category": 0.95,
}
LEVELS_SCHEMA = "column_name string, values_to_keep array<string>"


def unpivot_levels_sql(columns: Sequence[str]) -> str:
    """Build SQL to unpivot `columns` into `column_name` and `level`, with null as `OTHER_LEVEL`."""
    return explode_structs(
        {
            "column_name": string(name),
            "level": f"coalesce(string({quote_identifier(name)}), {string(OTHER_LEVEL)})",
        }
        for name in columns
    )


def compute_category_shares(
    train_df: DataFrame, columns: Sequence[str] = CATEGORICALS
) -> DataFrame:
    """Compute each level's rank by descending frequency, and its share and cumulative share of rows."""
    return _rank_levels(train_df, columns).selectExpr(
        "column_name",
        "level",
        "n_rows",
        "level_rank",
        "n_rows / covered_total AS share",
        "covered / covered_total AS cumulative_share",
    )


def select_frequent_levels(
    train_df: DataFrame, thresholds: Mapping[str, float] = LEVEL_COVERAGE_THRESHOLDS
) -> DataFrame:
    """Select each column's most frequent levels whose cumulative share is within its threshold.

    The comparison uses exact decimals: a level that reaches the threshold exactly is retained, and
    one that exceeds it is dropped, even if that leaves the list empty.
    """
    within_threshold = any_of(
        f"column_name = {string(name)} AND covered <= covered_total * {threshold}BD"
        for name, threshold in thresholds.items()
    )
    frequent_df = (
        _rank_levels(train_df, list(thresholds))
        .filter(f"level != {string(OTHER_LEVEL)} AND {within_threshold}")
        .selectExpr("column_name", "struct(level_rank, level) AS kept")
    )
    all_columns_df = create_local_df(
        train_df.sparkSession, zip(thresholds), "column_name string"
    )
    return (
        frequent_df.unionByName(all_columns_df, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            *to_aliased_columns(
                {"values_to_keep": "sort_array(collect_list(kept)).level"}
            )
        )
    )


def bin_rare_levels(
    df: DataFrame, levels_df: DataFrame, columns: Sequence[str] = CATEGORICALS
) -> DataFrame:
    """Replace null, rare and unseen levels with `OTHER_LEVEL`.

    `levels_df` is the output of `select_frequent_levels`. The levels are joined rather than inlined
    in the query plan, so there is no limit on their number.
    """
    exploded_df = stage(
        levels_df.selectExpr("column_name", "explode(values_to_keep) AS _kept"),
        "levels",
    )
    for name in columns:
        frequent_df = exploded_df.filter(col("column_name") == name).select("_kept")
        df = (
            df.join(frequent_df, col(name) == col("_kept"), "left")
            .withColumn(name, coalesce("_kept", lit(OTHER_LEVEL)))
            .drop("_kept")
        )
    return df


def _rank_levels(train_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rank levels by frequency and add the cumulative row count as `covered`.

    Supplier cardinality grows with the data, so the number of levels is unbounded.
    """
    counts_df = (
        train_df.selectExpr(unpivot_levels_sql(columns))
        .groupBy("column_name", "level")
        .agg(*to_aliased_columns({"n_rows": "count(*)"}))
    )
    running_sums = {"level_rank": lit(1), "covered": "n_rows"}
    return add_running_sums(
        counts_df, ["column_name"], [desc("n_rows"), "level"], running_sums
    )
