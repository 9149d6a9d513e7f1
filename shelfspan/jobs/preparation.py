"""Build the panel and feature table from raw input, quarantining invalid lines and rows."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from shelfspan.columns import CATALOGUE, PANEL_KEY, PRODUCT, WEEK
from shelfspan.errors import DataQualityError
from shelfspan.operators.features import add_features
from shelfspan.operators.feed import screen_feed
from shelfspan.operators.ordering import sort_with_row_numbers
from shelfspan.operators.panel import (
    repartition_by_product,
    find_dropped_rows,
    require_unique_keys,
    validate_weeks,
    num_sort_partitions,
)
from shelfspan.operators.quality import (
    require_non_empty,
    require_valid,
    flag_invalid_rows,
)
from shelfspan.sources.builds import Build
from shelfspan.sources.csv_files import (
    PRODUCT_CSV_SCHEMA,
    UNLABELLED_WEEK_CSV_SCHEMA,
    WEEK_CSV_SCHEMA,
    parse_lines,
    read_lines,
)
from shelfspan.sources.scratch import discarding_stages, stage


def load_csv(
    build: Build,
    table: str,
    source: str,
    schema: Mapping[str, str],
    strict: bool = False,
) -> DataFrame:
    """Write the valid lines of `source` to `table`, and the rest to `rejected_<table>`."""
    quarantine_table = f"rejected_{table}"
    build.write_screened(
        parse_lines(read_lines(build.spark, source), schema), table, quarantine_table
    )
    if strict and (n_rejected := build.read(quarantine_table).count()):
        raise DataQualityError(
            f"{source} has {n_rejected} bad line(s); see {build.path(quarantine_table)}"
        )
    return build.read(table)


def ingest_csv(
    spark: SparkSession,
    product_source: str,
    week_source: str,
    location: str,
    labelled: bool = True,
) -> Build:
    """Load both CSV inputs as `product_details` and `catalogue_weeks`.

    `location` can then be passed to the other jobs as their data directory.
    """
    build = Build.start(spark, location)
    load_csv(build, "product_details", product_source, PRODUCT_CSV_SCHEMA)
    week_schema = WEEK_CSV_SCHEMA if labelled else UNLABELLED_WEEK_CSV_SCHEMA
    load_csv(build, "catalogue_weeks", week_source, week_schema)
    return build.publish()


def prepare_panel(
    weeks: DataFrame, products: DataFrame, location: str, strict: bool = False
) -> Build:
    """Write the cleaned history to `panel`, and the excluded raw rows to `dropped_weeks`.

    In `strict` mode, a duplicate product or week fails the job instead.
    """
    if strict:
        require_unique_keys(weeks, products)
    build = Build.start(weeks.sparkSession, location)
    _write_panel(build, weeks, validate_weeks(weeks, products))
    return build.publish()


def prepare_feed_panel(feed: DataFrame, products: DataFrame, location: str) -> Build:
    """Write the cleaned feed to `panel`, and the unmatched records to `dropped_weeks`."""
    build = Build.start(feed.sparkSession, location)
    _write_panel(build, feed, screen_feed(feed, products))
    return build.publish()


def prepare_features(
    weeks: DataFrame, products: DataFrame, location: str, strict: bool = False
) -> Build:
    """Write the validated `features` table, along with all outputs of `prepare_panel`.

    Conflicting keys go to `rejected_keys` and rows that fail validation to `rejected_features`,
    each with a rejection reason. In `strict` mode, a duplicate key or failed check fails the job
    instead, before any features are written. An empty result always fails the job. On failure
    nothing is published, and readers continue to see the previous build.
    """
    if strict:
        require_unique_keys(weeks, products)
    build = Build.start(weeks.sparkSession, location)
    _write_features(
        build, _write_panel(build, weeks, validate_weeks(weeks, products)), strict
    )
    return build.publish()


def prepare_features_from_csv(
    spark: SparkSession,
    product_source: str,
    week_source: str,
    location: str,
    strict: bool = False,
) -> Build:
    """Build `features` end to end from CSV files, writing the rejected rows of every step."""
    build = Build.start(spark, location)
    products = load_csv(
        build, "product_details", product_source, PRODUCT_CSV_SCHEMA, strict
    )
    weeks = load_csv(build, "catalogue_weeks", week_source, WEEK_CSV_SCHEMA, strict)
    if strict:
        require_unique_keys(weeks, products)
    panel = _write_panel(build, weeks, validate_weeks(weeks, products))
    _write_features(build, panel, strict)
    return build.publish()


@discarding_stages()
def export_sorted_panel(panel: DataFrame, location: str) -> Build:
    """Write `panel` sorted by product, catalogue and time, with row numbers in file name order."""
    sort_keys = [PRODUCT, col(CATALOGUE).cast("bigint"), desc(WEEK)]
    build = Build.start(panel.sparkSession, location)
    # Materialize the panel so the count, range sampling and sort don't each repeat the cleaning.
    panel = stage(panel, "panel")
    build.write(
        "panel",
        sort_with_row_numbers(panel, sort_keys, num_sort_partitions(panel.count())),
    )
    return build.publish()


def _write_panel(build: Build, raw_df: DataFrame, flagged_df: DataFrame) -> DataFrame:
    written_df = build.write_screened(flagged_df, "panel", "rejected_keys")
    with discarding_stages():
        build.write("dropped_weeks", find_dropped_rows(raw_df, written_df))
    return build.read("panel")


def _write_features(build: Build, panel: DataFrame, strict: bool) -> None:
    features = add_features(repartition_by_product(panel))
    if strict:
        require_valid(features, "feature_table", PANEL_KEY)
    # Rows are validated before writing, so an empty result leaves only quarantined rows behind.
    build.write_screened(flag_invalid_rows(features), "features", "rejected_features")
    require_non_empty(build.read("features"), "feature_table")
