"""Queries that load, clean and store the inputs."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from shelfspan.jobs import preparation
from shelfspan.plans.inputs import load_history_panel
from shelfspan.sources.builds import Build
from shelfspan.sources.csv_files import PRODUCT_CSV_SCHEMA, WEEK_CSV_SCHEMA
from shelfspan.sources.scratch import new_scratch_folder
from shelfspan.sources.tables import read_feed, read_history


def ingest_product_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the product CSV files into one typed table, quarantining invalid lines."""
    return _ingest_csv(
        spark,
        f"{data_dir}/product_files.parquet",
        "product_details",
        PRODUCT_CSV_SCHEMA,
    )


def ingest_week_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the weekly CSV files into one typed table, quarantining invalid lines."""
    return _ingest_csv(
        spark, f"{data_dir}/week_files.parquet", "catalogue_weeks", WEEK_CSV_SCHEMA
    )


def csv_to_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the feature table from the product and weekly CSV files in a single job."""
    source_paths = (
        f"{data_dir}/product_files.parquet",
        f"{data_dir}/week_files.parquet",
    )
    build = preparation.prepare_features_from_csv(
        spark, *source_paths, new_scratch_folder(spark, "features")
    )
    return build.read("features")


def clean_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the labelled history to its products, with one row per product, catalogue and week."""
    location = new_scratch_folder(spark, "panel")
    return preparation.prepare_panel(*read_history(spark, data_dir), location).read(
        "panel"
    )


def feed_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each week in the feed, cleaned in the same way as the history."""
    location = new_scratch_folder(spark, "feed-panel")
    return preparation.prepare_feed_panel(*read_feed(spark, data_dir), location).read(
        "panel"
    )


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the validated, unscaled 32-column feature table used by all models and most reports."""
    location = new_scratch_folder(spark, "features")
    return preparation.prepare_features(*read_history(spark, data_dir), location).read(
        "features"
    )


def sorted_panel_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the globally sorted panel with a row index, for tools that align tables by position."""
    panel = load_history_panel(spark, data_dir)
    return preparation.export_sorted_panel(
        panel, new_scratch_folder(spark, "export")
    ).read("panel")


def _ingest_csv(
    spark: SparkSession, source: str, table: str, layout: Mapping[str, str]
) -> DataFrame:
    build = Build.start(spark, new_scratch_folder(spark, table))
    preparation.load_csv(build, table, source, layout)
    return build.publish().read(table)
