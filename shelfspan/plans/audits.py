"""Data quality queries for the inputs and the tables derived from them."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from shelfspan.columns import PANEL_KEY
from shelfspan.functions.frames import union_all
from shelfspan.operators import audits
from shelfspan.operators.features import build_feature_table
from shelfspan.operators.panel import clean_panel, find_dropped_rows, validate_weeks
from shelfspan.operators.quality import check_table, count_invalid_values, require_valid
from shelfspan.plans.inputs import load_history_panel
from shelfspan.sources.csv_files import (
    PRODUCT_CSV_SCHEMA,
    WEEK_CSV_SCHEMA,
    split_texts_into_lines,
    build_load_report,
    parse_lines,
    select_rejected_lines,
)
from shelfspan.sources.tables import read_history, read_table

_CSV_SCHEMAS = {"product_files": PRODUCT_CSV_SCHEMA, "week_files": WEEK_CSV_SCHEMA}


def csv_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the accepted and rejected lines in each CSV file, by rejection reason."""
    return _union_with_table_name(
        {
            name: build_load_report(
                read_table(spark, data_dir, name), _CSV_SCHEMAS[name]
            )
            for name in _CSV_SCHEMAS
        }
    )


def rejected_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rejected CSV line with its file and reason, for reporting to the data provider."""
    lines_by_table = {
        name: split_texts_into_lines(read_table(spark, data_dir, name))
        for name in _CSV_SCHEMAS
    }
    return _union_with_table_name(
        {
            name: select_rejected_lines(
                parse_lines(lines_by_table[name], _CSV_SCHEMAS[name])
            )
            for name in _CSV_SCHEMAS
        }
    )


def dropped_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows dropped from the panel, unmodified, with the reason for each."""
    weeks, products = read_history(spark, data_dir)
    return find_dropped_rows(weeks, validate_weeks(weeks, products))


def column_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, infinite and NaN values in every column of the raw tables."""
    table_names = ("product_details", "catalogue_weeks", "week_feed")
    return _union_with_table_name(
        {
            name: count_invalid_values(read_table(spark, data_dir, name))
            for name in table_names
        }
    )


def validation_gate(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Run the four data quality checks on both inputs, the panel and the feature table.

    In `strict` mode the first failure raises an error instead of being reported.
    """
    weeks, products = read_history(spark, data_dir)
    panel = clean_panel(weeks, products)
    tables = {
        "product_details": (products, ["productkey"]),
        "catalogue_weeks": (weeks, ["productkey", "catedition", "weeksout"]),
        "clean_panel": (panel, PANEL_KEY),
        "feature_table": (build_feature_table(panel), PANEL_KEY),
    }
    if strict:
        for name, (df, key_columns) in tables.items():
            require_valid(df, name, key_columns)
    return _union_with_table_name(
        {name: check_table(df) for name, (df, _) in tables.items()}
    )


def repeated_product_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate product keys, which break a many-to-one join, and the weekly rows affected."""
    return audits.find_duplicate_product_keys(*read_history(spark, data_dir))


def repeated_week_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate week keys in the history."""
    return audits.find_duplicate_week_keys(
        read_table(spark, data_dir, "catalogue_weeks")
    )


def panel_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each catalogue's row counts from the raw input through to the feature table."""
    return audits.reconcile_panel_counts(*read_history(spark, data_dir))


def feature_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the panel rows rejected from the feature table, with their invalid columns."""
    return audits.find_rejected_feature_rows(load_history_panel(spark, data_dir))


def run_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs that violate the assumption of one price and one label per run."""
    return audits.find_inconsistent_runs(load_history_panel(spark, data_dir))


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct product, run and week counts cheaply, for sizing samples and splits."""
    return audits.estimate_distinct_keys(read_table(spark, data_dir, "catalogue_weeks"))


def _union_with_table_name(reports: Mapping[str, DataFrame]) -> DataFrame:
    return union_all(
        reports[name].selectExpr(f"'{name}' AS table_name", "*") for name in reports
    )
