"""Queries that each compute one feature group for every row or run of the panel."""

from pyspark.sql import DataFrame, SparkSession

from shelfspan.columns import (
    ACTUALS,
    FORECAST,
    GROWTH,
    PANEL_COLUMNS,
    PANEL_KEY,
    STATUS,
)
from shelfspan.operators import runs
from shelfspan.operators.features import (
    add_features,
    add_revenue,
    add_volatility,
    build_feature_table,
)
from shelfspan.operators.rules import add_rule_predictions
from shelfspan.plans.inputs import load_history_panel


def demand_dynamics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute log demand, expected growth, and changes in demand and growth from the previous row."""
    feature_names = [
        f"log_{FORECAST}",
        f"log_{ACTUALS}",
        GROWTH,
        f"change_{ACTUALS}",
        f"change_{FORECAST}",
        "log_change_estimated_growth_sales_weekly",
    ]
    return _added(add_features(load_history_panel(spark, data_dir), feature_names))


def run_age_and_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's start week, age and running count of gaps."""
    feature_names = ["weeks_in", "start_runtime", "n_missing_runtimes", "first_week"]
    return _added(add_features(load_history_panel(spark, data_dir), feature_names))


def status_flips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's initial status and the count, timing and rate of status changes to date."""
    feature_names = [
        "first_product_range_out",
        "n_product_out_flips",
        "last_product_out_flip_time",
        "weeks_since_last_product_out_flip",
        "rate_product_out_flips",
    ]
    return _added(add_features(load_history_panel(spark, data_dir), feature_names))


def latest_flip_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the start week and duration of the current status."""
    feature_names = ["spell_number", "status_since_week", "weeks_in_status"]
    return add_features(load_history_panel(spark, data_dir), feature_names).select(
        *PANEL_KEY, STATUS, *feature_names
    )


def volatility_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the capped running coefficient of variation of forecasts and actuals."""
    return _added(add_volatility(load_history_panel(spark, data_dir), "cv"))


def volatility_std(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running standard deviation of forecasts and actuals."""
    return _added(add_volatility(load_history_panel(spark, data_dir), "std"))


def sales_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative and expected total sales, the forecast-to-history ratio and the share sold."""
    feature_names = [
        "cumsum_actual_completed_sales",
        "expected_total_sales",
        "ratio_log_forecast_log_cumsum_average_completed",
        "proportion_expected_completed",
    ]
    return _added(add_features(load_history_panel(spark, data_dir), feature_names))


def weekly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly forecast and actual revenue as a proxy for profit."""
    return _added(add_revenue(load_history_panel(spark, data_dir)))


def rule_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the easy-case rule's prediction for each week, and whether it avoided an error."""
    return _added(add_rule_predictions(load_history_panel(spark, data_dir)))


def prefix_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build arrays of each run's weeks, statuses and demand to date, for point-in-time features."""
    return runs.build_prefix_history(load_history_panel(spark, data_dir))


def catalogue_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the other catalogues that list each run's product."""
    return runs.summarise_runs(load_history_panel(spark, data_dir), {}).drop("n_weeks")


def prior_catalogue_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute features for each run from its product's history in earlier catalogues."""
    return runs.build_prior_catalogue_features(load_history_panel(spark, data_dir))


def run_trajectories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse the feature table to one row per run, with each weekly feature as a time series."""
    return runs.collapse_runs(build_feature_table(load_history_panel(spark, data_dir)))


def _added(rows: DataFrame) -> DataFrame:
    """Select the panel key and the columns that were added to the panel."""
    added_columns = [name for name in rows.columns if name not in PANEL_COLUMNS]
    return rows.selectExpr(*PANEL_KEY, *added_columns)
