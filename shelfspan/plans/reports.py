"""Exploratory queries on the history: samples, cohorts and outcomes."""

from pyspark.sql import DataFrame, SparkSession

from shelfspan.columns import LABEL, RUN_KEY, STATUS
from shelfspan.jobs.reporting import build_report_from_saved_tables
from shelfspan.jobs.training_data import prepare_training_tables
from shelfspan.operators import reports, rules, sampling
from shelfspan.operators.features import build_feature_table
from shelfspan.operators.splits import assign_splits, filter_splits
from shelfspan.plans.inputs import load_history_panel
from shelfspan.sources.scratch import new_scratch_folder, stage


def cohort_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report growth, volatility and label rates of single-catalogue training products at week 1."""
    cohort_df = reports.select_cohort_report_inputs(
        build_feature_table(load_history_panel(spark, data_dir))
    )
    return reports.cohort_report(
        filter_splits(assign_splits(stage(cohort_df, "cohort")), "train")
    )


def saved_tables_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cohort report with outcomes by category, using only the saved training tables."""
    location = new_scratch_folder(spark, "training")
    prepare_training_tables(spark, data_dir, location)
    return build_report_from_saved_tables(spark, location)


def final_week_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return single-catalogue products in their final week, flagged as easy or lead-time cases."""
    return reports.select_final_week_cohort(load_history_panel(spark, data_dir)).select(
        *RUN_KEY, STATUS, LABEL, "n_product_out_flips", "easy_case", "lead_time_case"
    )


def category_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the label rate of lead-time cases by supplier and category."""
    return reports.label_rate_by_category(load_history_panel(spark, data_dir))


def lead_time_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the lead time of range decisions in weeks, by supplier, category and origin."""
    return reports.lead_time_by_category(load_history_panel(spark, data_dir))


def status_signal_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how well status predicts the outcome by week, for domestic and imported products."""
    return reports.status_signal_by_week(load_history_panel(spark, data_dir))


def growth_boxes_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact box-plot statistics of expected growth by week and outcome."""
    return reports.growth_box_stats_by_week(load_history_panel(spark, data_dir))


def volatility_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report forecast volatility by week, origin and seasonality."""
    return reports.volatility_drivers(load_history_panel(spark, data_dir))


def range_out_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each catalogue's range-out products by weekly revenue at risk."""
    return reports.range_out_revenue(load_history_panel(spark, data_dir))


def approx_feature_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of every numeric feature by outcome."""
    return reports.approx_feature_quartiles(
        build_feature_table(load_history_panel(spark, data_dir))
    )


def rule_accuracy_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the rule's coverage and accuracy by week."""
    return rules.rule_accuracy_by_week(load_history_panel(spark, data_dir))


def run_shape_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute label rates of interrupted, short, early-ending, steady and single-catalogue runs."""
    return rules.label_rate_by_run_shape(load_history_panel(spark, data_dir))


def sample_runs(
    spark: SparkSession, data_dir: str, proportion: float = 0.05, seed: int = 0
) -> DataFrame:
    """Randomly sample whole runs, with the sample size proportional to the product count."""
    return sampling.sample_runs(_stage_history_panel(spark, data_dir), proportion, seed)


def sample_balanced(
    spark: SparkSession,
    data_dir: str,
    size: int = 50,
    balance: float = 0.5,
    seed: int = 0,
) -> DataFrame:
    """Sample whole runs from discontinued and retained rows, in equal numbers by default."""
    return sampling.sample_balanced(
        _stage_history_panel(spark, data_dir), size, balance, seed
    )


def sample_trajectories(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Return growth and status series for three small, balanced samples of runs, for inspection."""
    return sampling.sample_trajectories(
        _stage_history_panel(spark, data_dir), seed=seed
    )


def _stage_history_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage(load_history_panel(spark, data_dir), "panel")
