"""Queries that run a streaming job over all available input and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from shelfspan.jobs.scoring import Scorer
from shelfspan.plans.inputs import train_for_scoring
from shelfspan.sources.scratch import discarding_stages, new_scratch_folder
from shelfspan.sources.tables import read_table, stream_table
from shelfspan.streaming import deliveries, open_runs


def stream_week_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated rows of the weekly CSV files."""
    files = stream_table(spark, data_dir, "week_files")
    return deliveries.load_week_files(
        files, new_scratch_folder(spark, "distinct-weeks")
    ).finish()


def stream_feed_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each week in the feed."""
    feed = stream_table(spark, data_dir, "week_feed")
    return deliveries.upsert_feed(
        feed, new_scratch_folder(spark, "latest-weeks")
    ).finish()


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of records with null, infinite and NaN values."""
    feed = stream_table(spark, data_dir, "week_feed")
    return deliveries.monitor_quality(
        feed, new_scratch_folder(spark, "daily-quality")
    ).finish()


def stream_run_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history features of each open run, as of its latest week."""
    feed = stream_table(spark, data_dir, "week_feed")
    return open_runs.track_run_features(
        feed, new_scratch_folder(spark, "run-features")
    ).finish()


def stream_flip_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the range status changes that remain after applying late data and corrections."""
    feed = stream_table(spark, data_dir, "week_feed")
    return open_runs.track_flip_alerts(
        feed, new_scratch_folder(spark, "alerts")
    ).finish()


def stream_status_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well each week's status predicted the subsequent range decisions."""
    streams = [
        stream_table(spark, data_dir, name) for name in ("week_feed", "range_decisions")
    ]
    return open_runs.track_status_outcomes(
        *streams, new_scratch_folder(spark, "outcomes")
    ).finish()


@discarding_stages()
def stream_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train models on the historical data and return the current scores of each open run."""
    scorer = Scorer.load(spark, *train_for_scoring(spark, data_dir))
    feed = stream_table(spark, data_dir, "week_feed")
    products = read_table(spark, data_dir, "product_details")
    return open_runs.start_scoring_job(
        feed, products, scorer, new_scratch_folder(spark, "scores")
    ).finish()
