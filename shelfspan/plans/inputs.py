"""Shared input loaders and setup helpers for the named queries."""

from pyspark.sql import DataFrame, SparkSession

from shelfspan.columns import CATALOGUE
from shelfspan.jobs.training import train_model
from shelfspan.jobs.training_data import (
    TrainingTables,
    publish_transforms,
    split_features,
)
from shelfspan.operators.feed import feed_panel
from shelfspan.operators.panel import clean_panel
from shelfspan.operators.splits import filter_splits
from shelfspan.session import run_concurrently
from shelfspan.sources.scratch import new_scratch_folder
from shelfspan.sources.tables import read_feed, read_history


def load_history_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the labelled history as a cleaned panel."""
    return clean_panel(*read_history(spark, data_dir))


def load_new_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed as a cleaned panel."""
    return feed_panel(*read_feed(spark, data_dir))


def load_train_features(
    spark: SparkSession, data_dir: str, columns: list[str]
) -> DataFrame:
    """Load the given feature columns for the train split, unscaled."""
    return filter_splits(
        split_features(spark, data_dir, columns=[CATALOGUE, *columns]), "train"
    )


def build_lazy_training_tables(spark: SparkSession, data_dir: str) -> TrainingTables:
    """Build training tables that are encoded lazily from the staged features."""
    return TrainingTables.from_features(split_features(spark, data_dir))


def train_for_scoring(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    """Fit and save the transforms and the tree and linear models, and return both locations."""
    tables = build_lazy_training_tables(spark, data_dir)
    output_dir = new_scratch_folder(spark, "training")
    transforms_location = f"{output_dir}/transforms"
    models_dir = f"{output_dir}/models"
    run_concurrently(
        spark,
        [
            lambda: train_model(tables, "tree", models_dir),
            lambda: train_model(tables, "linear", models_dir),
            lambda: publish_transforms(spark, tables.transforms, transforms_location),
        ],
    )
    return transforms_location, models_dir
