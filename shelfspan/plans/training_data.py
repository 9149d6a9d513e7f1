"""Queries that split the feature table, fit the transforms and apply them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelfspan.columns import (
    CATEGORICALS,
    ENCODED_KEY,
    NUMERIC_COLUMNS,
    PANEL_KEY,
    SPLIT,
)
from shelfspan.jobs.scoring import prepare_inference_table
from shelfspan.jobs.training_data import (
    TrainingOptions,
    TrainingTables,
    prepare_training_tables,
    publish_transforms,
    split_features,
)
from shelfspan.models import matrix
from shelfspan.operators import categories, scaling
from shelfspan.operators.encoding import LEVELS_TABLE, SCALING_TABLE, FittedTransforms
from shelfspan.operators.features import build_feature_table, build_scoring_features
from shelfspan.operators.splits import filter_splits, summarise_splits
from shelfspan.plans.inputs import (
    load_history_panel,
    load_new_panel,
    load_train_features,
    build_lazy_training_tables,
)
from shelfspan.sources.builds import Build
from shelfspan.sources.scratch import discarding_stages, new_scratch_folder


def catalogue_split(
    spark: SparkSession, data_dir: str, eval_share: float = 0.1, test_share: float = 0.1
) -> DataFrame:
    """Return the split and size of each catalogue, holding out the most recent ones."""
    return summarise_splits(
        build_feature_table(load_history_panel(spark, data_dir)), eval_share, test_share
    )


@discarding_stages()
def fit_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute, publish and return scaling statistics for the train split's numeric features."""
    stats_df = scaling.compute_scaling_statistics(
        load_train_features(spark, data_dir, NUMERIC_COLUMNS)
    )
    return _publish_and_read(SCALING_TABLE, stats_df)


def category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank suppliers and categories by their share of the training rows."""
    return categories.compute_category_shares(
        load_train_features(spark, data_dir, CATEGORICALS)
    )


@discarding_stages()
def fit_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select, publish and return the frequent supplier and category levels."""
    levels_df = categories.select_frequent_levels(
        load_train_features(spark, data_dir, CATEGORICALS)
    )
    return _publish_and_read(LEVELS_TABLE, levels_df)


def bin_rare_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the supplier and categories of each panel row, with rare levels binned."""
    panel_df = load_history_panel(spark, data_dir).select(*PANEL_KEY, *CATEGORICALS)
    return categories.bin_rare_levels(panel_df, fit_categories(spark, data_dir))


@discarding_stages()
def training_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the train, eval and test rows, with indicators listed in one column."""
    tables = prepare_training_tables(
        spark, data_dir, new_scratch_folder(spark, "training")
    )
    return tables.transforms.list_indicators(tables.encoded)


@discarding_stages()
def sampled_training_tables(
    spark: SparkSession, data_dir: str, proportion: float = 0.05, seed: int = 0
) -> DataFrame:
    """Return `training_tables` for a sample of whole runs, for training on limited resources."""
    options = TrainingOptions(proportion=proportion, seed=seed)
    tables = prepare_training_tables(
        spark, data_dir, new_scratch_folder(spark, "training"), options
    )
    return tables.transforms.list_indicators(tables.encoded)


@discarding_stages()
def undo_scaling(
    spark: SparkSession, data_dir: str, method: str = scaling.Z_SCORE
) -> DataFrame:
    """Convert the numeric columns of the saved training tables back to their original units."""
    location = new_scratch_folder(spark, "training")
    prepare_training_tables(
        spark, data_dir, location, TrainingOptions(scaling_method=method)
    )
    tables = TrainingTables.load(Build.latest(spark, location))
    scaled_df = tables.encoded.selectExpr(*ENCODED_KEY, SPLIT, *NUMERIC_COLUMNS)
    return scaling.undo_scaling(scaled_df, tables.transforms.scales, method)


def model_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the train split with a run id, a label and a feature array per row."""
    tables = build_lazy_training_tables(spark, data_dir)
    return matrix.build_model_matrix(tables.train, tables.inputs)


@discarding_stages()
def inference_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale and encode the new weeks using the saved transforms fitted on the train split."""
    fitted = FittedTransforms.fit(
        load_train_features(spark, data_dir, [*NUMERIC_COLUMNS, *CATEGORICALS])
    )
    transforms = FittedTransforms.load(
        publish_transforms(spark, fitted, new_scratch_folder(spark, "transforms"))
    )
    build = prepare_inference_table(
        spark, data_dir, transforms, new_scratch_folder(spark, "inference")
    )
    return transforms.list_indicators(build.read("inference"))


def transform_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each split, and of the new weeks, the transforms clip or bin."""
    history_df = split_features(spark, data_dir)
    new_df = build_scoring_features(load_new_panel(spark, data_dir)).withColumn(
        SPLIT, lit("new")
    )
    combined_df = history_df.unionByName(
        new_df, allowMissingColumns=True
    ).withColumnRenamed(SPLIT, "dataset")
    return FittedTransforms.fit(filter_splits(history_df, "train")).coverage(
        combined_df, by="dataset"
    )


def _publish_and_read(table_name: str, rows: DataFrame) -> DataFrame:
    spark = rows.sparkSession
    build = Build.start(spark, new_scratch_folder(spark, table_name))
    build.write(table_name, rows)
    return build.publish().read(table_name)
