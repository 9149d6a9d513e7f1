"""Build, save and reuse the model training and evaluation tables."""

from __future__ import annotations

from dataclasses import asdict, dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfspan.columns import (
    CATALOGUE,
    CONTINUOUS,
    ENCODED_KEY,
    PANEL_KEY,
    PRODUCT,
    RUN_KEY,
    SPLIT,
    SPLITS,
)
from shelfspan.functions.frames import union_all
from shelfspan.jobs.reuse import load_if_reusable
from shelfspan.operators.encoding import FittedTransforms, separate_label
from shelfspan.operators.features import (
    build_feature_table,
    restore_derivable_values,
    nullify_derivable_values,
)
from shelfspan.operators.panel import KEY_NOT_NULL, clean_panel
from shelfspan.operators.quality import require_non_empty, require_valid_values
from shelfspan.operators.sampling import sample_keys_by_product_count
from shelfspan.operators.scaling import CLIP_RANGE, Z_SCORE, require_scaling_method
from shelfspan.operators.splits import (
    SPLIT_START_COL,
    SplitCutoffs,
    assign_splits,
    filter_splits,
)
from shelfspan.operators.stored_runs import pack_runs, unpack_runs
from shelfspan.session import run_concurrently
from shelfspan.sources.builds import Build
from shelfspan.sources.scratch import stage
from shelfspan.sources.tables import read_history

UNSCALED_TABLE = "unscaled"
# These are the largest tables any job persists, so stronger compression is worth the CPU time.
# Parquet drops dictionary encoding for a column unless it saves space on the first page, and
# demand values only repeat over many more rows than a default page holds.
_PARQUET_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.page.row.count.limit": 2**17,
    "parquet.page.size": 2**21,
    "parquet.dictionary.page.size": 2**22,
    # Avoid per-value overhead: dictionaries don't help continuous columns, and Spark ignores
    # size statistics.
    **{f"parquet.enable.dictionary#{name}": False for name in CONTINUOUS},
    "parquet.size.statistics.enabled": False,
}


@dataclass(frozen=True)
class TrainingOptions:
    """Options for building the training tables. A `proportion` below 1 samples whole runs."""

    eval_share: float = 0.1
    test_share: float = 0.1
    proportion: float = 1.0
    seed: int = 0
    scaling_method: str = Z_SCORE
    clipping: bool = True

    def __post_init__(self) -> None:
        require_scaling_method(self.scaling_method)


DEFAULT_OPTIONS = TrainingOptions()


@dataclass(frozen=True)
class TrainingTables:
    """The `encoded` rows with their `split` column, and the transforms fitted on the train split.

    `features` holds the same rows unscaled, for the linear models and the reports. It is saved in
    the same build, so all models and reports use the same snapshot of the raw input.
    """

    transforms: FittedTransforms
    encoded: DataFrame
    features: DataFrame
    reused: bool = False

    @classmethod
    def from_features(
        cls, features: DataFrame, clipping: bool = True
    ) -> TrainingTables:
        """Fit and apply the transforms to materialized feature rows that have a `split` column."""
        transforms = FittedTransforms.fit(
            filter_splits(features, "train"), CLIP_RANGE if clipping else None
        )
        return cls(transforms, transforms.encode(features, carry=[SPLIT]), features)

    @classmethod
    def load(cls, build: Build) -> TrainingTables:
        """Load the tables from a build, raising if any is missing or incomplete."""
        encoded_df = _read_splits(build)
        unscaled_df = unpack_runs(build.read(UNSCALED_TABLE))
        partition_cutoffs = (
            SplitCutoffs(*build.notes["marked_by"])
            if "marked_by" in build.notes
            else None
        )
        features = SplitCutoffs(*build.notes["cutoffs"]).assign(
            unscaled_df, partition_cutoffs
        )
        return cls(FittedTransforms.load(build), encoded_df, features)

    @property
    def train(self) -> DataFrame:
        return self.split("train")

    @property
    def inputs(self) -> list[str]:
        return self.transforms.input_names

    def split(self, name: str) -> DataFrame:
        """Return the `train`, `eval` or `test` table. All three have the same columns."""
        return self.rows(name).drop(SPLIT)

    def rows(self, *splits: str) -> DataFrame:
        """Return the encoded rows of the given splits."""
        return filter_splits(self.encoded, *splits)

    def unscaled(self, *splits: str) -> DataFrame:
        """Return the untransformed feature rows of the given splits."""
        return filter_splits(self.features, *splits)

    def features_and_label(self, split: str) -> tuple[DataFrame, DataFrame]:
        """Return a split's features and label as separate DataFrames, both with the row key."""
        return separate_label(self.split(split))

    def validate(self) -> TrainingTables:
        """Stop if the train split is empty, or a split holds a null, infinity or NaN.

        The statistics and kept levels are validated whenever they are fitted or loaded.
        """
        require_non_empty(self.train, "The train split")
        require_valid_values(self.encoded, "training_tables", [SPLIT, *ENCODED_KEY])
        return self

    def save(self, build: Build) -> TrainingTables:
        """Write the tables missing from the build and return a copy backed by the saved splits."""
        write_tasks = [
            partial(build.write, name, self.split(name), **_PARQUET_WRITE_OPTIONS)
            for name in SPLITS
        ]
        build.notes["cutoffs"] = cutoffs = SplitCutoffs.of(self.features)
        if UNSCALED_TABLE not in build.contents:
            write_tasks.append(
                partial(_write_unscaled, build, self.features.drop(SPLIT), cutoffs)
            )
        write_tasks.append(partial(self.transforms.save, build))
        run_concurrently(build.spark, write_tasks, len(write_tasks))
        return replace(self, encoded=_read_splits(build))


def split_features(
    spark: SparkSession,
    data_dir: str,
    options: TrainingOptions = DEFAULT_OPTIONS,
    columns: list[str] | None = None,
) -> DataFrame:
    """Compute and stage the unscaled historical features, and return them with a `split` column.

    The staged data is partitioned by estimated split, so reading one split scans only its files.
    `columns` limits which columns are staged and must include the catalogue column.
    """
    features = _build_history_features(spark, data_dir, options).select(columns or "*")
    estimated_cutoffs = _estimate_cutoffs(spark, data_dir, options)
    staged_df = restore_derivable_values(
        stage(
            estimated_cutoffs.mark(nullify_derivable_values(features)),
            "features",
            SPLIT_START_COL,
        )
    )
    return assign_splits(
        staged_df, options.eval_share, options.test_share, estimated_cutoffs
    )


def prepare_training_tables(
    spark: SparkSession,
    data_dir: str,
    location: str,
    options: TrainingOptions = DEFAULT_OPTIONS,
    save: bool = True,
    reuse: bool = False,
) -> TrainingTables:
    """Return validated train, eval and test tables with scaling statistics and category levels.

    With `reuse`, the latest build at `location` is returned if it was built from the same directory
    with the same options and all its tables are complete and readable. In that case no raw input
    is read and nothing is written. Otherwise all tables are rebuilt.
    """
    recipe = {"data_dir": data_dir, **asdict(options)}
    if reuse and (
        saved_tables := load_if_reusable(spark, location, recipe, _load_validated)
    ):
        return replace(saved_tables, reused=True)
    if not save:
        features = split_features(spark, data_dir, options)
        return TrainingTables.from_features(features, options.clipping).validate()

    build = Build.start(spark, location)
    estimated_cutoffs = _estimate_cutoffs(spark, data_dir, options)
    unscaled_df = _write_unscaled(
        build, _build_history_features(spark, data_dir, options), estimated_cutoffs
    )
    features = assign_splits(
        unscaled_df, options.eval_share, options.test_share, estimated_cutoffs
    )
    tables = (
        TrainingTables.from_features(features, options.clipping).validate().save(build)
    )
    build.publish(recipe=recipe)
    return tables


def publish_transforms(
    spark: SparkSession, transforms: FittedTransforms, location: str
) -> Build:
    """Publish only the two fitted transform tables, since scoring does not need the splits."""
    build = Build.start(spark, location)
    transforms.save(build)
    return build.publish()


def _write_unscaled(
    build: Build, features: DataFrame, cutoffs: SplitCutoffs
) -> DataFrame:
    build.notes["marked_by"] = cutoffs
    packed_df = cutoffs.mark(pack_runs(features))
    return unpack_runs(
        build.write(
            UNSCALED_TABLE, packed_df, SPLIT_START_COL, **_PARQUET_WRITE_OPTIONS
        )
    )


def _read_splits(build: Build) -> DataFrame:
    non_key_expr = f"* EXCEPT ({', '.join(ENCODED_KEY)})"
    return union_all(
        build.read(name).selectExpr(*ENCODED_KEY, f"'{name}' AS {SPLIT}", non_key_expr)
        for name in SPLITS
    )


def _load_validated(build: Build) -> TrainingTables:
    tables = TrainingTables.load(build).validate()
    require_valid_values(tables.features, UNSCALED_TABLE, PANEL_KEY)
    return tables


def _estimate_cutoffs(
    spark: SparkSession, data_dir: str, options: TrainingOptions
) -> SplitCutoffs:
    """Estimate cutoffs for partitioning only, assuming each labelled catalogue has feature rows."""
    weekly_df, _ = read_history(spark, data_dir)
    labelled_df = weekly_df.filter(f"{KEY_NOT_NULL} AND discontinuedtf IS NOT NULL")
    catalogues_df = labelled_df.selectExpr(f"catedition AS {CATALOGUE}")
    return SplitCutoffs.choose(catalogues_df, options.eval_share, options.test_share)


def _build_history_features(
    spark: SparkSession, data_dir: str, options: TrainingOptions
) -> DataFrame:
    panel_df = clean_panel(*read_history(spark, data_dir))
    if options.proportion < 1:
        return _build_sampled_features(
            stage(panel_df, "panel"), options.proportion, options.seed
        )
    return build_feature_table(panel_df)


def _build_sampled_features(
    panel_df: DataFrame, proportion: float, seed: int
) -> DataFrame:
    """Build features for sampled runs, using full product history for correct `catalogue_count`."""
    sampled_keys_df = stage(
        sample_keys_by_product_count(panel_df, proportion, seed), "drawn-rows"
    )
    features = build_feature_table(panel_df.join(sampled_keys_df, PRODUCT, "left_semi"))
    return features.join(sampled_keys_df, RUN_KEY, "left_semi")
