"""Prepare and score new weeks with the saved transforms and models. Nothing is fitted here."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from shelfspan.columns import CATEGORICALS, ENCODED_KEY, LABEL
from shelfspan.jobs.model_choice import model_name
from shelfspan.jobs.reuse import load_if_reusable
from shelfspan.models.mixed_trees import MixedTrees
from shelfspan.models.store import Model, load_model
from shelfspan.operators.encoding import FittedTransforms
from shelfspan.operators.features import add_features
from shelfspan.operators.feed import feed_panel
from shelfspan.operators.panel import clean_panel
from shelfspan.operators.quality import require_valid_values, flag_invalid_rows
from shelfspan.sources.builds import Build
from shelfspan.sources.tables import read_feed, read_history


@dataclass(frozen=True)
class Scorer:
    """Saved transforms with an interpretable linear model and a predictive tree model."""

    transforms: FittedTransforms
    linear: Model
    trees: Model

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        transforms_location: str,
        models_dir: str,
        linear: str = "linear",
        trees: str = "tree",
    ) -> Scorer:
        """Load the transforms and models. Raises if any are missing or they are incompatible."""
        transforms = FittedTransforms.load(Build.latest(spark, transforms_location))
        builds = [
            Build.latest(spark, f"{models_dir}/{model_name(m)}")
            for m in (linear, trees)
        ]
        return cls(transforms, *(load_model(build, transforms) for build in builds))

    def with_intercepts(self, func: Callable[[DataFrame], DataFrame]) -> Scorer:
        """Return a scorer with its intercepts table, if any, rearranged or filtered by `func`."""
        if not isinstance(self.trees, MixedTrees):
            return self
        return replace(
            self, trees=replace(self.trees, intercepts=func(self.trees.intercepts))
        )

    def score(self, features: DataFrame) -> DataFrame:
        """Score unscaled feature rows in a single pass, returning keys and both probabilities."""
        linear_df = self.linear.score(features).withColumnRenamed(
            "probability", "linear_probability"
        )
        encoded_df = self.transforms.encode(linear_df, carry=["linear_probability"])
        return self.trees.score(encoded_df).selectExpr(
            *ENCODED_KEY, "linear_probability", "probability AS tree_probability"
        )


def prepare_inference_table(
    spark: SparkSession,
    data_dir: str,
    transforms: FittedTransforms,
    location: str,
    reuse: bool = False,
    from_feed: bool = True,
) -> Build:
    """Write new weeks to the unscaled `features` table and the encoded `inference` table.

    Reads `week_feed`, or `catalogue_weeks` (ignoring its label) if `from_feed` is false. Rows that
    cannot be scored go to `rejected_features`. With `reuse`, an existing complete build from the
    same source and transforms is returned unchanged.
    """
    build_config = {
        "data_dir": data_dir,
        "from_feed": from_feed,
        "transforms": transforms.fingerprint,
    }
    if reuse and (
        existing_build := load_if_reusable(
            spark, location, build_config, _validate_build
        )
    ):
        return existing_build
    if from_feed:
        panel = feed_panel(*read_feed(spark, data_dir))
    else:
        panel = clean_panel(*read_history(spark, data_dir)).drop(LABEL)

    build = Build.start(spark, location)
    flagged_df = flag_invalid_rows(add_features(panel), optional=CATEGORICALS)
    build.write_screened(flagged_df, "features", "rejected_features")
    build.write("inference", transforms.encode(build.read("features")))
    return _validate_build(build).publish(recipe=build_config)


def score_new_weeks(
    spark: SparkSession,
    data_dir: str,
    transforms_location: str,
    models_dir: str,
    location: str,
    reuse: bool = False,
    from_feed: bool = True,
    trees: str = "tree",
) -> Build:
    """Score every new week with the saved linear model and the tree model named by `trees`.

    The prepared weeks are published at `<location>/inference`. The returned build, which contains
    the `scores` table, is published at `<location>/scores`.
    """
    scorer = Scorer.load(spark, transforms_location, models_dir, trees=trees)
    inference_build = prepare_inference_table(
        spark, data_dir, scorer.transforms, f"{location}/inference", reuse, from_feed
    )
    build = Build.start(spark, f"{location}/scores")
    build.write("scores", scorer.score(inference_build.read("features")))
    return build.publish(inference=inference_build.name)


def _validate_build(build: Build) -> Build:
    build.require("features")
    require_valid_values(build.read("inference"), "inference_table", ENCODED_KEY)
    return build
