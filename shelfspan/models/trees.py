"""Gradient-boosted trees with log-loss, trained with MLlib semantics and stored as MLlib models."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass, replace
from functools import cached_property, partial
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import DecisionTreeRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, lit

from shelfspan.columns import ENCODED_LABEL
from shelfspan.functions.numeric import sigmoid
from shelfspan.functions.stretches import collect_by_group
from shelfspan.models.binning import BinnedRows, bin_encoded, bin_rows
from shelfspan.models.cuts import PACKED_INPUTS_COL, pack_inputs
from shelfspan.models.ensembles import as_ensemble
from shelfspan.models.forest import Forest
from shelfspan.models.growing import Tree, add_trees, growing
from shelfspan.models.intercepts import CELL_ARRAY_TYPE
from shelfspan.models.matrix import FEATURES_COL, TrainingLayout
from shelfspan.models.partition_sums import sum_over_batches
from shelfspan.sources.builds import Build
from shelfspan.sources.small import create_local_df

# MLlib's trees sum to half the log-odds, and the loss that it reports is twice the log-loss.
_MLLIB_SCALE = 2.0
_MIN_SETTING_VALUES = {"n_trees": 1, "num_leaves": 1, "min_leaf_rows": 1, "max_bins": 2}


@dataclass(frozen=True)
class TreeSettings(TrainingLayout):
    """Boosting hyperparameters, validated against MLlib's limits on construction."""

    n_trees: int = 100
    learning_rate: float = 0.1
    num_leaves: int = 32
    min_leaf_rows: int = 50
    max_bins: int = 32

    def __post_init__(self) -> None:
        super().__post_init__()
        if not 0 < self.learning_rate <= 1:
            raise ValueError(
                f"MLlib allows a learning_rate in (0, 1], not {self.learning_rate}"
            )
        for name, min_value in _MIN_SETTING_VALUES.items():
            value = getattr(self, name)
            if not isinstance(value, int) or not min_value <= value < 2**31:
                raise ValueError(
                    f"MLlib allows a whole {name} from {min_value} up, not {value}"
                )

    @property
    def depth(self) -> int:
        """The maximum depth. MLlib limits depth, so `num_leaves` rounds down to a power of 2."""
        return self.num_leaves.bit_length() - 1

    @property
    def effective(self) -> TreeSettings:
        """The settings as MLlib applies them. Equal effective settings produce the same model."""
        return replace(self, num_leaves=2**self.depth)


DEFAULT_TREE_SETTINGS = TreeSettings()


@dataclass(frozen=True)
class BoostedTrees:
    """A fitted ensemble and the names of the encoded columns in its feature vector."""

    ensemble: GBTClassificationModel
    inputs: list[str]
    settings: TreeSettings

    reads_encoded: ClassVar[bool] = True

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        input_cols: Sequence[str],
        settings: TreeSettings = DEFAULT_TREE_SETTINGS,
        parallelism: int = 1,
    ) -> BoostedTrees:
        """Fit on encoded, labelled rows.

        `parallelism` is the number of fits sharing the cluster. It does not affect the trees.
        """
        binned = bin_encoded(
            train_df, input_cols, settings.max_bins, settings, parallelism
        )
        return cls._boost(train_df.sparkSession, binned, input_cols, [settings])[0]

    @classmethod
    def fit_vectors(
        cls,
        vectors_df: DataFrame,
        input_cols: Sequence[str],
        settings: TreeSettings = DEFAULT_TREE_SETTINGS,
    ) -> BoostedTrees:
        """Fit on the output of `prepare_training_vectors`."""
        return cls.fit_together(vectors_df, input_cols, [settings])[0]

    @classmethod
    def fit_together(
        cls,
        vectors_df: DataFrame,
        input_cols: Sequence[str],
        candidates: Sequence[TreeSettings],
    ) -> list[BoostedTrees]:
        """Fit one model per candidate, sharing passes over the data.

        All candidates must have the same `n_trees`, `max_bins` and `seed`.
        """
        ((_, max_bins, seed),) = {(s.n_trees, s.max_bins, s.seed) for s in candidates}
        binned = bin_rows(vectors_df, len(input_cols), max_bins, seed)
        return cls._boost(vectors_df.sparkSession, binned, input_cols, candidates)

    @classmethod
    def _boost(
        cls,
        spark: SparkSession,
        binned: BinnedRows,
        input_cols: Sequence[str],
        candidates: Sequence[TreeSettings],
    ) -> list[BoostedTrees]:
        limits = [s.depth for s in candidates], [s.min_leaf_rows for s in candidates]
        n_trees = candidates[0].n_trees
        trees_by_iteration = []
        with growing(binned, len(candidates)) as grower:
            for iteration in range(n_trees):
                # The first tree fits labels of -1 and 1 with weight 1; later trees fit gradients.
                factor = _MLLIB_SCALE**2 if iteration else _MLLIB_SCALE
                trees_by_iteration.append(
                    [_scale_tree(tree, factor) for tree in grower.grow(*limits)]
                )
                step_sizes = [
                    _MLLIB_SCALE * (s.learning_rate if iteration else 1)
                    for s in candidates
                ]
                grower.update(partial(add_trees, trees_by_iteration[-1], step_sizes))
        models = []
        for settings, trees in zip(candidates, zip(*trees_by_iteration), strict=True):
            weights = [1.0] + [float(settings.learning_rate)] * (n_trees - 1)
            ensemble = as_ensemble(spark, trees, weights, len(input_cols))
            models.append(cls(ensemble, list(input_cols), settings))
        return models

    @classmethod
    def from_grown(
        cls,
        spark: SparkSession,
        trees: Sequence[Tree],
        weights: Sequence[float],
        input_cols: Sequence[str],
        settings: TreeSettings,
    ) -> BoostedTrees:
        """Build an ensemble whose log-odds are the weighted sum of trees from a `TreeGrower`."""
        ensemble = as_ensemble(
            spark, trees, [w / _MLLIB_SCALE for w in weights], len(input_cols)
        )
        return cls(ensemble, list(input_cols), replace(settings, n_trees=len(trees)))

    @classmethod
    def from_trees(
        cls,
        trees: Sequence[DecisionTreeRegressionModel],
        weights: Sequence[float],
        input_cols: Sequence[str],
        settings: TreeSettings,
    ) -> BoostedTrees:
        """Build an ensemble whose log-odds are the weighted sum of MLlib regression trees."""
        # MLlib has a constructor for this on the JVM, but no Python wrapper for it.
        jvm = SparkSession.active()._jvm
        new_array = GBTClassificationModel._new_java_array
        ml = jvm.org.apache.spark.ml
        java_model = ml.classification.GBTClassificationModel(
            GBTClassificationModel._randomUID(),
            new_array(
                [t._java_obj for t in trees], ml.regression.DecisionTreeRegressionModel
            ),
            new_array([weight / _MLLIB_SCALE for weight in weights], jvm.double),
            len(input_cols),
            2,
        )
        settings = replace(settings, n_trees=len(trees))
        return cls(GBTClassificationModel(java_model), list(input_cols), settings)

    @classmethod
    def load(cls, build: Build) -> BoostedTrees:
        build.require("trees")
        ensemble = GBTClassificationModel.load(build.path("trees"))
        return cls(
            ensemble, build.notes["inputs"], TreeSettings(**build.notes["settings"])
        )

    def save(self, build: Build) -> None:
        self.ensemble.save(build.path("trees"))
        build.record("trees")
        build.notes.update(inputs=self.inputs, settings=asdict(self.settings))

    def first(self, n_trees: int) -> BoostedTrees:
        """Return the model truncated to its first `n_trees` trees."""
        weights = [
            weight * _MLLIB_SCALE for weight in self.ensemble.treeWeights[:n_trees]
        ]
        return self.from_trees(
            self.ensemble.trees[:n_trees], weights, self.inputs, self.settings
        )

    def with_margin(self, df: DataFrame) -> DataFrame:
        """Add the log-odds as `margin` to encoded rows or rows with a feature vector."""
        if FEATURES_COL not in df.columns:
            return df.withColumn("margin", self._margin_of_encoded())
        disabled_outputs = {
            self.ensemble.probabilityCol: "",
            self.ensemble.predictionCol: "",
        }
        margin = vector_to_array("rawPrediction")[1] * _MLLIB_SCALE
        scored_df = self.ensemble.transform(df, disabled_outputs).withColumn(
            "margin", margin
        )
        return scored_df.drop("rawPrediction")

    def score(self, df: DataFrame) -> DataFrame:
        """Add `margin` and the `probability` of discontinuation."""
        return self.with_margin(df).selectExpr(
            "*", f"{sigmoid('margin')} AS probability"
        )

    def cell_lists(self, df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
        """Collect the margins and labels of encoded rows into `cells` arrays for `fit_intercepts`.

        Consecutive rows in the same group share an array, so Spark need not sort individual rows.
        """
        forest, group_cols = self._forest, list(group_cols)

        def collect_cells(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                labels = batch[ENCODED_LABEL].cast(pa.float64())
                fields = (
                    forest.margins(batch[PACKED_INPUTS_COL]),
                    np.ones(len(batch)),
                    labels,
                )
                cells = pa.StructArray.from_arrays(
                    fields, ["margin", "n_rows", "n_true"]
                )
                yield collect_by_group(batch.select(group_cols), {"cells": cells})

        packed_inputs = pack_inputs(self.inputs, forest.thresholds).alias(
            PACKED_INPUTS_COL
        )
        schema = df.select(
            *group_cols, lit(None).cast(CELL_ARRAY_TYPE).alias("cells")
        ).schema
        return df.select(*group_cols, ENCODED_LABEL, packed_inputs).mapInArrow(
            collect_cells, schema
        )

    def losses_by_tree(self, df: DataFrame) -> list[float]:
        """Compute mean log-loss after each tree in one pass over encoded rows or labelled vectors."""
        if FEATURES_COL in df.columns:
            return [
                loss / _MLLIB_SCALE for loss in self.ensemble.evaluateEachIteration(df)
            ]
        forest = self._forest

        def evaluate_batch(batch: pa.RecordBatch) -> tuple:
            return len(batch), forest.losses(
                batch[PACKED_INPUTS_COL], batch[ENCODED_LABEL].to_numpy()
            )

        packed_inputs = pack_inputs(self.inputs, forest.thresholds).alias(
            PACKED_INPUTS_COL
        )
        zeros = [0, np.zeros(len(forest.values))]
        n_rows, losses = sum_over_batches(
            df.select(ENCODED_LABEL, packed_inputs), evaluate_batch, zeros
        )
        return (losses / n_rows).tolist()

    def diagnose(self, spark: SparkSession) -> DataFrame:
        """Return feature importances, as shares of the total split gain, in descending order."""
        importances = self.ensemble.featureImportances.toArray().tolist()
        ranked = sorted(
            zip(self.inputs, importances, strict=True),
            key=lambda pair: (-pair[1], pair[0]),
        )
        rows = [
            (name, importance, rank)
            for rank, (name, importance) in enumerate(ranked, start=1)
        ]
        return create_local_df(
            spark, rows, "feature string, gain_share double, gain_rank int"
        )

    def _margin_of_encoded(self) -> Column:
        forest = self._forest

        @arrow_udf("double")
        def predict_margin(packed_inputs: pa.Array) -> pa.Array:
            return pa.array(forest.margins(packed_inputs))

        return predict_margin(pack_inputs(self.inputs, forest.thresholds))

    @cached_property
    def _forest(self) -> Forest:
        return Forest.from_description(
            self.ensemble.toDebugString, len(self.inputs), _MLLIB_SCALE
        )


def _scale_tree(tree: Tree, factor: float) -> Tree:
    """Rescale node values and gains as if the residuals had been multiplied by `factor`."""
    return [
        node._replace(value=factor * node.value, gain=factor**2 * node.gain)
        for node in tree
    ]
