"""Boosted trees plus a random intercept per run or per product.

The weeks of a run share one label, so they are strongly correlated. The intercept captures the
group-level effect that the features do not explain. Groups unseen in training get intercept 0.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession

from shelfspan.columns import RUN_KEY
from shelfspan.functions.numeric import sigmoid
from shelfspan.functions.sql_text import double, with_expressions
from shelfspan.models.intercepts import fit_intercepts
from shelfspan.models.trees import DEFAULT_TREE_SETTINGS, BoostedTrees, TreeSettings
from shelfspan.sources.builds import Build
from shelfspan.sources.scratch import stage


@dataclass(frozen=True)
class MixedTrees:
    """Fitted boosted trees and a lookup table with the `intercept` of each group.

    `unseen_variance` is the intercept variance used to marginalise the probability for unseen
    groups. It is 0 for trees fitted without intercepts, which already predict the marginal
    probability.
    """

    trees: BoostedTrees
    group: list[str]
    intercepts: DataFrame
    unseen_variance: float = 0.0

    reads_encoded: ClassVar[bool] = True

    @classmethod
    def fit(
        cls,
        train: DataFrame,
        inputs: Sequence[str],
        group: Sequence[str] = RUN_KEY,
        settings: TreeSettings = DEFAULT_TREE_SETTINGS,
        variance: float = 1.0,
    ) -> MixedTrees:
        """Fit the trees, then fit intercepts on all rows' margins with a fixed prior `variance`."""
        trees = BoostedTrees.fit(train, inputs, settings)
        intercepts_df = fit_intercepts(trees.cell_lists(train, group), group, variance)
        return cls(
            trees,
            list(group),
            stage(intercepts_df.select(*group, "intercept"), "intercepts"),
        )

    @classmethod
    def load(cls, build: Build) -> MixedTrees:
        group = build.notes["group"]
        variance = build.notes["unseen_variance"]
        return cls(BoostedTrees.load(build), group, build.read("intercepts"), variance)

    def save(self, build: Build) -> None:
        self.trees.save(build)
        build.write("intercepts", self.intercepts)
        build.notes.update(group=self.group, unseen_variance=self.unseen_variance)

    def score(self, df: DataFrame) -> DataFrame:
        """Add `margin`, `seen_group`, `intercept` and the `probability` of discontinuation."""
        attenuation = double(_attenuation_factor(self.unseen_variance))
        return with_expressions(
            self.trees.with_margin(df).join(self.intercepts, self.group, "left"),
            {
                "seen_group": "intercept IS NOT NULL",
                "intercept": "zeroifnull(intercept)",
                "probability": sigmoid(
                    f"coalesce(margin + intercept, margin * {attenuation})"
                ),
            },
        )

    def diagnose(self, spark: SparkSession) -> DataFrame:
        return self.trees.diagnose(spark)


def _attenuation_factor(variance: float) -> float:
    """Return the log-odds scaling from marginalising a normal intercept (Zeger et al., 1988)."""
    return 1 / math.sqrt(1 + (16 * math.sqrt(3) / (15 * math.pi)) ** 2 * variance)
