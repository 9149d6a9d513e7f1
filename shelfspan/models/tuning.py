"""Hyperparameter tuning for boosted trees: early stopping and cross-validated grid search."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import batched, groupby, product
from statistics import fmean
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_position, lit, pmod, when, xxhash64

from shelfspan.columns import RUN_KEY
from shelfspan.models.evaluation import mean_log_loss
from shelfspan.models.matrix import to_labelled_vectors, prepare_training_vectors
from shelfspan.models.trees import DEFAULT_TREE_SETTINGS, BoostedTrees, TreeSettings
from shelfspan.session import run_concurrently
from shelfspan.sources.scratch import stage
from shelfspan.sources.small import create_local_df

TUNABLE_PARAMS = ["n_trees", "learning_rate", "num_leaves", "min_leaf_rows", "max_bins"]

# A grid of four combinations for an initial search.
SMALL_GRID = {
    "learning_rate": [0.01, 0.1],
    "num_leaves": [4, 32],
    "min_leaf_rows": [100],
}

# Capped because each model in a shared fit adds its log-odds to the cached rows.
_MAX_MODELS_PER_FIT = 8


class LearningCurvePoint(NamedTuple):
    """Training and validation loss after the first `n_trees` trees."""

    n_trees: int
    train_log_loss: float
    eval_log_loss: float
    is_best: bool


class Trial(NamedTuple):
    """One candidate's result on one fold. `log_loss` is None if either side of the split is empty."""

    settings: TreeSettings
    fold: int
    n_rows: int
    log_loss: float | None


@dataclass(frozen=True)
class SearchResult:
    """All trials, the mean loss of each candidate, and the best candidate refitted on all folds."""

    trials: list[Trial]
    mean_losses: dict[TreeSettings, float | None]
    best: TreeSettings
    model: BoostedTrees

    def table(self, spark: SparkSession) -> DataFrame:
        """Return one row per trial, with `learning_rate`, `num_leaves` and any varied parameter."""
        param_types = {"learning_rate": "double", "num_leaves": "int"}
        for name in TUNABLE_PARAMS:
            if len({getattr(settings, name) for settings in self.mean_losses}) > 1:
                param_types.setdefault(name, "int")
        rows = [
            (
                *(getattr(s, name) for name in param_types),
                *fold_result,
                self.mean_losses[s],
                s == self.best,
            )
            for s, *fold_result in self.trials
        ]
        schema = "".join(
            f"{name} {type_name}, " for name, type_name in param_types.items()
        )
        schema += "fold int, n_rows bigint, log_loss double, mean_log_loss double, is_best boolean"
        return create_local_df(spark, rows, schema)


def find_stopping_point(losses: Sequence[float], patience: int) -> tuple[int, int]:
    """Return the best number of trees and the number at which early stopping ends training.

    Training ends after `patience` trees without improvement, or at the last tree.
    """
    best_n_trees = 1
    for n_trees, loss in enumerate(losses, start=1):
        if loss < losses[best_n_trees - 1]:
            best_n_trees = n_trees
        if n_trees - best_n_trees >= patience:
            return best_n_trees, n_trees
    return best_n_trees, len(losses)


def fit_with_early_stopping(
    train_df: DataFrame,
    validation_df: DataFrame,
    input_cols: Sequence[str],
    settings: TreeSettings = DEFAULT_TREE_SETTINGS,
    patience: int = 50,
) -> tuple[BoostedTrees, list[LearningCurvePoint]]:
    """Return the model at its best iteration on `validation_df`, and the learning curve.

    The full ensemble is trained and then truncated, which gives the same trees as stopping early.
    If `validation_df` is empty, the model keeps all its trees and the curve is empty.
    """
    model = BoostedTrees.fit(train_df, input_cols, settings)
    if validation_df.isEmpty():
        return model, []
    train_losses = model.losses_by_tree(train_df)
    eval_losses = model.losses_by_tree(validation_df)
    best_n_trees, stop_at = find_stopping_point(eval_losses, patience)
    curve = [
        LearningCurvePoint(
            i + 1, train_losses[i], eval_losses[i], i + 1 == best_n_trees
        )
        for i in range(stop_at)
    ]
    return model.first(best_n_trees), curve


def assign_fold_by_run(train_df: DataFrame, n_folds: int, seed: int) -> Column:
    """Assign a fold from 1 to `n_folds` by hashing the run key, to avoid leakage within a run.

    The runs with the lowest hashes get one fold each, so no fold is empty if there are enough runs.
    """
    run_hash = xxhash64(lit(seed), *RUN_KEY)
    lowest_hashes = (
        train_df.select(run_hash.alias("ticket"))
        .distinct()
        .orderBy("ticket")
        .take(n_folds)
    )
    hash_rank = array_position(
        lit([row.ticket for row in lowest_hashes]).cast("array<bigint>"), run_hash
    )
    return (
        when(hash_rank > 0, hash_rank)
        .otherwise(pmod(run_hash, lit(n_folds)) + 1)
        .cast("int")
    )


def expand_grid(
    grid: Mapping[str, Sequence[float]], settings: TreeSettings = DEFAULT_TREE_SETTINGS
) -> list[TreeSettings]:
    """Apply each distinct combination in `grid` to `settings`, raising if any is invalid."""
    if not grid.keys() <= set(TUNABLE_PARAMS) or not all(grid.values()):
        raise ValueError(
            f"A grid lists one or more values for some of {TUNABLE_PARAMS}"
        )
    combinations = (
        dict(zip(grid, values, strict=True)) for values in product(*grid.values())
    )
    return list(dict.fromkeys(replace(settings, **params) for params in combinations))


def grid_search(
    train_df: DataFrame,
    input_cols: Sequence[str],
    grid: Mapping[str, Sequence[float]] = SMALL_GRID,
    settings: TreeSettings = DEFAULT_TREE_SETTINGS,
    n_folds: int = 5,
    parallelism: int = 8,
) -> SearchResult:
    """Cross-validate every combination in `grid`, whose keys are fields of `TreeSettings`.

    Ties are broken by fewer leaves, then by lower learning rate. Combinations with the same
    effective settings are fitted once. All fits share one checkpoint of at most
    `settings.max_fit_rows` vectors, and fits with the same fold, `n_trees` and `max_bins` share
    passes over it. Every row of a validation fold is scored.
    """
    candidates = expand_grid(grid, settings)
    folds = range(1, n_folds + 1)
    fold_col = assign_fold_by_run(train_df, n_folds, settings.seed)
    vectors_df = prepare_training_vectors(train_df, input_cols, settings)
    folds_df = stage(
        to_labelled_vectors(train_df, input_cols).withColumn("fold", fold_col),
        "folds",
        "fold",
    )
    fold_sizes = dict(folds_df.groupBy("fold").count().collect())
    sampled_folds = {row[0] for row in vectors_df.select(fold_col).distinct().collect()}

    def evaluate_fold(
        group: Sequence[TreeSettings], fold: int
    ) -> dict[tuple, float | None]:
        if fold not in fold_sizes or sampled_folds <= {fold}:
            return {(candidate, fold): None for candidate in group}
        models = BoostedTrees.fit_together(
            vectors_df.filter(fold_col != fold), input_cols, group
        )
        validation_df = folds_df.filter(f"fold = {fold}")
        return {
            (model.settings, fold): mean_log_loss(model.score(validation_df), "label")
            for model in models
        }

    def group_key(candidate: TreeSettings) -> tuple[int, int]:
        return -candidate.n_trees, candidate.max_bins

    # Schedule the longest fits first to avoid stragglers.
    distinct = sorted(
        dict.fromkeys(candidate.effective for candidate in candidates), key=group_key
    )
    groups = [
        g
        for _, compatible in groupby(distinct, group_key)
        for g in batched(compatible, _MAX_MODELS_PER_FIT)
    ]
    tasks = [partial(evaluate_fold, *args) for args in product(groups, folds)]
    losses = {}
    for task_losses in run_concurrently(train_df.sparkSession, tasks, parallelism):
        losses |= task_losses
    trials, mean_losses = [], {}
    for candidate in candidates:
        candidate_trials = [
            Trial(candidate, n, fold_sizes.get(n, 0), losses[candidate.effective, n])
            for n in folds
        ]
        fold_losses = [
            trial.log_loss for trial in candidate_trials if trial.log_loss is not None
        ]
        trials += candidate_trials
        mean_losses[candidate] = fmean(fold_losses) if fold_losses else None
    best = min(
        candidates, key=lambda s: (mean_losses[s] or 0.0, s.num_leaves, s.learning_rate)
    )
    return SearchResult(
        trials,
        mean_losses,
        best,
        BoostedTrees.fit_vectors(vectors_df, input_cols, best),
    )
