"""Jointly fit boosted trees, per-run random intercepts and the intercept variance.

The method is penalised quasi-likelihood (Breslow and Clayton, 1993) with boosted trees as the
fixed effects. Each iteration solves the intercepts for the current trees, updates the variance from
their Laplace posteriors, and adds a tree fitted to the residuals of the combined model.

When labels barely vary within runs, the estimated variance is large, and the approximation still
underestimates it. This indicates that a run's weeks amount to little more than one observation.
"""

import math
import warnings
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from shelfspan.columns import RUN_KEY
from shelfspan.errors import FitWarning
from shelfspan.models.binning import bin_rows
from shelfspan.models.growing import ScoredBlock, Tree, add_trees, growing, predict_tree
from shelfspan.models.intercepts import fit_intercepts, rows_to_cells
from shelfspan.models.matrix import to_labelled_vectors, prepare_training_vectors
from shelfspan.models.mixed_trees import MixedTrees
from shelfspan.models.trees import BoostedTrees, TreeSettings
from shelfspan.sources.scratch import stage

# Step sizes are chosen by line search, which allows a higher learning rate.
DEFAULT_JOINT_TREE_SETTINGS = TreeSettings(learning_rate=0.5)
ITERATION_SCHEMA = "n_trees int, variance double, within_run_correlation double, marginal_log_loss double"

_LOGISTIC_VARIANCE = math.pi**2 / 3
# Average the loss improvement over this many trees, as a single tree may add little by chance.
_CONVERGENCE_WINDOW = 3
# Newton's method converges quadratically, so the remaining error is about the last step squared.
_MAX_STEPS, _LAST_STEP = 100, 1e-6


class BoostingIteration(NamedTuple):
    """Training metrics after a given number of trees."""

    n_trees: int
    variance: float
    within_run_correlation: float
    marginal_log_loss: float


def fit_with_learned_variance(
    train: DataFrame,
    inputs: Sequence[str],
    settings: TreeSettings = DEFAULT_JOINT_TREE_SETTINGS,
    tolerance: float = 1e-3,
) -> tuple[MixedTrees, list[BoostingIteration]]:
    """Fit the model and return it with the history of variance and loss after each tree.

    The loss is the Laplace approximation of the negative marginal log-likelihood per row. Training
    stops when the mean improvement per tree falls below the relative `tolerance`, or below what a
    tree's leaves would gain by chance. Emits a `FitWarning` if `settings.n_trees` is reached first.
    """
    vectors = prepare_training_vectors(train, inputs, settings)
    binned = bin_rows(vectors, len(inputs), settings.max_bins, settings.seed)
    tree_limits = [settings.depth], [settings.min_leaf_rows]
    # An uninformative parameter still increases the log-likelihood by 1/2 on average.
    noise_floor = settings.effective.num_leaves / 2 / binned.n_rows
    with growing(binned) as grower:
        # The first tree is a Newton step from log-odds of 0, where every row's Hessian is 1/4.
        trees, weights, variance, history = grower.grow(*tree_limits), [4.0], 1.0, []
        while True:
            grower.update(
                partial(_apply_boosting_step, trees[-1], weights[-1], variance)
            )
            loss, sum_of_squares, dof = grower.total(
                partial(_compute_posterior_sums, variance)
            ).tolist()
            loss /= binned.n_rows
            correlation = variance / (variance + _LOGISTIC_VARIANCE)
            history.append(BoostingIteration(len(trees), variance, correlation, loss))
            if _mean_gain_per_tree(history) < max(tolerance * loss, noise_floor):
                break
            if len(trees) >= settings.n_trees:
                warnings.warn(
                    f"The loss still falls after {len(trees)} trees", FitWarning, 2
                )
                break
            trees += grower.grow(*tree_limits)
            gradient, hessian = grower.total(
                partial(_compute_line_search_terms, trees[-1], variance)
            ).tolist()
            weights.append(
                settings.learning_rate * (gradient / hessian if hessian > 0 else 0.0)
            )
            variance = max(
                sum_of_squares / dof, 1e-6
            )  # Fixed-point update from Schall (1991).

    tree_model = BoostedTrees.from_grown(
        train.sparkSession, trees, weights, inputs, settings
    )
    cells = rows_to_cells(
        tree_model.with_margin(to_labelled_vectors(train, inputs)), RUN_KEY
    )
    run_intercepts = fit_intercepts(cells, RUN_KEY, variance)
    intercepts = stage(run_intercepts.select(*RUN_KEY, "intercept"), "intercepts")
    return MixedTrees(tree_model, RUN_KEY, intercepts, variance), history


def _mean_gain_per_tree(history: list[BoostingIteration]) -> float:
    if len(history) <= _CONVERGENCE_WINDOW:
        return math.inf
    window_start = history[-1 - _CONVERGENCE_WINDOW]
    latest = history[-1]
    return (
        window_start.marginal_log_loss - latest.marginal_log_loss
    ) / _CONVERGENCE_WINDOW


def _sum_by_run(scored: ScoredBlock, values: np.ndarray) -> np.ndarray:
    run_sizes = scored.block.run_sizes
    return np.add.reduceat(values, np.cumsum(run_sizes) - run_sizes)


def _bernoulli_variance(residuals: np.ndarray) -> np.ndarray:
    """Return each row's Bernoulli variance, p * (1 - p), computed from its residual."""
    return np.abs(residuals) * (1 - np.abs(residuals))


def _apply_boosting_step(
    tree: Tree, weight: float, variance: float, scored: ScoredBlock
) -> ScoredBlock:
    """Add a tree, then update each run's intercept to its new posterior mode.

    The Newton steps are damped so that they cannot overshoot.
    """
    scored = add_trees([tree], [weight], scored)
    for _ in range(_MAX_STEPS):
        residuals = scored.residuals()
        gradients = _sum_by_run(scored, residuals) - scored.intercepts / variance
        precisions = _sum_by_run(scored, _bernoulli_variance(residuals)) + 1 / variance
        steps = np.sign(gradients) * np.log1p(np.abs(gradients) / precisions)
        log_odds = scored.log_odds + np.repeat(steps, scored.block.run_sizes)
        scored = ScoredBlock(scored.block, log_odds, scored.intercepts + steps)
        if np.abs(steps).max() < _LAST_STEP:
            break
    return scored


def _compute_posterior_sums(variance: float, scored: ScoredBlock) -> np.ndarray:
    """Return the marginal loss, the sum of squared intercepts and their degrees of freedom."""
    shrinkage = (
        variance * _sum_by_run(scored, _bernoulli_variance(scored.residuals())) + 1
    )
    neg_margins = np.where(scored.block.labels, -1, 1) * scored.log_odds[0]
    sum_of_squares = np.square(scored.intercepts).sum()
    penalty = sum_of_squares / (2 * variance) + np.log(shrinkage).sum() / 2
    loss = np.logaddexp(0, neg_margins).sum() + penalty
    return np.array([loss, sum_of_squares, (1 - 1 / shrinkage).sum()])


def _compute_line_search_terms(
    tree: Tree, variance: float, scored: ScoredBlock
) -> np.ndarray:
    """Return the gradient and Hessian for a tree's step size, with the intercepts profiled out."""
    predictions = predict_tree(tree, scored.block)
    residuals = scored.residuals()
    weights = _bernoulli_variance(residuals)
    schur_correction = _sum_by_run(scored, weights * predictions) ** 2 / (
        _sum_by_run(scored, weights) + 1 / variance
    )
    return np.array(
        [
            (residuals * predictions).sum(),
            (weights * predictions**2).sum() - schur_correction.sum(),
        ]
    )
