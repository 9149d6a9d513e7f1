"""Logistic model with crossed random effects that separates product risk from catalogue risk.

There are many products but few catalogues. With the catalogue effects held fixed, the product
effects are solved on the executors. The catalogue effects are then updated with a Newton step that
accounts for the resulting change in product effects, so the fit converges in a few passes where
plain alternating optimisation needs hundreds.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from shelfspan.columns import CATALOGUE, PRODUCT
from shelfspan.errors import ConvergenceError
from shelfspan.functions.numeric import bernoulli_variance, sigmoid
from shelfspan.models.intercepts import (
    fit_intercepts,
    build_status_cells,
    sum_over_cells,
)
from shelfspan.models.matrix import num_aggregation_partitions
from shelfspan.models.partition_sums import sum_over_batches
from shelfspan.sources.scratch import cached
from shelfspan.sources.small import collect_bounded, create_local_df

_TOLERANCE = 1e-9
_MAX_ITERATIONS = 2000
# The Newton step needs a catalogue-by-catalogue matrix, so the fit fails above this limit.
_MAX_CATALOGUES = 2000


def fit_crossed_intercepts(panel: DataFrame) -> DataFrame:
    """Fit product and catalogue odds ratios, adjusted for status, with prior variance 1."""
    spark = panel.sparkSession
    cells = build_status_cells(panel)
    counts_df = cells.groupBy(CATALOGUE).sum("n_rows")
    catalogue_counts = sorted(collect_bounded(counts_df, "catalogues", _MAX_CATALOGUES))
    catalogues = [catalogue for catalogue, _ in catalogue_counts]

    effects = np.zeros(len(catalogues))
    with cached(
        cells.repartition(num_aggregation_partitions(cells), PRODUCT)
    ) as partitioned_cells:
        for _ in range(_MAX_ITERATIONS):
            product_intercepts = _fit_product_intercepts(
                partitioned_cells, catalogues, effects
            )
            step = _newton_step(product_intercepts, effects)
            # `max_change` bounds the change in any log-odds, so the damped step always lowers the loss.
            max_change = 2 * np.abs(step).max(initial=0.0)
            if max_change < _TOLERANCE:
                break
            effects = effects + step * np.log1p(max_change) / max_change
        else:
            raise ConvergenceError(
                f"The effects did not converge in {_MAX_ITERATIONS} passes"
            )

    product_df = _fit_product_intercepts(cells, catalogues, effects).selectExpr(
        "'product' AS effect_type",
        f"{PRODUCT} AS level",
        f"bigint({sum_over_cells('cell.n_rows')}) AS n_rows",
        "exp(intercept) AS odds_ratio",
    )
    counts_and_ratios = zip(catalogue_counts, np.exp(effects).tolist(), strict=True)
    catalogue_rows = [
        ("catalogue", *count_row, ratio) for count_row, ratio in counts_and_ratios
    ]
    schema = "effect_type string, level string, n_rows bigint, odds_ratio double"
    return product_df.union(create_local_df(spark, catalogue_rows, schema))


def _fit_product_intercepts(
    cells: DataFrame, catalogues: list[str], effects: np.ndarray
) -> DataFrame:
    rows = zip(catalogues, range(len(catalogues)), effects.tolist(), strict=True)
    effects_df = create_local_df(
        cells.sparkSession, rows, f"{CATALOGUE} string, slot int, effect double"
    )
    adjusted_cells = cells.join(broadcast(effects_df), CATALOGUE).selectExpr(
        PRODUCT, "slot", "margin + effect AS margin", "n_rows", "n_true"
    )
    return fit_intercepts(adjusted_cells, [PRODUCT])


def _newton_step(product_intercepts: DataFrame, effects: np.ndarray) -> np.ndarray:
    n = len(effects)
    log_odds = "cell.margin + intercept"
    residuals_df = product_intercepts.selectExpr(f"""transform(cells, cell -> struct(
            cell.slot AS slot,
            cell.n_true - cell.n_rows * {sigmoid(log_odds)} AS residual,
            cell.n_rows * {bernoulli_variance(log_odds)} AS weight)) AS cells""")
    zeros = [np.zeros(n), np.zeros(n), np.zeros((n, n))]
    batch_fn = partial(_compute_catalogue_sums, n)
    residuals, weights, schur_correction = sum_over_batches(
        residuals_df, batch_fn, zeros
    )
    gradient = residuals - effects
    hessian_diag = weights + 1
    return np.linalg.solve(np.diag(hessian_diag) - schur_correction, gradient)


def _compute_catalogue_sums(n: int, batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """Return per-catalogue residual and weight sums, and the products' Schur complement correction."""
    catalogue_idx, residual, weight = (
        field.to_numpy() for field in batch["cells"].flatten().flatten()
    )
    product_weights = np.zeros((batch.num_rows, n))
    np.add.at(
        product_weights,
        (batch["cells"].value_parent_indices().to_numpy(), catalogue_idx),
        weight,
    )
    schur_correction = product_weights.T @ (
        product_weights / (product_weights.sum(axis=1, keepdims=True) + 1)
    )
    return (
        np.bincount(catalogue_idx, residual, n),
        np.bincount(catalogue_idx, weight, n),
        schur_correction,
    )
