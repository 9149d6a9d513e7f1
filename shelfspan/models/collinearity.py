"""Collinearity diagnostics that identify duplicate and linearly dependent features.

A single pass aggregates the cross-products of all features. The rest is linear algebra on the
resulting square matrix, whose size depends only on the number of features.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfspan.columns import ENCODED_LABEL
from shelfspan.models.matrix import input_array_sql
from shelfspan.models.partition_sums import sum_over_batches
from shelfspan.operators.quality import require_non_empty
from shelfspan.sources.small import create_local_df

_COLLINEARITY_SCHEMA = (
    "feature string, label_correlation double, closest_feature string, max_correlation double,"
    " r_squared double"
)
# Eigenvalues below this are floating-point error and indicate exact linear dependence.
_MIN_EIGENVALUE = 1e-15


def compute_collinearity(train: DataFrame, inputs: Sequence[str]) -> DataFrame:
    """Return each feature's correlation with the label and with its most correlated feature.

    `r_squared` is the fraction of its variance jointly explained by all other features. Constant
    features get null metrics and are excluded as predictors.
    """
    scatter = _compute_scatter_matrix(train, [*inputs, ENCODED_LABEL])
    norms = np.sqrt(np.diag(scatter).clip(0))
    non_constant = np.flatnonzero(norms[:-1])
    scaled = scatter[non_constant] / norms[non_constant, None]
    correlations = (scaled[:, non_constant] / norms[non_constant]).clip(-1, 1)
    np.fill_diagonal(correlations, 1)

    # The diagonal of the inverse is the variance inflation factor (VIF), 1 / (1 - r_squared),
    # which is very large for linearly dependent features.
    eigenvalues, eigenvectors = np.linalg.eigh(correlations)
    vif = eigenvectors**2 @ (1 / eigenvalues.clip(_MIN_EIGENVALUE))
    abs_corr = np.abs(correlations)
    np.fill_diagonal(abs_corr, -1)

    rows = dict.fromkeys(inputs, (None,) * 4)
    for i, feature_idx in enumerate(non_constant):
        label_corr = scaled[i, -1] / norms[-1] if norms[-1] else None
        closest_idx = abs_corr[i].argmax()
        closest = inputs[non_constant[closest_idx]], abs_corr[i, closest_idx]
        r_squared = max(0.0, 1 - 1 / vif[i])
        rows[inputs[feature_idx]] = (
            label_corr,
            *(closest if closest_idx != i else [None] * 2),
            r_squared,
        )
    return create_local_df(
        train.sparkSession,
        [(name, *row) for name, row in rows.items()],
        _COLLINEARITY_SCHEMA,
    )


def _compute_scatter_matrix(df: DataFrame, columns: Sequence[str]) -> np.ndarray:
    """Return the sums of cross-products of the mean-centred columns."""
    require_non_empty(df, "The train split")
    values_df = df.selectExpr(f"{input_array_sql(columns)} AS values")
    # Subtract the first row so that constant columns become exactly 0.
    origin = np.array(values_df.first()[0])
    zeros = [0, 0 * origin, np.zeros((len(origin), len(origin)))]
    n_rows, sums, cross_products = sum_over_batches(
        values_df, partial(_compute_batch_sums, origin), zeros
    )
    return cross_products - np.outer(sums, sums) / n_rows


def _compute_batch_sums(origin: np.ndarray, batch: pa.RecordBatch) -> tuple:
    shifted = batch["values"].flatten().to_numpy().reshape(-1, len(origin)) - origin
    return len(shifted), shifted.sum(axis=0), shifted.T @ shifted
