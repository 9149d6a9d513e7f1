"""Random intercepts: a regularised log-odds offset for each run or product."""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from shelfspan.columns import LABEL, RUN_KEY, STATUS
from shelfspan.functions.sql_text import double, to_aliased_columns
from shelfspan.sources.scratch import stage

CELL_ARRAY_TYPE = "array<struct<margin: double, n_rows: double, n_true: double>>"

_MAX_ITERATIONS = 100
# Newton's method converges quadratically, so the remaining error is about the last step squared.
_STEP_TOLERANCE = 1e-6


def fit_intercepts(
    cells: DataFrame, group: Sequence[str], variance: float = 1.0
) -> DataFrame:
    """Fit each group's maximum a posteriori `intercept` under a normal prior, with margins fixed.

    A cell has a `margin`, `n_rows` and `n_true`. Each input row is either one cell or holds an
    array of them in `cells`. A group's cells are collected into a single `cells` array and solved
    in one pass, so groups must be small: either a run (at most 24 cells) or a product (at most 24
    per catalogue).
    """

    @arrow_udf("double")
    def intercept_udf(groups: pa.Array) -> pa.Array:
        return pa.array(solve_shrunken_intercepts(groups, variance))

    fields = ", ".join(name for name in cells.columns if name not in group)
    has_cell_arrays = "cells" in cells.columns
    collect_expr = (
        "flatten(collect_list(cells))"
        if has_cell_arrays
        else f"collect_list(struct({fields}))"
    )
    grouped_df = cells.groupBy(*group).agg(*to_aliased_columns({"cells": collect_expr}))
    return grouped_df.withColumn("intercept", intercept_udf("cells"))


def solve_shrunken_intercepts(groups: pa.ListArray, variance: float) -> np.ndarray:
    """Solve sum(y - sigmoid(margin + b)) = b / variance for the intercept b of each cell list.

    A Newton step of size d is damped to ln(1 + d), which cannot overshoot under the logistic loss,
    so the solver converges for any margins and labels. Convergence is tracked per group, so a
    group's result does not depend on the other groups in the batch.
    """
    cells = groups.flatten()
    group_idx = np.repeat(np.arange(len(groups)), groups.value_lengths())
    margins, n_rows, n_true = (
        np.asarray(cells.field(name)) for name in ("margin", "n_rows", "n_true")
    )
    intercepts = np.zeros(len(groups))
    is_active = np.ones(len(groups), bool)
    for _ in range(_MAX_ITERATIONS):
        log_odds = margins + intercepts[group_idx]
        exp_neg_abs = np.exp(-np.abs(log_odds))
        residuals = n_true - n_rows * np.where(log_odds > 0, 1, exp_neg_abs) / (
            1 + exp_neg_abs
        )
        weights = n_rows * exp_neg_abs / (1 + exp_neg_abs) ** 2
        gradients = (
            np.bincount(group_idx, residuals, len(groups)) - intercepts / variance
        )
        hessians = np.bincount(group_idx, weights, len(groups)) + 1 / variance
        steps = np.sign(gradients) * np.log1p(np.abs(gradients) / hessians)
        intercepts += is_active * steps
        is_active &= np.abs(steps) >= _STEP_TOLERANCE
        if not is_active.any():
            break
    return intercepts


def rows_to_cells(scored: DataFrame, group: Sequence[str]) -> DataFrame:
    """Convert rows with a `margin` and a 0/1 `label` to single-row cells."""
    return scored.selectExpr(*group, "margin", "1D AS n_rows", "label AS n_true")


def sum_over_cells(cell_expr: str) -> str:
    """Return SQL that sums an expression referencing `cell` over a group's `cells` array."""
    return f"aggregate(cells, 0D, (total, cell) -> total + {cell_expr})"


def build_status_cells(panel: DataFrame) -> DataFrame:
    """Build one cell per run and status, using the status's smoothed log-odds as the margin."""
    count_exprs = {"n_rows": "count(*)", "n_true": f"count_if({LABEL})"}
    labelled_df = panel.filter(f"{LABEL} IS NOT NULL")
    cells = stage(
        labelled_df.groupBy(*RUN_KEY, STATUS).agg(*to_aliased_columns(count_exprs)),
        "status-cells",
    )
    margins = {True: 0.0, False: 0.0}
    for status, n_rows, n_true in (
        cells.groupBy(STATUS).sum("n_rows", "n_true").collect()
    ):
        margins[status] = math.log((n_true + 1) / (n_rows - n_true + 1))
    margin_expr = (
        f"if({STATUS}, {double(margins[True])}, {double(margins[False])}) AS margin"
    )
    return cells.selectExpr(*RUN_KEY, margin_expr, *count_exprs)


def fit_run_intercepts(panel: DataFrame, variance: float = 1.0) -> DataFrame:
    """Fit each run's discontinuation odds ratio relative to the status-only baseline."""
    return fit_intercepts(build_status_cells(panel), RUN_KEY, variance).selectExpr(
        *RUN_KEY,
        f"int({sum_over_cells('cell.n_rows')}) AS n_rows",
        f"int({sum_over_cells('cell.n_true')}) AS n_discontinued",
        "exp(intercept) AS odds_ratio",
    )
