"""Temporal train/eval/test splits.

The newest catalogues are held out, because the model is used to predict on unseen catalogues.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from shelfspan.columns import CATALOGUE, LABEL, RUN_KEY, SPLIT
from shelfspan.functions.numeric import round_fraction
from shelfspan.functions.sql_text import to_aliased_columns, string, with_expressions
from shelfspan.sources.scratch import stage
from shelfspan.sources.small import collect_bounded

# Partition column holding the lower cutoff of a row's split; null for train, which has none.
SPLIT_START_COL = f"from_{CATALOGUE}"

_EDITION_EXPR = f"bigint({CATALOGUE})"


class SplitCutoffs(NamedTuple):
    """The oldest test catalogue and the oldest held-out (eval or test) catalogue; None if absent."""

    test: int | None
    held_out: int | None

    @classmethod
    def choose(
        cls, rows: DataFrame, eval_share: float = 0.1, test_share: float = 0.1
    ) -> SplitCutoffs:
        """Compute cutoffs from shares of the distinct catalogues in `rows`, ordered numerically."""
        if eval_share + test_share > 1:
            raise ValueError("The eval and test shares add up to more than 1")
        catalogues_desc = list_catalogues(rows)[::-1]
        n_test, n_eval = (
            round_fraction(len(catalogues_desc), share)
            for share in (test_share, eval_share)
        )
        return cls(
            *(min(catalogues_desc[:n], default=None) for n in (n_test, n_test + n_eval))
        )

    @classmethod
    def of(cls, rows: DataFrame) -> SplitCutoffs:
        """Infer the cutoffs from rows that already have a `split` column."""
        cutoff_exprs = (
            f"min(if({SPLIT} = 'test', {_EDITION_EXPR}, NULL))",
            f"min({_EDITION_EXPR})",
        )
        return cls(
            *filter_splits(rows, "eval", "test").selectExpr(*cutoff_exprs).first()
        )

    def mark(self, rows: DataFrame) -> DataFrame:
        """Add `SPLIT_START_COL`. When partitioning by it, each task writes only one file per split."""
        cutoff_exprs = [
            f"if({_EDITION_EXPR} >= {cutoff}L, {cutoff}L, NULL)"
            for cutoff in self
            if cutoff is not None
        ]
        split_start_expr = f"coalesce({', '.join([*cutoff_exprs, 'bigint(NULL)'])})"
        return with_expressions(rows, {SPLIT_START_COL: split_start_expr})

    def assign(
        self, rows: DataFrame, partition_cutoffs: SplitCutoffs | None = None
    ) -> DataFrame:
        """Add `split`, derived from the catalogue, and drop `SPLIT_START_COL` if present.

        `partition_cutoffs` are the cutoffs the stored rows were partitioned with. If they match
        these cutoffs, filters on `split` benefit from partition pruning. Otherwise the partition
        column is ignored.
        """
        edition_expr = SPLIT_START_COL if partition_cutoffs == self else _EDITION_EXPR
        is_test, is_held_out = (
            f"{edition_expr} >= {cutoff}L" if cutoff is not None else "false"
            for cutoff in self
        )
        split_expr = f"CASE WHEN {is_test} THEN 'test' WHEN {is_held_out} THEN 'eval' ELSE 'train' END"
        return with_expressions(rows, {SPLIT: split_expr}).drop(SPLIT_START_COL)


def list_catalogues(rows: DataFrame) -> list[int]:
    """Return the distinct catalogue editions, oldest first."""
    editions = collect_bounded(rows.selectExpr(_EDITION_EXPR).distinct(), "catalogues")
    return sorted(row[0] for row in editions)


def assign_splits(
    rows: DataFrame,
    eval_share: float = 0.1,
    test_share: float = 0.1,
    partition_cutoffs: SplitCutoffs | None = None,
) -> DataFrame:
    """Add `split`: the newest catalogues are `test`, those before them `eval`, the rest `train`.

    The catalogue list is collected eagerly, so `rows` should be a materialised table.
    """
    return SplitCutoffs.choose(rows, eval_share, test_share).assign(
        rows, partition_cutoffs
    )


def filter_splits(rows: DataFrame, *splits: str) -> DataFrame:
    """Return the rows that belong to the given splits."""
    return rows.filter(f"{SPLIT} IN ({', '.join(map(string, splits))})")


def summarise_splits(
    features: DataFrame, eval_share: float = 0.1, test_share: float = 0.1
) -> DataFrame:
    """Return each catalogue's split and its row, product and discontinued-row counts."""
    run_counts = features.groupBy(RUN_KEY).agg(
        *to_aliased_columns({"n": "count(*)", "n_true": f"count_if({LABEL})"})
    )
    count_exprs = {
        "n_rows": "sum(n)",
        "n_products": "count(*)",
        "n_discontinued_rows": "sum(n_true)",
    }
    catalogue_counts = stage(
        run_counts.groupBy(CATALOGUE).agg(*to_aliased_columns(count_exprs)),
        "catalogues",
    )
    return assign_splits(catalogue_counts, eval_share, test_share).selectExpr(
        CATALOGUE, SPLIT, *count_exprs
    )
