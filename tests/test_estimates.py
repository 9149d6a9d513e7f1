"""Tests comparing approximate distinct counts and quartiles with exact values."""

import numpy as np
import pytest

from shelfspan.columns import LABEL, NUMERIC_COLUMNS
from shelfspan.operators.audits import estimate_distinct_keys
from shelfspan.plans.reports import approx_feature_quartiles
from shelfspan.plans.sql import load_statement
from tests.comparing import collect_sorted_rows, run_sql
from tests.inputs import table, make_week_row


def test_distinct_keys_ignore_week_sign_and_null_keys(spark):
    weeks = [
        make_week_row(1, 90, 1),
        make_week_row(1, 90, -1),
        make_week_row(1, 90, 2),
        make_week_row(1, 91, 1),
        make_week_row(2, 91, None),
    ]
    assert collect_sorted_rows(
        estimate_distinct_keys(table(spark, "catalogue_weeks", weeks))
    ) == [
        ("90", 3, 1, 1, 2),
        ("91", 1, 1, 1, 1),
        ("all", 4, 1, 2, 3),
    ]


def test_empty_history_returns_total_row(spark):
    empty_df = table(spark, "catalogue_weeks", [])
    assert collect_sorted_rows(estimate_distinct_keys(empty_df)) == [
        ("all", 0, 0, 0, 0)
    ]


def test_large_distinct_counts_are_within_tolerance_and_ignore_duplicates(spark):
    weeks = spark.range(300_000).selectExpr(
        "id DIV 6 AS productkey", "id % 2 AS catedition", "1 + id % 3 AS weeksout"
    )
    estimates = collect_sorted_rows(estimate_distinct_keys(weeks).drop("n_rows"))
    assert estimates[0][1:] == pytest.approx((50_000, 50_000, 150_000), rel=0.03)
    assert estimates[2][1:] == pytest.approx((50_000, 100_000, 300_000), rel=0.03)
    duplicated_df = weeks.union(weeks.where("productkey % 3 = 0")).repartition(3)
    assert (
        collect_sorted_rows(estimate_distinct_keys(duplicated_df).drop("n_rows"))
        == estimates
    )


def test_quartile_rank_error_is_within_one_percent(spark, awkward_data):
    features = run_sql(load_statement("feature_table"), awkward_data).to_pandas()
    summaries = approx_feature_quartiles(spark, awkward_data).collect()
    assert len(summaries) == 2 * len(NUMERIC_COLUMNS)
    for row in summaries:
        values = features.loc[features[LABEL] == row[LABEL], row.feature].to_numpy()
        exact = (len(values), values.min(), values.max(), values.mean())
        assert (
            row.n_rows,
            row.min_value,
            row.max_value,
            row.mean_value,
        ) == pytest.approx(exact)
        assert row.min_value <= row.q1 <= row.q2 <= row.q3 <= row.max_value
        for quantile, estimate in ((0.25, row.q1), (0.5, row.q2), (0.75, row.q3)):
            assert np.mean(values < estimate - 1e-9) <= quantile + 0.01
            assert np.mean(values <= estimate + 1e-9) >= quantile - 0.01
