"""Tests comparing the collinearity report with a separate least-squares fit per feature."""

import numpy as np
import pandas as pd
import pytest

from shelfspan.columns import ENCODED_LABEL
from shelfspan.models.collinearity import compute_collinearity
from shelfspan.plans.inputs import build_lazy_training_tables
from shelfspan.plans.models import input_collinearity
from tests.comparing import collect_sorted_rows


def assert_equals_dense_fits(report, pdf, inputs):
    non_constant = pdf[[name for name in inputs if pdf[name].nunique() > 1]].astype(
        float
    )
    centred = non_constant - non_constant.mean()
    correlations = non_constant.corr().abs()
    report = report.collect()
    assert sorted(row.feature for row in report) == sorted(inputs)
    for name, *stats in report:
        if name not in non_constant:
            assert stats == [None] * 4
            continue
        label_corr, most_correlated, max_corr, r_squared = stats
        predictors = centred.drop(columns=name)
        residuals = (
            centred[name] - predictors @ np.linalg.lstsq(predictors, centred[name])[0]
        )
        assert label_corr == pytest.approx(non_constant[name].corr(pdf[ENCODED_LABEL]))
        assert max_corr == pytest.approx(correlations[name].drop(name).max())
        assert most_correlated != name and correlations[name][
            most_correlated
        ] == pytest.approx(max_corr)
        assert r_squared == pytest.approx(
            1 - residuals.var() / centred[name].var(), abs=1e-8
        )


def test_report_matches_least_squares_on_train_split(spark, small_data):
    tables = build_lazy_training_tables(spark, small_data)
    pdf = tables.train.toPandas()
    assert_equals_dense_fits(input_collinearity(spark, small_data), pdf, tables.inputs)


def test_handles_linearly_dependent_and_constant_features(spark):
    a, b, c, noise = np.random.default_rng(0).normal(size=(4, 200))
    inputs = {
        "a": a,
        "b": b,
        "sum": a + b,
        "minus_a": -a,
        "c": c,
        "near_c": c + noise,
        "flat": 0.1,
    }
    pdf = pd.DataFrame(inputs | {ENCODED_LABEL: (c > 0) * 1})
    assert_equals_dense_fits(
        compute_collinearity(spark.createDataFrame(pdf), list(inputs)), pdf, inputs
    )


@pytest.mark.parametrize(("x", "explained"), [("id", 0.0), ("1", None)])
def test_handles_single_feature_and_constant_label(spark, x, explained):
    df = spark.range(5).selectExpr(f"{x} AS x", f"1 AS {ENCODED_LABEL}")
    assert collect_sorted_rows(compute_collinearity(df, ["x"])) == [
        ("x", None, None, None, explained)
    ]
