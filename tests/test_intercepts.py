"""Tests comparing random intercepts with reference solvers: bisection and dense Newton's method."""

import numpy as np
import pytest

from shelfspan.columns import CATALOGUE, LABEL, PRODUCT, RUN_KEY, STATUS
from shelfspan.models.crossed import fit_crossed_intercepts
from shelfspan.models.intercepts import fit_intercepts
from shelfspan.plans import models
from shelfspan.plans.sql import load_statement
from shelfspan.sources.small import create_local_df
from tests.brute_force import bisect_intercept, fit_ridge_logit
from tests.comparing import get_physical_plan, collect_sorted_rows, run_sql, settings
from tests.inputs import panel, make_week_row


def with_status_margin(pdf):
    pdf = pdf[pdf[LABEL].notna()].assign(
        y=lambda labelled: labelled[LABEL].astype(float)
    )
    by_status = pdf.groupby(STATUS).y
    n_positive = by_status.transform("sum")
    n_negative = by_status.transform(lambda y: (1 - y).sum())
    return pdf.assign(margin=np.log((n_positive + 1) / (n_negative + 1)))


def assert_crossed_solution(actual, pdf):
    pdf = with_status_margin(pdf)
    indicators = {
        (effect_type, level): (pdf[column] == level).to_numpy(float)
        for effect_type, column in (("product", PRODUCT), ("catalogue", CATALOGUE))
        for level in pdf[column].unique()
    }
    design = np.column_stack(list(indicators.values()))
    effects = fit_ridge_logit(
        design, pdf.y.to_numpy(), pdf.margin.to_numpy(), penalty=1.0
    )
    actual = {(row.effect_type, row.level): row for row in actual.collect()}
    assert {key: row.n_rows for key, row in actual.items()} == dict(
        zip(indicators, design.sum(0))
    )
    assert [actual[key].odds_ratio for key in indicators] == pytest.approx(
        np.exp(effects), rel=1e-8
    )


@pytest.mark.parametrize("variance", [0.01, 1.0, 1000.0])
def test_solver_converges_for_extreme_margins_and_group_sizes(spark, variance):
    groups = [
        [(0.0, 24, 24)],
        [(0.0, 2, 1)],
        [(-30.0, 1000, 1000)],
        [(25.0, 10**6, 0), (-25.0, 10**6, 10**6)],
        [(800.0, 3, 3), (-4.0, 5, 0)],
    ]
    cells = [
        (group_id, *cell) for group_id, group in enumerate(groups) for cell in group
    ]
    cells = create_local_df(
        spark, cells, "g int, margin double, n_rows int, n_true int"
    )
    actual = fit_intercepts(cells, ["g"], variance).orderBy("g").collect()
    expected = [bisect_intercept(*np.array(group).T, variance) for group in groups]
    assert [row.intercept for row in actual] == pytest.approx(expected, abs=1e-6)


def test_intercepts_are_independent_of_arrow_batch_size(spark):
    cells = [(n, n - 20.0, 3**k, k) for n in range(40) for k in range(n % 5 + 1)]
    cells = create_local_df(
        spark, cells, "g int, margin double, n_rows int, n_true int"
    ).coalesce(1)

    def solve_intercepts():
        return fit_intercepts(cells, ["g"]).select("g", "intercept")

    assert "lambdafunction" not in get_physical_plan(solve_intercepts())
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        unbatched_rows = collect_sorted_rows(solve_intercepts())
    assert collect_sorted_rows(solve_intercepts()) == unbatched_rows


def test_run_intercepts_match_bisection(spark, awkward_data):
    pdf = with_status_margin(
        run_sql(load_statement("clean_panel"), awkward_data).to_pandas()
    )
    actual = {
        row[:2]: row[2:] for row in models.run_intercepts(spark, awkward_data).collect()
    }
    runs = pdf.groupby(RUN_KEY)
    assert len(actual) == len(runs)
    for key, run in runs:
        intercept = bisect_intercept(run.margin.to_numpy(), 1, run.y.to_numpy())
        assert actual[key] == pytest.approx(
            (len(run), run.y.sum(), np.exp(intercept)), rel=1e-9
        )


def test_crossed_effects_minimise_the_penalised_loss(spark, awkward_data):
    pdf = run_sql(load_statement("clean_panel"), awkward_data).to_pandas()
    assert_crossed_solution(models.crossed_intercepts(spark, awkward_data), pdf)


def test_crossed_effects_match_reference_on_three_row_panel(spark):
    df = panel(
        spark,
        [
            make_week_row(1, 90, discontinuedtf=True),
            make_week_row(1, 91),
            make_week_row(2, 91),
        ],
    )
    assert_crossed_solution(fit_crossed_intercepts(df), df.toPandas())


def test_crossed_effects_are_empty_for_unlabelled_panel(spark):
    assert fit_crossed_intercepts(
        panel(spark, [make_week_row(discontinuedtf=None)])
    ).isEmpty()
