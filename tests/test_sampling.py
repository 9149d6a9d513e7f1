from collections import Counter

import pytest
from pyspark.sql.functions import lit, xxhash64

from shelfspan.columns import (
    CATALOGUE,
    GROWTH,
    LABEL,
    PANEL_KEY,
    PRODUCT,
    RUN_KEY,
    STATUS,
    WEEK,
)
from shelfspan.operators.sampling import (
    sample_stratified,
    sample_balanced,
    sample_runs,
    sample_trajectories,
)
from shelfspan.plans.inputs import load_history_panel
from shelfspan.plans.sql import load_statement
from shelfspan.sources.scratch import stage
from tests.comparing import assert_same_table, collect_sorted_rows, run_sql
from tests.inputs import panel, make_week_row


@pytest.fixture(scope="module")
def history(spark, awkward_data):
    return stage(load_history_panel(spark, awkward_data), "panel")


def assert_complete_runs(sample_df, history_df):
    expected_df = history_df.join(sample_df.filter("drawn"), RUN_KEY, "left_semi")
    assert_same_table(sample_df.drop("drawn"), expected_df)


def test_sample_selects_lowest_hashes_and_is_proportional_across_catalogues(spark):
    df = spark.range(200_000).selectExpr(
        f"id AS {PRODUCT}", f"if(id % 3 = 0, 0, id % 10) AS {CATALOGUE}", f"1 AS {WEEK}"
    )
    sample_df = sample_stratified(df, lit(4321), seed=8)
    row_hash = xxhash64(lit(8).cast("bigint"), *PANEL_KEY)
    assert_same_table(sample_df, df.orderBy(row_hash).limit(4321))

    sample_counts = dict(collect_sorted_rows(sample_df.groupBy(CATALOGUE).count()))
    for catalogue, size in collect_sorted_rows(df.groupBy(CATALOGUE).count()):
        expected = 4321 * size / 200_000
        assert abs(sample_counts[catalogue] - expected) < 4 * expected**0.5


def test_sample_is_sized_by_product_count_and_contains_complete_runs(history):
    sample_df = sample_runs(history, proportion=0.25, seed=1)
    assert sample_df.filter("drawn").count() == round(
        history.select(PRODUCT).distinct().count() / 4
    )
    assert_complete_runs(sample_df, history)


def test_sample_depends_on_seed_but_not_row_order(history):
    sample_df = sample_runs(history, seed=1)
    assert_same_table(
        sample_runs(history.orderBy("price").repartition(5), seed=1), sample_df
    )
    assert collect_sorted_rows(
        sample_runs(history, seed=2), *PANEL_KEY
    ) != collect_sorted_rows(sample_df, *PANEL_KEY)


def test_balanced_sample_has_exact_class_counts(history):
    sample_df = sample_balanced(history, size=10, balance=0.25)
    assert collect_sorted_rows(sample_df.filter("drawn").groupBy(LABEL).count()) == [
        (False, 8),
        (True, 2),
    ]
    assert_complete_runs(sample_df, history)


def test_small_class_is_fully_sampled_and_unlabelled_rows_are_never_drawn(spark):
    labels = {(1, 2): True, (1, 1): None, (2, 1): None}
    weeks = [
        make_week_row(key, 90, weeks_out, discontinuedtf=label)
        for (key, weeks_out), label in labels.items()
    ]
    sample_df = sample_balanced(panel(spark, weeks))
    assert collect_sorted_rows(sample_df, PRODUCT, WEEK, "drawn") == [
        ("1", 1, False),
        ("1", 2, True),
    ]


def test_trajectories_contain_complete_runs_from_independent_draws(
    history, awkward_data
):
    weeks = run_sql(load_statement("history_features"), awkward_data).sort_by(
        [(WEEK, "descending")]
    )
    weeks = weeks.select([*PANEL_KEY, GROWTH, STATUS]).to_pylist()
    runs = sample_trajectories(history).collect()

    counts = Counter()
    for run in runs:
        counts.update(
            {(run.draw, True): run.n_drawn_true, (run.draw, False): run.n_drawn_false}
        )
        run_rows = [
            row for row in weeks if all(row[name] == run[name] for name in RUN_KEY)
        ]
        assert run.weeks == [row[WEEK] for row in run_rows]
        assert run.range_out == [row[STATUS] for row in run_rows]
        assert run.growth == pytest.approx([row[GROWTH] for row in run_rows])
    assert counts == {(draw, label): 2 for draw in (1, 2, 3) for label in (True, False)}
    assert len({(run[PRODUCT], run[CATALOGUE]) for run in runs}) > 4
