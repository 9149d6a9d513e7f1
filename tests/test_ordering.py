"""Tests for ranks, row numbers and quantiles (checked against NumPy) on groups spanning many partitions."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from shelfspan.jobs.preparation import export_sorted_panel
from shelfspan.operators import panel as panel_operator
from shelfspan.operators.ordering import add_running_sums, sort_with_row_numbers
from shelfspan.operators.quantiles import compute_box_plot_stats
from shelfspan.plans.inputs import load_history_panel
from shelfspan.plans.sql import load_statement
from shelfspan.sources.small import create_local_df
from tests.comparing import (
    LARGE_DATA_CONF,
    assert_same_table,
    simulate_executor_loss,
    collect_sorted_rows,
    run_sql,
    settings,
)
from tests.inputs import panel, make_week_row


@pytest.fixture(autouse=True)
def many_partitions(spark):
    with settings(spark, LARGE_DATA_CONF):
        yield


def test_running_sums_continue_across_partitions_of_skewed_group(spark):
    group_sizes = {None: 40, "hot": 900, "single": 1}
    rows = [
        (group, n, n * 0.5)
        for group, size in group_sizes.items()
        for n in range(1, size + 1)
    ]
    shuffled_df = create_local_df(
        spark, rows, "shelf string, n int, amount double"
    ).repartition(5)
    summed_df = add_running_sums(
        shuffled_df, ["shelf"], ["n"], {"rank": lit(1), "sold": "amount"}
    )
    assert collect_sorted_rows(
        summed_df, "shelf", "n", "rank", "sold", "rank_total"
    ) == [(group, n, n, n * (n + 1) / 4, group_sizes[group]) for group, n, _ in rows]


def test_exported_files_sorted_by_name_preserve_row_order(
    spark, awkward_data, tmp_path
):
    build = export_sorted_panel(load_history_panel(spark, awkward_data), str(tmp_path))
    files = sorted(Path(build.path("panel")).glob("part-*"))
    exported = pa.concat_tables(pq.ParquetFile(file).read() for file in files)
    assert len(files) > 4
    assert exported["row_position"].to_pylist() == list(range(1, exported.num_rows + 1))
    assert_same_table(
        exported, run_sql(load_statement("sorted_panel_export"), awkward_data)
    )


def test_large_panel_is_sorted_in_bounded_partitions(spark, tmp_path, monkeypatch):
    panel_df = panel(spark, [make_week_row(key) for key in range(200)])
    monkeypatch.setattr(panel_operator, "WEEKS_PER_TASK", 10)
    files = sorted(
        Path(export_sorted_panel(panel_df, str(tmp_path)).path("panel")).glob("part-*")
    )
    partitions = [pq.ParquetFile(file).read() for file in files]
    assert max(map(len, partitions)) <= 15
    assert pa.concat_tables(partitions)["row_position"].to_pylist() == list(
        range(1, 201)
    )


def test_row_numbers_and_ranks_survive_executor_loss(spark):
    df = spark.range(1, 501).repartition(5)
    ranked_df = add_running_sums(df, [], ["id"], {"rank": lit(1)})
    numbered_df = sort_with_row_numbers(df, ["id"])
    simulate_executor_loss(spark)
    assert (
        collect_sorted_rows(numbered_df)
        == collect_sorted_rows(ranked_df, "id", "rank")
        == [(n, n) for n in range(1, 501)]
    )


def test_row_numbering_handles_empty_input(spark):
    assert sort_with_row_numbers(spark.range(0), ["id"]).collect() == []


@pytest.mark.parametrize("sketch_accuracy", [5, 50, 1000])
def test_box_plot_stats_are_exact_at_any_sketch_accuracy(spark, sketch_accuracy):
    rng = np.random.default_rng(3)
    groups = {
        "heavy_tails": rng.standard_cauchy(6002),
        "mostly_equal": np.where(rng.random(4501) < 0.8, 0.0, rng.normal(size=4501)),
        "two_blocks": np.repeat([1.0, 2.0], 2100),
        "far_outlier": np.array([0.0, 0.0, 0.0, 100.0]),
        "just_sketched": rng.normal(size=4 * sketch_accuracy + 2),
        None: np.array([7.0]),
    }
    rows = [
        (name, value)
        for name, values in groups.items()
        for value in [*values.tolist(), None]
    ]
    df = create_local_df(spark, rows, "name string, x double").repartition(5)
    stats_by_group = {
        row.name: row
        for row in compute_box_plot_stats(df, ["name"], "x", sketch_accuracy).collect()
    }

    assert stats_by_group.keys() == groups.keys()
    for name, x in groups.items():
        q1, q2, q3 = np.quantile(x, [0.25, 0.5, 0.75])
        lower_whisker = min(q1, x[x >= q1 - 1.5 * (q3 - q1)].min())
        upper_whisker = max(q3, x[x <= q3 + 1.5 * (q3 - q1)].max())
        std = x.std(ddof=1) if len(x) > 1 else None
        expected = (len(x), x.mean(), std, q1, q2, q3, lower_whisker, upper_whisker)
        assert tuple(stats_by_group[name][1:]) == pytest.approx(
            expected, abs=1e-9
        ), name
