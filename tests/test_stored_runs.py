"""Tests for storing feature rows packed by run. All demand figures here are synthetic."""

import random

import pytest

from shelfspan.columns import FORECAST, FORECAST_CV, SPLIT
from shelfspan.jobs.training_data import (
    UNSCALED_TABLE,
    TrainingTables,
    prepare_training_tables,
)
from shelfspan.operators.features import build_feature_table, nullify_derivable_values
from shelfspan.operators.stored_runs import pack_runs, unpack_runs
from shelfspan.sources.builds import Build
from shelfspan.sources.scratch import stage
from tests.comparing import settings
from tests.inputs import append_table_file, panel, product, make_week_row


def make_typical_weeks(n_products):
    rng = random.Random(0)
    return [
        make_week_row(
            key,
            90,
            weeks_out,
            forecastperweek=99 * rng.random(),
            actualsperweek=rng.random(),
        )
        for key in range(n_products)
        for weeks_out in range(1, 25)
    ]


def to_exact_repr(df):
    """Return the dtypes and sorted row reprs. Comparing reprs distinguishes -0.0 from 0.0."""
    return df.dtypes, sorted(map(repr, df.collect()))


@pytest.fixture(scope="module")
def features(spark):
    rng = random.Random(1)
    weeks = make_typical_weeks(20)
    edge_values = {
        "forecastperweek": [None, 0.0, -0.0, -0.5, 1e-300, 1e200],
        "actualsperweek": [None, 0.0, -0.0, -0.5, 3e9],
        "salepriceincvat": [None, 0.0, -0.0, 7.5],
        "status": ["RO"],
        "discontinuedtf": [None, True],
    }
    for row in rng.sample(weeks, 90):
        column = rng.choice(list(edge_values))
        row[column] = rng.choice(edge_values[column])
    return stage(
        build_feature_table(panel(spark, [*weeks, make_week_row(3, 91)])), "features"
    )


def test_round_trip_is_lossless_across_row_orders_and_batch_boundaries(spark, features):
    for df in (features, features.orderBy(FORECAST), features.limit(0)):
        with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "17"}):
            assert to_exact_repr(
                unpack_runs(stage(pack_runs(df), "runs"))
            ) == to_exact_repr(df)


def test_unpack_supports_row_per_week_layout(features):
    assert to_exact_repr(
        unpack_runs(stage(nullify_derivable_values(features), "weeks"))
    ) == to_exact_repr(features)


def test_unscaled_table_stores_little_more_than_demand_values(spark, tmp_path):
    weeks = make_typical_weeks(400)
    append_table_file(tmp_path, "catalogue_weeks", weeks)
    data_dir = append_table_file(tmp_path, "product_details", map(product, range(400)))
    prepare_training_tables(spark, data_dir, f"{tmp_path}/out")
    build = Build.latest(spark, f"{tmp_path}/out")
    stored_df = build.read(UNSCALED_TABLE)
    assert (
        stored_df.count() == stored_df.filter(f"{FORECAST_CV} IS NULL").count() == 400
    )
    assert build.contents[UNSCALED_TABLE]["usage"]["bytes"] < 24 * len(weeks)
    restored_df = TrainingTables.load(build).features.drop(SPLIT)
    assert to_exact_repr(restored_df) == to_exact_repr(
        build_feature_table(panel(spark, weeks))
    )
