"""Tests for backtesting held-out catalogues using only point-in-time data."""

import pytest

from shelfspan.columns import CATALOGUE, ENCODED_KEY, ENCODED_LABEL, LABEL, PRODUCT
from shelfspan.jobs.backtest import backtest_catalogues
from shelfspan.models.trees import BoostedTrees, TreeSettings
from shelfspan.operators.encoding import FittedTransforms
from shelfspan.operators.features import build_feature_table
from shelfspan.plans.inputs import load_history_panel
from shelfspan.plans.sql import load_statement
from shelfspan.sources.scratch import stage
from tests.brute_force import log_loss
from tests.comparing import assert_same_table, run_sql
from tests.inputs import panel, make_week_row

SMALL_TREE_SETTINGS = TreeSettings(n_trees=2)


@pytest.fixture(scope="module")
def build(spark, awkward_data, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("backtest"))
    return backtest_catalogues(
        load_history_panel(spark, awkward_data), output_dir, SMALL_TREE_SETTINGS
    )


def test_every_held_out_row_is_scored_and_included_in_metrics(build, awkward_data):
    splits = (
        run_sql(load_statement("catalogue_split"), awkward_data)
        .to_pandas()
        .set_index(CATALOGUE)
    )
    scores = build.read("scores").toPandas()
    assert dict(scores[CATALOGUE].value_counts()) == dict(
        splits.n_rows[splits.split != "train"]
    )

    groups = scores.groupby([CATALOGUE, "seen_product"])
    metrics = build.read("figures").collect()
    assert len(metrics) == len(groups)
    for row in metrics:
        group = groups.get_group(row[:2])
        assert row.log_loss == pytest.approx(
            log_loss(group.probability, group[ENCODED_LABEL])
        )


def test_backtest_matches_model_fit_without_held_out_labels_or_later_catalogues(
    spark, build, awkward_data
):
    catalogue_expr = f"bigint({CATALOGUE})"
    test_catalogue = (
        build.read("scores").selectExpr(f"min({catalogue_expr})").first()[0]
    )
    history_df = load_history_panel(spark, awkward_data).where(
        f"{catalogue_expr} <= {test_catalogue}"
    )
    features_df = stage(build_feature_table(history_df), "known")
    train_df = features_df.where(f"{catalogue_expr} < {test_catalogue}")
    transforms = FittedTransforms.fit(train_df)
    model = BoostedTrees.fit(
        transforms.encode(train_df), transforms.input_names, SMALL_TREE_SETTINGS
    )

    seen_products_df = train_df.selectExpr(PRODUCT, "true AS seen").distinct()
    test_df = (
        features_df.where(f"{catalogue_expr} = {test_catalogue}")
        .drop(LABEL)
        .join(seen_products_df, PRODUCT, "left")
    )
    test_df = test_df.selectExpr("*", "catalogue_count AS n_others")
    expected_df = model.score(
        transforms.encode(test_df, carry=["n_others", "seen"])
    ).selectExpr(
        *ENCODED_KEY,
        "n_others AS catalogue_count",
        f"{train_df.count()}L AS n_train_rows",
        "seen IS NOT NULL AS seen_product",
        "probability",
    )
    actual_df = build.read("scores").where(f"{catalogue_expr} = {test_catalogue}")
    assert_same_table(actual_df.drop(ENCODED_LABEL), expected_df)


def test_history_too_short_for_holdout_returns_no_scores(spark, tmp_path):
    assert (
        backtest_catalogues(panel(spark, [make_week_row()]), str(tmp_path))
        .read("scores")
        .isEmpty()
    )
