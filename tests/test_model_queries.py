"""Tests for the named model queries with their default settings, on about 2,000 training runs."""

from functools import partial

import numpy as np
import pytest

from shelfspan.columns import (
    ENCODED_KEY,
    ENCODED_LABEL,
    ENCODED_STATUS,
    ENCODED_WEEK,
    LABEL,
    PRODUCT,
    RUN_KEY,
    SPLIT,
    WEEK,
)
from shelfspan.models.trees import TreeSettings
from shelfspan.plans.index import get_named_queries
from shelfspan.plans.sql import load_statement
from shelfspan.session import run_concurrently
from tests.brute_force import log_loss, sigmoid
from tests.comparing import run_sql

KEY_AND_LABEL_COLUMNS = [*ENCODED_KEY, ENCODED_LABEL]
EXPECTED_COLUMNS = {
    "grid_search": "learning_rate num_leaves fold n_rows log_loss mean_log_loss is_best".split(),
    "run_effect_variance": "n_trees variance within_run_correlation marginal_log_loss".split(),
    "early_stopping": "round_number train_log_loss eval_log_loss is_best".split(),
    "boosted_baseline": [*ENCODED_KEY, SPLIT, ENCODED_LABEL, "probability"],
    "product_effect_boosting": [
        *KEY_AND_LABEL_COLUMNS,
        "seen_product",
        "margin",
        "intercept",
        "probability",
    ],
    "rule_then_model": [
        *KEY_AND_LABEL_COLUMNS,
        "decided_by",
        "probability",
        "predicted_discontinue",
    ],
    "gated_two_head_network": [
        *ENCODED_KEY,
        *[SPLIT, ENCODED_LABEL, "gate", "first_head", "second_head", "probability"],
    ],
    "feature_importance": ["feature", "gain_share", "gain_rank"],
    "evaluate_model": [
        *[SPLIT, "week_scope", "n_rows", "n_discontinued"],
        *["log_loss", "accuracy", "baseline_log_loss", "status_accuracy"],
    ],
}


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def results(spark, data_dir):
    """Run all queries concurrently, because a single fit of this size leaves most cores idle.

    Only the grid search overrides its defaults: its 21 fits train 5 trees each.
    """

    def run_query(name):
        options = {"settings": TreeSettings(n_trees=5)} if name == "grid_search" else {}
        return (
            get_named_queries()[name](spark, data_dir, **options).toArrow().to_pandas()
        )

    tasks = [partial(run_query, name) for name in EXPECTED_COLUMNS]
    return dict(
        zip(EXPECTED_COLUMNS, run_concurrently(spark, tasks, len(tasks)), strict=True)
    )


@pytest.fixture(scope="module")
def rows(data_dir):
    features = run_sql(load_statement("split_features"), data_dir).to_pandas()
    return features.assign(
        **{ENCODED_WEEK: features[WEEK], ENCODED_LABEL: features[LABEL] * 1}
    )


@pytest.fixture(scope="module")
def train(rows):
    return rows[rows[SPLIT] == "train"]


def compute_relative_loss(scores, train):
    labels = scores[ENCODED_LABEL]
    return log_loss(scores.probability, labels) / log_loss(train[LABEL].mean(), labels)


@pytest.mark.parametrize("name", EXPECTED_COLUMNS)
def test_output_has_expected_columns_and_no_nulls(results, name):
    assert list(results[name]) == EXPECTED_COLUMNS[name]
    assert results[name].notna().all(axis=None)


@pytest.mark.parametrize(
    ("name", "splits"),
    [
        ("boosted_baseline", ["eval", "test"]),
        ("gated_two_head_network", ["eval", "test"]),
        ("product_effect_boosting", ["test"]),
        ("rule_then_model", ["test"]),
    ],
)
def test_model_scores_all_holdout_rows_and_beats_baseline(
    results, rows, train, name, splits
):
    expected = rows.loc[rows[SPLIT].isin(splits), [*KEY_AND_LABEL_COLUMNS, SPLIT]]
    scores = results[name].merge(expected, validate="1:1")
    assert len(scores) == len(results[name]) == len(expected)
    assert scores.probability.between(0, 1).all()
    model_scores = (
        scores[scores.decided_by == "model"] if "decided_by" in scores else scores
    )
    assert all(
        compute_relative_loss(group, train) <= 0.8
        for _, group in model_scores.groupby(SPLIT)
    )


def test_product_intercepts_are_added_to_boosted_baseline_margin(results, train):
    baseline = results["boosted_baseline"].rename(columns={"probability": "plain"})
    scores = results["product_effect_boosting"].merge(baseline)
    assert (scores.seen_product == scores[PRODUCT].isin(train[PRODUCT])).all()
    assert (scores.intercept[~scores.seen_product] == 0).all()
    np.testing.assert_allclose(sigmoid(scores.margin), scores.plain)
    np.testing.assert_allclose(
        sigmoid(scores.margin + scores.intercept), scores.probability
    )


def test_rule_overrides_model_only_where_rule_applies(results, data_dir):
    predictions = results["rule_then_model"]
    rule_predictions = run_sql(load_statement("rule_prediction"), data_dir).to_pandas()
    joined = predictions.merge(
        rule_predictions, left_on=ENCODED_KEY, right_on=[*RUN_KEY, WEEK]
    )
    rule_applies = joined.easy_pred_discontinue.notna()
    assert 0 < rule_applies.sum() < len(joined) == len(predictions)
    assert (joined.decided_by == np.where(rule_applies, "rule", "model")).all()
    assert (
        joined.probability[rule_applies] == joined.easy_pred_discontinue[rule_applies]
    ).all()
    assert (joined.predicted_discontinue == (joined.probability >= 0.5)).all()


def test_evaluation_log_loss_matches_predictions(results):
    overall = results["evaluate_model"].query("week_scope == 'all'").set_index(SPLIT)
    for split, scores in results["boosted_baseline"].groupby(SPLIT):
        expected = log_loss(scores.probability, scores[ENCODED_LABEL])
        assert overall.log_loss[split] == pytest.approx(expected)
        assert overall.log_loss[split] <= 0.8 * overall.baseline_log_loss[split]


def test_gain_shares_sum_to_one_and_status_ranks_in_top_five(results):
    gains = results["feature_importance"].sort_values("gain_rank")
    assert list(gains.gain_rank) == list(range(1, gains.feature.nunique() + 1))
    assert gains.gain_share.is_monotonic_decreasing
    assert gains.gain_share.sum() == pytest.approx(1)
    assert ENCODED_STATUS in list(gains.feature[:5])


def test_early_stopping_ends_50_rounds_after_best_or_at_round_100(results):
    curve = results["early_stopping"].set_index("round_number").sort_index()
    best_round = curve.eval_log_loss.idxmin()
    assert list(curve.index) == list(range(1, min(best_round + 50, 100) + 1))
    assert list(curve.index[curve.is_best]) == [best_round]
    assert curve.train_log_loss.iloc[-1] < curve.train_log_loss.iloc[0]


def test_grid_search_cross_validates_four_settings_on_five_folds_of_all_train_rows(
    results, train
):
    trials = results["grid_search"]
    by_setting = trials.groupby(["learning_rate", "num_leaves"])
    assert len(trials) == 20
    assert set(by_setting.groups) == {(0.01, 4), (0.01, 32), (0.1, 4), (0.1, 32)}
    assert set(by_setting.n_rows.sum()) == {len(train)}
    np.testing.assert_allclose(
        trials.mean_log_loss, by_setting.log_loss.transform("mean")
    )
    assert (
        trials.is_best == (trials.mean_log_loss == trials.mean_log_loss.min())
    ).all()


def test_joint_fit_converges_to_large_run_effect_variance(results):
    iterations = results["run_effect_variance"].sort_values("n_trees")
    assert list(iterations.n_trees) == list(range(1, len(iterations) + 1))
    assert len(iterations) < 100
    assert iterations.marginal_log_loss.iloc[-1] < iterations.marginal_log_loss.iloc[0]
    assert iterations.within_run_correlation.iloc[-1] > 0.5
