"""End-to-end tests for training and scoring on a dataset with about 2,000 training runs."""

import re

import numpy as np
import pytest

from shelfspan.columns import (
    ENCODED_KEY,
    ENCODED_LABEL,
    ENCODED_STATUS,
    ENCODED_WEEK,
    SPLIT,
)
from shelfspan.errors import MissingOutputError
from shelfspan.jobs import training_data
from shelfspan.jobs.scoring import Scorer, score_new_weeks
from shelfspan.jobs.training import (
    compare_models,
    score_splits,
    train_and_score,
    train_model,
)
from shelfspan.models.evaluation import evaluate_by_week, compute_label_rate
from shelfspan.operators.features import build_scoring_features
from shelfspan.plans.inputs import load_new_panel
from shelfspan.plans.sql import load_statement
from shelfspan.sources.tables import read_table, stream_table
from shelfspan.streaming.open_runs import start_scoring_job
from tests.brute_force import log_loss
from tests.comparing import assert_same_table, collect_sorted_rows, run_sql
from tests.inputs import append_table_file, product, record


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def saved(tmp_path_factory):
    """Return the output directories for the training tables and the models."""
    return str(tmp_path_factory.mktemp("tables")), str(
        tmp_path_factory.mktemp("models")
    )


@pytest.fixture(scope="module")
def trained(spark, data_dir, saved):
    result = train_and_score(spark, data_dir, *saved)
    train_model(result.tables, "linear", saved[1])
    return result


def assert_beats_the_base_rate(scores, tables):
    scores = scores.select(ENCODED_LABEL, "probability").toPandas()
    labels = scores[ENCODED_LABEL]
    assert scores.probability.between(0, 1).all()
    assert log_loss(scores.probability, labels) < 0.7 * log_loss(
        compute_label_rate(tables.train), labels
    )


def test_trees_score_all_test_rows_and_beat_the_base_rate(trained):
    expected = trained.tables.split("test").select(*ENCODED_KEY, ENCODED_LABEL)
    assert_same_table(trained.test_scores.drop("probability"), expected)
    assert_beats_the_base_rate(trained.test_scores, trained.tables)


def test_status_is_in_top_three_features_by_gain(trained):
    ranks = dict(collect_sorted_rows(trained.diagnosis, "feature", "gain_rank"))
    assert sorted(ranks) == trained.tables.inputs
    assert ranks[ENCODED_STATUS] <= 3


def test_other_model_types_also_beat_the_base_rate(trained):
    metrics = compare_models(trained.tables, ["linear", "nn"])
    assert collect_sorted_rows(
        metrics.where("log_loss < 0.7 * baseline_log_loss"), "model", SPLIT
    ) == [
        ("clustered_logit", "eval"),
        ("clustered_logit", "test"),
        ("gated_network", "eval"),
        ("gated_network", "test"),
    ]


def test_unknown_model_fails_fast(spark):
    with pytest.raises(ValueError, match="Unknown model 'forest'"):
        train_and_score(spark, "no-data", "no-tables", "no-models", "forest")


def test_evaluation_metrics_match_pandas_reference(trained):
    scored = score_splits(trained.model, trained.tables, "eval", "test")
    predictions = scored.select(
        SPLIT, ENCODED_WEEK, ENCODED_STATUS, ENCODED_LABEL, "probability"
    )
    metrics = evaluate_by_week(predictions, base_rate=0.25).collect()
    predictions = predictions.toPandas()
    assert len(metrics) == 2 * 25
    for split, scope, *actual in metrics:
        in_scope = (predictions[ENCODED_WEEK].astype(str) == scope) | (scope == "all")
        subset = predictions[(predictions[SPLIT] == split) & in_scope]
        y, p = subset[ENCODED_LABEL], subset.probability
        model_metrics = [log_loss(p, y), np.mean((p >= 0.5) == y)]
        baseline_metrics = [log_loss(0.25, y), np.mean(subset[ENCODED_STATUS] == y)]
        assert actual == pytest.approx(
            [len(y), y.sum(), *model_metrics, *baseline_metrics]
        )


def test_scoring_raises_if_a_model_is_missing(
    spark, data_dir, trained, saved, tmp_path
):
    with pytest.raises(MissingOutputError, match="clustered_logit"):
        score_new_weeks(spark, data_dir, saved[0], str(tmp_path), str(tmp_path / "out"))


def test_streaming_scores_match_batch_scores_after_each_micro_batch(
    spark, trained, saved, tmp_path
):
    scorer = Scorer.load(spark, *saved)
    folder = append_table_file(
        tmp_path, "product_details", [product(1), product(2), product(3)]
    )
    first_batch = [
        record(1, 0, 1, 106, 5),
        record(2, 0, 2, 106, 5),
        record(3, 0, 3, 106, 5),
    ]
    # Product 1 gets a second catalogue, 2 a late-arriving week, and 3 an invalidating correction.
    second_batch = [
        record(4, 1, 1, 107, 24),
        record(5, 1, 2, 106, 9, status="RO"),
        record(6, 1, 3, 106, 5, salepriceincvat=None),
    ]
    products = read_table(spark, folder, "product_details")
    for batch in (first_batch, second_batch):
        feed = stream_table(
            spark, append_table_file(tmp_path, "week_feed", batch), "week_feed"
        )
        streamed = start_scoring_job(
            feed, products, scorer, str(tmp_path / "scores")
        ).finish()
        expected = scorer.score(
            build_scoring_features(load_new_panel(spark, folder))
        ).where("week_key != 9")
        assert streamed.count() == 3
        assert_same_table(streamed, expected)


def test_reused_tables_reproduce_linear_scores_and_report_without_reading_raw_input(
    spark, data_dir, trained, saved, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        training_data, "read_history", lambda *_: pytest.fail("read raw input")
    )
    paths = data_dir, saved[0], str(tmp_path)
    rerun = train_and_score(spark, *paths, "linear", reuse=True, with_report=True)
    original_scores = score_splits(
        Scorer.load(spark, *saved).linear, trained.tables, "test"
    )
    assert_same_table(
        rerun.test_scores, original_scores.select(rerun.test_scores.columns)
    )
    assert_same_table(
        rerun.cohort_report, run_sql(load_statement("cohort_report"), data_dir)
    )


def test_invalid_grid_fails_fast(spark):
    with pytest.raises(ValueError, match="MLlib allows a learning_rate"):
        train_and_score(
            spark, "none", "none", "none", "tuned_trees", grid={"learning_rate": [10]}
        )
