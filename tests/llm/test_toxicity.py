"""Maximal scoring segments and the toxicity model. The insults are made up for the tests."""

import itertools
import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, when

from shelfspan.llm import toxic_terms
from shelfspan.llm.inputs import read_table
from shelfspan.llm.maximal_segments import find_maximal_segments
from shelfspan.llm.queries import toxicity_scores
from shelfspan.llm.toxicity import fit_toxicity
from shelfspan.sources.small import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    replace_random_words,
    generate_text,
    make_dirty_df,
)

TOXIC_WORDS = ["grobnik", "zurfle", "blargh"]
LABELS_SCHEMA = "doc_id bigint, toxic int"


def find_best_segments(scores, start, end):
    """Find the shortest highest-scoring segment, then recurse to its left and right."""
    spans = itertools.combinations(range(start, end + 1), 2)
    candidates = ((sum(scores[a:b]), a - b, a, b) for a, b in spans)
    score, _, first, stop = max(candidates, default=[0] * 4)
    if score <= 0:
        return []
    left = find_best_segments(scores, start, first)
    right = find_best_segments(scores, stop, end)
    return [*left, (first, stop - 1, score), *right]


@given(st.lists(st.integers(-5, 5), max_size=25))
def test_maximal_segments_match_brute_force(scores):
    prefix_sums = [0, *itertools.accumulate(scores)]
    positive_steps = [
        (i, prefix_sums[i], prefix_sums[i + 1])
        for i, score in enumerate(scores)
        if score > 0
    ]
    actual = [
        (segment.first, segment.last, segment.score)
        for segment in find_maximal_segments(positive_steps)
    ]
    assert actual == find_best_segments(scores, 0, len(scores))


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(2)
    toxic_texts = [
        f"{generate_text(rng, 80)} {' '.join(rng.sample(TOXIC_WORDS, 2))}"
        for _ in range(40)
    ]
    near_duplicates = [
        replace_random_words(rng, f"{toxic_texts[0]} harmless", 1) for _ in range(150)
    ]
    clean_texts = [generate_text(rng, 80) for _ in range(300)]
    texts = dict(
        enumerate([*toxic_texts, *near_duplicates, *clean_texts, *EDGE_CASE_TEXTS])
    )
    labels = [(doc_id, int(doc_id < 190)) for doc_id in texts] + [(5, None), (9999, 1)]
    return fit_toxicity(
        make_dirty_df(make_documents_df(spark, texts)),
        make_dirty_df(create_local_df(spark, labels, LABELS_SCHEMA)),
    )


def test_finds_every_toxic_passage_in_long_text(spark, model):
    filler = generate_text(random.Random(5), 20_000) + " é😀"
    passages = ["Grobnik, you zurfle blargh", "ZURFLE grobniks blargh"]
    text = f"{filler} {passages[0]}! {filler} {passages[1]}"
    [(score, spans)] = collect_by_id(
        model.score(make_documents_df(spark, {1: text})), "score", "passages"
    ).values()
    assert [text[span["start"] : span["end"]] for span in spans] == passages
    assert score > 0.9 and all(span["e_value"] < 0.01 for span in spans)


def test_edge_case_and_clean_texts_score_low(spark, model):
    documents_df = make_dirty_df(
        make_documents_df(spark, dict(enumerate([*EDGE_CASE_TEXTS, "harmless " * 30])))
    )
    rows = model.score(documents_df).collect()
    assert len(rows) == documents_df.count()
    assert all(0 < row["score"] < 0.1 and row["passages"] == [] for row in rows)
    assert model.score(documents_df.limit(0)).collect() == []


def test_scores_default_to_one_half_without_labels(spark):
    untrained_model = fit_toxicity(
        make_documents_df(spark, {}), create_local_df(spark, [], LABELS_SCHEMA)
    )
    scores = collect_by_id(
        untrained_model.score(make_documents_df(spark, {1: "text", 2: None})), "score"
    )
    assert scores == {1: (0.5,), 2: (0.5,)}


def test_model_fit_with_max_examples_scores_every_document(spark):
    rng = random.Random(6)
    texts = {n: generate_text(rng, 30) + " grobnik" * (n % 4 == 0) for n in range(600)}
    documents_df = make_documents_df(spark, texts)
    labels_df = documents_df.selectExpr("doc_id", "int(doc_id % 4 = 0) AS toxic")
    sampled_model, full_model = (
        fit_toxicity(documents_df, labels_df, max_examples=limit)
        for limit in (150, 600)
    )
    assert (
        sampled_model.lexicon.value.log_odds.max()
        < full_model.lexicon.value.log_odds.max() - 1
    )
    scores = collect_by_id(sampled_model.score(documents_df), "score")
    assert {n: score > 0.5 for n, (score,) in scores.items()} == {
        n: n % 4 == 0 for n in texts
    }


def test_held_out_f1_score_exceeds_threshold(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scored_df = toxicity_scores(spark, data_dir).join(
        read_table(spark, data_dir, "labels"), "doc_id"
    )
    y_pred, y_true = np.array(
        scored_df.filter("held_out").select("predicted", "toxic").collect()
    ).T
    assert 2 * (y_pred & y_true).sum() / (y_pred.sum() + y_true.sum()) > 0.9


def test_held_out_labels_do_not_leak_into_scores(spark, data_root, tmp_path):
    data_dir = str(data_root / "sf0.01")
    baseline_df = toxicity_scores(spark, data_dir)
    labels_df = read_table(spark, data_dir, "labels").join(baseline_df, "doc_id")
    flipped_label = when(col("held_out"), 1 - col("toxic")).otherwise(col("toxic"))
    labels_df.select("doc_id", flipped_label.alias("toxic")).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    repartitioned_df = read_table(spark, data_dir, "documents").repartition(5)
    repartitioned_df.write.parquet(f"{tmp_path}/documents.parquet")
    assert collect_by_id(
        toxicity_scores(spark, str(tmp_path)), "score"
    ) == collect_by_id(baseline_df, "score")


def test_term_count_uses_spillable_aggregate(spark, monkeypatch, capsys):
    captured_dfs = {}
    monkeypatch.setattr(
        toxic_terms, "materialize", lambda df, name: captured_dfs.setdefault(name, df)
    )
    rows = [("grobnik table table", 1), ("table", 0), ("table", 0)]
    toxic_terms.fit_lexicon(
        create_local_df(spark, rows, "text string, toxic int").repartition(3), 1, 1
    )
    counts_df = captured_dfs["term-counts"]
    assert sorted(collect_by_id(counts_df, "clean", "toxic").values()) == [
        (0, 1),
        (0, 1),
        (2, 1),
        (2, 1),
    ]
    counts_df.explain()
    assert "partial_sum" in capsys.readouterr().out
