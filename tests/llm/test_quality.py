"""Tests for text statistics, the Kneser-Ney language model and perplexity filtering."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from shelfspan.llm.arrays import to_byte_buffer, lookup_sorted
from shelfspan.llm.inputs import read_table
from shelfspan.llm.language_model import FALLBACK_DISCOUNTS, fit_language_model
from shelfspan.llm.quality import COUNT_COLUMNS, judge_quality
from shelfspan.llm.queries import quality_verdicts
from shelfspan.llm.words import hash_words
from shelfspan.sources.small import create_local_df
from tests.llm import brute_force
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    replace_random_words,
    assign_random_ids,
    generate_text,
    number_to_word,
    make_dirty_df,
)


def compute_discounts(counts):
    n = Counter(counts.values())
    y = n[1] / (n[1] + 2 * n[2])
    return [0, *(k - (k + 1) * y * n[k + 1] / n[k] for k in (1, 2, 3))]


def compute_smoothed_probability(counts, key, discounts, lower_order_prob):
    total = sum(counts.values())
    discount_mass = sum(discounts[min(count, 3)] for count in counts.values())
    return (
        (
            counts[key]
            - discounts[min(counts[key], 3)]
            + discount_mass * lower_order_prob
        )
        / total
        if total
        else lower_order_prob
    )


def get_bigrams(text):
    return list(zip([None, *text.split()], text.split()))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    lines = [
        " ".join(str(int(120 ** rng.random())) for _ in range(40)) for _ in range(20)
    ]
    return dict(enumerate([*lines, "unheard", "1"]))


@pytest.mark.parametrize(
    ("leave_one_out", "broadcast_pairs", "broadcast_words"),
    [(True, 40, 1000), (False, 0, 1000), (True, 1000, 30), (False, 40, 0)],
)
def test_perplexity_matches_reference_formula(
    spark, texts, leave_one_out, broadcast_pairs, broadcast_words
):
    counts = Counter(bigram for text in texts.values() for bigram in get_bigrams(text))
    bigram_discounts = compute_discounts(counts)
    unigram_discounts = compute_discounts(Counter(word for _, word in counts))
    uniform_prob = 1 / (len({word for _, word in counts}) + 1)

    def compute_surprisal(context, word):
        remaining_counts = counts - Counter({(context, word): int(leave_one_out)})
        unigram_prob = compute_smoothed_probability(
            Counter(w for _, w in remaining_counts),
            word,
            unigram_discounts,
            uniform_prob,
        )
        next_word_counts = Counter(
            {w: count for (v, w), count in remaining_counts.items() if v == context}
        )
        return -math.log(
            compute_smoothed_probability(
                next_word_counts, word, bigram_discounts, unigram_prob
            )
        )

    documents_df = make_documents_df(spark, texts)
    model = fit_language_model(
        documents_df, 1000, leave_one_out, broadcast_pairs, broadcast_words
    )
    assert tuple(model.smoothing.value.pair_discounts) != FALLBACK_DISCOUNTS
    assert len(model.frequent.value[0]) <= broadcast_pairs
    assert len(model.ranks.value[0]) <= broadcast_words
    actual = collect_by_id(model.score(documents_df), "log_perplexity")
    for doc_id, text in texts.items():
        expected = np.mean([compute_surprisal(*bigram) for bigram in get_bigrams(text)])
        assert actual[doc_id][0] == pytest.approx(expected, abs=1e-3)


def test_next_word_probabilities_sum_to_one(spark, texts):
    model = fit_language_model(make_documents_df(spark, texts), 1000)
    (rank,) = lookup_sorted(
        *model.ranks.value, hash_words(*to_byte_buffer(pa.array(["1"]))).values
    )
    bigram_keys, bigram_counts = model.frequent.value
    contexts, words = np.divmod(bigram_keys, 2**24)
    totals, discount_mass, continuations = model.smoothing.value.by_rank
    # No word has rank 0, so that index represents out-of-vocabulary words.
    counts = np.zeros_like(continuations)
    counts[words[contexts == rank]] = bigram_counts[contexts == rank]
    stats = counts, totals[rank], discount_mass[rank], continuations
    assert counts.any()
    for probabilities in model.smoothing.value.probabilities(
        *stats, leave_one_out=False
    ):
        assert probabilities.sum() == pytest.approx(1)


def test_unseen_word_is_not_matched_to_word_with_similar_hash(spark):
    words = [number_to_word(number) for number in range(20_000)]
    hashes = hash_words(*to_byte_buffer(pa.array(words))).values
    order = np.argsort(hashes)
    closest = np.diff(hashes[order]).argmin()
    seen, similar = (words[index] for index in order[closest : closest + 2])
    model = fit_language_model(
        make_documents_df(spark, {0: f"a {seen} b {seen} c {seen} b"}), 10
    )
    query_texts = dict(enumerate(f"a {word} b" for word in (seen, similar, "unheard")))
    scores = collect_by_id(
        model.score(make_documents_df(spark, query_texts)),
        "log_perplexity",
        "log_word_perplexity",
    )
    assert scores[0] < scores[1] == scores[2]


def test_text_stats_handle_edge_cases_and_dirty_input(spark):
    half_repeated = " ".join([*map(str, range(30)), *["a b c"] * 10])
    long_text = generate_text(random.Random(0), 300_000)
    texts = assign_random_ids(
        [*EDGE_CASE_TEXTS, half_repeated, half_repeated + " a", long_text]
    )
    actual = collect_by_id(
        judge_quality(make_dirty_df(make_documents_df(spark, texts))),
        *COUNT_COLUMNS,
        "base_failed",
        "kept",
    )
    assert actual.keys() == texts.keys()
    for doc_id, text in texts.items():
        counts = brute_force.compute_text_stats(text)
        failed = counts[0] < 50 or 2 * counts[-1] > counts[0]
        assert actual[doc_id] == (*counts, failed, not failed)


def test_perplexity_filter_rejects_outliers_but_not_duplicates_or_whole_languages(
    spark,
):
    rng = random.Random(4)
    duplicated_text = generate_text(rng, 300, "v")
    common_words = [number_to_word(number) for number in range(1, 13)]
    rows = [
        (" ".join(number_to_word(rng.randrange(10**9), "z") for _ in range(300)), "en"),
        (" ".join(rng.choices(common_words, k=150)), "en"),
        *((generate_text(rng, 300), "en") for _ in range(300)),
        *((generate_text(rng, 300, "v"), None) for _ in range(40)),
        *(
            (replace_random_words(rng, duplicated_text, i % 3), None)
            for i in range(200)
        ),
    ]
    documents_df = create_local_df(
        spark, [(doc_id, *row) for doc_id, row in enumerate(rows)], DOCUMENTS_SCHEMA
    )
    rejected = collect_by_id(
        judge_quality(documents_df).filter("NOT kept"), "rejection"
    )
    assert rejected == {0: ("high_perplexity",), 1: ("low_perplexity",)}


def test_rejects_duplicated_junk_and_keeps_duplicated_prose(spark):
    rng = random.Random(5)
    # Synthetic junk text generated for this test.
    junk = " ".join("".join(rng.choices("#*$%&|<>", k=8)) for _ in range(300))
    prose = generate_text(rng, 300)
    texts = [
        *[junk] * 20,
        *[prose] * 100,
        *(generate_text(rng, 300) for _ in range(300)),
    ]
    quality_df = judge_quality(make_documents_df(spark, dict(enumerate(texts))))
    assert (
        quality_df.filter("doc_id < 120 AND perplexity < lower_perplexity").count()
        == 120
    )
    rejected = collect_by_id(quality_df.filter("NOT kept"), "rejection")
    assert rejected == dict.fromkeys(range(20), ("high_word_perplexity",))


def test_keeps_high_quality_stored_documents(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    quality_df = quality_verdicts(spark, data_dir).join(
        read_table(spark, data_dir, "labels"), "doc_id"
    )
    high_quality_df = quality_df.filter("quality = 1 AND NOT base_failed")
    assert high_quality_df.filter("kept").count() >= 0.99 * high_quality_df.count() > 0


def test_empty_input_returns_no_quality_results(spark):
    assert judge_quality(make_documents_df(spark, {})).count() == 0
