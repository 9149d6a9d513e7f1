"""Tokenize texts and estimate each term's log-odds of coming from a toxic vs. a clean document."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    count,
    exp,
    greatest,
    lit,
    log,
    try_divide,
    when,
)

from shelfspan.llm.arrays import (
    to_binary_array,
    split_batches_by_bytes,
    to_byte_buffer,
    hash_spans,
    lookup_sorted,
    lengths_to_offsets,
    offsets_to_parent_indices,
    find_run_offsets,
)
from shelfspan.llm.tasks import Batches, Columns, map_batches, materialize
from shelfspan.llm.words import find_spans, lower_ascii
from shelfspan.sources.small import collect_bounded

# Each token yields two terms, its word and its stem, so unseen forms of a toxic word still score.
STEM_CHARACTERS = 5

# Local scoring requires neutral text to score below zero, however similar the two classes are.
MIN_NEUTRAL_COST = 0.01

# The approximate number of toxic terms, and the probability below which a term counts as neutral.
EXPECTED_TOXIC_TERMS = 200
MIN_TOXIC_PROBABILITY = 0.05


class Tokens(NamedTuple):
    """The tokens (runs of letters) of a batch of texts, as spans of `data` grouped by text."""

    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    # Each token's row index in `terms`, whose rows hold a word hash and a stem hash.
    forms: np.ndarray
    terms: np.ndarray


@dataclass(frozen=True)
class Lexicon:
    """Potentially toxic terms, sorted by hash, and their log-odds.

    `log_odds` has three columns: leaving out one clean document that contains the term, leaving out
    one toxic document, and using all documents. The first two allow leave-one-out scoring of
    training documents.
    """

    terms: np.ndarray
    log_odds: np.ndarray
    neutral: float

    def score(
        self, tokens: Tokens, training_labels: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the higher of each token's word and stem log-odds, or `neutral` if not positive."""
        log_odds_by_form = lookup_sorted(
            self.terms, self.log_odds, tokens.terms.ravel()
        ).reshape(-1, 2, 3)
        column = (
            2
            if training_labels is None
            else np.repeat(training_labels, np.diff(tokens.offsets))
        )
        scores = log_odds_by_form.max(axis=1)[tokens.forms, column]
        return np.where(scores > 0, scores, self.neutral)


def tokenize(texts: pa.Array) -> Tokens:
    """Split texts on non-letter ASCII characters. Terms ignore case and non-ASCII punctuation."""
    data, offsets = to_byte_buffer(texts)
    is_token_byte = (lower_ascii(data) - np.uint8(ord("a")) < 26) | (data >= 0x80)
    starts, ends = find_spans(is_token_byte, offsets)
    encoded = to_binary_array(
        data[is_token_byte], lengths_to_offsets(ends - starts)
    ).dictionary_encode()
    words = pc.utf8_lower(encoded.dictionary.cast(pa.large_string()))
    words = pc.replace_substring_regex(words, r"[^\pL\pM]+", "")
    stems = pc.utf8_slice_codeunits(words, 0, STEM_CHARACTERS)
    terms = np.column_stack([_hash_strings(words), ~_hash_strings(stems)])
    forms = encoded.indices.to_numpy()
    return Tokens(
        data, offsets, starts, ends, np.searchsorted(starts, offsets), forms, terms
    )


def fit_lexicon(examples: DataFrame, prior: float, min_evidence: float) -> Lexicon:
    """Fit a lexicon of toxic terms from document frequencies in clean and toxic `examples`.

    Dirichlet priors split `prior` pseudo-documents per term between the classes in proportion to
    their sizes, which shrinks the log-odds of rare terms towards 0. The log-odds are also weighted
    by the probability that the term is toxic. That probability is 0.5 when the term's
    likelihood-ratio statistic equals `min_evidence`. The threshold is raised for large
    vocabularies, where more terms would pass it by chance.
    """

    def count_document_frequencies(batches: Batches) -> Iterator[Columns]:
        for batch in split_batches_by_bytes(batches, 4 * 2**20):
            tokens = tokenize(batch["text"])
            terms, term_indices = np.unique(tokens.terms, return_inverse=True)
            term_doc_keys = (
                term_indices[tokens.forms] * len(batch)
                + offsets_to_parent_indices(tokens.offsets)[:, None]
            )
            term_doc_keys = np.sort(term_doc_keys, axis=None)
            term_indices, doc_indices = np.divmod(
                term_doc_keys[find_run_offsets(term_doc_keys)[:-1]], len(batch)
            )
            is_toxic = batch["toxic"].to_numpy()[doc_indices] == 1
            counts = (
                np.bincount(term_indices[mask], minlength=len(terms))
                for mask in (~is_toxic, is_toxic)
            )
            yield terms, *counts

    counts_df = map_batches(
        examples, count_document_frequencies, "term bigint, clean bigint, toxic bigint"
    )
    counts_df = counts_df.groupBy("term").agg(
        *(F.sum(name).alias(name) for name in ("clean", "toxic"))
    )
    counts_df = materialize(counts_df, "term-counts")
    n_terms, n_clean, n_toxic = counts_df.agg(
        count("*"), F.sum("clean"), F.sum("toxic")
    ).first()
    if not n_clean or not n_toxic:
        return Lexicon(np.zeros(0, np.int64), np.zeros((0, 3)), -MIN_NEUTRAL_COST)
    toxic_fraction = n_toxic / (n_clean + n_toxic)
    threshold = max(min_evidence, 2 * math.log(n_terms / EXPECTED_TOXIC_TERMS))

    def compute_log_odds(clean: Column, toxic: Column) -> Column:
        total = clean + toxic
        g_statistic = 2 * (
            _log_likelihood_term(toxic, total * toxic_fraction)
            + _log_likelihood_term(clean, total * (1 - toxic_fraction))
        )
        odds = (toxic / toxic_fraction + prior) / (clean / (1 - toxic_fraction) + prior)
        probability = 1 / (1 + exp((threshold - g_statistic) / 2))
        return when(
            (odds > 1) & (probability >= MIN_TOXIC_PROBABILITY), probability * log(odds)
        ).otherwise(0)

    clean, toxic = col("clean"), col("toxic")
    clean_minus_one, toxic_minus_one = (greatest(n - 1, lit(0)) for n in (clean, toxic))
    count_pairs = [(clean_minus_one, toxic), (clean, toxic_minus_one), (clean, toxic)]
    scored_df = counts_df.withColumn(
        "log_odds", array(*(compute_log_odds(*pair) for pair in count_pairs))
    )
    rows = sorted(
        collect_bounded(scored_df.filter(array_max("log_odds") > 0), "toxic terms")
    )

    remaining_clean = n_clean - sum(row["clean"] for row in rows)
    remaining_toxic = n_toxic - sum(row["toxic"] for row in rows)
    neutral_log_odds = math.log(
        (remaining_toxic / toxic_fraction + prior)
        / (remaining_clean / (1 - toxic_fraction) + prior)
    )
    return Lexicon(
        np.array([row["term"] for row in rows], np.int64),
        np.array([row["log_odds"] for row in rows]).reshape(-1, 3),
        min(neutral_log_odds, -MIN_NEUTRAL_COST),
    )


def _log_likelihood_term(observed: Column, expected: Column) -> Column:
    return coalesce(observed * log(try_divide(observed, expected)), lit(0.0))


def _hash_strings(strings: pa.Array) -> np.ndarray:
    data, offsets = to_byte_buffer(strings)
    return hash_spans(data, offsets[:-1], np.diff(offsets)).view(np.int64)
