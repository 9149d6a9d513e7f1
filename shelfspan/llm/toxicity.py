"""Score documents for toxicity using their maximal scoring passages.

Each token is scored by its log-odds of being toxic, so neutral text has a negative drift and a
toxic passage appears as a maximal segment, regardless of document length. In clean text of n
tokens, about K n exp(-S) segments reach a score of S (Karlin and Altschul, 1990; their lambda is 1
for log-odds). This is the passage's E-value. A document's significant passages are aggregated into
an evidence score, which Platt scaling converts to a probability.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    count,
    exp,
    expm1,
    lit,
    log,
    log1p,
    size,
    transform,
    when,
    xxhash64,
)

from shelfspan.llm.arrays import split_batches_by_bytes, to_byte_buffer, to_list_array
from shelfspan.llm.inputs import deduplicate_by_key, deduplicate_by_family
from shelfspan.llm.maximal_segments import find_maximal_segments
from shelfspan.llm.tasks import Batches, Columns, map_batches, materialize
from shelfspan.llm.toxic_terms import Lexicon, Tokens, fit_lexicon, tokenize
from shelfspan.llm.words import compute_lsh_keys, hash_words
from shelfspan.sources.scratch import discarding_stages
from shelfspan.sources.small import collect_bounded

_BATCH_BYTES = 2 * 2**20
_PASSAGES_SCHEMA = (
    "n_tokens bigint, passages array<struct<start: int, end: int, score: double>>"
)


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, the Karlin-Altschul constant K for clean text, and Platt scaling coefficients."""

    lexicon: Broadcast[Lexicon]
    log_k: float = 0.0
    intercept: float = 0.0
    slope: float = 0.0

    def score(self, documents: DataFrame) -> DataFrame:
        """Return `doc_id`, the probability `score` that `text` is toxic, and the toxic `passages`.

        Each passage has `start` and `end` in code points, a `score` in nats and an `e_value` below
        1. Scores depend only on the text, so identical texts score the same. Every row is scored
        independently and without truncation, even if its id is null or duplicated. A null or empty
        text has no passages and gets the score for zero evidence. Other columns are ignored. Empty
        input produces empty output.
        """
        passages_df = _find_passages(documents.select("doc_id", "text"), self.lexicon)
        logit = self.intercept + self.slope * self.evidence()
        passages = transform(
            F.filter("passages", lambda passage: self._surprise(passage) > 0),
            lambda passage: passage.withField("e_value", exp(-self._surprise(passage))),
        )
        probability = 1 / (1 + exp(-logit))
        return passages_df.select(
            "doc_id", probability.alias("score"), passages.alias("passages")
        )

    def evidence(self) -> Column:
        """Return the evidence score of a row: log1p of the summed weights of its passages.

        A passage's weight is its negative log p-value under the Gumbel distribution, so passages
        that are expected in clean text contribute almost nothing.
        """

        def neg_log_p_value(passage: Column) -> Column:
            neg_log_e_value = self._surprise(passage)
            return when(neg_log_e_value > 30, neg_log_e_value).otherwise(
                -log(-expm1(-exp(-neg_log_e_value)))
            )

        total = aggregate(
            "passages", lit(0.0), lambda acc, passage: acc + neg_log_p_value(passage)
        )
        return log1p(total)

    def _surprise(self, passage: Column) -> Column:
        """Return the negative log of a passage's E-value."""
        return passage["score"] - self.log_k - log("n_tokens")


@discarding_stages()
def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    prior: float = 1.0,
    min_evidence: float = 13.0,
    max_examples: int = 1_000_000,
) -> ToxicityModel:
    """Fit a toxicity model on documents with a `toxic` label of 0 or 1, ignoring null labels.

    Labels are downsampled to at most `max_examples` by hashing `doc_id`. This limit allows the
    labels to be broadcast, which avoids shuffling the text.

    Near-duplicates count once. Calibration is fitted on the same documents, using leave-one-out
    scores. A `doc_id` with conflicting labels is treated as toxic. With no labels, every score is
    0.5. With labels from a single class, all scores are close to that class.
    """
    texts_df = deduplicate_by_key(documents, "doc_id", "text").rows
    labelled_df = map_batches(
        texts_df.join(broadcast(_sample_labels(labels, max_examples)), "doc_id"),
        _add_lsh_keys,
        "doc_id bigint, text string, toxic int, family array<bigint>",
    )
    labelled_df = materialize(labelled_df, "labelled")
    deduplicated_df = materialize(deduplicate_by_family(labelled_df), "examples")
    examples_df = labelled_df.join(broadcast(deduplicated_df), "doc_id").select(
        "toxic", "text"
    )

    lexicon = fit_lexicon(examples_df, prior, min_evidence)
    model = ToxicityModel(documents.sparkSession.sparkContext.broadcast(lexicon))
    passages_df = materialize(
        _find_passages(examples_df, model.lexicon), "training-passages"
    )
    model = replace(
        model,
        log_k=math.log(_estimate_segments_per_token(passages_df.filter("toxic = 0"))),
    )
    return replace(
        model,
        **_fit_platt_scaling(
            passages_df.select(model.evidence().alias("evidence"), "toxic")
        ),
    )


def _sample_labels(labels: DataFrame, limit: int) -> DataFrame:
    toxic = col("toxic").cast("int")
    valid_df = (
        labels.filter(toxic.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(toxic).alias("toxic"))
    )
    valid_df = sampled_df = materialize(valid_df, "labels")
    fraction = 1.0
    while (n_sampled := sampled_df.count()) > limit:
        fraction *= 0.99 * limit / n_sampled
        sampled_df = valid_df.filter(xxhash64("doc_id") / 2.0**64 + 0.5 < fraction)
    return sampled_df


def _add_lsh_keys(batches: Batches) -> Iterator[Columns]:
    for batch in split_batches_by_bytes(batches, _BATCH_BYTES):
        keys = compute_lsh_keys(hash_words(*to_byte_buffer(batch["text"])))
        # Near-duplicates with different labels are the most informative examples, so keep both.
        keys_with_label = keys.values ^ np.repeat(
            batch["toxic"].to_numpy(), keys.lengths
        )
        yield *batch.columns, to_list_array(keys_with_label, keys.offsets)


def _find_passages(df: DataFrame, lexicon: Broadcast[Lexicon]) -> DataFrame:
    """Find the maximal segments of `text`, keeping the first column (an id or the `toxic` label)."""
    col_name, col_type = df.dtypes[0]

    def process_partition(batches: Batches) -> Iterator[Columns]:
        for batch in split_batches_by_bytes(batches, _BATCH_BYTES):
            tokens = tokenize(batch["text"])
            training_labels = (
                batch[col_name].to_numpy() if col_name == "toxic" else None
            )
            scores = lexicon.value.score(tokens, training_labels)
            passages = [
                _extract_passages(tokens, scores, text_index)
                for text_index in range(len(batch))
            ]
            yield batch[col_name], np.diff(tokens.offsets), passages

    return map_batches(
        df, process_partition, f"{col_name} {col_type}, {_PASSAGES_SCHEMA}"
    )


def _extract_passages(
    tokens: Tokens, scores: np.ndarray, text_index: int
) -> list[tuple[int, int, float]]:
    start, end = tokens.offsets[text_index : text_index + 2]
    positive_indices = np.flatnonzero(scores[start:end] > 0)
    if not len(positive_indices):
        return []
    prefix_sums = np.append(0, np.cumsum(scores[start:end]))
    sums_before = prefix_sums[positive_indices].tolist()
    sums_after = prefix_sums[positive_indices + 1].tolist()
    segments = find_maximal_segments(
        zip(start + positive_indices, sums_before, sums_after)
    )

    byte_offsets = [tokens.text_offsets[text_index]]
    for segment in segments:
        byte_offsets += [tokens.starts[segment.first], tokens.ends[segment.last]]
    n_characters = [
        np.count_nonzero(tokens.data[left:right] & 0xC0 != 0x80)
        for left, right in itertools.pairwise(byte_offsets)
    ]
    char_offsets = np.cumsum(n_characters).tolist()
    return list(
        zip(
            char_offsets[::2],
            char_offsets[1::2],
            (segment.score for segment in segments),
        )
    )


def _estimate_segments_per_token(clean_df: DataFrame) -> float:
    """Estimate K. Add-one smoothing keeps it positive when the clean text has no segments."""
    n_segments, n_tokens = clean_df.agg(
        F.sum(size("passages")), F.sum("n_tokens")
    ).first()
    return ((n_segments or 0) + 1) / ((n_tokens or 0) + 1)


def _fit_platt_scaling(scored_df: DataFrame) -> dict[str, float]:
    """Fit a logistic regression of the label on the evidence, using Platt's smoothed targets."""
    bins_df = scored_df.groupBy(F.round("evidence", 2)).agg(count("*"), F.sum("toxic"))
    evidence, n, n_toxic = (
        np.array(sorted(collect_bounded(bins_df, "bins")), float).reshape(-1, 3).T
    )
    total_toxic = n_toxic.sum()
    total_clean = (n - n_toxic).sum()
    targets = n_toxic * (total_toxic + 1) / (total_toxic + 2) + (n - n_toxic) / (
        total_clean + 2
    )

    # Unlike Newton steps, steps that use an upper bound on the Hessian always improve the fit.
    design_matrix = np.column_stack([np.ones_like(evidence), evidence])
    weights = np.zeros(2)
    inv_hessian_bound = np.linalg.pinv(
        design_matrix.T @ (design_matrix * n[:, None] / 4)
    )
    while True:
        probabilities = (1 + np.tanh(design_matrix @ weights / 2)) / 2
        step = inv_hessian_bound @ design_matrix.T @ (targets - n * probabilities)
        weights += step
        if np.abs(step).max() < 1e-5:
            return {"intercept": float(weights[0]), "slope": float(weights[1])}
