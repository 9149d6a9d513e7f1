"""Filter documents by count-based heuristics and per-language perplexity bands."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exp,
    lit,
    percentile,
    sqrt,
    try_divide,
    when,
)

from shelfspan.llm.arrays import (
    split_batches_by_bytes,
    to_byte_buffer,
    to_list_array,
    mix64,
    offsets_to_parent_indices,
    concat_ranges,
    reduce_lists,
)
from shelfspan.llm.inputs import (
    deduplicate_by_key,
    filter_by_verdict,
    deduplicate_by_family,
)
from shelfspan.llm.language_model import fit_language_model
from shelfspan.llm.tasks import Batches, Columns, map_batches, materialize, materialized
from shelfspan.llm.words import Hashes, compute_lsh_keys, hash_windows, hash_words

# Characters counted as symbols, and bytes excluded from `word_chars` (whitespace and UTF-8
# continuation bytes).
SYMBOLS = b"#*$%&|<>"
_NON_WORD_BYTES = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))

REPEAT_NGRAM_SIZE = 3
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for rejecting a document."""

    min_words: int = 50
    max_repeat_percent: int = 50
    # Tukey fences: how far a band extends beyond the log-perplexity quartiles, in IQRs.
    lower_fence: float = 2.0
    upper_fence: float = 1.5
    # A mean over n words is noisy, so each bound is widened by noise_allowance / sqrt(n) nats.
    noise_allowance: float = 8.0
    # Languages with fewer distinct documents than this get no band.
    min_band_documents: int = 20


@materialized
def judge_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return a quality verdict for each document in a table with `doc_id`, `text` and `lang`.

    The count columns are `n_words`; `word_chars`, the characters in words; `n_symbols`;
    `n_dup_lines`, non-blank lines that duplicate an earlier line; and `n_repeat_words`, the words
    covered by a repeated trigram. `base_failed` flags texts that are too short or repetitive.

    `perplexity` comes from a Kneser-Ney model fitted on all documents. Each language gets a band
    (an accepted range) from the quartiles of its documents that pass the count checks, with near
    duplicates counted once. `lower_perplexity` and `upper_perplexity` are its bounds, adjusted for
    document length. Heavily duplicated text has low perplexity without being low quality, so a
    document below the band is rejected only if its context-free `word_perplexity` is also outside
    its own band: low for text made of a few common words, high for duplicated or repetitive junk.
    `rejection` names the first failed rule, and `kept` is true if there is none.

    Null text is treated as empty: its counts are 0 and its perplexity is null. A null `lang` is
    treated as a separate language. Bounds are inclusive. Rows with a null `doc_id` are dropped,
    the rest are deduplicated by `doc_id`, other columns are ignored, and empty input gives empty
    output.
    """
    deduped_df = deduplicate_by_key(documents, "doc_id", "text", "lang").rows
    count_fields = ", ".join(f"{name} bigint" for name in COUNT_COLUMNS)
    schema = f"doc_id bigint, lang string, {count_fields}, family array<bigint>"
    stats_df = materialize(
        map_batches(deduped_df, _compute_text_stats, schema), "text-counts"
    )

    n_words = stats_df.agg(F.sum("n_words")).first()[0] or 0
    model = fit_language_model(deduped_df, n_words, leave_one_out=True)
    perplexity_df = materialize(model.score(deduped_df), "perplexities")
    model.release()

    too_short = col("n_words") < rules.min_words
    repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col("n_words")
    scored_df = stats_df.join(perplexity_df, "doc_id", "left")
    scored_df = scored_df.withColumn("base_failed", too_short | repetitive)
    bands_df = materialize(
        _compute_bands(scored_df.filter(~col("base_failed")), rules), "perplexity-bands"
    )

    margin = try_divide(lit(rules.noise_allowance), sqrt("n_words"))
    lower = col("lower") - margin
    upper = col("upper") + margin
    low_word_perplexity = col("log_word_perplexity") < col("word_lower") - margin
    high_word_perplexity = col("log_word_perplexity") > col("word_upper") + margin
    rejection = (
        when(too_short, "too_short")
        .when(repetitive, "repetitive")
        .when(col("log_perplexity") > upper, "high_perplexity")
        .when((col("log_perplexity") < lower) & low_word_perplexity, "low_perplexity")
        .when(
            (col("log_perplexity") < lower) & high_word_perplexity,
            "high_word_perplexity",
        )
    )
    return scored_df.join(
        bands_df, col("lang").eqNullSafe(col("band_lang")), "left"
    ).select(
        "doc_id",
        *COUNT_COLUMNS,
        "base_failed",
        rejection.isNull().alias("kept"),
        rejection.alias("rejection"),
        exp("log_perplexity").alias("perplexity"),
        exp("log_word_perplexity").alias("word_perplexity"),
        exp(lower).alias("lower_perplexity"),
        exp(upper).alias("upper_perplexity"),
    )


def filter_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return one row, with all input columns, for each document that passes `judge_quality`."""
    return filter_by_verdict(documents, judge_quality(documents, rules))


def _compute_bands(scored_df: DataFrame, rules: QualityRules) -> DataFrame:
    def compute_fences(metric: str) -> tuple[Column, Column]:
        # Rounding limits the percentile to a few thousand distinct values at any corpus size.
        quartiles = percentile(F.round(metric, 2), [0.25, 0.75])
        iqr = quartiles[1] - quartiles[0]
        return (
            quartiles[0] - rules.lower_fence * iqr,
            quartiles[1] + rules.upper_fence * iqr,
        )

    lower, upper = compute_fences("log_perplexity")
    word_lower, word_upper = compute_fences("log_word_perplexity")
    deduped_df = deduplicate_by_family(
        scored_df, "lang", "log_perplexity", "log_word_perplexity"
    )
    bands_df = deduped_df.groupBy(col("lang").alias("band_lang")).agg(
        count("*").alias("n_voters"),
        lower.alias("lower"),
        upper.alias("upper"),
        word_lower.alias("word_lower"),
        word_upper.alias("word_upper"),
    )
    return bands_df.filter(col("n_voters") >= rules.min_band_documents)


def _compute_text_stats(batches: Batches) -> Iterator[Columns]:
    for batch in split_batches_by_bytes(batches, 2**20):
        texts = batch["text"].cast("binary").fill_null(b"").to_pylist()
        word_hashes = hash_words(*to_byte_buffer(batch["text"]))
        yield (
            batch["doc_id"],
            batch["lang"],
            word_hashes.lengths,
            [len(text.translate(None, _NON_WORD_BYTES)) for text in texts],
            [len(text) - len(text.translate(None, SYMBOLS)) for text in texts],
            [_count_duplicate_lines(text) for text in texts],
            _count_repeated_words(word_hashes),
            to_list_array(*compute_lsh_keys(word_hashes)),
        )


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(word_hashes: Hashes) -> np.ndarray:
    ngrams = hash_windows(word_hashes, REPEAT_NGRAM_SIZE)
    keys = (
        ngrams.values
        + mix64(np.arange(len(word_hashes.lengths)))[
            offsets_to_parent_indices(ngrams.offsets)
        ]
    )
    order = np.argsort(keys)
    duplicates = np.flatnonzero(np.diff(keys[order]) == 0)
    repeat_starts = concat_ranges(word_hashes.offsets[:-1], ngrams.lengths)[
        order[np.append(duplicates, duplicates + 1)]
    ]
    is_repeated = np.zeros(len(word_hashes.values), bool)
    for shift in range(REPEAT_NGRAM_SIZE):
        is_repeated[repeat_starts + shift] = True
    return reduce_lists(np.add, is_repeated, word_hashes.offsets, np.int64)
