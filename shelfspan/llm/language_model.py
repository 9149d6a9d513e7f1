"""An interpolated modified Kneser-Ney bigram language model (Chen and Goodman, 1998).

Every word and bigram is identified by a 64-bit hash and counted individually, without pruning.
The counts are stored in tables of sorted arrays, one set per shard, that grow with the corpus.
Only the most frequent words and bigrams, which would otherwise skew their shards, are broadcast.

A common (broadcast) word is encoded as its frequency rank, which compresses well. Any other word
is rare and is encoded as its hash. A bigram with a rare word is counted and scored in that word's
shard, so only a bigram of two rare words needs a lookup in a second shard.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelfspan.llm.arrays import (
    split_batches_by_bytes,
    to_byte_buffer,
    lookup_sorted,
    mix64,
    reduce_lists,
    find_run_offsets,
    sum_by_key,
)
from shelfspan.llm.shards import (
    SHUFFLE_BLOCK_SCHEMA,
    CompressedColumns,
    ShuffleBlock,
    ShardPartitioner,
    concat_shuffle_blocks,
    decode_shuffle_blocks,
)
from shelfspan.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    materialize,
    temporary_tables,
)
from shelfspan.llm.words import Hashes, hash_words

# Code of the start-of-text token, the context of a text's first word.
START_CODE = 0

# Discounts for counts of 0, 1, 2 and 3+, used when the corpus is too small to estimate them.
FALLBACK_DISCOUNTS = (0.0, 0.5, 1.0, 1.5)

# Two bit-packed ranks are always smaller than the code of any rare word.
_RANK_BITS = 24
_RANKS, _FIRST_RARE = 2**_RANK_BITS, 4**_RANK_BITS
# Surprisals are summed as fixed-point integers, so the result is independent of summation order.
_STEPS_PER_NAT = 4096
_BATCH_BYTES = 4 * 2**20
# Index of the discount for counts of 1, 2, 3, 4 and 5+.
_DISCOUNT_BUCKETS = [1, 2, 3, 3, 3]
# Shuffle block kinds. Kinds 0 to `_COUNTS` hold stored counts, bucketed by floor(log2(count)).
# Bigrams with a rare word are never broadcast, and their kinds sort before these.
_RARE_SINGLES, _RARE_REPEATS, _COUNTS = -2, -1, 63
_COMMON_WORDS, _RARE_WORDS, _TALLIES, _UNSCORED, _HALF_SCORED, _SCORED = range(64, 70)


@dataclass(frozen=True)
class SmoothingParams:
    """Global smoothing parameters and per-word statistics for the common words."""

    pair_discounts: np.ndarray
    word_discounts: np.ndarray
    # Three arrays indexed by rank: a word's count as a context, the total discount mass of those
    # bigrams, and its continuation count (the number of distinct words it follows).
    by_rank: list[np.ndarray]
    # Totals over all words, common or rare: the continuation counts and their discount mass.
    n_pair_types: int
    word_mass: float
    n_word_types: int

    def probabilities(
        self,
        counts: np.ndarray,
        totals: np.ndarray,
        mass: np.ndarray,
        continuations: np.ndarray,
        leave_one_out: bool,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the conditional and unigram probabilities of each bigram's second word.

        `totals` and `mass` describe the first word and `continuations` the second. The lowest
        order is uniform over the vocabulary plus one entry for out-of-vocabulary words.
        """
        held_out = int(leave_one_out)
        counts = np.maximum(counts, held_out)
        unigram_probs = _interpolate(
            continuations,
            held_out * (counts == 1),
            self.n_pair_types,
            self.word_mass,
            self.word_discounts,
            1 / (self.n_word_types + 1),
        )
        return (
            _interpolate(
                counts, held_out, totals, mass, self.pair_discounts, unigram_probs
            ),
            unigram_probs,
        )


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model. Word and bigram statistics are either broadcast or sharded in `stored`."""

    shards: ShardPartitioner
    stored: DataFrame
    ranks: Broadcast[list[np.ndarray]]
    frequent: Broadcast[list[np.ndarray]]
    smoothing: Broadcast[SmoothingParams]
    leave_one_out: bool

    def score(self, documents: DataFrame) -> DataFrame:
        """Return the mean surprisal per word, in nats, for each `doc_id` whose `text` has words.

        `log_perplexity` uses the full model. `log_word_perplexity` uses only the unigram order,
        which counts distinct contexts rather than occurrences and so is unaffected by duplicates.
        """
        shards = self.shards
        ranks = self.ranks
        smoothing = self.smoothing
        frequent = self.frequent
        leave_one_out = self.leave_one_out

        def sum_surprisals(
            selector: np.ndarray | slice, doc_ids: np.ndarray, *stats: np.ndarray
        ) -> ShuffleBlock:
            doc_ids, stats = doc_ids[selector], [stat[selector] for stat in stats]
            offsets = find_run_offsets(doc_ids)
            surprisals = [
                reduce_lists(
                    np.add,
                    np.rint(np.log(probs) * -_STEPS_PER_NAT).astype(int),
                    offsets,
                )
                for probs in smoothing.value.probabilities(*stats, leave_one_out)
            ]
            return ShuffleBlock(
                _SCORED, [doc_ids[offsets[:-1]], np.diff(offsets), *surprisals]
            )

        def score_broadcast_bigrams(batches: Batches) -> Iterator[Columns]:
            totals, mass, continuations = smoothing.value.by_rank
            for batch in split_batches_by_bytes(batches, _BATCH_BYTES):
                codes = _encode_words(batch["text"], ranks.value)
                keys, subkeys = _encode_bigrams(codes)
                doc_ids = np.repeat(batch["doc_id"].to_numpy(), codes.lengths)
                counts = lookup_sorted(*frequent.value, keys)
                found = counts > 0
                contexts, words = _decode_bigrams(keys[found], subkeys[found])
                stats = (
                    counts[found],
                    totals[contexts],
                    mass[contexts],
                    continuations[words],
                )
                yield shards.parcels(
                    *sum_surprisals(slice(None), doc_ids[found], *stats).columns,
                    kind=_SCORED,
                )
                for mask in _split_common_and_rare(keys):
                    mask &= ~found
                    yield shards.parcels(
                        keys[mask], subkeys[mask], doc_ids[mask], kind=_UNSCORED
                    )

        def score_sharded_bigrams(parcels: Iterator[ShuffleBlock]) -> Iterator[Columns]:
            by_rank = smoothing.value.by_rank
            bigram_counts = _merge_sorted_counts([])
            scored = []
            rare_codes, by_hash = np.zeros(0, np.uint64), [stat[:0] for stat in by_rank]

            def lookup_stat(stat_index: int, codes: np.ndarray) -> np.ndarray:
                is_rare = codes >= _FIRST_RARE
                values = by_rank[stat_index][np.where(is_rare, START_CODE, codes)]
                values[is_rare] = lookup_sorted(
                    rare_codes, by_hash[stat_index], codes[is_rare]
                )
                return values

            for kind, blocks in itertools.groupby(
                parcels, lambda block: max(block.kind, _COUNTS)
            ):
                if kind == _COUNTS:
                    keys, subkeys, counts = concat_shuffle_blocks(blocks)
                    bigram_counts = sum_by_key(_hash_bigrams(keys, subkeys), counts)
                elif kind == _RARE_WORDS:
                    rare_codes, *columns = sum_by_key(*concat_shuffle_blocks(blocks))
                    by_hash = _compute_word_stats(
                        smoothing.value.pair_discounts, *columns
                    )
                elif kind == _UNSCORED:
                    for chunk in itertools.batched(blocks, 16):
                        keys, subkeys, doc_ids = concat_shuffle_blocks(chunk)
                        counts = lookup_sorted(
                            *bigram_counts, _hash_bigrams(keys, subkeys)
                        )
                        contexts, words = _decode_bigrams(keys, subkeys)
                        continuations, both_rare = (
                            lookup_stat(2, words),
                            subkeys >= _FIRST_RARE,
                        )
                        stats = (
                            counts,
                            lookup_stat(0, contexts),
                            lookup_stat(1, contexts),
                            continuations,
                        )
                        scored.append(sum_surprisals(~both_rare, doc_ids, *stats))
                        forwarded = (
                            column[both_rare]
                            for column in (contexts, doc_ids, counts, continuations)
                        )
                        yield shards.parcels(*forwarded, kind=_HALF_SCORED)
                elif kind == _HALF_SCORED:
                    for _, (contexts, doc_ids, counts, continuations) in blocks:
                        stats = (
                            counts,
                            lookup_stat(0, contexts),
                            lookup_stat(1, contexts),
                            continuations,
                        )
                        scored.append(sum_surprisals(slice(None), doc_ids, *stats))
                else:
                    scored.extend(blocks)
            if scored:
                yield shards.parcels(
                    *sum_by_key(*concat_shuffle_blocks(scored)), kind=_SCORED
                )

        lookups = map_batches(
            documents.select("doc_id", "text"),
            score_broadcast_bigrams,
            SHUFFLE_BLOCK_SCHEMA,
        )
        partial_scores = shards.apply(
            lookups.union(self.stored), score_sharded_bigrams, SHUFFLE_BLOCK_SCHEMA
        )
        rare_words = self.stored.filter(col("kind") == _RARE_WORDS)
        partial_scores = shards.apply(
            partial_scores.union(rare_words),
            score_sharded_bigrams,
            SHUFFLE_BLOCK_SCHEMA,
        )
        totals = shards.add_up(
            partial_scores, "doc_id bigint, n bigint, in_context bigint, alone bigint"
        )
        denominator = col("n") * _STEPS_PER_NAT
        return totals.select(
            "doc_id",
            (col("in_context") / denominator).alias("log_perplexity"),
            (col("alone") / denominator).alias("log_word_perplexity"),
        )

    def release(self) -> None:
        """Destroy the broadcast variables. Call only after all scores have been materialized."""
        self.smoothing.destroy()
        self.frequent.destroy()
        self.ranks.destroy()


def fit_language_model(
    documents: DataFrame,
    n_words: int,
    leave_one_out: bool = False,
    broadcast_pairs: int = 2**21,
    broadcast_words: int = 2**20,
) -> LanguageModel:
    """Fit a bigram model on `text`. Nulls count as empty; an empty corpus gives a uniform model.

    Use `leave_one_out` to score the training documents themselves: each bigram occurrence is
    excluded from the counts while it is scored, so it cannot inflate its own probability.
    `n_words`, which may be an estimate, sets the number of shards. At most `broadcast_pairs`
    bigrams and `broadcast_words` words are looked up without a shuffle. None of these three
    parameters affects the scores.
    """
    if not 0 <= broadcast_words < _RANKS:
        raise ValueError(f"Between 0 and {_RANKS - 1} words can be broadcast")
    spark = documents.sparkSession
    texts = documents.select("text")
    kind = col("kind")
    shards = ShardPartitioner.holding(spark, n_words)
    broadcast = spark.sparkContext.broadcast
    ranks = broadcast(_rank_words(texts, shards, broadcast_words))
    n_ranks = len(ranks.value[0]) + 1
    with temporary_tables() as persist:
        partial_counts = map_batches(
            texts, partial(_count_bigrams, shards, ranks), SHUFFLE_BLOCK_SCHEMA
        )
        bigrams = materialize(
            shards.apply(
                partial_counts,
                partial(_merge_bigram_counts, shards),
                SHUFFLE_BLOCK_SCHEMA,
            ),
            "pairs",
        )
        words = map_batches(
            bigrams, partial(_count_by_word, shards, n_ranks), SHUFFLE_BLOCK_SCHEMA
        )
        words = materialize(
            shards.apply(
                words, partial(_merge_word_counts, shards), SHUFFLE_BLOCK_SCHEMA
            ),
            "words",
        )
        smoothing = _collect_smoothing(words, n_ranks)

        min_bucket, top_blocks = _select_most_frequent(bigrams, broadcast_pairs)
        frequent = _merge_sorted_counts(
            ShuffleBlock(0, [keys, counts]) for _, (keys, _, counts) in top_blocks
        )
        sharded_bigrams = bigrams.filter(kind < min_bucket)
        if leave_one_out:
            # Singleton bigrams are equivalent to unseen ones once their occurrence is held out.
            sharded_bigrams = sharded_bigrams.filter(~kind.isin(0, _RARE_SINGLES))
        stored = persist(
            sharded_bigrams.union(words.filter(kind == _RARE_WORDS)), "counts"
        )
    frequent = broadcast(CompressedColumns(frequent))
    return LanguageModel(
        shards, stored, ranks, frequent, broadcast(smoothing), leave_one_out
    )


def estimate_discounts(counts_of_counts: list[int]) -> np.ndarray:
    """Estimate discounts for counts of 0, 1, 2 and 3+ from how many types occur 1 to 4 times."""
    if all(counts_of_counts):
        n = np.array(counts_of_counts, float)
        counts = np.arange(1, 4)
        discounts = counts - (counts + 1) * n[0] / (n[0] + 2 * n[1]) * n[1:] / n[:-1]
        if (discounts > 0).all():
            return np.append(0.0, discounts)
    return np.array(FALLBACK_DISCOUNTS)


def _interpolate(
    counts: np.ndarray,
    held_out: np.ndarray | int,
    totals: np.ndarray | int,
    mass: np.ndarray | float,
    discounts: np.ndarray,
    lower_order: np.ndarray | float,
) -> np.ndarray:
    """Interpolate discounted counts with the lower order, weighted by the discount mass."""
    adjusted_counts = np.maximum(counts - held_out, 0)
    discount = discounts[np.minimum(adjusted_counts, 3)]
    mass = mass - discounts[np.minimum(counts, 3)] + discount
    totals = totals - (counts - adjusted_counts)
    smoothed = (adjusted_counts - discount + mass * lower_order) / np.maximum(totals, 1)
    return np.where(totals > 0, smoothed, lower_order)


def _rank_words(
    texts: DataFrame, shards: ShardPartitioner, limit: int
) -> list[np.ndarray]:
    """Return the sorted hashes and 1-based ranks of up to `limit` most frequent words."""

    def count_words(batches: Batches) -> Iterator[Columns]:
        for batch in split_batches_by_bytes(batches, _BATCH_BYTES):
            hashes = np.sort(hash_words(*to_byte_buffer(batch["text"])).values)
            offsets = find_run_offsets(hashes)
            yield shards.parcels(
                hashes[offsets[:-1]], np.diff(offsets).astype(np.int32)
            )

    def merge_counts(parcels: Iterator[ShuffleBlock]) -> Iterator[Columns]:
        hashes, counts = _merge_sorted_counts(parcels)
        return _build_blocks_by_kind(shards, np.frexp(counts)[1] - 1, hashes, counts)

    with temporary_tables():
        word_counts = shards.apply(
            map_batches(texts, count_words, SHUFFLE_BLOCK_SCHEMA),
            merge_counts,
            SHUFFLE_BLOCK_SCHEMA,
        )
        _, top_blocks = _select_most_frequent(
            materialize(word_counts, "vocabulary"), limit
        )
        hashes, counts = _merge_sorted_counts(top_blocks)
    ranks = np.zeros(len(hashes), np.uint32)
    ranks[np.argsort(-counts, kind="stable")] = np.arange(1, len(hashes) + 1)
    return CompressedColumns([hashes, ranks])


def _select_most_frequent(
    counts: DataFrame, limit: int
) -> tuple[int, Iterator[ShuffleBlock]]:
    """Return the lowest log2 bucket with at most `limit` records in or above it, and their blocks."""
    sizes = dict(counts.groupBy("kind").sum("n_records").collect())
    min_bucket = min(
        bucket
        for bucket in range(_COUNTS + 1)
        if sum(size for kind, size in sizes.items() if kind >= bucket) <= limit
    )
    return min_bucket, decode_shuffle_blocks(
        counts.filter(col("kind") >= min_bucket).toArrow().to_batches()
    )


def _encode_words(texts: pa.Array, ranks: list[np.ndarray]) -> Hashes:
    hashes, offsets = hash_words(*to_byte_buffer(texts))
    word_ranks = lookup_sorted(*ranks, hashes)
    rare_codes = np.where(hashes < _FIRST_RARE, ~hashes, hashes)
    return Hashes(np.where(word_ranks > 0, word_ranks, rare_codes), offsets)


def _encode_bigrams(codes: Hashes) -> tuple[np.ndarray, np.ndarray]:
    """Encode each word and its predecessor as a shard key and a subkey.

    Two common words are packed into the key, with a subkey of 0. Otherwise the key is the last
    rare word, and the subkey is either the preceding word or the following common word, shifted
    left past the range of ranks.
    """
    words = codes.values
    contexts = np.roll(codes.values, 1)
    contexts[codes.offsets[:-1][codes.lengths > 0]] = START_CODE
    rare_masks = [words >= _FIRST_RARE, contexts >= _FIRST_RARE]
    keys = np.select(rare_masks, [words, contexts], contexts << _RANK_BITS | words)
    return keys, np.select(rare_masks, [contexts, words << _RANK_BITS], np.uint64(0))


def _decode_bigrams(
    keys: np.ndarray, subkeys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the codes of the first and second word of each bigram."""
    conditions = [keys < _FIRST_RARE, (subkeys >= _RANKS) & (subkeys < _FIRST_RARE)]
    contexts = np.select(conditions, [keys >> _RANK_BITS, keys], subkeys)
    return contexts, np.select(
        conditions, [keys & (_RANKS - 1), subkeys >> _RANK_BITS], keys
    )


def _hash_bigrams(keys: np.ndarray, subkeys: np.ndarray) -> np.ndarray:
    """Hash each bigram to one integer, which equals the key when the subkey is 0."""
    return keys + mix64(subkeys)


def _split_common_and_rare(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return masks to shuffle common and rare keys separately, as hashes hurt rank compression."""
    return keys < _FIRST_RARE, keys >= _FIRST_RARE


def _sum_bigram_counts(
    keys: np.ndarray, subkeys: np.ndarray, counts: np.ndarray
) -> list[np.ndarray]:
    hashes = _hash_bigrams(keys, subkeys)
    order = np.argsort(hashes)
    offsets = find_run_offsets(hashes[order])
    first_indices = order[offsets[:-1]]
    return [
        keys[first_indices],
        subkeys[first_indices],
        reduce_lists(np.add, counts[order], offsets, np.int64),
    ]


def _count_bigrams(
    shards: ShardPartitioner, ranks: Broadcast, batches: Batches
) -> Iterator[Columns]:
    for batch in split_batches_by_bytes(batches, _BATCH_BYTES):
        codes = _encode_words(batch["text"], ranks.value)
        keys, subkeys, counts = _sum_bigram_counts(
            *_encode_bigrams(codes), np.ones(len(codes.values), np.int8)
        )
        for mask in _split_common_and_rare(keys):
            yield shards.parcels(
                keys[mask], subkeys[mask], counts[mask].astype(np.int32)
            )


def _merge_bigram_counts(
    shards: ShardPartitioner, parcels: Iterator[ShuffleBlock]
) -> Iterator[Columns]:
    keys, subkeys, counts = _sum_bigram_counts(*concat_shuffle_blocks(parcels))
    rare_kinds = np.where(counts == 1, _RARE_SINGLES, _RARE_REPEATS)
    kinds = np.where(keys < _FIRST_RARE, np.frexp(counts)[1] - 1, rare_kinds)
    return _build_blocks_by_kind(shards, kinds, keys, subkeys, counts)


def _build_blocks_by_kind(
    shards: ShardPartitioner, kinds: np.ndarray, *columns: np.ndarray
) -> Iterator[Columns]:
    for kind in np.unique(kinds):
        mask = kinds == kind
        yield shards.parcels(*(column[mask] for column in columns), kind=int(kind))


def _count_by_word(
    shards: ShardPartitioner, n_ranks: int, batches: Batches
) -> Iterator[Columns]:
    """Compute each word's context count, continuation count and successors by count (1 to 5+)."""

    def accumulate(
        sums: np.ndarray, contexts: np.ndarray, counts: np.ndarray, words: np.ndarray
    ) -> None:
        width = sums.shape[1]
        flat_sums = sums.ravel()
        contexts = contexts.astype(np.int64)
        np.add.at(flat_sums, contexts, counts)
        np.add.at(flat_sums, width + words.astype(np.int64), 1)
        np.add.at(flat_sums, (1 + np.minimum(counts, 5)) * width + contexts, 1)

    by_rank = np.zeros((7, n_ranks), np.int64)
    for _, (keys, subkeys, counts) in decode_shuffle_blocks(batches):
        contexts, words = _decode_bigrams(keys, subkeys)
        is_rare_context = contexts >= _FIRST_RARE
        is_rare_word = words >= _FIRST_RARE
        accumulate(
            by_rank,
            contexts[~is_rare_context],
            counts[~is_rare_context],
            words[~is_rare_word],
        )
        rare_codes, inverse = np.unique(
            np.append(contexts[is_rare_context], words[is_rare_word]),
            return_inverse=True,
        )
        by_hash = np.zeros((7, len(rare_codes)), np.int64)
        n_rare_contexts = is_rare_context.sum()
        accumulate(
            by_hash,
            inverse[:n_rare_contexts],
            counts[is_rare_context],
            inverse[n_rare_contexts:],
        )
        yield shards.parcels(rare_codes, *by_hash)
    seen_ranks = np.flatnonzero(by_rank[:2].any(axis=0))
    yield shards.parcels(seen_ranks.astype(np.uint64), *by_rank[:, seen_ranks])


def _merge_word_counts(
    shards: ShardPartitioner, parcels: Iterator[ShuffleBlock]
) -> Iterator[Columns]:
    """Sum a shard's per-word counts and emit its word and bigram counts of counts (1 to 5+)."""
    merged = []
    for chunk in itertools.batched(parcels, 16):
        merged = [
            ShuffleBlock(0, sum_by_key(*concat_shuffle_blocks([*merged, *chunk])))
        ]
    codes, _, continuations, *successor_counts = columns = concat_shuffle_blocks(merged)
    kinds = np.where(codes < _FIRST_RARE, _COMMON_WORDS, _RARE_WORDS)
    yield from _build_blocks_by_kind(shards, kinds, *columns)
    words_by_count = np.bincount(np.minimum(continuations, 5), minlength=6)[1:]
    histogram = [0, *words_by_count, *(column.sum() for column in successor_counts)]
    yield shards.parcels(*np.array(histogram)[:, None], kind=_TALLIES)


def _collect_smoothing(words: DataFrame, n_ranks: int) -> SmoothingParams:
    by_rank = np.zeros((7, n_ranks), np.int64)
    histogram = np.zeros(10, np.int64)
    collected = words.filter(col("kind") != _RARE_WORDS).toArrow()
    for kind, (codes, *columns) in decode_shuffle_blocks(collected.to_batches()):
        if kind == _TALLIES:
            histogram += np.concatenate(columns)
        else:
            by_rank[:, codes] = columns
    words_by_count, bigrams_by_count = histogram.reshape(2, -1)
    pair_discounts = estimate_discounts(bigrams_by_count[:4].tolist())
    word_discounts = estimate_discounts(words_by_count[:4].tolist())
    return SmoothingParams(
        pair_discounts,
        word_discounts,
        CompressedColumns(_compute_word_stats(pair_discounts, *by_rank)),
        int(bigrams_by_count.sum()),
        float(word_discounts[_DISCOUNT_BUCKETS] @ words_by_count),
        int(words_by_count.sum()),
    )


def _compute_word_stats(
    discounts: np.ndarray,
    totals: np.ndarray,
    continuations: np.ndarray,
    *successor_counts: np.ndarray,
) -> list[np.ndarray]:
    mass = sum(
        discount * row
        for discount, row in zip(discounts[_DISCOUNT_BUCKETS], successor_counts)
    )
    return [totals, mass, continuations]


def _merge_sorted_counts(parcels: Iterable[ShuffleBlock]) -> list[np.ndarray]:
    return sum_by_key(
        *(
            concat_shuffle_blocks(parcels)
            or [np.zeros(0, np.uint64), np.zeros(0, np.int64)]
        )
    )
