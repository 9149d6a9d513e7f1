"""Exact substring deduplication: use suffix arrays to remove passages found in earlier documents.

The suffix array of a whole corpus does not fit on one machine, so it is built in small partitions:

1. Split texts into segments so that identical windows fall in segments with the same anchor
   (minimizer). Only the anchors are shuffled at first. Segments whose anchor occurs in no other
   document are skipped.
2. Fetch the remaining segments, deduplicate them and group them by anchor.
3. Concatenate the segments of each anchor into one text. Identical windows are adjacent in its
   suffix array, which gives the first document containing each window. Segments that cannot share
   a window with a different segment are excluded from that text.

A skewed anchor with too many distinct segments, such as one at the edge of a widely shared passage,
is repartitioned by full-window hash. Hashes are only used for partitioning; matches are decided by
comparing bytes.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    count_distinct,
    isnotnull,
    isnull,
    lit,
    octet_length,
    sha2,
    unhex,
    xxhash64,
)

from shelfspan.llm.arrays import (
    split_batches_by_bytes,
    to_byte_buffer,
    hash_spans,
    coalesce_batches,
    to_list_array,
    mix64,
    lengths_to_offsets,
    offsets_to_parent_indices,
    slice_by_size,
    concat_ranges,
    read_integers,
    reduce_lists,
    find_run_offsets,
)
from shelfspan.llm.inputs import (
    KeyedTable,
    deduplicate_by_doc_id,
    find_exact_duplicates,
    quote_column_name,
)
from shelfspan.llm.segments import Segments, WindowGeometry
from shelfspan.llm.shards import (
    SHUFFLE_BLOCK_SCHEMA,
    ShuffleBlock,
    ShardPartitioner,
    concat_shuffle_blocks,
)
from shelfspan.llm.suffix_array import suffix_arrays
from shelfspan.llm.tasks import Batches, Columns, map_batches, materialize, materialized

MIN_PASSAGE_BYTES = 50

# Anchors with more distinct segments than this are split. This limits suffix array size and does
# not affect the result.
MAX_ANCHOR_SEGMENTS = 32

_SEGMENTS_PER_SHARD = 200_000
_SORT_CHUNK_BYTES = 2**19
_BATCH_BYTES = 4 * 2**20
_LOCATION_COLUMNS = ["doc_id", "start", "length"]
_SPAN_SCHEMA = "doc_id bigint, starts array<int>, ends array<int>"
# Shuffle block kinds used when searching for shared anchors.
_SHARED_ANCHORS, _UNDECIDED, _SHARED = range(3)


def find_repeated_passages(
    documents: DataFrame, min_bytes: int = MIN_PASSAGE_BYTES
) -> DataFrame:
    """Mark all bytes in substrings of length `min_bytes` that also occur under a smaller `doc_id`.

    Texts are compared as UTF-8 bytes, and matching runs on the original input. Matches never cross
    document boundaries, and a passage repeated only within its first document is kept. Among
    identical texts, the first is kept intact. Each output row has `n_bytes`; `removed`, the maximal
    spans of marked bytes with `start` and exclusive `end`; and `kept_bytes`, the remaining bytes.

    Null text is treated as empty. Rows with a null `doc_id` are dropped, the rest are deduplicated
    by `doc_id`, other columns are ignored, and empty input gives empty output.
    """
    corpus = deduplicate_by_doc_id(documents)
    joined_df = corpus.rows.join(
        _removed_spans(corpus, WindowGeometry(min_bytes)), "doc_id", "left"
    )
    spans = arrays_zip(col("starts").alias("start"), col("ends").alias("end"))
    remove_spans_udf = arrow_udf(_remove_spans_from_bytes, "binary")
    return joined_df.select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("bigint").alias("n_bytes"),
        coalesce(spans, array()).alias("removed"),
        remove_spans_udf(col("text").cast("binary"), "starts", "ends").alias(
            "kept_bytes"
        ),
    )


def remove_repeated_passages(
    documents: DataFrame, min_bytes: int = MIN_PASSAGE_BYTES
) -> DataFrame:
    """Remove the spans marked by `find_repeated_passages` from `text`.

    Multi-byte characters split by a span boundary are removed too. Null text stays null, and all
    other columns pass through. Rows with a null `doc_id` are dropped, and the rest are deduplicated
    by `doc_id`.
    """
    corpus = deduplicate_by_doc_id(documents, all_columns=True)
    spans_df = _removed_spans(corpus, WindowGeometry(min_bytes))
    docs_df = corpus.rows
    remove_spans_udf = arrow_udf(_remove_spans_from_text, "string")
    text = remove_spans_udf(
        docs_df["text"].cast("binary"), spans_df["starts"], spans_df["ends"]
    ).alias("text")
    joined_df = docs_df.join(spans_df, docs_df["doc_id"] == spans_df["doc_id"], "left")
    return joined_df.select(
        [
            text if name == "text" else docs_df[quote_column_name(name)]
            for name in docs_df.columns
        ]
    )


@materialized
def _removed_spans(corpus: KeyedTable, windows: WindowGeometry) -> DataFrame:
    texts = corpus.rows.select("doc_id", "text").filter(
        octet_length("text") >= windows.width
    )
    digests_df = texts.select(
        "doc_id",
        unhex(sha2("text", 256)).alias("digest"),
        octet_length("text").alias("end"),
    )
    duplicates_df = find_exact_duplicates(
        materialize(digests_df, "digests"), "digest", col("doc_id")
    )
    duplicates_df = materialize(duplicates_df.select("doc_id", "end"), "copies")

    n_segments = 2 * corpus.size // windows.per_segment
    partitioner = ShardPartitioner.holding(texts.sparkSession, n_segments)
    shared_df = _find_shared_segments(
        texts.join(duplicates_df, "doc_id", "left_anti"), windows, partitioner
    )
    fetched_df = map_batches(
        texts.join(materialize(shared_df, "shared-segments"), "doc_id"),
        partial(_fetch_segments, windows),
        "anchor bigint, doc_id bigint, start int, length int, content binary",
    )
    spans_df = _search_segments(materialize(fetched_df, "segments"), windows)
    return spans_df.union(duplicates_df.select("doc_id", array(lit(0)), array("end")))


def _find_shared_segments(
    texts: DataFrame, windows: WindowGeometry, partitioner: ShardPartitioner
) -> DataFrame:
    """Return each document's segments whose anchor also occurs in another document."""

    def emit_anchors(batches: Batches) -> Iterator[ShuffleBlock]:
        for batch in split_batches_by_bytes(batches, _BATCH_BYTES):
            anchors, text_indices, starts, lengths = windows.cut(
                *to_byte_buffer(batch["text"])
            )
            doc_ids = batch["doc_id"].to_numpy()[text_indices]
            # Resolve anchors shared within the batch map-side, so a hot anchor cannot skew a shard.
            is_shared, shared_anchors = _find_shared_anchors(anchors, doc_ids)
            undecided_columns = (
                column[~is_shared] for column in (anchors, doc_ids, starts, lengths)
            )
            shared_columns = (
                column[is_shared] for column in (doc_ids, anchors, starts, lengths)
            )
            yield ShuffleBlock(_SHARED_ANCHORS, [shared_anchors])
            yield ShuffleBlock(_UNDECIDED, [*undecided_columns])
            yield ShuffleBlock(_SHARED, [*shared_columns])

    def resolve_anchors(blocks: Iterator[ShuffleBlock]) -> Iterator[Columns]:
        by_kind = [], [], []
        for block in blocks:
            by_kind[block.kind].append(block)
        if by_kind[_UNDECIDED]:
            anchors, doc_ids, *extents = concat_shuffle_blocks(by_kind[_UNDECIDED])
            by_kind[_UNDECIDED].clear()
            is_shared, _ = _find_shared_anchors(
                anchors, doc_ids, *concat_shuffle_blocks(by_kind[_SHARED_ANCHORS])
            )
            columns = [column[is_shared] for column in (doc_ids, anchors, *extents)]
            by_kind[_SHARED].append(ShuffleBlock(_SHARED, columns))
        if by_kind[_SHARED]:
            yield partitioner.parcels(*concat_shuffle_blocks(by_kind[_SHARED]))

    def group_by_document(blocks: Iterator[ShuffleBlock]) -> Iterator[Columns]:
        doc_ids, anchors, starts, lengths = concat_shuffle_blocks(blocks)
        order = np.lexsort((starts, doc_ids))
        offsets = find_run_offsets(doc_ids[order])
        columns = anchors.view(np.int64), starts, lengths
        yield doc_ids[order[offsets[:-1]]], *(
            to_list_array(column[order], offsets) for column in columns
        )

    # A record's shard depends on its batch, so sort to keep batches deterministic on task retry.
    blocks_df = _map_to_shards(
        texts.sortWithinPartitions("doc_id"), emit_anchors, partitioner
    )
    return partitioner.apply(
        partitioner.apply(blocks_df, resolve_anchors, SHUFFLE_BLOCK_SCHEMA),
        group_by_document,
        "doc_id bigint, anchors array<bigint>, starts array<int>, lengths array<int>",
    )


def _map_to_shards(
    rows: DataFrame,
    map_func: Callable[[Batches], Iterator[ShuffleBlock]],
    partitioner: ShardPartitioner,
) -> DataFrame:
    return map_batches(
        rows, lambda batches: partitioner.send(map_func(batches)), SHUFFLE_BLOCK_SCHEMA
    )


def _find_shared_anchors(
    anchors: np.ndarray, doc_ids: np.ndarray, known_shared: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the rows with a shared anchor, and the distinct shared anchors.

    An anchor is shared if it occurs in multiple documents or is in `known_shared`.
    """
    order = np.argsort(anchors)
    anchors, doc_ids = anchors[order], doc_ids[order]
    offsets = find_run_offsets(anchors)
    distinct_anchors = anchors[offsets[:-1]]
    group_sizes = np.diff(offsets)
    anchor_mask = np.zeros(len(distinct_anchors), bool)
    anchor_mask[
        offsets_to_parent_indices(offsets)[
            doc_ids != np.repeat(doc_ids[offsets[:-1]], group_sizes)
        ]
    ] = True
    if known_shared is not None:
        positions = np.minimum(
            np.searchsorted(distinct_anchors, known_shared), len(distinct_anchors) - 1
        )
        anchor_mask[positions[distinct_anchors[positions] == known_shared]] = True
    row_mask = np.zeros(len(anchors), bool)
    row_mask[order[np.repeat(anchor_mask, group_sizes)]] = True
    return row_mask, distinct_anchors[anchor_mask]


def _fetch_segments(windows: WindowGeometry, batches: Batches) -> Iterator[Columns]:
    """Yield segments with their bytes. Later duplicates in a batch become spans without content."""
    for batch in split_batches_by_bytes(batches, _BATCH_BYTES):
        data, offsets = to_byte_buffer(batch["text"])
        text_indices = batch["starts"].value_parent_indices().to_numpy()
        anchors, starts, lengths = (
            batch[name].flatten().to_numpy()
            for name in ("anchors", "starts", "lengths")
        )
        contents = windows.copy(data, offsets[text_indices] + starts, lengths)
        doc_ids = batch["doc_id"].to_numpy()[text_indices]
        segments = Segments(anchors, doc_ids, starts, lengths, contents)
        deduped, (doc_ids, starts, ends) = _deduplicate_segments(segments)
        yield *deduped[:-1], deduped.texts()
        yield pa.nulls(len(doc_ids)), doc_ids, starts, ends - starts, pa.nulls(
            len(doc_ids)
        )


def _search_segments(fetched_df: DataFrame, windows: WindowGeometry) -> DataFrame:
    """Return the spans to remove from each document, given the output of `_fetch_segments`."""
    partitioner = ShardPartitioner.holding(
        fetched_df.sparkSession, fetched_df.count(), _SEGMENTS_PER_SHARD
    )
    anchor_counts = fetched_df.filter(isnotnull("anchor")).groupBy("anchor")
    anchor_counts = anchor_counts.agg(
        count_distinct(xxhash64("content")).alias("n_different")
    )
    skewed_df = materialize(
        anchor_counts.filter(col("n_different") > MAX_ANCHOR_SEGMENTS), "crowded"
    )
    segment_kind, span_kind = range(2)

    def emit_segments(batches: Batches) -> Iterator[ShuffleBlock]:
        for batch in coalesce_batches(batches, _SEGMENTS_PER_SHARD // 4):
            data, offsets = to_byte_buffer(batch["content"])
            doc_ids, starts, lengths = (
                batch[name].to_numpy() for name in _LOCATION_COLUMNS
            )
            anchors = batch["anchor"].to_numpy().view(np.uint64)
            is_skewed = batch["n_different"].is_valid().to_numpy(zero_copy_only=False)
            contents = windows.copy(data, offsets[:-1], lengths)
            unsplit = Segments(anchors, doc_ids, starts, lengths, contents).take(
                ~is_skewed
            )
            yield ShuffleBlock(segment_kind, [*unsplit])

            n_windows = (lengths - windows.width + 1) * is_skewed
            positions = concat_ranges(offsets[:-1], n_windows)
            widths = np.full(len(positions), windows.width, np.int32)
            deduped, spans = _deduplicate_segments(
                Segments(
                    hash_spans(data, positions, widths),
                    np.repeat(doc_ids, n_windows),
                    concat_ranges(starts, n_windows).astype(np.int32),
                    widths,
                    windows.copy(data, positions, widths),
                )
            )
            yield ShuffleBlock(segment_kind, [*deduped])
            yield ShuffleBlock(span_kind, spans)

    def emit_spans(batches: Batches) -> Iterator[Columns]:
        for batch in coalesce_batches(batches, _SEGMENTS_PER_SHARD):
            doc_ids, starts, lengths = (column.to_numpy() for column in batch.columns)
            yield partitioner.parcels(doc_ids, starts, starts + lengths, kind=span_kind)

    def search_shard(blocks: Iterator[ShuffleBlock]) -> Iterator[Columns]:
        segment_blocks, span_blocks = by_kind = [], []
        for block in blocks:
            by_kind[block.kind].append(block)
        if segment_blocks:
            repeated_spans = _find_repeated_windows(
                Segments(*concat_shuffle_blocks(segment_blocks)), windows.width
            )
            span_blocks.append(ShuffleBlock(span_kind, repeated_spans))
        yield partitioner.parcels(*concat_shuffle_blocks(span_blocks), kind=span_kind)

    def group_by_document(blocks: Iterator[ShuffleBlock]) -> Iterator[Columns]:
        doc_ids, starts, ends = _merge_spans(*concat_shuffle_blocks(blocks))
        offsets = find_run_offsets(doc_ids)
        yield doc_ids[offsets[:-1]], to_list_array(starts, offsets), to_list_array(
            ends, offsets
        )

    segments_df = fetched_df.filter(isnotnull("anchor")).join(
        skewed_df, "anchor", "left"
    )
    segments_df = segments_df.sortWithinPartitions(
        _LOCATION_COLUMNS
    )  # Deterministic batches on retry.
    known_spans_df = fetched_df.filter(isnull("anchor")).select(_LOCATION_COLUMNS)
    spans_df = partitioner.apply(
        _map_to_shards(segments_df, emit_segments, partitioner),
        search_shard,
        SHUFFLE_BLOCK_SCHEMA,
    )
    spans_df = spans_df.union(
        map_batches(known_spans_df, emit_spans, SHUFFLE_BLOCK_SCHEMA)
    )
    return partitioner.apply(spans_df, group_by_document, _SPAN_SCHEMA)


def _find_repeated_windows(segments: Segments, width: int) -> list[np.ndarray]:
    """Return doc id, start and end of the merged windows that also occur in an earlier document.

    `segments` must include every segment of each anchor it contains.
    """
    segments = segments.take(np.argsort(segments.anchors))
    dictionary, codes, first_doc_ids = _dictionary_encode_contents(segments)
    anchors = np.zeros(len(dictionary), np.uint64)
    anchors[codes] = segments.anchors

    # Order by group size: texts that are suffix-sorted together should have similar lengths.
    is_candidate = _may_overlap(dictionary, anchors, width)
    group_sizes = np.diff(find_run_offsets(anchors[is_candidate]))
    candidates = np.flatnonzero(is_candidate)[
        np.argsort(np.repeat(group_sizes, group_sizes), kind="stable")
    ]
    order = np.concatenate([candidates, np.flatnonzero(~is_candidate)])
    data, offsets = to_byte_buffer(dictionary.take(order))
    first_doc_ids = first_doc_ids[order]
    codes = np.argsort(order)[codes]
    anchor_offsets = find_run_offsets(anchors[candidates])
    n_windows = np.diff(offsets) - width + 1

    window_offsets = lengths_to_offsets(n_windows)
    positions = concat_ranges(offsets[:-1], n_windows)
    window_doc_ids = np.repeat(first_doc_ids, n_windows)
    for chunk in slice_by_size(np.diff(offsets[anchor_offsets]), _SORT_CHUNK_BYTES):
        bounds = anchor_offsets[chunk.start : chunk.stop + 1]
        byte_start, byte_end = offsets[bounds[[0, -1]]]
        window_slice = slice(*window_offsets[bounds[[0, -1]]])
        texts = data[byte_start:byte_end], offsets[bounds] - byte_start
        window_doc_ids[window_slice] = _find_first_doc_ids(
            *texts,
            positions[window_slice] - byte_start,
            window_doc_ids[window_slice],
            width,
        )

    window_counts = n_windows[codes]
    doc_ids = np.repeat(segments.doc_ids, window_counts)
    is_repeated = (
        window_doc_ids[concat_ranges(window_offsets[codes], window_counts)] < doc_ids
    )
    doc_ids = doc_ids[is_repeated]
    starts = concat_ranges(segments.starts, window_counts)[is_repeated]
    run_offsets = find_run_offsets(doc_ids, starts - np.arange(len(starts)))
    return _merge_spans(
        doc_ids[run_offsets[:-1]],
        starts[run_offsets[:-1]],
        starts[run_offsets[1:] - 1] + width,
    )


def _may_overlap(contents: pa.Array, anchors: np.ndarray, width: int) -> np.ndarray:
    """Return a mask of the contents that may share a window with another content.

    `contents` must be distinct and sorted by anchor. A content qualifies if another one has the
    same anchor and one of its windows has the same prefix and suffix as another window.
    """
    group_sizes = np.diff(find_run_offsets(anchors))
    candidates = np.flatnonzero(np.repeat(group_sizes > 1, group_sizes))
    data, offsets = to_byte_buffer(contents.take(candidates))
    n_windows = np.diff(offsets) - width + 1
    affix_bytes = min(width, 8)
    positions = concat_ranges(offsets[:-1], n_windows)
    fingerprints = mix64(read_integers(data, positions, affix_bytes)) + read_integers(
        data, positions + width - affix_bytes, affix_bytes
    )
    order = np.argsort(fingerprints)
    counts = np.diff(find_run_offsets(fingerprints[order]))
    overlap_mask = np.zeros(len(contents), bool)
    overlap_mask[
        np.repeat(candidates, n_windows)[order[np.repeat(counts > 1, counts)]]
    ] = True
    return overlap_mask


def _find_first_doc_ids(
    data: np.ndarray,
    offsets: np.ndarray,
    positions: np.ndarray,
    doc_ids: np.ndarray,
    width: int,
) -> np.ndarray:
    """For each window position, return the minimum doc id of identical windows in the same text."""
    position_to_window = np.full(len(data), -1)
    position_to_window[positions] = np.arange(len(positions))
    order = position_to_window[suffix_arrays(data, offsets)]
    order = order[order >= 0]
    run_offsets = find_run_offsets(
        sliding_window_view(data, width)[positions[order]].view(f"S{width}").ravel()
    )
    first_doc_ids = np.empty_like(doc_ids)
    first_doc_ids[order] = np.repeat(
        reduce_lists(np.minimum, doc_ids[order], run_offsets), np.diff(run_offsets)
    )
    return first_doc_ids


def _dictionary_encode_contents(
    segments: Segments,
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Dictionary-encode the segment contents.

    Return the distinct contents in order of appearance, each segment's dictionary code, and the
    minimum doc id of each distinct content.
    """
    encoded = segments.texts().dictionary_encode()
    codes = encoded.indices.to_numpy()
    first_doc_ids = np.full(len(encoded.dictionary), np.iinfo(np.int64).max)
    np.minimum.at(first_doc_ids, codes, segments.doc_ids)
    return encoded.dictionary, codes, first_doc_ids


def _deduplicate_segments(segments: Segments) -> tuple[Segments, list[np.ndarray]]:
    """Return the segments absent from earlier documents in the input, and the duplicates' spans."""
    _, codes, first_doc_ids = _dictionary_encode_contents(segments)
    is_duplicate = first_doc_ids[codes] < segments.doc_ids
    starts = segments.starts[is_duplicate]
    spans = _merge_spans(
        segments.doc_ids[is_duplicate], starts, starts + segments.lengths[is_duplicate]
    )
    return segments.take(~is_duplicate), spans


def _merge_spans(
    doc_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> list[np.ndarray]:
    """Sort spans by document and start, and merge adjacent or overlapping ones."""
    order = np.lexsort((starts, doc_ids))
    doc_ids = doc_ids[order]
    doc_bases = offsets_to_parent_indices(find_run_offsets(doc_ids)) << 32
    starts = doc_bases + starts[order]
    max_ends = np.maximum.accumulate(doc_bases + ends[order])
    is_boundary = np.ones(len(doc_ids) + 1, bool)
    is_boundary[1:-1] = starts[1:] > max_ends[:-1]
    starts = starts[is_boundary[:-1]]
    ends = max_ends[is_boundary[1:]]
    return [doc_ids[is_boundary[:-1]], starts.astype(np.int32), ends.astype(np.int32)]


def _iter_retained_parts(
    texts: pa.Array, starts: pa.Array, ends: pa.Array
) -> Iterator[list[bytes]]:
    for value, span_starts, span_ends in zip(
        texts, starts.to_pylist(), ends.to_pylist()
    ):
        text = value.as_py()
        bounds = zip([0, *(span_ends or [])], [*(span_starts or []), None])
        yield [] if text is None else [text[start:end] for start, end in bounds]


def _remove_spans_from_bytes(
    texts: pa.Array, starts: pa.Array, ends: pa.Array
) -> pa.Array:
    return pa.array(
        map(b"".join, _iter_retained_parts(texts, starts, ends)), pa.binary()
    )


def _remove_spans_from_text(
    texts: pa.Array, starts: pa.Array, ends: pa.Array
) -> pa.Array:
    cleaned_texts = [
        "".join(part.decode(errors="ignore") for part in parts) if parts else None
        for parts in _iter_retained_parts(texts, starts, ends)
    ]
    return pa.array(cleaned_texts, pa.string())
