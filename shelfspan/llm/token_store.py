"""Write and read a tokenized corpus stored as seekable Zstandard files."""

import itertools
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, lit

from shelfspan.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    slice_by_size,
    find_run_offsets,
)
from shelfspan.llm.files import (
    create_file,
    resolve_uri,
    open_file,
    publish,
    read_manifest,
    iter_rows,
    spread,
    make_unique_filename,
)
from shelfspan.llm.inputs import deduplicate_by_doc_id
from shelfspan.llm.seekable import FrameReader, FrameWriter
from shelfspan.llm.tasks import Batches, Columns, map_batches, compute_num_partitions
from shelfspan.llm.token_ids import (
    TOKEN_ID_DTYPE,
    LibraryEncoder,
    TokenizerFile,
    encode_batches,
    worker_encoder,
)
from shelfspan.sources.small import collect_bounded

_MANIFEST_SCHEMA = "file string, first_doc_id bigint, last_doc_id bigint, n_documents bigint, n_tokens bigint"
_TOKENS_PER_BATCH = 2**20


def write_token_files(
    documents: DataFrame,
    location: str,
    tokenizer_file: str,
    end_id: int = 0,
    text_bytes_per_file: int = 256 * 2**20,
    level: int = 1,
) -> DataFrame:
    """Tokenize each `text`, append `end_id` and write the results in ascending `doc_id` order.

    Each task writes one `doc_id` range. Returns the manifest, with one row per file. A null or
    empty text is stored as just `end_id`, and long texts are not truncated. Rows with a null
    `doc_id` are dropped and the rest are deduplicated by `doc_id`. Other columns are ignored.
    Empty input produces no token files.
    """
    spark = documents.sparkSession
    folder = resolve_uri(spark, location)
    tokenizer = TokenizerFile.load(spark, tokenizer_file)

    def write_partition(batches: Batches) -> Iterator[Columns]:
        if (first_batch := next(batches := iter(batches), None)) is None:
            return
        encoder = worker_encoder(LibraryEncoder, tokenizer)
        filename = make_unique_filename(
            f"tokens-{first_batch['doc_id'][0].as_py():020d}", ".zst"
        )
        with create_file(folder, filename) as stream:
            writer = FrameWriter(
                stream, 2 if max(encoder.n_ids - 1, end_id) < 2**16 else 4, level
            )
            for batch, token_ids in encode_batches(
                encoder, itertools.chain([first_batch], batches)
            ):
                values, offsets = token_ids.ended_by(end_id)
                for doc_id, start, end in zip(
                    batch["doc_id"].to_pylist(), offsets, offsets[1:]
                ):
                    writer.add(doc_id, values[start:end])
            writer.finish()
        doc_ids = writer.doc_ids
        yield [filename], doc_ids[:1], doc_ids[-1:], [len(doc_ids)], [writer.n_tokens]

    corpus = deduplicate_by_doc_id(documents)
    n_files = compute_num_partitions(spark, corpus.size, text_bytes_per_file)
    sorted_df = corpus.rows.repartitionByRange(n_files, "doc_id").sortWithinPartitions(
        "doc_id"
    )
    return publish(map_batches(sorted_df, write_partition, _MANIFEST_SCHEMA), location)


def read_token_files(
    spark: SparkSession, location: str, requested_df: DataFrame | None = None
) -> DataFrame:
    """Read `doc_id`, `start`, `n_tokens` and `ids` for all documents, or those in `requested_df`.

    `start` is the total token count of all stored documents with a smaller `doc_id`. Only the
    frames of the returned documents are fetched and decompressed, and each frame's checksum is
    verified. Null, duplicate and unknown ids in `requested_df` add no rows.
    """
    folder = resolve_uri(spark, location)
    manifest = read_manifest(spark, location)

    def read_partition(batches: Batches) -> Iterator[Columns]:
        for row in iter_rows(batches):
            with open_file(folder, row["file"]) as file:
                yield from _read_documents(
                    FrameReader(file), row["start"], row.get("wanted")
                )

    # The manifest has one row per file, not per document, so a single-partition window is fine.
    cumulative_window = Window.partitionBy(lit(0)).orderBy("first_doc_id")
    files_df = manifest.withColumn(
        "start", F.sum("n_tokens").over(cumulative_window) - col("n_tokens")
    )
    if requested_df is not None:
        files_df = files_df.join(
            _group_doc_ids_by_file(requested_df, manifest), "first_doc_id"
        )
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    return map_batches(spread(files_df, manifest.count()), read_partition, schema)


def _group_doc_ids_by_file(requested_df: DataFrame, manifest: DataFrame) -> DataFrame:
    id_ranges = collect_bounded(
        manifest.select("first_doc_id", "last_doc_id"), "token files"
    )
    first_ids, last_ids = np.array(sorted(id_ranges), np.int64).reshape(-1, 2).T

    def assign_files(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            doc_ids = batch["doc_id"].to_numpy()
            file_indices = np.searchsorted(first_ids, doc_ids, "right") - 1
            in_range = file_indices == np.searchsorted(last_ids, doc_ids)
            yield first_ids[file_indices[in_range]], doc_ids[in_range]

    doc_ids_df = requested_df.select(col("doc_id").cast("bigint")).dropna().distinct()
    assigned_df = map_batches(
        doc_ids_df, assign_files, "first_doc_id bigint, doc_id bigint"
    )
    return assigned_df.groupBy("first_doc_id").agg(
        collect_list("doc_id").alias("wanted")
    )


def _read_documents(
    reader: FrameReader, base_offset: int, requested_ids: list[int] | None
) -> Iterator[Columns]:
    doc_indices = np.arange(len(reader.doc_ids))
    if requested_ids is not None:
        doc_indices = doc_indices[np.isin(reader.doc_ids, requested_ids)]
    lengths = np.diff(reader.starts)
    for batch_slice in slice_by_size(lengths[doc_indices], _TOKENS_PER_BATCH):
        batch_indices = doc_indices[batch_slice]
        contiguous_runs = itertools.pairwise(
            find_run_offsets(batch_indices - np.arange(len(batch_indices)))
        )
        token_arrays = [
            reader.read(batch_indices[first], batch_indices[end - 1] + 1)
            for first, end in contiguous_runs
        ]
        token_ids = to_binary_array(
            np.concatenate(token_arrays, dtype=TOKEN_ID_DTYPE),
            lengths_to_offsets(lengths[batch_indices]),
        )
        yield reader.doc_ids[batch_indices], base_offset + reader.starts[
            batch_indices
        ], lengths[batch_indices], token_ids
