"""Tests for seekable token files: round trips, selective reads and corruption handling."""

import io
import random

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from tokenizers import Tokenizer

from shelfspan.llm.seekable import CorruptFileError, FrameReader, FrameWriter
from shelfspan.llm.token_ids import TOKEN_ID_DTYPE
from shelfspan.llm.token_store import read_token_files, write_token_files
from shelfspan.sources.small import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    assign_random_ids,
    generate_text,
    make_dirty_df,
)


@pytest.fixture
def file() -> bytearray:
    writer = FrameWriter(stream := io.BytesIO(), id_bytes=4, level=1)
    for doc_id, ids in {-4: [70_000, 1, 2], 5: [], 9: [3, 4]}.items():
        writer.add(doc_id, np.array(ids))
    writer.finish()
    return bytearray(stream.getvalue())


def test_plain_zstandard_reads_all_ids(file):
    reader = zstandard.ZstdDecompressor().stream_reader(
        bytes(file), read_across_frames=True
    )
    assert np.frombuffer(reader.read(), "<u4").tolist() == [70_000, 1, 2, 3, 4]


def test_corrupt_frame_raises_only_when_read(file):
    file[10] ^= 1
    reader = FrameReader(pa.BufferReader(bytes(file)))
    assert reader.doc_ids.tolist() == [-4, 5, 9]
    assert reader.read(1, 3).tolist() == [3, 4]
    with pytest.raises(CorruptFileError, match="document -4"):
        reader.read(0, 1)


@pytest.mark.parametrize("part", [slice(-1), slice(1, None), slice(3)])
def test_truncated_file_raises(file, part):
    with pytest.raises(CorruptFileError):
        FrameReader(pa.BufferReader(bytes(file[part])))


def test_round_trip_with_full_and_selective_reads(spark, tmp_path, byte_tokenizer):
    texts = assign_random_ids(
        [*EDGE_CASE_TEXTS * 3, generate_text(random.Random(0), 200_000)]
    )
    output_dir = tmp_path / "with space"
    tokenizer = Tokenizer.from_file(byte_tokenizer)
    manifest_df = write_token_files(
        make_dirty_df(make_documents_df(spark, texts)), str(output_dir), byte_tokenizer
    )
    assert manifest_df.count() > 1
    (output_dir / "tokens-of-a-lost-task.zst").write_bytes(b"unfinished")

    expected, start = {}, 0
    for doc_id in sorted(texts):
        ids = [*tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids, 0]
        expected[doc_id] = start, len(ids), np.array(ids, TOKEN_ID_DTYPE).tobytes()
        start += len(ids)
    assert (
        collect_by_id(
            read_token_files(spark, str(output_dir)), "start", "n_tokens", "ids"
        )
        == expected
    )

    selected_ids = sorted(texts)[3::2]
    requested_ids = [
        *selected_ids,
        selected_ids[0],
        selected_ids[0] + 1,
        None,
        -(2**62),
        2**62,
    ]
    subset_df = read_token_files(
        spark,
        str(output_dir),
        create_local_df(spark, zip(requested_ids), "doc_id bigint"),
    )
    assert collect_by_id(subset_df, "start", "n_tokens", "ids") == {
        doc_id: expected[doc_id] for doc_id in selected_ids
    }


def test_empty_input_writes_no_token_files(spark, tmp_path, byte_tokenizer):
    assert (
        write_token_files(
            make_documents_df(spark, {}), str(tmp_path), byte_tokenizer
        ).count()
        == 0
    )
    assert read_token_files(spark, str(tmp_path)).collect() == []
