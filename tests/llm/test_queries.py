"""Tests for the named corpus queries and the pipeline, on stored and handcrafted documents."""

import hashlib
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from shelfspan.llm import queries
from shelfspan.llm.token_ids import TOKEN_ID_DTYPE, resolve_tokenizer_path
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    replace_random_words,
    generate_text,
    make_dirty_df,
)


def sha256(content: bytes) -> str:
    return hashlib.sha256(content).hexdigest()


def test_repeated_passages_query_matches_brute_force(spark, small_data, stored_texts):
    actual_df = queries.repeated_passages(spark, small_data)
    expected = brute_force.repeated_passages(stored_texts, 50)
    assert collect_by_id(
        actual_df, "n_bytes", "n_removed", "n_spans", "kept_sha256"
    ) == {
        doc_id: (n_bytes, n_bytes - len(kept_bytes), len(spans), sha256(kept_bytes))
        for doc_id, (n_bytes, spans, kept_bytes) in expected.items()
    }


def test_near_duplicates_query_matches_brute_force(spark, small_data, stored_texts):
    actual_df = queries.near_duplicate_groups(spark, small_data)
    expected = brute_force.find_near_duplicate_groups(stored_texts)
    assert collect_by_id(actual_df, "n_shingles", "component_id", "kept") == expected


@pytest.mark.usefixtures("attempts")
def test_token_checksums_match_reference_tokenizer(
    spark, small_data, stored_texts, byte_tokenizer
):
    encode = Tokenizer.from_file(byte_tokenizer).encode
    ids_by_doc = {
        doc_id: np.array([*encode(text).ids, 0], TOKEN_ID_DTYPE)
        for doc_id, text in stored_texts.items()
    }
    actual = collect_by_id(
        queries.stored_token_ids(spark, small_data), "n_tokens", "ids_crc32"
    )
    assert actual == {
        doc_id: (len(ids), zlib.crc32(ids)) for doc_id, ids in ids_by_doc.items()
    }
    pieces = queries.packed_pieces(spark, small_data).collect()
    assert sum(row["length"] for row in pieces) == sum(map(len, ids_by_doc.values()))
    for row in pieces:
        assert row["ids_crc32"] == zlib.crc32(
            ids_by_doc[row["doc_id"]][row["start"] :][: row["length"]]
        )


def test_bpe_digests_match_reference_tokenizer(spark, small_data, stored_texts):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.WORD_TOKENIZER))
    actual = queries.byte_pair_round_trip(spark, small_data)
    actual = collect_by_id(actual, "n_tokens", "ids_sha256", "decoded_sha256")
    for doc_id, text in stored_texts.items():
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False).encode()
        assert actual[doc_id] == (
            len(ids),
            sha256(np.array(ids, TOKEN_ID_DTYPE).tobytes()),
            sha256(decoded),
        )


@pytest.mark.usefixtures("attempts")
def test_pipeline_applies_every_stage(spark, tmp_path, byte_tokenizer):
    rng = random.Random(7)
    clean_texts = [generate_text(rng, 200) for _ in range(40)]
    texts = dict(enumerate(clean_texts)) | {
        3: f"{clean_texts[3]}|{clean_texts[2][100:400]}",
        4: f'{clean_texts[4]} password = "m4de-up-value"',  # Fake credential for this test.
        50: "too short",
        51: None,
        52: clean_texts[0],
        53: replace_random_words(rng, clean_texts[1], 2),
    }
    make_documents_df(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    decode = Tokenizer.from_file(byte_tokenizer).decode
    pieces = collect_by_id(corpus_pipeline.run(spark, str(tmp_path)), "ids")
    actual = {
        doc_id: decode(np.frombuffer(ids, TOKEN_ID_DTYPE)[:-1].tolist())
        for doc_id, (ids,) in pieces.items()
    }
    expected_changes = {
        3: f"{clean_texts[3]}|",
        4: f'{clean_texts[4]} password = "[REDACTED]"',
    }
    assert actual == dict(enumerate(clean_texts)) | expected_changes


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stages_handle_dirty_and_empty_input(spark, name, stage):
    texts = dict(enumerate([*EDGE_CASE_TEXTS, generate_text(random.Random(0), 50_000)]))
    input_df = make_dirty_df(
        make_documents_df(spark, texts).selectExpr("*", "length(text) AS n_chars")
    )
    result_df = stage(spark, input_df, "")
    assert len(EDGE_CASE_TEXTS) in {row["doc_id"] for row in result_df.collect()}
    if name != "best_fit_packing":
        assert result_df.dtypes == input_df.dtypes
        assert result_df.filter("n_chars <> length(text)").isEmpty()
    assert stage(spark, input_df.limit(0), "").collect() == []
