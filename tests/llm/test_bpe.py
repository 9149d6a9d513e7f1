"""Test both encoders against the tokenizers library, and prefix encoding against naive BPE."""

import functools
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from shelfspan.llm import token_ids
from shelfspan.llm.bpe import (
    BytePairCodec,
    Vocabulary,
    decode_documents,
    encode_documents,
)
from shelfspan.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from shelfspan.llm.token_ids import (
    TOKEN_ID_DTYPE,
    LibraryEncoder,
    resolve_tokenizer_path,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    make_dirty_df,
)

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0 ́'sΣİaé1.©",
    "<|endoftext|>",
    "'ll",
    " the",
]
TEXTS_STRATEGY = st.lists(
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3)).map("".join),
    max_size=4,
)


@functools.cache
def loaded(make, name):
    return make(Path(resolve_tokenizer_path(name)).read_text("utf-8"))


def encode_with_reference_tokenizer(name, text):
    return (
        loaded(Tokenizer.from_str, name)
        .encode(text or "", add_special_tokens=False)
        .ids
    )


def to_id_lists(ids):
    return [
        ids.values[start:end].tolist()
        for start, end in zip(ids.offsets, ids.offsets[1:])
    ]


@settings(deadline=None)
@given(st.randoms(use_true_random=False), st.text("ab", max_size=30))
def test_prefix_encoding_matches_naive_bpe(rng, word):
    tokens, merges = ["a", "b"], []
    for _ in range(12):
        pair = rng.choice(tokens), rng.choice(tokens)
        if "".join(pair) not in tokens:
            merges.append(pair)
            tokens.append("".join(pair))
    parts = list(word)
    while candidates := [
        (merges.index(p), i) for i, p in enumerate(pairwise(parts)) if p in merges
    ]:
        i = min(candidates)[1]
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    vocabulary = Vocabulary(["a", "b"], merges)
    assert [
        vocabulary.tokens[token_id] for token_id in vocabulary.encode(word)
    ] == parts


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
@pytest.mark.parametrize("make", [BytePairCodec, LibraryEncoder])
@settings(deadline=None, max_examples=300)
@given(texts=TEXTS_STRATEGY)
def test_chunked_encoding_matches_reference_tokenizer(make, name, texts):
    ids = loaded(make, name).encode(pa.array(texts, pa.string()))
    assert to_id_lists(ids) == [
        encode_with_reference_tokenizer(name, text) for text in texts
    ]


def test_chunk_cache_eviction_preserves_token_ids(monkeypatch, stored_texts):
    monkeypatch.setattr(token_ids, "REMEMBERED_CHUNKS", 100)
    for text in list(stored_texts.values())[:20]:
        ids = loaded(LibraryEncoder, BYTE_TOKENIZER).encode(pa.array([text]))
        assert to_id_lists(ids) == [
            encode_with_reference_tokenizer(BYTE_TOKENIZER, text)
        ]


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
def test_document_encoding_and_decoding_match_reference_tokenizer(spark, name):
    texts = dict(enumerate([*EDGE_CASE_TEXTS, "abc" * 100_000]))
    df = make_dirty_df(make_documents_df(spark, texts))
    encoded_df = encode_documents(df, resolve_tokenizer_path(name))
    assert encoded_df.count() == 3 * len(texts)
    encoded_df = encoded_df.dropna().distinct()
    expected_ids = {
        doc_id: encode_with_reference_tokenizer(name, text)
        for doc_id, text in texts.items()
    }
    expected_bytes = {
        doc_id: (np.array(ids, TOKEN_ID_DTYPE).tobytes(),)
        for doc_id, ids in expected_ids.items()
    }
    assert collect_by_id(encoded_df, "ids") == expected_bytes

    decode = functools.partial(
        loaded(Tokenizer.from_str, name).decode, skip_special_tokens=False
    )
    decoded = collect_by_id(
        decode_documents(encoded_df, resolve_tokenizer_path(name)), "text"
    )
    assert decoded == {doc_id: (decode(ids),) for doc_id, ids in expected_ids.items()}
    assert encode_documents(df.limit(0), resolve_tokenizer_path(name)).collect() == []


def test_rejects_unsupported_tokenizer_type(spark, tmp_path):
    Tokenizer(models.WordLevel({"a": 0}, "a")).save(f"{tmp_path}/words.json")
    with pytest.raises(ValueError, match="byte-level"):
        encode_documents(make_documents_df(spark, {}), f"{tmp_path}/words.json")
