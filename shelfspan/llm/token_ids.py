"""Encode batches of texts as token ids, with a cache so each distinct word is encoded only once.

Throughout this package, a text's token ids are stored as one binary value of little-endian unsigned
32-bit integers, which `numpy.frombuffer(ids, TOKEN_ID_DTYPE)` reads without copying.
"""

from __future__ import annotations

import functools
import itertools
import json
import os
import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from shelfspan.llm.arrays import (
    to_binary_array,
    split_batches_by_bytes,
    to_byte_buffer,
    lengths_to_offsets,
)
from shelfspan.llm.tasks import Batches
from shelfspan.llm.words import is_space

TOKEN_ID_DTYPE = np.dtype("<u4")
TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Above this many cached chunks, a worker evicts the newer half, which holds the rarer chunks.
REMEMBERED_CHUNKS = 2_000_000
MAX_CACHE_BYTES = 128 * 2**20

_BATCH_BYTES = 8 * 2**20
# In UTF-8, every non-ASCII whitespace character starts with one of these bytes.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
_IS_NON_SPACE_BYTE = np.array(
    [byte > 0x20 and byte not in _UNICODE_SPACE_LEAD_BYTES for byte in range(256)]
)


class TokenIds(NamedTuple):
    """Token ids for a batch of texts, stored as a flat array with per-text offsets."""

    values: np.ndarray
    offsets: np.ndarray

    def ended_by(self, end_id: int) -> TokenIds:
        values = np.insert(self.values, self.offsets[1:], end_id)
        return TokenIds(values, self.offsets + np.arange(len(self.offsets)))


@dataclass(frozen=True)
class TokenizerFile:
    """A broadcast tokenizer definition in the JSON format of the `tokenizers` library."""

    definition: Broadcast[str] = field(compare=False)
    identity: uuid.UUID

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TokenizerFile:
        """Read a file on the driver and broadcast it, so executors need no local copy."""
        return cls(
            spark.sparkContext.broadcast(Path(path).read_text("utf-8")), uuid.uuid4()
        )


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of `name` in `folder`, which defaults to $TOKENIZER_DIR."""
    folder = folder or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not folder:
        raise ValueError(f"Set {TOKENIZER_DIR_ENV_VAR} to the folder that holds {name}")
    return os.path.join(folder, name)


class ChunkEncoder(ABC):
    """Base class for encoders that split texts into chunks and cache each chunk's token ids.

    A chunk starts at the last whitespace character before a word. Standard byte-level BPE
    pre-tokenizers never look across that boundary, so concatenating the chunks' ids gives the ids
    of the text.
    """

    def __init__(self) -> None:
        self._chunks = self._ids = pa.array([], pa.large_binary())

    @abstractmethod
    def encode_chunks(self, chunks: list[str]) -> TokenIds:
        """Encode chunks that are missing from the cache."""

    def encode(self, texts: pa.Array) -> TokenIds:
        """Return the token ids of each text, treating nulls as empty strings."""
        data, offsets = to_byte_buffer(texts)
        space_positions = np.flatnonzero(is_space(data[:-1]))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = is_boundary[
            space_positions[_IS_NON_SPACE_BYTE[data[space_positions + 1]]]
        ] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        chunks = to_binary_array(data, chunk_offsets).dictionary_encode()
        ids, id_offsets = to_byte_buffer(
            self._ids_of(chunks.dictionary).take(chunks.indices)
        )
        return TokenIds(
            ids.view(TOKEN_ID_DTYPE),
            id_offsets[np.searchsorted(chunk_offsets, offsets)]
            // TOKEN_ID_DTYPE.itemsize,
        )

    def _ids_of(self, distinct_chunks: pa.Array) -> pa.Array:
        if len(self._ids) > REMEMBERED_CHUNKS or self._ids.nbytes > MAX_CACHE_BYTES:
            half = len(self._ids) // 2
            self._chunks, self._ids = self._chunks[:half], self._ids[:half]
        input_indices = (
            pc.index_in(self._chunks, distinct_chunks).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct_chunks), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )

        misses = distinct_chunks.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._ids) + np.arange(len(misses))
        encoded = [
            to_binary_array(
                *self.encode_chunks(
                    misses[start : start + 10_000].cast("string").to_pylist()
                )
            )
            for start in range(0, len(misses), 10_000)
        ]
        self._chunks = pa.concat_arrays([self._chunks, misses])
        self._ids = pa.concat_arrays([self._ids, *encoded])
        return self._ids.take(cache_indices)


class LibraryEncoder(ChunkEncoder):
    """Encoder backed by the `tokenizers` library, without special tokens, truncation or padding."""

    def __init__(self, definition: str) -> None:
        super().__init__()
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self.n_ids = max(vocabulary.values()) + 1
        self._by_chunks = _is_standard_byte_level(json.loads(definition))
        self._n_bytes = np.zeros(self.n_ids, np.int64)
        self._n_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def encode(self, texts: pa.Array) -> TokenIds:
        if self._by_chunks:
            return super().encode(texts)
        return self._encode_each(texts.fill_null("").to_pylist())

    def encode_chunks(self, chunks: list[str]) -> TokenIds:
        # The library is faster on longer inputs, so concatenate chunks where the pre-tokenizer would
        # split anyway. The byte lengths of the tokens are then used to recover the chunk boundaries.
        merged_chunks = []
        for chunk in chunks:
            if (
                merged_chunks
                and len(merged_chunks[-1]) < 1000
                and chunk[0] == " "
                and chunk[1:2].isalpha()
            ):
                merged_chunks[-1] += chunk
            else:
                merged_chunks.append(chunk)
        ids = self._encode_each(merged_chunks).values
        _, chunk_offsets = to_byte_buffer(pa.array(chunks, pa.large_string()))
        return TokenIds(
            ids, np.searchsorted(lengths_to_offsets(self._n_bytes[ids]), chunk_offsets)
        )

    def _encode_each(self, texts: list[str]) -> TokenIds:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return flatten_ids([encoding.ids for encoding in encodings])


def flatten_ids(id_lists: list[list[int]]) -> TokenIds:
    """Flatten lists of token ids into a single array with offsets."""
    offsets = lengths_to_offsets(list(map(len, id_lists)))
    return TokenIds(
        np.fromiter(
            itertools.chain.from_iterable(id_lists), TOKEN_ID_DTYPE, offsets[-1]
        ),
        offsets,
    )


@functools.lru_cache(maxsize=1)
def worker_encoder[E: ChunkEncoder](
    make: Callable[[str], E], tokenizer: TokenizerFile
) -> E:
    """Return a cached encoder, reused by successive tasks of a job in the same worker process."""
    return make(tokenizer.definition.value)


def encode_batches(
    encoder: ChunkEncoder, batches: Batches
) -> Iterator[tuple[pa.RecordBatch, TokenIds]]:
    """Yield size-limited batches, each paired with the token ids of its `text` column."""
    for batch in split_batches_by_bytes(batches, _BATCH_BYTES):
        yield batch, encoder.encode(batch["text"])


def _is_standard_byte_level(definition: dict) -> bool:
    """Return whether a tokenizer is a lossless byte-level BPE with the standard pre-tokenizer."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    return (
        definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and set(ByteLevel.alphabet()) <= model["vocab"].keys()
        and all(is_plain_added_token(token) for token in definition["added_tokens"])
    )


def is_plain_added_token(token: dict) -> bool:
    """Return whether an added token is visible ASCII with no word-boundary or stripping options."""
    has_match_options = token["single_word"] or token["lstrip"] or token["rstrip"]
    return not has_match_options and all(
        "!" <= character <= "~" for character in token["content"]
    )
