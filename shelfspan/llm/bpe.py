"""Byte-pair encoding (BPE) using dynamic programming over prefixes, and the matching decoder.

Two tokens are compatible if BPE encodes their concatenation as exactly those two tokens. A token
sequence is the BPE encoding of its text if and only if all adjacent tokens are compatible (Berglund
and van der Merwe, 2023). Every prefix of a word therefore has a unique last token: the one that
ends there and is compatible with the last token of the preceding prefix. An Aho-Corasick automaton
finds the tokens that end at each position, and backtracking from the end of the word recovers its
token IDs. Merges are never replayed, and the running time is linear in the word length.
"""

import functools
import json
import math
import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from shelfspan.llm.arrays import (
    to_binary_array,
    split_batches_by_bytes,
    to_byte_buffer,
    to_list_array,
)
from shelfspan.llm.tasks import Batches, Columns, map_batches
from shelfspan.llm.token_ids import (
    TOKEN_ID_DTYPE,
    ChunkEncoder,
    TokenIds,
    TokenizerFile,
    encode_batches,
    flatten_ids,
    is_plain_added_token,
    worker_encoder,
)

# Code point offset applied to the last symbol of a word that has the end-of-word suffix.
_WORD_END_SHIFT = 0x400

# Bytes that map to themselves in a byte-level vocabulary. The remaining bytes map, in order, to
# code points starting at 256.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CODEPOINT_TO_BYTE = dict(
    enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)), start=256)
)


def encode_documents(
    documents: DataFrame, tokenizer_file: str, decoded: bool = False
) -> DataFrame:
    """Tokenize each `text` and return `doc_id`, `n_tokens`, `ids` and optionally `decoded`.

    Token IDs match the tokenizers library without special tokens, truncation or padding. Every row
    is encoded independently and in full, even if its `doc_id` is null or duplicated. Null or empty
    text yields no tokens. When occurrences of the same merge overlap, the leftmost is applied.
    Other columns are ignored, and empty input produces empty output.
    """
    tokenizer = TokenizerFile.load(documents.sparkSession, tokenizer_file)
    _require_supported(json.loads(tokenizer.definition.value))

    def encode(batches: Batches) -> Iterator[Columns]:
        codec = worker_encoder(BytePairCodec, tokenizer)
        for batch, ids in encode_batches(codec, batches):
            columns = batch["doc_id"], np.diff(ids.offsets), to_binary_array(*ids)
            yield (*columns, codec.decode(ids)) if decoded else columns

    schema = "doc_id bigint, n_tokens bigint, ids binary" + ", decoded string" * decoded
    return map_batches(documents.select("doc_id", "text"), encode, schema)


def decode_documents(encoded_df: DataFrame, tokenizer_file: str) -> DataFrame:
    """Decode `ids`, including special tokens, and return `doc_id` and `text`.

    Null `ids` decode to an empty string.
    """
    tokenizer = TokenizerFile.load(encoded_df.sparkSession, tokenizer_file)
    _require_supported(json.loads(tokenizer.definition.value))

    def decode(batches: Batches) -> Iterator[Columns]:
        codec = worker_encoder(BytePairCodec, tokenizer)
        for batch in split_batches_by_bytes(batches, 8 * 2**20, "ids"):
            data, offsets = to_byte_buffer(batch["ids"])
            yield batch["doc_id"], codec.decode(
                TokenIds(data.view(TOKEN_ID_DTYPE), offsets // TOKEN_ID_DTYPE.itemsize)
            )

    return map_batches(
        encoded_df.select("doc_id", "ids"), decode, "doc_id bigint, text string"
    )


class Vocabulary:
    """The tokens reachable through a list of merges, ranked with base symbols first, then by merge order."""

    def __init__(self, symbols: list[str], merges: list[tuple[str, str]]) -> None:
        self.tokens = list(symbols)
        self._n_symbols = len(symbols)
        self._parts: list[tuple[int, int] | None] = [None] * len(symbols)
        self._merged: dict[tuple[int, int], int] = {}
        ranks = {token: rank for rank, token in enumerate(symbols)}
        for left, right in merges:
            pair = ranks.get(left), ranks.get(right)
            # Skip unreachable merges: earlier merges prevent incompatible tokens from being adjacent.
            if None not in pair and self.compatible(*pair):
                self._merged[pair] = ranks[left + right] = len(self.tokens)
                self._parts.append(pair)
                self.tokens.append(left + right)

        self._automaton = ahocorasick.Automaton()
        for rank, token in enumerate(self.tokens):
            self._automaton.add_word(token, (rank, len(token)))
        self._automaton.make_automaton()
        self._known_compatible = functools.lru_cache(2**17)(self.compatible)

    def compatible(self, left: int, right: int) -> bool:
        """Return whether BPE encodes the concatenation of two tokens as those same tokens.

        Undoes their merges in reverse order, checking for a merge across the token boundary that
        would have taken priority.
        """
        rank_limit = math.inf
        while self._merged.get((left, right), math.inf) >= rank_limit:
            if max(left, right) < self._n_symbols:
                return True
            if left > right:
                rank_limit, left = left, self._parts[left][1]
            else:
                rank_limit = right + 1
                right = self._parts[right][0]
        return False

    def encode(self, word: str) -> list[int]:
        """Encode a word as a list of token ranks."""
        is_compatible = self._known_compatible
        last_token: list[int | None] = [None] * len(word)
        for end, (token, length) in self._automaton.iter(word):
            if last_token[end] is None and (
                length > end or is_compatible(last_token[end - length], token)
            ):
                last_token[end] = token
        ranks, end = [], len(word) - 1
        while end >= 0:
            ranks.append(last_token[end])
            end -= len(self.tokens[last_token[end]])
        return ranks[::-1]


class BytePairCodec(ChunkEncoder):
    """A byte-level BPE tokenizer that uses the tokenizers library only to normalise and pre-tokenize."""

    def __init__(self, definition: str) -> None:
        super().__init__()
        config = json.loads(definition)
        model = config["model"]
        preprocessor = Tokenizer.from_str(
            json.dumps(config | {"model": {"vocab": {}, "merges": []}})
        )
        self._normalize = (
            preprocessor.normalizer.normalize_str if preprocessor.normalizer else str
        )
        self._split_words = preprocessor.pre_tokenizer.pre_tokenize_str
        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        added_pattern = "|".join(
            map(re.escape, sorted(self._added, key=len, reverse=True))
        )
        self._split_added = re.compile(f"({added_pattern or '(?!)'})").split

        self._suffix = model.get("end_of_word_suffix") or ""
        token_to_id = {
            self._symbols(token): token_id for token, token_id in model["vocab"].items()
        }
        merges = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self._vocabulary = Vocabulary(
            [token for token in token_to_id if len(token) == 1],
            [(left, self._symbols(right)) for left, right in merges],
        )
        self._id_of = [token_to_id[token] for token in self._vocabulary.tokens]
        self._word_ids = functools.lru_cache(2**17)(self._encode_word)

        self._to_bytes = config["decoder"] is not None
        id_to_token = {
            token_id: token
            for token, token_id in (model["vocab"] | self._added).items()
        }
        self._spellings = pa.array(
            [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)]
        )

    def encode_chunks(self, chunks: list[str]) -> TokenIds:
        return flatten_ids([self._encode_chunk(chunk) for chunk in chunks])

    def decode(self, ids: TokenIds) -> pa.Array:
        """Decode token ID lists to text. Tokens are joined with spaces if there is no decoder."""
        tokens = to_list_array(self._spellings.take(ids.values), ids.offsets)
        if not self._to_bytes:
            return pc.binary_join(tokens, " ")
        latin1_texts = (
            text.as_py().translate(_CODEPOINT_TO_BYTE)
            for text in pc.binary_join(tokens, "")
        )
        texts = [
            text.encode("latin-1").decode(errors="replace") for text in latin1_texts
        ]
        return pa.array(texts, pa.string())

    def _encode_chunk(self, chunk: str) -> list[int]:
        ids = []
        for part in self._split_added(chunk):
            if part in self._added:
                ids.append(self._added[part])
            else:
                for word, _ in self._split_words(self._normalize(part)):
                    ids += self._word_ids(word)
        return ids

    def _encode_word(self, word: str) -> tuple[int, ...]:
        ranks = self._vocabulary.encode(self._symbols(word + self._suffix))
        return tuple(map(self._id_of.__getitem__, ranks))

    def _symbols(self, token: str) -> str:
        """Return the token with one character per symbol, encoding any end-of-word suffix in the last."""
        if not (self._suffix and token.endswith(self._suffix, 1)):
            return token
        token = token.removesuffix(self._suffix)
        return token[:-1] + chr(ord(token[-1]) + _WORD_END_SHIFT)


def _require_supported(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    *word_splitters, last_step = pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    suffixes = {"", model.get("end_of_word_suffix") or ""}
    added_tokens = config["added_tokens"]
    is_supported = (
        model.get("type") == "BPE"
        and not any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        )
        and last_step.get("type") == "ByteLevel"
        and not last_step["add_prefix_space"]
        and (last_step.get("use_regex", True) or word_splitters)
        and all(step.get("behavior") == "Removed" for step in word_splitters)
        and all(
            char + suffix in model["vocab"]
            for char in ByteLevel.alphabet()
            for suffix in suffixes
        )
        and (config["decoder"] or last_step)["type"] == "ByteLevel"
        and all(map(is_plain_added_token, added_tokens))
        and not (
            config["normalizer"] and any(token["normalized"] for token in added_tokens)
        )
    )
    if not is_supported:
        raise ValueError(
            "Only byte-level BPE that splits words at white space is supported"
        )
