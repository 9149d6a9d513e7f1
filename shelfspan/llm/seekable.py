"""Read and write token id files in the Zstandard seekable format, with one frame per document.

    one frame per document    token ids as 2- or 4-byte little-endian integers
    skippable frame           document list: token id width, then doc ids in ascending order
    skippable frame           seek table: compressed size, raw size and checksum of each frame above

Any Zstandard tool can decompress a file to the flat sequence of its token ids. The seek table lets
a reader fetch and decompress only the documents it needs.
"""

import struct
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

from shelfspan.llm.arrays import lengths_to_offsets

# Magic numbers and struct layouts of the seekable format, plus the document list's magic number.
SEEK_TABLE_MAGIC = 0x184D2A5E
FOOTER_MAGIC = 0x8F92EAB1
CHECKSUM_FLAG = 0x80
DOCUMENT_LIST_MAGIC = 0x184D2A50
_SKIPPABLE_HEADER = struct.Struct("<II")
_SEEK_TABLE_ENTRY = struct.Struct("<III")
_FOOTER = struct.Struct("<IBI")
# Document list header: the token id width and a checksum of the doc ids that follow.
_LIST_HEADER = struct.Struct("<II")


class CorruptFileError(ValueError):
    """Raised when a token file is truncated or fails checksum validation."""


class FrameWriter:
    """Appends documents to a stream; `finish` writes the document list and seek table."""

    def __init__(self, stream: BinaryIO, id_bytes: int, level: int) -> None:
        self._stream = stream
        self._dtype = np.dtype(f"<u{id_bytes}")
        self._compressor = zstandard.ZstdCompressor(level)
        self._entries = bytearray()
        self.doc_ids: list[int] = []
        self.n_tokens = 0

    def add(self, doc_id: int, token_ids: np.ndarray) -> None:
        content = token_ids.astype(self._dtype).tobytes()
        self._write_frame(self._compressor.compress(content), content)
        self.doc_ids.append(doc_id)
        self.n_tokens += len(token_ids)

    def finish(self) -> None:
        doc_ids = np.array(self.doc_ids, "<i8").tobytes()
        doc_list = _LIST_HEADER.pack(self._dtype.itemsize, _checksum(doc_ids)) + doc_ids
        self._write_frame(_build_skippable_frame(DOCUMENT_LIST_MAGIC, doc_list), b"")
        footer = _FOOTER.pack(len(self.doc_ids) + 1, CHECKSUM_FLAG, FOOTER_MAGIC)
        self._stream.write(
            _build_skippable_frame(SEEK_TABLE_MAGIC, bytes(self._entries) + footer)
        )

    def _write_frame(self, frame: bytes, content: bytes) -> None:
        self._stream.write(frame)
        self._entries += _SEEK_TABLE_ENTRY.pack(
            len(frame), len(content), _checksum(content)
        )


class FrameReader:
    """Random-access reader for a token file. `starts` holds each document's token offset."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        n_frames, flags, magic = _FOOTER.unpack(
            self._read(file.size() - _FOOTER.size, file.size())
        )
        if (flags, magic) != (CHECKSUM_FLAG, FOOTER_MAGIC):
            raise CorruptFileError("The file does not end with a seek table")
        table_end = file.size() - _FOOTER.size
        seek_table = self._read(
            table_end - n_frames * _SEEK_TABLE_ENTRY.size, table_end
        )
        compressed_sizes, raw_sizes, self._checksums = (
            np.frombuffer(seek_table, "<u4").reshape(-1, 3).T
        )
        self._offsets = lengths_to_offsets(compressed_sizes)
        if self._offsets[-1] + _SKIPPABLE_HEADER.size + len(seek_table) != table_end:
            raise CorruptFileError("The seek table does not match the size of the file")

        doc_list = self._read(*self._offsets[-2:])[_SKIPPABLE_HEADER.size :]
        id_bytes, checksum = _LIST_HEADER.unpack_from(doc_list)
        if checksum != _checksum(doc_list[_LIST_HEADER.size :]) or id_bytes not in (
            2,
            4,
        ):
            raise CorruptFileError("The list of documents does not match its checksum")
        self._dtype = np.dtype(f"<u{id_bytes}")
        self._decompressor = zstandard.ZstdDecompressor()
        self.doc_ids = np.frombuffer(doc_list, "<i8", offset=_LIST_HEADER.size)
        self.starts = lengths_to_offsets(raw_sizes[:-1] // id_bytes)

    def read(self, start_index: int, end_index: int) -> np.ndarray:
        """Read the token ids of the documents in [start_index, end_index) in a single request."""
        offsets = (
            self._offsets[start_index : end_index + 1] - self._offsets[start_index]
        ).tolist()
        frames = self._read(self._offsets[start_index], self._offsets[end_index])
        contents = []
        for index, start, stop in zip(
            range(start_index, end_index), offsets, offsets[1:]
        ):
            try:
                content = self._decompressor.decompress(frames[start:stop])
            except zstandard.ZstdError:
                content = None
            if content is None or _checksum(content) != self._checksums[index]:
                raise CorruptFileError(
                    f"The frame of document {self.doc_ids[index]} is damaged"
                )
            contents.append(content)
        return np.frombuffer(b"".join(contents), self._dtype)

    def _read(self, start: int, end: int) -> bytes:
        if start < 0:
            raise CorruptFileError("The file is too short")
        return self._file.read_at(int(end - start), int(start))


def _build_skippable_frame(magic: int, content: bytes) -> bytes:
    return _SKIPPABLE_HEADER.pack(magic, len(content)) + content


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF
