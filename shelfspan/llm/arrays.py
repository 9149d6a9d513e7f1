"""NumPy and Arrow helpers for working on many texts or lists at once inside a task."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers, one to one."""
    mixed = values.astype(np.uint64)
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Where each of some consecutive lists starts, and where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """For each element of consecutive lists, the number of its list."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The ranges from each start with each length, laid end to end."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Offsets of the runs of neighbouring rows that are equal in all columns."""
    edges = np.ones(len(columns[0]) + 1, bool)
    edges[1:-1] = columns[0][1:] != columns[0][:-1]
    for column in columns[1:]:
        edges[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(edges)


def reduce_lists(
    operation: np.ufunc,
    values: np.ndarray,
    offsets: np.ndarray,
    dtype: type | None = None,
) -> np.ndarray:
    """Reduce each of some consecutive lists; an empty list gives 0."""
    result = np.zeros(len(offsets) - 1, dtype or values.dtype)
    filled = offsets[:-1] < offsets[1:]
    result[filled] = operation.reduceat(
        values, offsets[:-1][filled], dtype=result.dtype
    )
    return result


def sum_by_key(keys: np.ndarray, *columns: np.ndarray) -> list[np.ndarray]:
    """The distinct keys in ascending order, and the sums of each column for them."""
    order = np.argsort(keys)
    keys = keys[order]
    offsets = find_run_offsets(keys)
    sums = [
        reduce_lists(np.add, column[order], offsets, np.int64) for column in columns
    ]
    return [keys[offsets[:-1]], *sums]


def lookup_sorted(
    sorted_keys: np.ndarray, values: np.ndarray, wanted: np.ndarray
) -> np.ndarray:
    """The value of each wanted key, or 0 where there is none."""
    found = np.zeros((len(wanted), *values.shape[1:]), values.dtype)
    if len(sorted_keys):
        order = np.argsort(wanted)  # Ascending searches stay in the processor's cache.
        wanted = wanted[order]
        places = np.minimum(np.searchsorted(sorted_keys, wanted), len(sorted_keys) - 1)
        present = sorted_keys[places] == wanted
        found[order[present]] = values[places[present]]
    return found


def count_pairwise_overlaps(
    owners: np.ndarray, items: np.ndarray, n_sets: int
) -> np.ndarray:
    """How many items each two different sets share, given a row for each item of each set."""
    order = np.argsort(items)
    holders = np.diff(find_run_offsets(items[order]))
    owners = owners[order][np.repeat(holders > 1, holders)]
    offsets = lengths_to_offsets(holders[holders > 1])
    shared = np.zeros((n_sets, n_sets), np.int32)
    step = 2**21 // max(n_sets, 1)
    for first in range(0, len(offsets) - 1, step):
        part = offsets[first : first + step + 1]
        incidence = np.zeros((n_sets, len(part) - 1), np.float32)
        incidence[owners[part[0] : part[-1]], offsets_to_parent_indices(part)] = 1
        shared += (incidence @ incidence.T).astype(np.int32)
    return shared


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut consecutive items into slices that exceed `limit` by less than their last item."""
    offsets = find_run_offsets(lengths_to_offsets(sizes)[:-1] // limit).tolist()
    return map(slice, offsets[:-1], offsets[1:])


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], limit: int, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each has about `limit` bytes of a column at most, or one longer value."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for part in slice_by_size(sizes, limit):
            yield batch[part]


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], n_rows: int
) -> Iterator[pa.RecordBatch]:
    """Put batches of short rows together until they have `n_rows` rows."""
    waiting = []
    for batch in batches:
        waiting.append(batch)
        if sum(map(len, waiting)) >= n_rows:
            yield pa.concat_batches(waiting)
            waiting = []
    if waiting:
        yield pa.concat_batches(waiting)


def align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Recut batches that are sorted by `keys` between groups; also gives the groups' offsets."""
    waiting = None
    for batch in batches:
        batch = batch if waiting is None else pa.concat_batches([waiting, batch])
        offsets = find_run_offsets(*(batch[key].to_numpy() for key in keys))
        if len(offsets) > 2:
            yield batch[: offsets[-2]], offsets[:-1]
        waiting = batch[offsets[-2] :] if len(batch) else None
    if waiting is not None:
        yield waiting, np.array([0, len(waiting)])


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of strings or binaries laid end to end, and their offsets. Null is empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The bytes of each of some consecutive lists as one Arrow value, without copying them."""
    byte_offsets = offsets.astype(np.int64) * values.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Consecutive lists as an Arrow array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def read_integers(
    data: np.ndarray, places: np.ndarray | slice, n_bytes: np.ndarray | int
) -> np.ndarray:
    """The little-endian integers of `n_bytes` bytes, eight at most, that start at `places`."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    overlapping = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    return overlapping[places] & _LOW_BYTE_MASKS[np.minimum(n_bytes, 8)]


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A 64-bit hash of all the bytes of each span."""

    def terms(places: np.ndarray, left: np.ndarray) -> np.ndarray:
        return mix64(
            read_integers(data, places, left) + left.astype(np.uint64) * GOLDEN_GAMMA
        )

    hashes = terms(starts, lengths)
    longer = np.flatnonzero(lengths > 8)
    n_more = (lengths[longer] - 1) // 8
    spans = np.repeat(longer, n_more)
    skipped = 8 * concat_ranges(1, n_more)
    more = terms(starts[spans] + skipped, lengths[spans] - skipped)
    hashes[longer] += reduce_lists(np.add, more, lengths_to_offsets(n_more))
    return hashes
