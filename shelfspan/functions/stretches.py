"""Group consecutive rows of an Arrow batch that share a key.

Feature rows are stored clustered by run. Collapsing each contiguous group into one row of lists
within the task means Spark sorts and shuffles one row per run instead of one per week. The input
need not be sorted: a key may span several groups, which a downstream aggregation merges.
"""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def find_group_offsets(keys: pa.RecordBatch) -> np.ndarray:
    """Return group start offsets, then the row count. A row with a null key is its own group."""
    is_boundary = np.zeros(len(keys) + 1, bool)
    is_boundary[[0, -1]] = True
    for key in keys.columns:
        is_boundary[1:-1] |= np.asarray(pc.not_equal(key[1:], key[:-1]).fill_null(True))
    return np.flatnonzero(is_boundary).astype(np.int32)


def collect_by_group(
    keys: pa.RecordBatch, values: Mapping[str, pa.Array], per_row: int = 1
) -> pa.RecordBatch:
    """Collect `values` into lists per contiguous key group, given `per_row` values per row."""
    offsets = find_group_offsets(keys)
    grouped = keys.take(offsets[:-1])
    for name, column in values.items():
        grouped = grouped.append_column(
            name, pa.ListArray.from_arrays(offsets * per_row, column)
        )
    return grouped
