"""Pack encoded rows for transfer to NumPy, keeping only what is needed to bin them by threshold.

Most features are flags or indicators with a single threshold and are packed as one bit each.
Features with no threshold are omitted. Each row is a single array because Spark's serialisation
overhead is much higher per field than per array element.
"""

from collections.abc import Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import expr

from shelfspan.functions.sql_text import double, quote_identifier, without_codegen

PACKED_INPUTS_COL = "cut_inputs"
# Number of integer bits that a single-precision float represents exactly.
_WORD_BITS = 24


def pack_inputs(inputs: Sequence[str], thresholds: Sequence[np.ndarray]) -> Column:
    """Build the array column for `unpack_bins`. Values are float32, as in the feature vector."""
    value_exprs = [f"float({quote_identifier(name)})" for name in inputs]
    words, numeric_indices = _plan_bit_fields(thresholds)

    def bit_sql(bit_pos: int, feature_idx: int) -> str:
        return f"if(double({value_exprs[feature_idx]}) > {double(thresholds[feature_idx][0])}, {1 << bit_pos}, 0)"

    fields = [
        " | ".join(
            [without_codegen("0"), *(bit_sql(*item) for item in enumerate(words[0]))]
        )
    ]
    fields += [
        " | ".join(bit_sql(*item) for item in enumerate(word)) for word in words[1:]
    ]
    fields += [value_exprs[feature_idx] for feature_idx in numeric_indices]
    return expr(f"array({', '.join(f'float({sql})' for sql in fields)})")


def unpack_bins(
    thresholds: Sequence[np.ndarray], packed_rows: pa.ListArray
) -> np.ndarray:
    """Return the bin index (the number of thresholds below the value) by feature and row."""
    words, numeric_indices = _plan_bit_fields(thresholds)
    fields = (
        packed_rows.flatten()
        .to_numpy()
        .reshape(len(packed_rows), len(words) + len(numeric_indices))
        .T
    )
    bins = np.zeros(
        (len(thresholds), len(packed_rows)),
        np.min_scalar_type(max(map(len, thresholds))),
    )
    for word, bits in zip(words, fields[: len(words)].astype(np.int32, order="C")):
        for bit_pos, feature_idx in enumerate(word):
            bins[feature_idx] = bits >> bit_pos & 1
    for feature_idx, values in zip(numeric_indices, fields[len(words) :], strict=True):
        bins[feature_idx] = np.searchsorted(thresholds[feature_idx], values)
    return bins


def _plan_bit_fields(
    thresholds: Sequence[np.ndarray],
) -> tuple[list[tuple[int, ...]], list[int]]:
    """Return the feature indices in each packed word (at least one word) and those left unpacked."""
    flag_indices = [
        i for i, cut_points in enumerate(thresholds) if len(cut_points) == 1
    ]
    numeric_indices = [
        i for i, cut_points in enumerate(thresholds) if len(cut_points) > 1
    ]
    return list(batched(flag_indices, _WORD_BITS)) or [()], numeric_indices
