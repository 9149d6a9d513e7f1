"""Lossless packing of feature rows into one row per run, at about a tenth of the size.

A packed row holds run-level columns as scalars and all other columns as arrays. Most of the bytes
would go to features derived from the run's demand, so such a value is stored as null when it can
be recomputed bit for bit. Otherwise, for example after a rejected week, it is stored explicitly.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, StructField, StructType

from shelfspan.columns import (
    ACTUALS,
    CATEGORICALS,
    FEATURES,
    FORECAST,
    FORECAST_CV,
    LABEL,
    PANEL_COLUMNS,
    RUN_KEY,
    STATUS,
    WEEK,
)
from shelfspan.functions.sql_text import quote_identifier, to_aliased_columns
from shelfspan.functions.stretches import find_group_offsets
from shelfspan.operators.features import (
    VOLATILITY_CAP,
    restore_derivable_values,
    nullify_derivable_values,
)

_RUN_LEVEL_COLUMNS = [
    *RUN_KEY,
    *CATEGORICALS,
    "domestic",
    "seasonal",
    "catalogue_count",
    "first_product_range_out",
    "start_runtime",
]
# These rarely change within a run, so their arrays are truncated after the last change.
_SLOWLY_CHANGING_COLUMNS = [
    "price",
    STATUS,
    LABEL,
    "n_product_out_flips",
    "last_product_out_flip_time",
    "rate_product_out_flips",
    "n_missing_runtimes",
    "first_week",
]
_DEMAND_COLUMNS = [FORECAST, ACTUALS]
_DEMAND_DERIVED_COLUMNS = {
    f"change_{FORECAST}": (FORECAST, "change"),
    FORECAST_CV: (FORECAST, "variation"),
    f"change_{ACTUALS}": (ACTUALS, "change"),
    "cv_actual_completed_sales": (ACTUALS, "variation"),
    "cumsum_actual_completed_sales": (ACTUALS, "total"),
}


def pack_runs(features: DataFrame) -> DataFrame:
    """Pack valid feature rows into one row per run, without a shuffle. See `unpack_runs`.

    The output is smallest when the input is grouped by run and in time order, as `add_features`
    returns it. A table that lacks any panel or feature column keeps one row per week.
    """
    sparse_df = nullify_derivable_values(features)
    if not {*PANEL_COLUMNS, *FEATURES} <= set(sparse_df.columns):
        return sparse_df
    fields = [
        (
            field
            if field.name in _RUN_LEVEL_COLUMNS
            else StructField(field.name, ArrayType(field.dataType))
        )
        for field in sparse_df.schema
    ]
    return sparse_df.mapInArrow(_pack_run_batches, StructType(fields))


def unpack_runs(packed_df: DataFrame) -> DataFrame:
    """Restore weekly feature rows from the output of `pack_runs` or `nullify_derivable_values`."""
    array_columns = [
        field.name
        for field in packed_df.schema
        if isinstance(field.dataType, ArrayType)
    ]
    if WEEK not in array_columns:
        return restore_derivable_values(packed_df)

    @arrow_udf("variation array<double>, total array<double>")
    def running_stats_udf(demand_arrays: pa.Array) -> pa.Array:
        bounds = np.append(0, np.cumsum(demand_arrays.value_lengths())).astype(np.int32)
        stats = _compute_running_stats(demand_arrays.flatten().to_numpy(), bounds)
        stat_names = ["variation", "total"]
        stat_arrays = [
            pa.ListArray.from_arrays(bounds, stats[name]) for name in stat_names
        ]
        return pa.StructArray.from_arrays(stat_arrays, stat_names)

    exprs = {name: quote_identifier(name) for name in packed_df.columns}
    for name in array_columns:
        exprs[name] += (
            f"[least(_at, size({name}) - 1)]"
            if name in _SLOWLY_CHANGING_COLUMNS
            else "[_at]"
        )
    for name, (demand_col, stat_name) in _DEMAND_DERIVED_COLUMNS.items():
        change_expr = f"{demand_col}[_at] - {demand_col}[greatest(_at - 1, 0)]"
        derived_expr = (
            change_expr if stat_name == "change" else f"_{demand_col}.{stat_name}[_at]"
        )
        exprs[name] = f"coalesce({exprs[name]}, {derived_expr})"
    runs_df = packed_df.withColumns(
        {
            f"_{demand_col}": running_stats_udf(demand_col)
            for demand_col in _DEMAND_COLUMNS
        }
    )
    weekly_df = runs_df.selectExpr("*", f"posexplode_outer({WEEK}) AS (_at, _week)")
    return restore_derivable_values(weekly_df.select(to_aliased_columns(exprs)))


def _pack_run_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bounds, packed_columns = (
            find_group_offsets(batch.select(_RUN_LEVEL_COLUMNS)),
            {},
        )
        stats = {
            demand_col: _compute_running_stats(batch[demand_col].to_numpy(), bounds)
            for demand_col in _DEMAND_COLUMNS
        }
        for name, values in zip(batch.column_names, batch.columns, strict=True):
            if name in _DEMAND_DERIVED_COLUMNS:
                original, (demand_col, stat_name) = (
                    values.to_numpy(),
                    _DEMAND_DERIVED_COLUMNS[name],
                )
                values = pa.array(
                    original,
                    mask=_to_bit_patterns(original)
                    == _to_bit_patterns(stats[demand_col][stat_name]),
                )
            if name in _RUN_LEVEL_COLUMNS:
                packed_columns[name] = values.take(bounds[:-1])
            else:
                packed_columns[name] = (
                    _trim_trailing_repeats
                    if name in _SLOWLY_CHANGING_COLUMNS
                    else _to_run_lists
                )(values, bounds)
        yield pa.record_batch(packed_columns)


def _to_run_lists(values: pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """Group values into one list per run, or null for a run whose values are all null."""
    has_values = np.logical_or.reduceat(np.asarray(values.is_valid()), bounds[:-1])
    run_lists = pa.ListArray.from_arrays(bounds, values)
    return (
        run_lists
        if has_values.all()
        else run_lists.take(pa.array(np.arange(len(run_lists)), mask=~has_values))
    )


def _trim_trailing_repeats(values: pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """Group values into one list per run, dropping trailing repeats of the last value."""
    bits = _to_bit_patterns(np.asarray(values))
    row_idx = np.arange(len(values))
    starts = bounds[:-1]
    last_change_idx = np.maximum(
        np.maximum.reduceat(row_idx * (bits != np.roll(bits, 1)), starts), starts
    )
    trimmed = values.filter(row_idx <= np.repeat(last_change_idx, np.diff(bounds)))
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(last_change_idx - starts + 1)), trimmed
    )


def _to_bit_patterns(values: np.ndarray) -> np.ndarray:
    """Reinterpret values as integers for bitwise comparison, which distinguishes -0.0 from 0.0."""
    return values.view(f"i{values.itemsize}")


@np.errstate(all="ignore")
def _compute_running_stats(
    values: np.ndarray, bounds: np.ndarray
) -> dict[str, np.ndarray]:
    """Compute each run's row-to-row change, running coefficient of variation and cumulative sum.

    Floating-point rounding matches Spark's window functions. Saved tables depend on bit-identical
    results, so only correctly rounded operations may be used.
    """
    total = values.copy()
    mean = values.copy()
    count = np.ones(len(values))
    change, m2 = np.zeros((2, len(values)))
    row_idx = bounds[:-1].astype(np.intp)
    ends = bounds[1:]
    for n in range(2, np.diff(bounds).max(initial=0) + 1):
        has_next = row_idx + 1 < ends
        prev_idx, ends = row_idx[has_next], ends[has_next]
        current = values[row_idx := prev_idx + 1]
        delta = current - mean[prev_idx]
        count[row_idx], total[row_idx], change[row_idx] = (
            n,
            total[prev_idx] + current,
            current - values[prev_idx],
        )
        mean[row_idx], m2[row_idx] = mean[prev_idx] + delta / n, m2[
            prev_idx
        ] + delta * (delta - delta / n)
    average = total / count
    stddev = np.sqrt(m2 / (count - 1))
    cv = np.where(
        (average > 0) & (stddev > 0), np.fmin(stddev / average, VOLATILITY_CAP), 0
    )
    return {"change": change, "variation": cv, "total": total}
