"""Ranks and running sums over groups of any size.

A plain window function processes each group in a single task, and one catalogue can hold a third
of the data. To avoid this skew, rows are range-partitioned into equally sized partitions. Each
partition is processed independently and then offset by the totals of the preceding partitions.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, spark_partition_id, struct, zeroifnull

from shelfspan.sources.scratch import checkpoint, stage
from shelfspan.sources.small import collect_bounded

# Spark pads part-file numbers to five digits, so only this many files sort correctly by name.
MAX_ORDERED_FILES = 100_000


def add_running_sums(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    sums: Mapping[str, Column | str],
) -> DataFrame:
    """Add a running sum per group for each entry in `sums`, and the group total as `<name>_total`.

    `order_cols` must have no ties within a group. Summing the literal 1 produces a rank.
    """
    # Range boundaries are sampled, so stage the result to give both uses below the same partitions.
    partitioned_df = stage(
        df.repartitionByRange(*group_cols, *order_cols).withColumn(
            "_slice", struct(*group_cols, spark_partition_id().alias("_number"))
        ),
        "slices",
    )
    group_window = Window.partitionBy(*(f"_slice.{name}" for name in group_cols))
    preceding_window = group_window.orderBy("_slice._number").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets_df = (
        partitioned_df.groupBy("_slice")
        .agg(*(F.sum(value).alias(name) for name, value in sums.items()))
        .select(
            "_slice",
            *(
                F.sum(name).over(preceding_window).alias(f"_{name}_before")
                for name in sums
            ),
            *(F.sum(name).over(group_window).alias(f"{name}_total") for name in sums),
        )
    )
    running_window = (
        Window.partitionBy("_slice")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_sums_df = partitioned_df.withColumns(
        {name: F.sum(value).over(running_window) for name, value in sums.items()}
    )
    return local_sums_df.join(offsets_df, "_slice").select(
        *df.columns,
        *(
            (zeroifnull(name) + zeroifnull(f"_{name}_before")).alias(name)
            for name in sums
        ),
        *(f"{name}_total" for name in sums),
    )


def sort_with_row_numbers(
    df: DataFrame, order_cols: Sequence[Column | str], min_partitions: int = 1
) -> DataFrame:
    """Sort a DataFrame and add a 1-based `row_position` column, using a single shuffle.

    If the result is written directly, its file names follow the sort order. `min_partitions`
    overrides the session's shuffle partition count for data that is known to need more.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if min_partitions <= n_partitions <= MAX_ORDERED_FILES:
        sorted_df = df.orderBy(*order_cols)
    else:
        n_partitions = min(max(n_partitions, min_partitions), MAX_ORDERED_FILES)
        sorted_df = df.repartitionByRange(
            n_partitions, *order_cols
        ).sortWithinPartitions(*order_cols)
    # The lower 33 bits of `monotonically_increasing_id` hold the row index within the partition.
    indexed_df = checkpoint(sorted_df).selectExpr(
        "*",
        "spark_partition_id() AS _slice",
        f"monotonically_increasing_id() % {2**33} AS _index",
    )
    partition_sizes = dict(
        collect_bounded(
            indexed_df.groupBy("_slice").count(), "partitions", MAX_ORDERED_FILES
        )
    )
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=1,
    )
    offset_expr = f"array({', '.join(f'{offset}L' for offset in offsets)})[_slice]"
    return indexed_df.select(
        *df.columns, expr(f"{offset_expr} + _index AS row_position")
    )
