"""Helpers for moving small, bounded data such as fitted values between the driver and Spark."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_COLLECT_ROWS = 1_000_000


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame backed by a local relation, so reading it needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def collect_bounded(
    df: DataFrame, description: str, limit: int = MAX_COLLECT_ROWS
) -> list[Row]:
    """Collect all rows, raising `ValueError` above `limit` rows to avoid a driver OOM."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(f"There are more than {limit:,} {description}")
    return rows
