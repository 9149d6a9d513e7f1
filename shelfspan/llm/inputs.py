"""Input helpers shared by the operators: deduplication by key and duplicate detection."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    isnotnull,
    lit,
    max_by,
    octet_length,
    struct,
    to_json,
    xxhash64,
)

from shelfspan.llm.tasks import materialize
from shelfspan.llm.words import NUM_LSH_KEYS

MAX_BROADCAST_IDS = 2_000_000


class KeyedTable(NamedTuple):
    """A DataFrame with exactly one row per key, along with its row count and total size."""

    rows: DataFrame
    n_rows: int
    size: int


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def quote_column_name(name: str) -> str:
    """Quote a column name with backticks so that Spark treats special characters literally."""
    return "`" + name.replace("`", "``") + "`"


def deduplicate_by_key(
    df: DataFrame, key: str, *value_cols: str, size: Column | None = None
) -> KeyedTable:
    """Select an integer key and the given value columns, keeping one row per key.

    Rows with a null key are dropped. Among rows with the same key, the one with the greatest value
    in the first value column is kept. Value columns are shuffled only if there are duplicate keys.
    The total size is the sum of the maximum `size` for each key.
    """
    value_cols = [quote_column_name(name) for name in value_cols]
    rows = df.select(col(key).cast("bigint").alias(key), *value_cols).filter(
        isnotnull(key)
    )
    key_stats = rows.groupBy(key).agg(
        count("*").alias("n"), F.max(lit(0) if size is None else size).alias("size")
    )
    n_keys, max_rows_per_key, total_size = key_stats.agg(
        count("*"), F.max("n"), F.sum("size")
    ).first()
    if n_keys and max_rows_per_key > 1:
        # Break ties on the first value column with a row hash, since not all types are orderable.
        row = struct(*value_cols)
        max_row = max_by(row, struct(value_cols[0], xxhash64(to_json(row)))).alias(
            "row"
        )
        rows = materialize(
            rows.groupBy(key).agg(max_row).select(key, "row.*"), "identified"
        )
    return KeyedTable(rows, n_keys, total_size or 0)


def deduplicate_by_doc_id(
    documents: DataFrame, all_columns: bool = False
) -> KeyedTable:
    """Return one row per `doc_id` with its `text`, or with all columns. Size is in bytes of text."""
    output_cols = documents.columns if all_columns else ["doc_id", "text"]
    extra_cols = [name for name in output_cols if name not in ("doc_id", "text")]
    corpus = deduplicate_by_key(
        documents, "doc_id", "text", *extra_cols, size=octet_length("text")
    )
    return corpus._replace(
        rows=corpus.rows.select([quote_column_name(name) for name in output_cols])
    )


def filter_by_verdict(documents: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Deduplicate documents by `doc_id` and drop those whose verdict has `kept` set to false.

    All columns are preserved. The anti join shuffles the text only if more than `MAX_BROADCAST_IDS`
    documents are dropped.
    """
    extra_cols = [name for name in documents.columns if name not in ("doc_id", "text")]
    rows = deduplicate_by_key(documents, "doc_id", "text", *extra_cols).rows
    dropped_ids = verdicts.filter("NOT kept").select("doc_id")
    can_broadcast = dropped_ids.count() <= MAX_BROADCAST_IDS
    filtered_df = rows.join(
        broadcast(dropped_ids) if can_broadcast else dropped_ids, "doc_id", "left_anti"
    )
    return filtered_df.select([quote_column_name(name) for name in documents.columns])


def find_exact_duplicates(
    df: DataFrame, content_col: str, order_by: Column
) -> DataFrame:
    """Return rows whose `content_col` duplicates that of an earlier row, ordered by `order_by`.

    Adds `first`, the `order_by` value of the first occurrence. First occurrences are found by an
    aggregation with a map-side combine. They are materialized so that Spark knows their size and
    can either broadcast them or split the skewed partitions of a large group.
    """
    groups = df.groupBy(content_col).agg(
        F.min(order_by).alias("first"), count("*").alias("n")
    )
    first_occurrences = materialize(groups.filter("n > 1").drop("n"), "first-copies")
    return df.join(first_occurrences, content_col).filter(order_by != col("first"))


def deduplicate_by_family(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Return `doc_id` and `extra_cols` for documents that share no LSH key with a lower `doc_id`.

    The LSH keys are read from `family`. Fitting on this subset prevents a text with thousands of
    near duplicates from dominating the result.
    """
    row = struct("doc_id", *extra_cols).alias("row")
    exploded_df = df.select(explode("family").alias("key"), row)
    first_in_bucket_counts = (
        exploded_df.groupBy("key").agg(F.min("row").alias("row")).groupBy("row").count()
    )
    return first_in_bucket_counts.filter(col("count") == NUM_LSH_KEYS).select("row.*")
