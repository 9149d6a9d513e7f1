"""Schemas and readers for the input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfspan.sources.builds import Build
from shelfspan.sources.storage import StoragePath

_WEEK_SCHEMA = (
    "productkey bigint, catedition bigint, springsummer boolean, weeksout bigint, status string,"
    " salepriceincvat double, forecastperweek double, actualsperweek double"
)
FILE_SCHEMA = "file_id bigint, file_name string, csv_text string"

SCHEMAS = {
    "product_details": (
        "productkey bigint, supplier bigint, hierarchylevel1 bigint, hierarchylevel2 bigint,"
        " diordom string, seasonal boolean"
    ),
    "catalogue_weeks": f"{_WEEK_SCHEMA}, discontinuedtf boolean",
    "week_feed": f"record_id bigint, received_at timestamp_ltz, {_WEEK_SCHEMA}",
    "range_decisions": (
        "decision_id bigint, decided_at timestamp_ltz, productkey bigint, catedition bigint,"
        " discontinuedtf boolean"
    ),
    "product_files": FILE_SCHEMA,
    "week_files": FILE_SCHEMA,
}

# Streams process a backlog in micro-batches of about this size, so a restart repeats little work.
BATCH_BYTES = 64 * 2**30


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, falling back to the table published by the ingest job."""
    path = StoragePath(spark, data_dir) / f"{name}.parquet"
    if not path.exists() and (build := Build.find(spark, data_dir)):
        return build.read(name).to(StructType.fromDDL(SCHEMAS[name]))
    return spark.read.schema(SCHEMAS[name]).parquet(path.uri)


def read_history(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the labelled weeks and the product details."""
    return (
        read_table(spark, data_dir, "catalogue_weeks"),
        read_table(spark, data_dir, "product_details"),
    )


def read_feed(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the new, unlabelled weeks and the product details."""
    return read_table(spark, data_dir, "week_feed"), read_table(
        spark, data_dir, "product_details"
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Read a table as a stream of incoming Parquet files."""
    folder = StoragePath(spark, data_dir)
    file_name = f"{name}.parquet"
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    # The file stream source requires a folder or a glob, so use a glob for a single-file table.
    source = (
        folder / f"{{{file_name}}}"
        if (folder / file_name).is_file()
        else folder / file_name
    )
    return reader.parquet(source.uri)
