"""Streaming jobs on incoming data: deduplication, upserts and data quality monitoring."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfspan.columns import WEEK
from shelfspan.functions.numeric import finite_or_null
from shelfspan.functions.sql_text import any_of, to_aliased_columns
from shelfspan.operators.feed import week_version
from shelfspan.operators.panel import KEY_NOT_NULL, KEY_EXPRS
from shelfspan.operators.quality import filter_accepted, build_row_checks
from shelfspan.sources.csv_files import (
    WEEK_CSV_SCHEMA,
    split_texts_into_lines,
    parse_lines,
    select_rejected_lines,
)
from shelfspan.sources.keyed_table import KeyedTable
from shelfspan.streaming.runner import StreamingJob, start_job

# The UTC date, regardless of the session time zone.
_RECEIVED_DATE_EXPR = (
    "date_from_unix_date(int(floor(unix_seconds(received_at) / 86400)))"
)


def load_week_files(
    files: DataFrame, location: str, every: str | None = None
) -> StreamingJob:
    """Run `load_week_lines` on a stream in which each row holds the contents of one file."""
    return load_week_lines(split_texts_into_lines(files), location, every)


def load_week_lines(
    lines_df: DataFrame, location: str, every: str | None = None
) -> StreamingJob:
    """Deduplicate the rows of the weekly CSV files, counting the occurrences of each."""
    parsed_df = parse_lines(lines_df, WEEK_CSV_SCHEMA)
    key_cols = [name.lower() for name in WEEK_CSV_SCHEMA]
    agg_exprs = {"n_copies": "count(*)", "first_file_id": "min(file_id)"}
    state_df = (
        filter_accepted(parsed_df).groupBy(key_cols).agg(*to_aliased_columns(agg_exprs))
    )
    table = KeyedTable(lines_df.sparkSession, location, key_cols)
    return start_job(
        state_df, table.replace, table, every, select_rejected_lines(parsed_df)
    )


def upsert_feed(
    feed: DataFrame, location: str, every: str | None = None
) -> StreamingJob:
    """Upsert the latest version of each week, along with its version count."""
    numeric_cols = ("salepriceincvat", "forecastperweek", "actualsperweek")
    value_exprs = {
        "status": "status",
        **{name: finite_or_null(name) for name in numeric_cols},
    }
    history_aggs = {"n_versions": "count(*)", "first_received_at": "min(received_at)"}
    key_cols = ["productkey", "catedition", WEEK]
    latest_cols = [
        f"latest.{name}" for name in ("record_id", "received_at", *value_exprs)
    ]
    state_df = (
        _deduplicate_records(feed.filter(KEY_NOT_NULL))
        .selectExpr("*", f"{KEY_EXPRS[WEEK]} AS {WEEK}")
        .groupBy(key_cols)
        .agg(
            *to_aliased_columns(
                {"latest": f"max({week_version(value_exprs)})", **history_aggs}
            )
        )
        .selectExpr(*key_cols, *latest_cols, *history_aggs)
    )
    table = KeyedTable(feed.sparkSession, location, key_cols)
    null_key_df = feed.filter(f"NOT ({KEY_NOT_NULL})").selectExpr(
        "*", "'null_key' AS reason"
    )
    return start_job(state_df, table.replace, table, every, null_key_df)


def monitor_quality(
    feed: DataFrame, location: str, every: str | None = None
) -> StreamingJob:
    """Maintain daily counts of records with null, infinite and NaN values."""
    checks = build_row_checks(feed)
    flag_exprs = {
        "n_with_null": checks["missing"],
        "n_with_infinite": checks["infinite"],
        "n_with_nan": checks["not_a_number"],
        "n_clean": f"{any_of(checks.values())} IS NOT TRUE",
    }
    count_exprs = {
        "n_records": "count(*)",
        **{name: f"count_if({name})" for name in flag_exprs},
    }
    flagged_df = feed.select(
        "record_id",
        *to_aliased_columns({"received_date": _RECEIVED_DATE_EXPR, **flag_exprs}),
    )
    state_df = (
        _deduplicate_records(flagged_df)
        .groupBy("received_date")
        .agg(*to_aliased_columns(count_exprs))
    )
    table = KeyedTable(feed.sparkSession, location, ["received_date"])
    return start_job(state_df, table.replace, table, every)


def _deduplicate_records(feed: DataFrame) -> DataFrame:
    """Deduplicate a stream by `record_id`.

    On a stream, `dropDuplicates` shuffles every duplicate of a record to one task. To limit skew,
    each Arrow batch is deduplicated before the shuffle, which shrinks a hot key up to 10,000-fold.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch["record_id"], return_index=True)[1])

    return feed.mapInArrow(deduplicate_batches, feed.schema).dropDuplicates(
        ["record_id"]
    )
