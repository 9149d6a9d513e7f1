"""Streaming jobs must match the batch SQL result, however their input is split into micro-batches."""

import random
from pathlib import Path

import pytest

from shelfspan.plans.sql import load_statement
from shelfspan.sources.csv_files import stream_folder_lines
from shelfspan.sources.tables import stream_table
from shelfspan.streaming import deliveries, open_runs
from tests.comparing import assert_same_table, collect_sorted_rows, run_sql, settings
from tests.inputs import make_decision_row, append_table_file, record, read_table_rows

JOBS = {
    "stream_week_csv": (deliveries.load_week_files, ["week_files"]),
    "stream_feed_upsert": (deliveries.upsert_feed, ["week_feed"]),
    "stream_quality_monitor": (deliveries.monitor_quality, ["week_feed"]),
    "stream_run_features": (open_runs.track_run_features, ["week_feed"]),
    "stream_flip_alerts": (open_runs.track_flip_alerts, ["week_feed"]),
    "stream_status_outcomes": (
        open_runs.track_status_outcomes,
        ["week_feed", "range_decisions"],
    ),
}
QUARANTINE_SQL = {
    "stream_week_csv": f"FROM ({load_statement('week_lines')}) WHERE verdict <> 'accepted'",
    "stream_feed_upsert": "FROM week_feed WHERE productkey + catedition + weeksout IS NULL",
}


@pytest.fixture(autouse=True)
def few_partitions_far_from_utc(spark):
    conf = {
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    with settings(spark, conf):
        yield


def start(spark, job_name, data_dir: Path, **options):
    start_job, tables = JOBS[job_name]
    streams = [
        stream_table(spark, str(data_dir), table, batch_bytes=1) for table in tables
    ]
    return start_job(*streams, str(data_dir / "out"), **options)


def test_running_job_emits_updates_and_retracts_alert(spark, tmp_path):
    steps = [
        ([record(1, 0, 1, 90, 5), record(2, 0, 1, 90, 3, status="RO")], [(3, 5)]),
        ([record(3, 1, 1, 90, 4, status=None)], [(4, 5)]),
        ([record(4, 2, 1, 90, 4), record(5, 2, 1, 90, 3)], []),
        ([record(6, 1, 1, 90, 3, status="RO")], []),
    ]
    (tmp_path / "week_feed.parquet").mkdir()
    job = start(spark, "stream_flip_alerts", tmp_path, every="100 milliseconds")
    try:
        for batch, expected_alerts in steps:
            append_table_file(tmp_path, "week_feed", batch)
            job.queries[0].processAllAvailable()
            assert (
                collect_sorted_rows(job.table.read(), "weeks_out", "previous_weeks_out")
                == expected_alerts
            )
    finally:
        job.stop()


def test_decision_can_arrive_before_feed_record_and_be_superseded(spark, tmp_path):
    steps = [
        ("range_decisions", make_decision_row(1, 0, 1, 90, True), []),
        ("week_feed", record(1, 5, 1, 90, 3), [(90, 3, 1, 0, 1, 0)]),
        (
            "range_decisions",
            make_decision_row(2, 9, 1, 90, False),
            [(90, 3, 1, 0, 0, 1)],
        ),
    ]
    (tmp_path / "week_feed.parquet").mkdir()
    for table, row, expected_counts in steps:
        append_table_file(tmp_path, table, [row])
        assert (
            collect_sorted_rows(
                start(spark, "stream_status_outcomes", tmp_path).finish()
            )
            == expected_counts
        )


def test_redelivered_file_increments_copy_count_without_adding_rows(
    spark, small_data, tmp_path
):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    for delivery_number in (1, 2):
        for row in read_table_rows(small_data, "week_files"):
            (landing_dir / f"{delivery_number}-{row['file_id']}.csv").write_bytes(
                row["csv_text"].encode()
            )
        job = deliveries.load_week_lines(
            stream_folder_lines(spark, str(landing_dir)), str(tmp_path / "out")
        )
        expected_sql = f"""SELECT * EXCLUDE (first_file_id) REPLACE ({delivery_number} * n_copies AS n_copies)
            FROM ({load_statement("stream_week_csv")})"""
        assert_same_table(
            job.finish().drop("first_file_id"), run_sql(expected_sql, small_data)
        )


def test_large_streamed_file_is_split_and_each_partition_gets_header(spark, tmp_path):
    landing_dir = tmp_path / "landing place"
    header = 'key,"a, b"'
    landing_dir.mkdir()
    body = [header if number == 5000 else f"{number},x" for number in range(10_000)]
    text = "\r\n".join(["\N{BYTE ORDER MARK}", header, *body])
    (landing_dir / "large.csv").write_bytes(text.encode())
    (landing_dir / "bare.csv").write_text("another,header")
    lines_df = stream_folder_lines(spark, str(landing_dir)).selectExpr(
        "*", "spark_partition_id() AS task"
    )
    writer = lines_df.writeStream.trigger(availableNow=True)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "16k"}):
        writer.start(
            f"{tmp_path}/out", checkpointLocation=f"{tmp_path}/state"
        ).awaitTermination()
    rows = spark.read.parquet(f"{tmp_path}/out").collect()
    assert sorted(row.line for row in rows) == sorted(body)
    assert {tuple(row.header) for row in rows} == {("key", "a, b")}
    assert len({row.task for row in rows}) >= 4


def test_job_without_input_returns_empty_table(spark, tmp_path):
    (tmp_path / "week_feed.parquet").mkdir()
    result_df = start(spark, "stream_run_features", tmp_path).finish()
    assert result_df.isEmpty()
    assert "n_weeks" in result_df.columns
