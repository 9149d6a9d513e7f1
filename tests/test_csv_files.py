"""Tests for CSV ingestion, using synthetic files with many deliberately malformed lines."""

import csv
import io

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfspan.errors import DataQualityError
from shelfspan.jobs.preparation import ingest_csv, prepare_features_from_csv
from shelfspan.operators.quality import filter_accepted
from shelfspan.plans.sql import load_statement
from shelfspan.sources.csv_files import (
    read_folder_lines,
    split_texts_into_lines,
    build_load_report,
    parse_lines,
    select_rejected_lines,
)
from shelfspan.sources.tables import read_table
from tests import comparing
from tests.comparing import assert_same_table, collect_sorted_rows, run_sql
from tests.inputs import read_table_rows, table

CSV_SCHEMA = {"Id": "bigint", "Note": "string", "Size": "double", "Open": "boolean"}
HEADER = "Id,Note,Size,Open"
BOM = "\N{BYTE ORDER MARK}"


def make_files_df(spark, *texts):
    rows = [
        {"file_id": file_id, "csv_text": text} for file_id, text in enumerate(texts)
    ]
    return table(spark, "week_files", rows)


def parse_csv_texts(spark, *texts):
    return parse_lines(
        split_texts_into_lines(make_files_df(spark, *texts), lines_per_block=2),
        CSV_SCHEMA,
    )


def test_columns_are_resolved_by_name_in_any_layout(spark):
    lines = parse_csv_texts(
        spark,
        f'{HEADER}\n1,"a, ""b""",1.5,TRUE\n\n"2","",,false',
        f'{BOM}\r\nOpen,Extra,"Size",Note,Id\r\nFalse,x,-.5e1, größe ,-9223372036854775808\r\n',
    )
    assert collect_sorted_rows(filter_accepted(lines)) == [
        (0, 1, 'a, "b"', 1.5, True),
        (0, 2, None, None, False),
        (1, -(2**63), " größe ", -5.0, False),
    ]


def test_values_are_parsed_strictly(spark):
    invalid_lines = [
        *(
            f"{value},a,1,true"
            for value in (" 1", "1.0", "1x", "１", "9223372036854775808")
        ),
        *(
            f"1,a,{value},true"
            for value in ("1 ", "NaN", "Infinity", "1f", "1.2.3", "#DIV/0!")
        ),
        *(f"1,a,1,{value}" for value in ("yes", "t", "1", "true ")),
        HEADER,
    ]
    lines = parse_csv_texts(spark, "\n".join([HEADER, *invalid_lines]))
    assert collect_sorted_rows(select_rejected_lines(lines)) == [
        (0, "bad_value", line) for line in sorted(invalid_lines)
    ]


def test_load_report_counts_each_line_once_under_first_rejection_reason(spark):
    texts = [
        None,
        "",
        HEADER,
        "Id,Note,Size\n1,a,1\nx",
        f"{HEADER}\n1,a\n \nx,,,,\nx,,,\n,,,",
    ]
    assert collect_sorted_rows(
        build_load_report(make_files_df(spark, *texts), CSV_SCHEMA)
    ) == [
        (0, 0, 0, 0, 0, 0),
        (1, 0, 0, 0, 0, 0),
        (2, 0, 0, 0, 0, 0),
        (3, 2, 2, 0, 0, 0),
        (4, 5, 0, 3, 1, 1),
    ]


def test_long_quoted_field_is_not_truncated(spark):
    lines = parse_csv_texts(spark, f'{HEADER}\n1,"' + 'a,""' * 100_000 + '",1,true')
    assert lines.first().note == 'a,"' * 100_000


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(
    notes=st.lists(st.text(alphabet="ab ,\"\\é'", max_size=6), min_size=40, max_size=60)
)
def test_csv_writer_output_round_trips(spark, notes):
    buffer = io.StringIO()
    rows = [(row_id, note, 1, True) for row_id, note in enumerate(notes)]
    csv.writer(buffer).writerows([list(CSV_SCHEMA), *rows])
    expected = [(row_id, note or None) for row_id, note in enumerate(notes)]
    assert (
        collect_sorted_rows(
            filter_accepted(parse_csv_texts(spark, buffer.getvalue())), "id", "note"
        )
        == expected
    )


def test_file_split_across_partitions_uses_its_own_header(spark, tmp_path):
    body = "".join(f"true,1,a,{row_id}\n" for row_id in range(2000))
    (tmp_path / "large.csv").write_text(
        f"{BOM}\n\nOpen,Size,Note,Id\n{body}", encoding="utf-8"
    )
    (tmp_path / "small.csv").write_text(f"{HEADER}\r\n-1,a,1,true\r\n{HEADER}")
    with comparing.settings(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        lines = parse_lines(read_folder_lines(spark, str(tmp_path)), CSV_SCHEMA)
        assert collect_sorted_rows(filter_accepted(lines), "id") == [
            (row_id,) for row_id in range(-1, 2000)
        ]
        assert collect_sorted_rows(select_rejected_lines(lines), "reason", "line") == [
            ("bad_value", HEADER)
        ]


def test_csv_folders_and_csv_text_tables_produce_same_features(
    spark, small_data, tmp_path
):
    for name in ("product_files", "week_files"):
        (tmp_path / name).mkdir()
        for row in read_table_rows(small_data, name):
            (tmp_path / name / f"{row['file_id']}.csv").write_bytes(
                row["csv_text"].encode()
            )
    folders = [str(tmp_path / name) for name in ("product_files", "week_files", "out")]
    build = prepare_features_from_csv(spark, *folders)
    expected = run_sql(load_statement("csv_to_feature_table"), small_data)
    assert_same_table(build.read("features"), expected)
    with pytest.raises(DataQualityError, match="bad line"):
        prepare_features_from_csv(spark, *folders, strict=True)


def test_unlabelled_weeks_can_be_ingested_and_read_as_a_data_folder(spark, tmp_path):
    (tmp_path / "products.csv").write_text(
        "ProductKey,Supplier,HierarchyLevel1,HierarchyLevel2,DIorDOM,Seasonal\n1,2,3,4,DI,true\n"
    )
    (tmp_path / "weeks.csv").write_text(
        "ProductKey,CatEdition,SpringSummer,WeeksOut,Status,SalePriceIncVAT,ForecastPerWeek,"
        "ActualsPerWeek\n1,90,true,-2,RI,1,2,3\nshort\n"
    )
    paths = [str(tmp_path / name) for name in ("products.csv", "weeks.csv", "data")]
    build = ingest_csv(spark, *paths, labelled=False)
    weeks = read_table(spark, paths[-1], "catalogue_weeks")
    assert collect_sorted_rows(weeks) == [(1, 90, True, -2, "RI", 1.0, 2.0, 3.0, None)]
    quarantined = select_rejected_lines(build.read("rejected_catalogue_weeks")).first()
    assert quarantined.file_id.endswith("weeks.csv")
    assert (quarantined.reason, quarantined.line) == ("wrong_field_count", "short")
