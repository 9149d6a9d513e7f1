"""Readers for CSV files with a header row, where the column layout varies between files.

Files are loaded as rows of `file_id`, `header` and `line`, from either a folder or a table of file
contents. Each line is then parsed independently, so a large file is spread across many tasks.
"""

import io
from collections.abc import Iterable, Iterator, Mapping
from itertools import pairwise

import pyarrow as pa
from pyarrow.compute import run_end_encode
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from shelfspan.columns import REJECTION_REASON
from shelfspan.functions.csv_fields import parse, split_fields, unquote
from shelfspan.functions.sql_text import (
    any_of,
    to_aliased_columns,
    string,
    explode_structs,
)
from shelfspan.sources.scratch import stage
from shelfspan.sources.tables import BATCH_BYTES, FILE_SCHEMA

# Required columns and their data types for each kind of file.
PRODUCT_CSV_SCHEMA = {
    "ProductKey": "bigint",
    "Supplier": "bigint",
    "HierarchyLevel1": "bigint",
    "HierarchyLevel2": "bigint",
    "DIorDOM": "string",
    "Seasonal": "boolean",
}
UNLABELLED_WEEK_CSV_SCHEMA = {
    "ProductKey": "bigint",
    "CatEdition": "bigint",
    "SpringSummer": "boolean",
    "WeeksOut": "bigint",
    "Status": "string",
    "SalePriceIncVAT": "double",
    "ForecastPerWeek": "double",
    "ActualsPerWeek": "double",
}
WEEK_CSV_SCHEMA = {**UNLABELLED_WEEK_CSV_SCHEMA, "DiscontinuedTF": "boolean"}

# Reasons for rejecting a line, in priority order; only the first match is reported.
REJECTION_REASONS = ("missing_column", "wrong_field_count", "bad_value")

_BYTE_ORDER_MARK = string("\N{BYTE ORDER MARK}")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines from a CSV file, a folder of CSV files or a `.parquet` table of file contents."""
    if path.rstrip("/").endswith(".parquet"):
        return split_texts_into_lines(spark.read.schema(FILE_SCHEMA).parquet(path))
    return read_folder_lines(spark, path)


def split_texts_into_lines(
    files_df: DataFrame, lines_per_block: int = 2000
) -> DataFrame:
    """Explode a table of files (`file_id`, `csv_text`) into one row per data line."""
    lines_expr = rf"array_remove(split({_strip_bom('csv_text')}, r'\r?\n'), '')"
    # The generator makes Spark split each text once, rather than once per reference to `lines`.
    split_df = files_df.selectExpr("file_id", f"explode(array({lines_expr})) AS lines")
    blocks_df = split_df.filter("size(lines) > 1").selectExpr(
        "file_id",
        f"{_parse_header('lines[0]')} AS header",
        f"transform(sequence(2, size(lines), {lines_per_block}),"
        f" start -> slice(lines, start, {lines_per_block})) AS blocks",
    )
    return (
        blocks_df.selectExpr(
            "file_id", "header", "posexplode(blocks) AS (block, lines)"
        )
        .repartition("file_id", "block")
        .selectExpr("file_id", "header", "explode(lines) AS line")
    )


def read_folder_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines of a CSV file or folder of CSV files, using the file path as `file_id`."""
    # Lines are ordered by the offset of their file split, then by position within that split.
    position_expr = "struct(_metadata.file_block_start, monotonically_increasing_id() AS turn) AS place"
    lines_df = (
        spark.read.text(path)
        .selectExpr("_metadata.file_path AS file_id", position_expr, "value AS line")
        .filter(f"line NOT IN ('', {_BYTE_ORDER_MARK})")
    )
    headers_df = (
        lines_df.groupBy("file_id")
        .agg(*to_aliased_columns({"top": "min(struct(place, line))"}))
        .selectExpr("*", f"{_parse_header(_strip_bom('top.line'))} AS header")
    )
    # Staging gives the headers a known size, so with a few large files Spark can broadcast them
    # instead of shuffling the lines.
    return (
        lines_df.join(stage(headers_df, "headers"), "file_id")
        .filter("struct(place, line) != top")
        .select("file_id", "header", "line")
    )


def stream_folder_lines(spark: SparkSession, path: str) -> DataFrame:
    """Stream the lines of CSV files arriving in a folder, using the file path as `file_id`.

    Large files are split across tasks. A stream cannot be joined with its own header lines, so a
    task whose split starts mid-file reads the header directly through PyArrow.
    """

    def read_header_line(uri: str) -> str:
        fs, file_path = FileSystem.from_uri(uri)
        with io.TextIOWrapper(
            fs.open_input_stream(file_path), "utf-8-sig", "replace"
        ) as file:
            return next(line for line in file if line != "\n").rstrip("\n")

    def add_header_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split_id = header_line = None
        for batch in batches:
            for start, end in pairwise(
                [0, *run_end_encode(batch["split"]).run_ends.to_pylist()]
            ):
                (first_row,) = batch[start : start + 1].to_pylist()
                if first_row["split"] != split_id:
                    split_id = first_row["split"]
                    start = start + first_row["at_top"]
                    header_line = (
                        first_row["line"]
                        if first_row["at_top"]
                        else read_header_line(first_row["file_id"])
                    )
                data_rows = batch[start:end].select(["file_id", "line"])
                yield data_rows.append_column(
                    "top", pa.repeat(header_line, len(data_rows))
                )

    lines_df = spark.readStream.option("maxBytesPerTrigger", BATCH_BYTES).text(path)
    lines_df = lines_df.filter(f"value NOT IN ('', {_BYTE_ORDER_MARK})").selectExpr(
        "_metadata.file_path AS file_id",
        "xxhash64(_metadata.file_path, _metadata.file_block_start) AS split",
        "_metadata.file_block_start = 0 AS at_top",
        "value AS line",
    )
    with_header_df = lines_df.mapInArrow(
        add_header_lines, "file_id string, line string, top string"
    )
    return with_header_df.selectExpr(
        "file_id", f"{_parse_header(_strip_bom('top'))} AS header", "line"
    )


def parse_lines(lines_df: DataFrame, csv_schema: Mapping[str, str]) -> DataFrame:
    """Parse lines into typed columns with lower-case names.

    Invalid lines get a `rejection` struct of `reason` and `line`; it is null for valid lines.
    """
    column_types = {name.lower(): type_name for name, type_name in csv_schema.items()}
    has_missing_column = any_of(f"{name} = 0" for name in column_types)
    steps = [
        {
            "fields": split_fields("line"),
            "n_headers": "size(header)",
            **{
                name.lower(): f"int(array_position(header, {string(name)}))"
                for name in csv_schema
            },
        },
        {
            "reason": f"""CASE WHEN {has_missing_column} THEN 'missing_column'
                WHEN size(fields) != n_headers THEN 'wrong_field_count' END""",
            **{name: f"get(fields, {name} - 1)" for name in column_types},
        },
        {"reason": "reason", **{name: unquote(name) for name in column_types}},
        {
            "reason": "reason",
            "n_empty": _count_nulls(column_types),
            **{
                name: parse(name, type_name) for name, type_name in column_types.items()
            },
        },
    ]
    # Each column successively holds its header position, raw field, unquoted text and typed value.
    # Each step is a single-row generator so that it is evaluated once per line: Spark would inline
    # a plain projection into every downstream filter.
    for step in steps:
        lines_df = lines_df.selectExpr("file_id", "line", explode_structs([step]))

    reason_expr = f"coalesce(reason, if({_count_nulls(column_types)} > n_empty, 'bad_value', NULL))"
    rejection_expr = f"if({reason_expr} IS NULL, NULL, struct({reason_expr} AS reason, line)) AS {REJECTION_REASON}"
    return lines_df.selectExpr("file_id", *column_types, rejection_expr)


def select_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the `file_id`, `reason` and `line` of each line rejected by `parse_lines`."""
    return parsed_df.filter(f"{REJECTION_REASON} IS NOT NULL").select(
        "file_id", f"{REJECTION_REASON}.*"
    )


def build_load_report(files_df: DataFrame, csv_schema: Mapping[str, str]) -> DataFrame:
    """Count the total, accepted and rejected (by reason) lines of each file in `files_df`."""
    count_exprs = {
        "n_lines": "count(*)",
        **{
            f"n_{reason}": f"count_if({REJECTION_REASON}.reason = '{reason}')"
            for reason in REJECTION_REASONS
        },
        "n_accepted": f"count_if({REJECTION_REASON} IS NULL)",
    }
    counts_df = (
        parse_lines(split_texts_into_lines(files_df), csv_schema)
        .groupBy("file_id")
        .agg(*to_aliased_columns(count_exprs))
    )
    return (
        files_df.select("file_id")
        .join(counts_df, "file_id", "left")
        .fillna(0, list(count_exprs))
    )


def _count_nulls(columns: Iterable[str]) -> str:
    return " + ".join(f"int({name} IS NULL)" for name in columns)


def _strip_bom(text_expr: str) -> str:
    return f"if(startswith({text_expr}, {_BYTE_ORDER_MARK}), substr({text_expr}, 2), {text_expr})"


def _parse_header(line_expr: str) -> str:
    return f"transform({split_fields(line_expr)}, field -> {unquote('field')})"
