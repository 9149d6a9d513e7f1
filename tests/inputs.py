"""Builders for small test inputs. All products, suppliers and figures are synthetic."""

import random
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfspan.operators.panel import clean_panel
from shelfspan.sources.tables import SCHEMAS

NAN, INFINITY = float("nan"), float("inf")
START_TIME = datetime(2025, 1, 1, tzinfo=UTC)

# Columns that are never null in the source data.
_AUTO_FILLED_COLUMNS = {
    "record_id",
    "received_at",
    "decision_id",
    "decided_at",
    "file_id",
}


def product(key: int = 1, **values) -> dict:
    defaults = {"supplier": 7, "hierarchylevel1": 11, "hierarchylevel2": 1}
    return {
        "productkey": key,
        **defaults,
        "diordom": "DOM",
        "seasonal": False,
        **values,
    }


def make_week_row(
    key: int | None = 1, edition: int | None = 90, out: int | None = -1, **values
) -> dict:
    defaults = {
        "springsummer": True,
        "status": "RI",
        "salepriceincvat": 5.0,
        "forecastperweek": 10.0,
        "actualsperweek": 8.0,
        "discontinuedtf": False,
    }
    return {
        "productkey": key,
        "catedition": edition,
        "weeksout": out,
        **defaults,
        **values,
    }


def record(record_id: int, hour: float, *key, **values) -> dict:
    """Build a weekly feed record received `hour` hours after `START_TIME`."""
    received_at = START_TIME + timedelta(hours=hour)
    return {
        "record_id": record_id,
        "received_at": received_at,
        **make_week_row(*key, **values),
    }


def make_decision_row(
    decision_id: int, hour: float, key: int, edition: int, label: bool | None
) -> dict:
    run_fields = {"productkey": key, "catedition": edition, "discontinuedtf": label}
    return {
        "decision_id": decision_id,
        "decided_at": START_TIME + timedelta(hours=hour),
        **run_fields,
    }


def make_arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    )


def table(spark: SparkSession, name: str, rows: Iterable[Mapping]) -> DataFrame:
    """Create a DataFrame from `rows` using the schema of the named input table."""
    return spark.createDataFrame(make_arrow_table(name, rows))


def panel(
    spark: SparkSession, weeks: list[dict], products: list[dict] | None = None
) -> DataFrame:
    """Build a cleaned panel from `weeks`. By default, every product key has a details row."""
    products = products or [
        product(key) for key in {row["productkey"] for row in weeks} - {None}
    ]
    return clean_panel(
        table(spark, "catalogue_weeks", weeks),
        table(spark, "product_details", products),
    )


def append_table_file(data_dir: Path, name: str, rows: Iterable[Mapping]) -> str:
    """Append a Parquet file to the named table and return the data directory."""
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    # Write to a hidden file and rename it, so a running stream never reads a partial file.
    temp_path = table_dir / "_draft"
    pq.write_table(make_arrow_table(name, rows), temp_path)
    temp_path.rename(table_dir / f"{len(list(table_dir.iterdir())):03d}.parquet")
    return str(data_dir)


def read_table_rows(data_dir: str | Path, name: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{name}.parquet").to_pylist()


def write_dirty_copy(source_dir: str, target_dir: Path) -> str:
    """Write a shuffled copy of a dataset with many extra nulls, duplicates and invalid numbers."""
    rng = random.Random(5)
    for name in SCHEMAS:
        rows = read_table_rows(source_dir, name)
        if name.endswith("_files"):
            extra_texts = [None, "", rows[0]["csv_text"]]
            rows += [
                {"file_id": -n, "csv_text": text}
                for n, text in enumerate(extra_texts, start=1)
            ]
        else:
            rows = _inject_defects(name, rows, rng)
        rng.shuffle(rows)
        append_table_file(target_dir, name, rows[::2])
        append_table_file(target_dir, name, rows[1::2])
    return str(target_dir)


def _inject_defects(name: str, rows: list[dict], rng: random.Random) -> list[dict]:
    required_columns = _AUTO_FILLED_COLUMNS | (
        {"productkey"} if name == "product_details" else set()
    )
    nullable_columns = [column for column in rows[0] if column not in required_columns]
    rows = rows + [dict(row) for row in rng.sample(rows, len(rows) // 15)]
    for row in rng.sample(rows, len(rows) // 7):
        column = rng.choice(nullable_columns)
        invalid_numbers = (
            [NAN, INFINITY, -INFINITY, 0.0, -1.0] if type(row[column]) is float else []
        )
        row[column] = rng.choice([None, *invalid_numbers])
    # Reassign IDs so that differing rows never share one. The exact duplicates added below must.
    for index, row in enumerate(rows):
        row.update(
            {column: index for column in ("record_id", "decision_id") if column in row}
        )
    return rows + rng.sample(rows, len(rows) // 20) + [rows[3]] * (len(rows) // 2)
