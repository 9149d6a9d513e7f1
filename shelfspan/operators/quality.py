"""Data quality checks for empty tables, duplicate keys, and null, infinite and NaN values."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import DoubleType, FloatType

from shelfspan.columns import REJECTION_REASON
from shelfspan.errors import DataQualityError
from shelfspan.functions.numeric import is_finite
from shelfspan.functions.sql_text import (
    any_of,
    quote_identifier,
    concat_matching_names,
    string,
    explode_structs,
    without_codegen,
    with_expressions,
)

# Maximum number of keys listed in an error message. Counts always cover the whole table.
MAX_KEYS_IN_MESSAGE = 10


def count_invalid_values(df: DataFrame) -> DataFrame:
    """Count the null, infinite and NaN values in each column, in a single scan."""
    checks = _build_column_checks(df)
    rows = (
        {
            "column_name": string(name),
            "n_rows": "count(*)",
            "n_null": f"count_if({checks['missing'][name]})",
            "n_infinite": f"count_if({checks['infinite'].get(name, 'false')})",
            "n_nan": f"count_if({checks['not_a_number'].get(name, 'false')})",
        }
        for name in df.columns
    )
    return df.selectExpr(explode_structs(rows))


def check_table(df: DataFrame) -> DataFrame:
    """Run the `empty`, `missing`, `infinite` and `not_a_number` checks in a single scan.

    Returns one row per check. `first_failure` marks the check on which `require_valid` would raise.
    """
    checks = {"empty": ("count(*) > 0", "0L", "''")}
    for check, conditions in _build_column_checks(df).items():
        n_bad_rows = f"count_if({any_of(conditions.values())})"
        bad_columns = concat_matching_names(
            {name: f"bool_or({condition})" for name, condition in conditions.items()}
        )
        checks[check] = (f"{n_bad_rows} = 0", n_bad_rows, bad_columns)

    rows, all_previous_passed = [], "true"
    for check, (passed, n_bad_rows, bad_columns) in checks.items():
        rows.append(
            {
                "check_name": string(check),
                "passed": passed,
                "n_bad_rows": n_bad_rows,
                "bad_columns": bad_columns,
                "first_failure": f"{all_previous_passed} AND NOT {passed}",
            }
        )
        all_previous_passed += f" AND {passed}"
    return df.selectExpr(explode_structs(rows))


def build_row_checks(df: DataFrame) -> dict[str, str]:
    """Return the row-level SQL failure conditions for `missing`, `infinite` and `not_a_number`."""
    return {
        check: any_of(conditions.values())
        for check, conditions in _build_column_checks(df).items()
    }


def require_non_empty(df: DataFrame, table_name: str) -> None:
    """Raise `DataQualityError` unless `df` is a DataFrame with at least one row."""
    if not isinstance(df, DataFrame):
        raise DataQualityError(f"{table_name} is not a DataFrame")
    if df.isEmpty():
        raise DataQualityError(f"{table_name} is empty")


def require_valid(df: DataFrame, table_name: str, key: Sequence[str] = ()) -> None:
    """Raise `DataQualityError` for the first of the four `check_table` checks that fails."""
    require_non_empty(df, table_name)
    require_valid_values(df, table_name, key)


def require_valid_values(
    df: DataFrame, table_name: str, key: Sequence[str] = ()
) -> None:
    """Raise `DataQualityError` if any value is null, infinite or NaN.

    The message reports the number of failing rows, the affected columns and the first keys. Valid
    data needs only one scan, since these details are computed only on failure.
    """
    # Avoid a filter: Spark would push it below the projections and recompute them for every column.
    if (
        df.selectExpr(
            f"count_if({_any_invalid_sql(_build_invalid_conditions(df))})"
        ).first()[0]
        == 0
    ):
        return
    failure = check_table(df).filter("first_failure").first()
    message = (
        f"{table_name} fails the check '{failure.check_name}' in {failure.n_bad_rows} row(s);"
        f" columns: {failure.bad_columns}"
    )
    if key:
        message += f"; {_format_first_keys(df.filter(build_row_checks(df)[failure.check_name]), key)}"
    raise DataQualityError(message)


def require_unique(df: DataFrame, table_name: str, key: Sequence[str]) -> None:
    """Raise `DataQualityError` on duplicate keys, which would multiply rows in a join."""
    duplicates_df = df.groupBy(*key).count().filter(col("count") > 1)
    if n_duplicates := duplicates_df.count():
        raise DataQualityError(
            f"{table_name} repeats {n_duplicates} key(s); {_format_first_keys(duplicates_df, key)}"
        )


def flag_invalid_rows(df: DataFrame, optional: Collection[str] = ()) -> DataFrame:
    """Add `rejection`, listing each row's null, infinite or NaN columns (null for valid rows)."""
    conditions = _build_invalid_conditions(df, optional)
    rejection_expr = (
        f"if({_any_invalid_sql(conditions)}, {concat_matching_names(conditions)}, NULL)"
    )
    return with_expressions(df, {REJECTION_REASON: rejection_expr})


def filter_valid_rows(df: DataFrame, optional: Collection[str] = ()) -> DataFrame:
    """Return the rows that `flag_invalid_rows` would not flag."""
    return df.filter(
        f"{_any_invalid_sql(_build_invalid_conditions(df, optional))} IS FALSE"
    )


def filter_accepted(validated_df: DataFrame) -> DataFrame:
    """Return the rows without a `rejection` reason, dropping that column."""
    return validated_df.filter(f"{REJECTION_REASON} IS NULL").drop(REJECTION_REASON)


def filter_rejected(validated_df: DataFrame) -> DataFrame:
    """Return the rows with a `rejection` reason."""
    return validated_df.filter(f"{REJECTION_REASON} IS NOT NULL")


def _float_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema if isinstance(f.dataType, DoubleType | FloatType)]


def _build_column_checks(df: DataFrame) -> dict[str, dict[str, str]]:
    """Map each check, in order, to its SQL failure condition for each column."""
    float_cols = _float_columns(df)
    return {
        "missing": {name: f"{quote_identifier(name)} IS NULL" for name in df.columns},
        "infinite": {
            name: f"abs({quote_identifier(name)}) = double('inf')"
            for name in float_cols
        },
        "not_a_number": {
            name: f"isnan({quote_identifier(name)})" for name in float_cols
        },
    }


def _build_invalid_conditions(
    df: DataFrame, optional: Collection[str] = ()
) -> dict[str, str]:
    """Map each column that can fail a check to one SQL condition covering null, infinity and NaN."""
    conditions = {
        f.name: f"{quote_identifier(f.name)} IS NULL" for f in df.schema if f.nullable
    }
    for name in _float_columns(df):
        conditions[name] = f"({is_finite(quote_identifier(name))}) IS NOT TRUE"
    return {
        name: condition
        for name, condition in conditions.items()
        if name not in optional
    }


def _any_invalid_sql(conditions: Mapping[str, str]) -> str:
    *others, last = conditions.values() or ["false"]
    return any_of([*others, without_codegen(last)])


def _format_first_keys(df: DataFrame, key: Sequence[str]) -> str:
    keys = df.select(*key).orderBy(*key).take(MAX_KEYS_IN_MESSAGE)
    return f"first keys ({', '.join(key)}): {[tuple(row) for row in keys]}"
