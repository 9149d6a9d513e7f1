"""Helpers for building expressions as Spark SQL strings.

Tables in this project have up to hundreds of derived columns. A SQL string reaches the JVM in one
Py4J call, whereas a `Column` needs several calls per operator.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


def quote_identifier(name: str) -> str:
    """Quote a column name."""
    return "`" + name.replace("`", "``") + "`"


def string(value: str) -> str:
    """Format a value as an escaped SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def double(value: float) -> str:
    """Format a finite number as a full-precision SQL double literal."""
    return f"({float(value)!r}D)"


def any_of(conditions: Iterable[str]) -> str:
    """Combine `conditions` with OR. Evaluates to false if there are none."""
    return "(" + (" OR ".join(conditions) or "false") + ")"


def concat_matching_names(conditions: Mapping[str, str]) -> str:
    """Concatenate the names whose condition is true, comma-separated and in code-point order."""
    name_exprs = [
        f"if({conditions[name]}, {string(name)}, NULL)" for name in sorted(conditions)
    ]
    return f"concat_ws(',', {', '.join(name_exprs)})" if name_exprs else "''"


def explode_structs(rows: Iterable[Mapping[str, str]]) -> str:
    """Explode one wide row into several, each given as a mapping of column name to expression."""
    structs = (
        "struct("
        + ", ".join(f"{sql} AS {quote_identifier(name)}" for name, sql in row.items())
        + ")"
        for row in rows
    )
    return f"inline(array({', '.join(structs)}))"


def unpivot_numeric(columns: Sequence[str]) -> str:
    """Unpivot to (`slot`, `value`) rows. The `slot` index is cheaper to group by than a name."""
    values = ", ".join(f"double({quote_identifier(name)})" for name in columns)
    return f"posexplode(array({values})) AS (slot, value)"


def slot_to_column_name(columns: Sequence[str]) -> str:
    """Map a `slot` index from `unpivot_numeric` back to its column name."""
    return f"array({', '.join(map(string, columns))})[slot]"


def without_codegen(value: str) -> str:
    """Wrap an expression in a no-op that excludes its operator from whole-stage code generation.

    Spark fuses adjacent operators into one method. With a hundred expressions that method is too
    large to JIT-compile, and runs many times slower. An operator that contains a lambda is not
    fused, and its expressions are compiled as many short methods instead.
    """
    return f"transform(array({value}), same -> same)[0]"


def to_aliased_columns(expressions: Mapping[str, str]) -> list[Column]:
    """Convert a mapping of name to SQL expression into aliased columns for `select` or `agg`."""
    return [
        expr(f"{sql} AS {quote_identifier(name)}") for name, sql in expressions.items()
    ]


def with_expressions(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add or replace columns in a single projection."""
    return df.withColumns({name: expr(sql) for name, sql in expressions.items()})
