"""Check that every query with a SQL equivalent returns the same result as DuckDB."""

import pytest

from shelfspan.plans.index import get_named_queries
from shelfspan.plans.sql import load_statement, list_statement_names
from tests.comparing import assert_same_table, run_sql

QUERIES = get_named_queries()

# When rounding to six decimal places, floating-point error can break a tie in either direction.
TOLERANCES = {"undo_scaling": 1.001e-6}


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name in list_statement_names()]
)
def test_query_matches_reference_sql(spark, awkward_data, name):
    expected = run_sql(load_statement(name), awkward_data)
    assert expected.num_rows > 0
    assert_same_table(
        QUERIES[name](spark, awkward_data), expected, TOLERANCES.get(name, 1e-9)
    )
