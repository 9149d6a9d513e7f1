import pytest

from shelfspan.errors import DataQualityError
from shelfspan.operators.quality import (
    check_table,
    count_invalid_values,
    require_valid,
    flag_invalid_rows,
)
from shelfspan.plans.audits import validation_gate
from shelfspan.sources.small import create_local_df
from tests.comparing import collect_sorted_rows
from tests.inputs import INFINITY, NAN

SCHEMA = "id int, `net sales` double, note string"


@pytest.fixture
def flawed(spark):
    rows = [(1, 1.0, ""), (2, NAN, " "), (3, -INFINITY, "a"), (4, INFINITY, None)]
    return create_local_df(spark, rows, SCHEMA)


def test_invalid_values_are_counted_by_column_and_type(flawed):
    assert collect_sorted_rows(count_invalid_values(flawed)) == [
        ("id", 4, 0, 0, 0),
        ("net sales", 4, 0, 2, 1),
        ("note", 4, 1, 0, 0),
    ]


def test_only_earliest_failed_check_is_flagged_as_first_failure(flawed):
    assert collect_sorted_rows(check_table(flawed.filter("id < 4"))) == [
        ("empty", True, 0, "", False),
        ("infinite", False, 1, "net sales", True),
        ("missing", True, 0, "", False),
        ("not_a_number", False, 1, "net sales", False),
    ]


def test_empty_table_fails_only_empty_check_and_reports_all_columns(spark):
    empty_df = create_local_df(spark, [], SCHEMA)
    assert collect_sorted_rows(check_table(empty_df).filter("NOT passed")) == [
        ("empty", False, 0, "", True)
    ]
    assert (
        collect_sorted_rows(count_invalid_values(empty_df), "n_rows", "n_null")
        == [(0, 0)] * 3
    )


def test_rejection_lists_all_invalid_columns_except_optional_ones(flawed):
    assert collect_sorted_rows(
        flag_invalid_rows(flawed).filter("id IN (1, 4)"), "rejection"
    ) == [
        (None,),
        ("net sales,note",),
    ]
    assert (
        flag_invalid_rows(flawed, optional=["note"]).filter("id = 4").first().rejection
        == "net sales"
    )


def test_error_message_includes_table_row_count_columns_and_keys(flawed):
    with pytest.raises(DataQualityError) as exc_info:
        require_valid(flawed.drop("note"), "sales", ["id"])
    assert str(exc_info.value) == (
        "sales fails the check 'infinite' in 2 row(s); columns: net sales;"
        " first keys (id): [(3,), (4,)]"
    )


def test_non_dataframe_input_is_rejected():
    with pytest.raises(DataQualityError, match="sales is not a DataFrame"):
        require_valid([(1, 2.0)], "sales")


def test_strict_validation_raises_on_first_invalid_table(spark, awkward_data):
    with pytest.raises(
        DataQualityError, match="product_details fails the check 'missing'"
    ):
        validation_gate(spark, awkward_data, strict=True)
