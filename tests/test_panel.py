import pytest

from shelfspan.columns import ACTUALS, FORECAST, PANEL_KEY, STATUS, WEEK
from shelfspan.errors import DataQualityError
from shelfspan.jobs.preparation import prepare_feed_panel, prepare_panel
from tests.comparing import collect_sorted_rows
from tests.inputs import INFINITY, NAN, panel, product, record, table, make_week_row


def test_range_in_and_domestic_codes_require_exact_match(spark):
    codes = [
        ("RI", "DOM"),
        ("ri", "dom"),
        ("RI ", " DOM"),
        ("ＲＩ", "ＤＯＭ"),
        (None, None),
    ]
    weeks = [make_week_row(key, status=status) for key, (status, _) in enumerate(codes)]
    products = [product(key, diordom=origin) for key, (_, origin) in enumerate(codes)]
    flags = collect_sorted_rows(
        panel(spark, weeks, products), "product_group", STATUS, "domestic"
    )
    assert flags == [("0", False, True), *((key, True, False) for key in "1234")]


def test_rows_are_deduplicated_after_cleaning(spark):
    weeks = [
        make_week_row(out=-3, status="RO", forecastperweek=NAN, actualsperweek=0.0),
        make_week_row(
            out=3, status=None, forecastperweek=-INFINITY, actualsperweek=-0.0
        ),
        make_week_row(
            out=3,
            status="x",
            forecastperweek=None,
            actualsperweek=0.0,
            springsummer=False,
        ),
    ]
    products = [product(diordom="DI"), product(diordom=None)]
    assert collect_sorted_rows(
        panel(spark, weeks, products), WEEK, FORECAST, ACTUALS
    ) == [(3, None, 0.0)]


def test_dropped_rows_are_quarantined_with_reason(spark, tmp_path):
    weeks = [
        make_week_row(1, out=-1),
        make_week_row(1, out=-1),
        make_week_row(1, out=-2),
        make_week_row(1, out=2, discontinuedtf=None),
        make_week_row(1, out=None),
        make_week_row(2),
        make_week_row(3),
        make_week_row(None),
    ]
    products_df = table(
        spark, "product_details", [product(1), product(2), product(2, supplier=None)]
    )
    build = prepare_panel(
        table(spark, "catalogue_weeks", weeks), products_df, str(tmp_path)
    )

    assert collect_sorted_rows(build.read("panel"), *PANEL_KEY) == [("1", "90", 1)]
    assert collect_sorted_rows(
        build.read("dropped_weeks"), "productkey", "weeksout", "reason"
    ) == [
        (None, -1, "null_key"),
        (1, None, "null_key"),
        (1, -2, "conflicting_week"),
        (1, 2, "conflicting_week"),
        (2, -1, "conflicting_product"),
        (3, -1, "unknown_product"),
    ]


@pytest.mark.parametrize(
    ("weeks", "products", "message"),
    [
        (
            [make_week_row()],
            [product(), product()],
            r"product_details repeats 1 key.*\[\(1,\)\]",
        ),
        (
            [make_week_row(out=3), make_week_row(out=-3)],
            [product()],
            r"catalogue_weeks repeats 1 key.*\(1, 90, 3\)",
        ),
    ],
)
def test_strict_mode_raises_on_duplicate_key(spark, tmp_path, weeks, products, message):
    inputs = table(spark, "catalogue_weeks", weeks), table(
        spark, "product_details", products
    )
    with pytest.raises(DataQualityError, match=message):
        prepare_panel(*inputs, str(tmp_path), strict=True)


def test_feed_keeps_entire_latest_record_and_breaks_ties_by_highest_id(spark, tmp_path):
    feed = [
        record(9, 1, 1, 90, -1, salepriceincvat=1.0),
        record(2, 5, 1, 90, 1, salepriceincvat=None),
        record(3, 5, 1, 90, -2, salepriceincvat=2.0),
        record(4, 5, 1, 90, -2, salepriceincvat=3.0),
        record(5, 5, 1, None, -2),
        record(6, 5, 8, 90, -2),
    ]
    products_df = table(spark, "product_details", [product(1)])
    build = prepare_feed_panel(
        table(spark, "week_feed", feed), products_df, str(tmp_path)
    )
    assert collect_sorted_rows(build.read("panel"), WEEK, "price") == [
        (1, None),
        (2, 3.0),
    ]
    dropped_rows = collect_sorted_rows(
        build.read("dropped_weeks"), "record_id", "reason"
    )
    assert dropped_rows == [(5, "null_key"), (6, "unknown_product")]
