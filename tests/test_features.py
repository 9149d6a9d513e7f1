import pytest

from shelfspan.columns import CATALOGUE, FEATURES, PANEL_KEY, WEEK
from shelfspan.errors import DataQualityError, MissingOutputError
from shelfspan.jobs.preparation import prepare_features
from shelfspan.operators.features import add_features, add_volatility
from shelfspan.operators.rules import RULE_PREDICTION_COL, add_rule_predictions
from shelfspan.operators.runs import (
    build_prefix_history,
    build_prior_catalogue_features,
)
from shelfspan.plans.inputs import load_history_panel
from shelfspan.sources.builds import Build
from tests.comparing import assert_same_table, collect_sorted_rows
from tests.inputs import panel, product, table, make_week_row

# A run with a two-week gap and two status flips, followed by its hand-computed features.
EXAMPLE_RUN = [
    make_week_row(out=-8, status="RI", actualsperweek=0.0, forecastperweek=10.0),
    make_week_row(out=-7, status="RI", actualsperweek=10.0, forecastperweek=10.0),
    make_week_row(out=-4, status="RI", actualsperweek=20.0, forecastperweek=20.0),
    make_week_row(out=-3, status="RO", actualsperweek=30.0, forecastperweek=10.0),
    make_week_row(out=-2, status="RO", actualsperweek=20.0, forecastperweek=5.0),
    make_week_row(out=-1, status="RI", actualsperweek=10.0, forecastperweek=0.0),
]
EXPECTED_FEATURES = {
    "weeks_in": [1, 2, 5, 6, 7, 8],
    "n_missing_runtimes": [0, 0, 1, 1, 1, 1],
    "n_product_out_flips": [0, 0, 0, 1, 1, 2],
    "last_product_out_flip_time": [8, 8, 8, 6, 6, 6],
    "weeks_since_last_product_out_flip": [0, 1, 4, 3, 4, 5],
    "status_since_week": [8, 8, 8, 3, 3, 1],
    "rate_product_out_flips": [0, 0, 0, 1 / 6, 1 / 7, 2 / 8],
    "change_actual_completed_sales_weekly": [0, 10, 10, 10, -10, -10],
    "log_estimated_growth_sales_weekly": [
        2.397895,
        0,
        0,
        -1.036092,
        -1.252763,
        -2.397895,
    ],
    "cumsum_actual_completed_sales": [0, 10, 30, 60, 80, 90],
    "expected_total_sales": [10, 20, 50, 70, 85, 90],
    "proportion_expected_completed": [0, 0.5, 0.6, 6 / 7, 16 / 17, 1],
    "ratio_log_forecast_log_cumsum_average_completed": (
        [2.397895, 1.198948, 2.357725, 1.71275, 1.163981, -0.563857]
    ),
    "cv_actual_completed_sales": [0, 1.414214, 1, 0.860663, 0.71261, 0.699206],
}


def collect_in_time_order(df, column):
    return [row[column] for row in df.orderBy(WEEK, ascending=False).collect()]


def test_features_match_hand_computed_values(spark):
    features_df = add_features(panel(spark, EXAMPLE_RUN), list(EXPECTED_FEATURES))
    columns = features_df.orderBy(WEEK, ascending=False).toArrow().to_pydict()
    for name, expected in EXPECTED_FEATURES.items():
        assert columns[name] == pytest.approx(expected, abs=1e-6), name


def test_within_run_features_do_not_leak_future_weeks(spark, awkward_data):
    panel_df = load_history_panel(spark, awkward_data)
    run_features = [name for name in FEATURES if name != "catalogue_count"]
    is_early_week = f"{WEEK} > 11"
    assert_same_table(
        add_features(panel_df.filter(is_early_week), run_features),
        add_features(panel_df, run_features).filter(is_early_week),
    )


@pytest.mark.parametrize(
    ("actuals", "measure", "expected"),
    [
        ([0.0, 0.0], "cv", [0, 0]),
        ([-0.5, -0.25], "cv", [0, 0]),
        ([0.1, 0.1, 0.1], "cv", [0, 0, 0]),
        ([-100.0, 101.0], "cv", [0, 10]),
        ([3.0, None, 3.0], "std", [None, None, 0]),
    ],
)
def test_volatility_edge_cases(spark, actuals, measure, expected):
    weeks = [
        make_week_row(out=9 - i, actualsperweek=value)
        for i, value in enumerate(actuals)
    ]
    volatility_df = add_volatility(panel(spark, weeks), measure)
    assert (
        collect_in_time_order(volatility_df, f"{measure}_actual_completed_sales")
        == expected
    )


def test_unknown_volatility_measure_raises(spark):
    with pytest.raises(ValueError, match="range"):
        add_volatility(panel(spark, EXAMPLE_RUN), "range")


def test_history_arrays_preserve_nulls_and_span_price_changes(spark):
    weeks = [
        make_week_row(out=4),
        make_week_row(out=3, actualsperweek=None),
        make_week_row(out=1, salepriceincvat=9.0),
    ]
    histories = build_prefix_history(panel(spark, weeks))
    assert collect_in_time_order(histories, "actual_history") == [
        [8.0],
        [8.0, None],
        [8.0, None, 8.0],
    ]


def test_prior_catalogues_are_ordered_numerically(spark):
    weeks = [
        make_week_row(1, 99, discontinuedtf=True),
        make_week_row(1, 100, discontinuedtf=None),
        make_week_row(1, 103),
    ]
    assert collect_sorted_rows(build_prior_catalogue_features(panel(spark, weeks))) == [
        ("1", "100", 1, 1, "99", True, 8.0),
        ("1", "103", 2, 1, "100", None, 8.0),
        ("1", "99", 0, 0, None, None, None),
    ]


def test_rule_prediction_is_null_after_status_flip_or_for_returning_product(spark):
    statuses = {5: "RI", 4: "RI", 2: "RI", 1: "RO"}
    weeks = [
        make_week_row(1, 90, weeks_out, status=status)
        for weeks_out, status in statuses.items()
    ]
    predictions = add_rule_predictions(
        panel(spark, [*weeks, make_week_row(2, 91), make_week_row(2, 92)])
    )
    assert collect_sorted_rows(
        predictions, CATALOGUE, WEEK, RULE_PREDICTION_COL, "accuracy"
    ) == [
        ("90", 1, None, True),
        ("90", 2, True, False),
        ("90", 4, False, True),
        ("90", 5, False, True),
        ("91", 1, None, True),
        ("92", 1, None, True),
    ]


class TestFeatureJob:
    @staticmethod
    def run(spark, output_dir, weeks, **options):
        history = table(spark, "catalogue_weeks", weeks)
        products = table(spark, "product_details", [product()])
        return prepare_features(history, products, str(output_dir), **options)

    def test_rejected_row_is_quarantined_but_counts_as_history(self, spark, tmp_path):
        invalid_row = make_week_row(
            out=2, actualsperweek=0.0, forecastperweek=0.0, salepriceincvat=None
        )
        build = self.run(spark, tmp_path, [invalid_row, make_week_row(out=1)])
        assert collect_sorted_rows(build.read("features"), WEEK, "start_runtime") == [
            (1, 2)
        ]
        assert collect_sorted_rows(
            build.read("rejected_features"), *PANEL_KEY, "rejection"
        ) == [("1", "90", 2, "price,proportion_expected_completed")]

    def test_writes_panel_and_quarantines_dropped_raw_rows(self, spark, tmp_path):
        build = self.run(spark, tmp_path, [make_week_row(), make_week_row(key=2)])
        assert build.read("features").count() == build.read("panel").count() == 1
        assert collect_sorted_rows(build.read("dropped_weeks"), "reason") == [
            ("unknown_product",)
        ]

    def test_feature_that_overflows_is_rejected(self, spark, tmp_path):
        overflow_row = make_week_row(out=1, actualsperweek=1e308, forecastperweek=1e308)
        build = self.run(spark, tmp_path, [make_week_row(out=2), overflow_row])
        assert collect_sorted_rows(build.read("rejected_features"), "rejection") == [
            ("expected_total_sales",)
        ]

    def test_strict_failure_preserves_previous_build(self, spark, tmp_path):
        previous_build = self.run(spark, tmp_path, EXAMPLE_RUN, strict=True)
        with pytest.raises(
            DataQualityError, match=r"1 row.*columns: price;.*\('1', '90', 9\)"
        ):
            self.run(
                spark,
                tmp_path,
                [make_week_row(out=9, salepriceincvat=None)],
                strict=True,
            )
        assert Build.latest(spark, str(tmp_path)).name == previous_build.name

    def test_empty_result_is_never_published(self, spark, tmp_path):
        with pytest.raises(DataQualityError, match="feature_table is empty"):
            self.run(spark, tmp_path, [make_week_row(key=2)])
        with pytest.raises(MissingOutputError):
            Build.latest(spark, str(tmp_path))

    def test_conflicting_keys_are_quarantined_with_rejection_reason(
        self, spark, tmp_path
    ):
        build = self.run(
            spark,
            tmp_path,
            [make_week_row(), make_week_row(out=2), make_week_row(out=2, status="RO")],
        )
        assert collect_sorted_rows(build.read("features"), WEEK) == [(1,)]
        assert collect_sorted_rows(build.read("rejected_keys"), WEEK, "rejection") == [
            (2, "conflicting_week")
        ]

    def test_strict_mode_fails_before_writing_features(self, spark, tmp_path):
        with pytest.raises(DataQualityError, match="price"):
            self.run(
                spark,
                tmp_path,
                [make_week_row(), make_week_row(out=2, salepriceincvat=None)],
                strict=True,
            )
        assert not list(tmp_path.glob("*/table=*features"))
