"""Weekly features, computed from each run's history up to and including the current week.

The panel is shuffled by product, unless it is already partitioned that way, and sorted once. Three
window passes over that ordering compute the running aggregates, from which each feature is derived
arithmetically. Spark prunes the window functions that the requested features do not use.

The input must have one row per key. A run then has at most 24 rows, and a product at most 24 per
catalogue, regardless of duplicates in the raw data, so window partitions cannot be skewed.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shelfspan.columns import (
    ACTUALS,
    CATALOGUE,
    CATEGORICALS,
    FEATURES,
    FORECAST,
    GROWTH,
    NUMERIC_COLUMNS,
    PRODUCT,
    STATUS,
    WEEK,
)
from shelfspan.functions.sql_text import double, with_expressions
from shelfspan.operators.quality import filter_valid_rows

RUN_WINDOW_SPEC = f"PARTITION BY {PRODUCT}, {CATALOGUE} ORDER BY {WEEK} DESC"
OVER_RUN = f"OVER ({RUN_WINDOW_SPEC})"
OVER_RUN_CUMULATIVE = f"OVER ({RUN_WINDOW_SPEC} ROWS UNBOUNDED PRECEDING)"

VOLATILITY_MEASURES = ("cv", "std")
VOLATILITY_CAP = 10.0

_DEMAND_COLUMNS = {
    "forecasted_remaining_sales": FORECAST,
    "actual_completed_sales": ACTUALS,
}

# `log1p` returns null for values <= -1, so those rows are rejected downstream.
_ROW_FEATURES = {
    f"log_{FORECAST}": f"log1p({FORECAST})",
    f"log_{ACTUALS}": f"log1p({ACTUALS})",
    GROWTH: f"log1p({FORECAST}) - log1p({ACTUALS})",
}

_RUN_WINDOW_FEATURES = {
    "position": f"row_number() {OVER_RUN}",
    "previous_weeks_out": f"lag({WEEK}) {OVER_RUN}",
    "flipped": f"coalesce({STATUS} != lag({STATUS}) {OVER_RUN}, false)",
    "start_runtime": f"first({WEEK}) {OVER_RUN_CUMULATIVE}",
    "first_product_range_out": f"first({STATUS}) {OVER_RUN_CUMULATIVE}",
    "cumsum_actual_completed_sales": f"coalesce(sum({ACTUALS}) {OVER_RUN_CUMULATIVE}, 0D)",
    f"change_{ACTUALS}": f"coalesce({ACTUALS} - lag({ACTUALS}) {OVER_RUN}, 0D)",
    f"change_{FORECAST}": f"coalesce({FORECAST} - lag({FORECAST}) {OVER_RUN}, 0D)",
    "log_change_estimated_growth_sales_weekly": f"coalesce({GROWTH} - lag({GROWTH}) {OVER_RUN}, 0D)",
    **{
        f"mean_{name}": f"avg({column}) {OVER_RUN_CUMULATIVE}"
        for name, column in _DEMAND_COLUMNS.items()
    },
    **{
        f"std_{name}": f"stddev_samp({column}) {OVER_RUN_CUMULATIVE}"
        for name, column in _DEMAND_COLUMNS.items()
    },
}

_CHANGE_FEATURES = {
    "weeks_in": f"start_runtime - {WEEK} + 1",
    "n_product_out_flips": f"int(count_if(flipped) {OVER_RUN_CUMULATIVE})",
    # Each gap counts once, regardless of how many weeks it spans.
    "n_missing_runtimes": f"int(count_if(previous_weeks_out - {WEEK} > 1) {OVER_RUN_CUMULATIVE})",
    # Despite its name, this marks the row before the *first* flip, and counts rows from the start
    # of the run rather than weeks. `status_since_week` is the week of the latest flip.
    "last_product_out_flip_time": (
        f"start_runtime - coalesce(min(if(flipped, position - 2, NULL)) {OVER_RUN_CUMULATIVE}, 0)"
    ),
    "status_since_week": f"min(if(flipped, {WEEK}, start_runtime)) {OVER_RUN_CUMULATIVE}",
}

# Matches the sort order of the run windows, so they need no additional shuffle or sort.
_OVER_PRODUCT = (
    f"OVER (PARTITION BY {PRODUCT} ORDER BY {CATALOGUE}, {WEEK} DESC"
    " ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
)
# Includes later catalogues; `runs.build_prior_catalogue_features` uses only earlier ones.
_PRODUCT_FEATURES = {
    "catalogue_count": f"size(collect_set({CATALOGUE}) {_OVER_PRODUCT}) - 1"
}

_CUMULATIVE_SALES_COL = "cumsum_actual_completed_sales"
_FEATURES_FROM_TOTALS = {
    "first_week": "weeks_in = 1",
    "weeks_since_last_product_out_flip": f"abs({WEEK} - last_product_out_flip_time)",
    "rate_product_out_flips": "n_product_out_flips / weeks_in",
    "spell_number": "n_product_out_flips + 1",
    "weeks_in_status": f"status_since_week - {WEEK}",
    "expected_total_sales": f"{_CUMULATIVE_SALES_COL} + {FORECAST}",
    "proportion_expected_completed": f"try_divide({_CUMULATIVE_SALES_COL}, {_CUMULATIVE_SALES_COL} + {FORECAST})",
    # Divides the log of the total by the number of weeks; this is not the log of the average.
    "ratio_log_forecast_log_cumsum_average_completed": (
        f"log_{FORECAST} - log1p({_CUMULATIVE_SALES_COL}) / weeks_in"
    ),
}

# Features that can be recomputed from other columns of the same row, almost always bit for bit.
_CURRENT_GROWTH = _ROW_FEATURES[GROWTH]
_PREVIOUS_GROWTH = (
    f"log1p({FORECAST} - change_{FORECAST}) - log1p({ACTUALS} - change_{ACTUALS})"
)
_DERIVABLE_FEATURES = {
    GROWTH: _CURRENT_GROWTH,
    "log_change_estimated_growth_sales_weekly": f"({_CURRENT_GROWTH}) - ({_PREVIOUS_GROWTH})",
    "expected_total_sales": _FEATURES_FROM_TOTALS["expected_total_sales"],
    "proportion_expected_completed": _FEATURES_FROM_TOTALS[
        "proportion_expected_completed"
    ],
    "ratio_log_forecast_log_cumsum_average_completed": (
        f"log1p({FORECAST}) - try_divide(log1p({_CUMULATIVE_SALES_COL}), start_runtime - {WEEK} + 1)"
    ),
}


def add_features(
    panel: DataFrame,
    names: Sequence[str] = FEATURES,
    volatility_cap: float = VOLATILITY_CAP,
) -> DataFrame:
    """Add the named features to a panel, defaulting to the 19 in the feature table."""
    cv_exprs = {
        f"cv_{name}": (
            f"if(mean_{name} > 0 AND std_{name} > 0,"
            f" least(try_divide(std_{name}, mean_{name}), {double(volatility_cap)}), 0D)"
        )
        for name in _DEMAND_COLUMNS
    }
    df = panel
    for expressions in (
        _PRODUCT_FEATURES,
        _ROW_FEATURES,
        _RUN_WINDOW_FEATURES,
        _CHANGE_FEATURES,
        _FEATURES_FROM_TOTALS | cv_exprs,
    ):
        df = with_expressions(df, expressions)
    return df.selectExpr(*panel.columns, *names)


def build_feature_table(panel: DataFrame) -> DataFrame:
    """Build the feature table from a labelled panel.

    Invalid rows are dropped only after the features are computed, so they still contribute to the
    history of subsequent weeks.
    """
    return filter_valid_rows(add_features(panel))


def build_scoring_features(panel: DataFrame) -> DataFrame:
    """Build features for scoring new weeks, allowing a null supplier or category."""
    return filter_valid_rows(add_features(panel), optional=CATEGORICALS)


def nullify_derivable_values(features: DataFrame) -> DataFrame:
    """Null out derivable values in valid feature rows, roughly halving their storage size.

    A value is set to null only if it can be recomputed exactly from the rest of its row, so
    `restore_derivable_values` is lossless. Input missing any numeric column is returned unchanged.
    """
    return _apply_to_derivable_columns(features, "nullif")


def restore_derivable_values(stored_df: DataFrame) -> DataFrame:
    """Recompute the values removed by `nullify_derivable_values`. Complete rows are unchanged."""
    return _apply_to_derivable_columns(stored_df, "coalesce")


def volatility_columns(measure: str) -> list[str]:
    """Return the names of the forecast and actuals volatility features for `measure`."""
    if measure not in VOLATILITY_MEASURES:
        raise ValueError(
            f"The volatility measure is one of {VOLATILITY_MEASURES}, not {measure!r}"
        )
    return [f"{measure}_{name}" for name in _DEMAND_COLUMNS]


def add_volatility(
    panel: DataFrame, measure: str = "cv", cap: float = VOLATILITY_CAP
) -> DataFrame:
    """Add the running coefficient of variation (`cv`) or standard deviation (`std`) of demand."""
    return add_features(panel, volatility_columns(measure), cap)


def add_revenue(panel: DataFrame) -> DataFrame:
    """Add forecast and actual revenue, which models exclude as redundant with price and demand."""
    return with_expressions(
        panel,
        {
            "forecasted_remaining_revenue_weekly": f"price * {FORECAST}",
            "actual_completed_revenue_weekly": f"price * {ACTUALS}",
        },
    )


def _apply_to_derivable_columns(df: DataFrame, sql_function: str) -> DataFrame:
    if not set(NUMERIC_COLUMNS) <= set(df.columns):
        return df
    expressions = {
        name: f"{sql_function}({name}, {formula})"
        for name, formula in _DERIVABLE_FEATURES.items()
    }
    return with_expressions(df, expressions)
