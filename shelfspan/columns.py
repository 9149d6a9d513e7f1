"""Column names and column groups shared across jobs.

A *run* is all weeks of one product in one catalogue. `weeks_out` counts down from at most 24 to 1,
so chronological order is `weeks_out` descending, and a run with one row per week has at most
24 rows.
"""

MAX_WEEKS = 24

PRODUCT = "product_group"
CATALOGUE = "catalogue_group"
WEEK = "weeks_out"
STATUS = "range_out_weekly"
FORECAST = "forecasted_remaining_sales_weekly"
ACTUALS = "actual_completed_sales_weekly"
GROWTH = "log_estimated_growth_sales_weekly"
FORECAST_CV = "cv_forecasted_remaining_sales"
LABEL = "discontinued_target"

RUN_KEY = [PRODUCT, CATALOGUE]
PANEL_KEY = [*RUN_KEY, WEEK]

CATEGORICALS = ["supplier", "specific_category", "broad_category"]
OTHER_LEVEL = "other_unknown"

PANEL_COLUMNS = [
    *PANEL_KEY,
    *CATEGORICALS,
    "domestic",
    "seasonal",
    "price",
    STATUS,
    FORECAST,
    ACTUALS,
    LABEL,
]

# Derived columns that the feature table adds to the panel, in schema order.
FEATURES = [
    GROWTH,
    "change_actual_completed_sales_weekly",
    "change_forecasted_remaining_sales_weekly",
    "log_change_estimated_growth_sales_weekly",
    "catalogue_count",
    "first_product_range_out",
    "n_product_out_flips",
    "last_product_out_flip_time",
    "weeks_since_last_product_out_flip",
    "rate_product_out_flips",
    "start_runtime",
    "n_missing_runtimes",
    "first_week",
    FORECAST_CV,
    "cv_actual_completed_sales",
    "cumsum_actual_completed_sales",
    "expected_total_sales",
    "ratio_log_forecast_log_cumsum_average_completed",
    "proportion_expected_completed",
]

# Model inputs: flags are encoded as 0 or 1, and numeric columns are scaled.
FLAG_COLUMNS = ["domestic", "seasonal", STATUS, "first_product_range_out", "first_week"]
NUMERIC_COLUMNS = [
    WEEK,
    "price",
    FORECAST,
    ACTUALS,
    *(name for name in FEATURES if name not in FLAG_COLUMNS),
]
# High-cardinality numeric columns whose values rarely repeat.
CONTINUOUS = [
    GROWTH,
    "log_change_estimated_growth_sales_weekly",
    FORECAST_CV,
    "cv_actual_completed_sales",
    "cumsum_actual_completed_sales",
    "expected_total_sales",
    "ratio_log_forecast_log_cumsum_average_completed",
    "proportion_expected_completed",
]

# `weeks_out` is scaled like any numeric input, so encoded rows keep the raw week as `week_key`.
ENCODED_WEEK = "week_key"
ENCODED_KEY = [*RUN_KEY, ENCODED_WEEK]
ENCODED_FLAGS = [f"{name}_bool" for name in FLAG_COLUMNS]
ENCODED_STATUS = f"{STATUS}_bool"
ENCODED_LABEL = f"{LABEL}_bool"

SPLIT = "split"
SPLITS = ["train", "eval", "test"]

# Reason a row failed validation; null for valid rows.
REJECTION_REASON = "rejection"
# Number of raw rows aggregated into each key during validation.
N_RAW = "n_raw"
