"""Run-level aggregations. Each array built here covers a single run, so it has at most 24 values."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from shelfspan.columns import (
    ACTUALS,
    CATALOGUE,
    CATEGORICALS,
    FORECAST,
    LABEL,
    PANEL_KEY,
    PRODUCT,
    RUN_KEY,
    STATUS,
    WEEK,
)
from shelfspan.functions.sql_text import to_aliased_columns
from shelfspan.operators.features import OVER_RUN_CUMULATIVE

HISTORY_COLUMNS = {
    "weeks_history": WEEK,
    "range_out_history": STATUS,
    "actual_history": ACTUALS,
    "forecast_history": FORECAST,
}

# Feature table columns that are expected to be constant within a run.
RUN_CONSTANT_COLUMNS = [
    *CATEGORICALS,
    "domestic",
    "seasonal",
    "price",
    "catalogue_count",
    "start_runtime",
    LABEL,
]


def last_week_value_sql(column: str) -> str:
    """Return a SQL aggregate for the value of `column` in a run's latest week, even if null."""
    return f"min_by({column}, {WEEK})"


def summarise_runs(panel: DataFrame, aggregates: Mapping[str, str]) -> DataFrame:
    """Return one row per run, with `n_weeks`, the given aggregates and `catalogue_count`."""
    runs_df = panel.groupBy(RUN_KEY).agg(
        *to_aliased_columns({"n_weeks": "int(count(*))", **aggregates})
    )
    other_run_count = f"int(count(*) OVER (PARTITION BY {PRODUCT})) - 1"
    return runs_df.selectExpr("*", f"{other_run_count} AS catalogue_count")


def collapse_runs(
    df: DataFrame,
    constant: Sequence[str] = RUN_CONSTANT_COLUMNS,
    series: Sequence[str] | None = None,
) -> DataFrame:
    """Collapse each run into a single row.

    `constant` columns take their value from the latest week, and `series` columns become arrays in
    chronological order. By default, all non-key columns outside `constant` are treated as series.
    """
    if series is None:
        series = [name for name in df.columns if name not in (*RUN_KEY, *constant)]
    # Collect structs so that nulls are preserved and all arrays stay aligned.
    fields = ", ".join(dict.fromkeys([WEEK, *constant, *series]))
    aggregates = {"_weeks": f"sort_array(collect_list(struct({fields})), false)"}
    runs_df = df.groupBy(RUN_KEY).agg(*to_aliased_columns(aggregates))
    return runs_df.selectExpr(
        *RUN_KEY,
        *(f"element_at(_weeks, -1).{name} AS {name}" for name in constant),
        *(f"_weeks.{name} AS {name}" for name in series),
    )


def build_prefix_history(
    panel: DataFrame, history_cols: Mapping[str, str] = HISTORY_COLUMNS
) -> DataFrame:
    """Build arrays of each run's values up to and including each week, oldest first, keeping nulls."""
    history_expr = f"collect_list(struct({', '.join(history_cols.values())})) {OVER_RUN_CUMULATIVE} AS _so_far"
    return panel.selectExpr(*PANEL_KEY, history_expr).selectExpr(
        *PANEL_KEY,
        *(f"_so_far.{column} AS {name}" for name, column in history_cols.items()),
    )


def build_prior_catalogue_features(panel: DataFrame) -> DataFrame:
    """Build run features from the product's earlier runs only, to avoid leakage from later ones."""
    runs_df = summarise_runs(
        panel,
        {
            "outcome": last_week_value_sql(LABEL),
            "actuals": last_week_value_sql(ACTUALS),
        },
    )
    window_spec = f"PARTITION BY {PRODUCT} ORDER BY bigint({CATALOGUE})"
    over_prior_runs = (
        f"OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    return runs_df.selectExpr(
        *RUN_KEY,
        f"row_number() OVER ({window_spec}) - 1 AS prior_catalogue_count",
        f"int(count_if(outcome) {over_prior_runs}) AS n_prior_discontinued",
        f"lag({CATALOGUE}) OVER ({window_spec}) AS previous_catalogue_group",
        f"lag(outcome) OVER ({window_spec}) AS previous_discontinued",
        f"lag(actuals) OVER ({window_spec}) AS previous_final_actuals",
    )
