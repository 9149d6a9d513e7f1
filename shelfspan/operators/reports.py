"""Exploratory reports comparing discontinued and retained products."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit

from shelfspan.columns import (
    CATALOGUE,
    CATEGORICALS,
    FORECAST,
    FORECAST_CV,
    GROWTH,
    LABEL,
    NUMERIC_COLUMNS,
    PANEL_KEY,
    PRODUCT,
    RUN_KEY,
    STATUS,
    WEEK,
)
from shelfspan.functions.sql_text import (
    double,
    to_aliased_columns,
    unpivot_numeric,
    slot_to_column_name,
    string,
    explode_structs,
)
from shelfspan.operators.categories import unpivot_levels_sql
from shelfspan.operators.features import add_features
from shelfspan.operators.ordering import add_running_sums
from shelfspan.operators.quantiles import (
    QUARTILES,
    compute_box_plot_stats,
    compute_group_moments,
    interpolated_quantile,
)
from shelfspan.operators.runs import last_week_value_sql
from shelfspan.sources.scratch import stage

_COHORT_REPORT_INPUTS = [
    WEEK,
    "catalogue_count",
    "n_product_out_flips",
    "domestic",
    "seasonal",
    STATUS,
    GROWTH,
    FORECAST_CV,
    LABEL,
]

# Use the final week of single-catalogue products to exclude effects from other catalogues.
_COHORT_CONDITION = f"catalogue_count = 0 AND {WEEK} = 1"
_EASY_CASE_CONDITION = f"n_product_out_flips = 0 AND {STATUS} <=> {LABEL}"


def select_final_week_cohort(panel: DataFrame) -> DataFrame:
    """Select the final week of single-catalogue products, flagging `easy_case` and `lead_time_case`."""
    return (
        add_features(panel, ["catalogue_count", "n_product_out_flips"])
        .filter(_COHORT_CONDITION)
        .selectExpr(
            "*",
            f"{_EASY_CASE_CONDITION} AS easy_case",
            "n_product_out_flips = 1 AS lead_time_case",
        )
    )


def select_cohort_report_inputs(features: DataFrame) -> DataFrame:
    """Select the cohort rows and columns that `cohort_report` needs.

    Rows outside the cohort collapse to one null placeholder per catalogue. This preserves the full
    list of catalogues, which is all that a dataset split needs from those rows.
    """
    member_expr = f"if({_COHORT_CONDITION}, struct({', '.join([PRODUCT, *_COHORT_REPORT_INPUTS])}), NULL)"
    distinct_df = features.selectExpr(CATALOGUE, f"{member_expr} AS member").distinct()
    return distinct_df.select(CATALOGUE, "member.*")


def build_full_cohort_report(features: DataFrame) -> DataFrame:
    """Build `cohort_report` plus label rates by supplier and category for its lead-time cases."""
    cohort_df = features.filter(_COHORT_CONDITION).select(
        *_COHORT_REPORT_INPUTS, *CATEGORICALS
    )
    cohort_df = stage(cohort_df, "cohort")
    levels_df = cohort_df.filter("n_product_out_flips = 1").selectExpr(
        LABEL, unpivot_levels_sql(CATEGORICALS)
    )
    group_exprs = {"section": "'rate_by_' || column_name", "group_value": "level"}
    level_rates_df = compute_group_moments(
        levels_df.select(LABEL, *to_aliased_columns(group_exprs)),
        list(group_exprs),
        LABEL,
    )
    report_df = cohort_report(cohort_df).withColumn(
        "group_value", col("group_value").cast("string")
    )
    return report_df.unionByName(level_rates_df, allowMissingColumns=True)


def cohort_report(features: DataFrame) -> DataFrame:
    """Compute growth and volatility box plot statistics, and label rates by status.

    Only the final-week cohort is included. Easy cases are selected by label, so their rates are
    always 0 or 1 and only their counts are meaningful.
    """

    def build_section(name: str, group_col: str, value_expr: str) -> dict[str, str]:
        return {"section": string(name), "group_value": group_col, "value": value_expr}

    box_plot_sections = [
        build_section("growth_by_label", LABEL, GROWTH),
        build_section("volatility_by_domestic", "domestic", FORECAST_CV),
        build_section("volatility_by_seasonal", "seasonal", FORECAST_CV),
    ]
    rate_sections = [
        build_section("rate_by_status", STATUS, LABEL),
        build_section(
            "easy_rate_by_status", STATUS, f"if({_EASY_CASE_CONDITION}, {LABEL}, NULL)"
        ),
    ]
    cohort_df = features.filter(_COHORT_CONDITION)
    group_cols = ["section", "group_value"]
    return compute_box_plot_stats(
        cohort_df.selectExpr(explode_structs(box_plot_sections)), group_cols, "value"
    ).unionByName(
        compute_group_moments(
            cohort_df.selectExpr(explode_structs(rate_sections)), group_cols, "value"
        ),
        allowMissingColumns=True,
    )


def label_rate_by_category(panel: DataFrame) -> DataFrame:
    """Compute label rates by supplier and category for cohort products with exactly one flip."""
    aggregates = {
        "n_runs": "count(*)",
        "n_discontinued": f"count_if({LABEL})",
        "discontinued_rate": f"count_if({LABEL}) / count(*)",
    }
    return (
        select_final_week_cohort(panel)
        .filter(f"lead_time_case AND {LABEL} IS NOT NULL")
        .selectExpr(LABEL, unpivot_levels_sql(CATEGORICALS))
        .groupBy("column_name", "level")
        .agg(*to_aliased_columns(aggregates))
    )


def lead_time_by_category(panel: DataFrame) -> DataFrame:
    """Summarise status change lead times, in weeks, for completed runs with exactly one flip.

    The median is exact. It is computed from weekly counts, of which each level has at most 24.
    """
    group_cols = ["column_name", "level"]
    weekly_counts_df = (
        add_features(panel, ["n_product_out_flips", "status_since_week"])
        .filter(f"{WEEK} = 1 AND n_product_out_flips = 1")
        .selectExpr(
            "status_since_week AS week", unpivot_levels_sql([*CATEGORICALS, "domestic"])
        )
        .groupBy(*group_cols, "week")
        .count()
    )
    ranked_df = weekly_counts_df.selectExpr(
        "*",
        "sum(count) OVER (PARTITION BY column_name, level ORDER BY week) AS so_far",
        "sum(count) OVER (PARTITION BY column_name, level) AS total",
    )
    aggregates = {
        "n_runs": "sum(count)",
        "min_week": "min(week)",
        "max_week": "max(week)",
        "mean_week": "sum(week * count) / sum(count)",
        "median_week": interpolated_quantile("week", "so_far", "total", "0.5D"),
    }
    return ranked_df.groupBy(group_cols).agg(*to_aliased_columns(aggregates))


def status_signal_by_week(panel: DataFrame) -> DataFrame:
    """Compute the label rate by week and status, separately for domestic and imported products."""
    return compute_group_moments(panel, [WEEK, "domestic", STATUS], LABEL).selectExpr(
        WEEK,
        "domestic",
        STATUS,
        "n_rows",
        "mean_value AS discontinued_rate",
        "std_value AS std_rate",
        f"n_rows / sum(n_rows) OVER (PARTITION BY {WEEK}, domestic) AS status_share",
    )


def growth_box_stats_by_week(panel: DataFrame) -> DataFrame:
    """Compute exact box plot statistics of expected growth by week and label."""
    labelled_df = add_features(panel, [GROWTH]).filter(f"{LABEL} IS NOT NULL")
    return compute_box_plot_stats(labelled_df, [WEEK, LABEL], GROWTH)


def volatility_drivers(panel: DataFrame) -> DataFrame:
    """Summarise forecast volatility by week, origin and seasonality."""
    aggregates = {
        "n_rows": "count(*)",
        "mean_cv": f"avg({FORECAST_CV})",
        "std_cv": f"stddev_samp({FORECAST_CV})",
        "max_cv": f"max({FORECAST_CV})",
    }
    return (
        add_features(panel, [FORECAST_CV])
        .filter("seasonal IS NOT NULL")
        .groupBy(WEEK, "domestic", "seasonal")
        .agg(*to_aliased_columns(aggregates))
    )


def range_out_revenue(panel: DataFrame) -> DataFrame:
    """Rank each catalogue's range-out products by weekly revenue at risk."""
    revenue_at_risk = f"if({STATUS}, price * {FORECAST}, NULL)"
    runs_df = (
        panel.groupBy(RUN_KEY)
        .agg(
            *to_aliased_columns(
                {"revenue": last_week_value_sql(revenue_at_risk), WEEK: f"min({WEEK})"}
            )
        )
        .filter("revenue > 0")
    )
    sums = {"revenue_rank": lit(1), "lost": "revenue"}
    return add_running_sums(
        runs_df, [CATALOGUE], [desc("revenue"), PRODUCT], sums
    ).selectExpr(
        *PANEL_KEY,
        "revenue",
        "revenue_rank",
        "if(revenue_rank = revenue_rank_total, 1D, lost / lost_total) AS cumulative_share",
    )


def approx_feature_quartiles(features: DataFrame, sketch_size: int = 2000) -> DataFrame:
    """Estimate the quartiles of every numeric feature by label, in a single scan.

    Uses KLL sketches, whose rank error rarely exceeds 0.2% at the default size.
    """
    probabilities = f"array({', '.join(map(double, QUARTILES.values()))})"
    sketch = f"kll_sketch_agg_double(value, {sketch_size})"
    exact_aggregates = {
        "n_rows": "count(*)",
        "min_value": "min(value)",
        "max_value": "max(value)",
        "mean_value": "avg(value)",
    }
    approx_aggregates = {
        "quartiles": f"kll_sketch_get_quantile_double({sketch}, {probabilities})"
    }
    quartile_exprs = [f"quartiles[{i}] AS {name}" for i, name in enumerate(QUARTILES)]
    return (
        features.selectExpr(LABEL, unpivot_numeric(NUMERIC_COLUMNS))
        .groupBy(LABEL, "slot")
        .agg(*to_aliased_columns(exact_aggregates | approx_aggregates))
        .selectExpr(
            f"{slot_to_column_name(NUMERIC_COLUMNS)} AS feature",
            LABEL,
            *exact_aggregates,
            *quartile_exprs,
        )
    )
