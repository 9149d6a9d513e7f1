"""Rule-based predictions for easy cases: single-catalogue products with no status change."""

from pyspark.sql import DataFrame

from shelfspan.columns import LABEL, STATUS, WEEK
from shelfspan.functions.sql_text import to_aliased_columns
from shelfspan.operators.features import add_features
from shelfspan.operators.runs import last_week_value_sql, summarise_runs

RULE_PREDICTION_COL = "easy_pred_discontinue"
SHORT_RUN_WEEKS = 20

_RULE_INPUTS = [
    "catalogue_count",
    "n_product_out_flips",
    "n_missing_runtimes",
    "first_product_range_out",
]


def apply_rule(features: DataFrame) -> DataFrame:
    """Add the rule's prediction to feature rows, or null where the rule abstains.

    An easy case is predicted to be discontinued if it is range-out or has a missing week.
    """
    is_easy_case = "catalogue_count = 0 AND n_product_out_flips = 0"
    will_discontinue = "first_product_range_out OR n_missing_runtimes > 0"
    return features.selectExpr(
        "*", f"if({is_easy_case}, {will_discontinue}, NULL) AS {RULE_PREDICTION_COL}"
    )


def add_rule_predictions(panel: DataFrame) -> DataFrame:
    """Add the rule's prediction and `accuracy` to a panel, counting abstentions as correct."""
    return apply_rule(add_features(panel, _RULE_INPUTS)).selectExpr(
        *panel.columns,
        RULE_PREDICTION_COL,
        f"{RULE_PREDICTION_COL} IS NULL OR {RULE_PREDICTION_COL} = {LABEL} AS accuracy",
    )


def apply_rule_override(scored_df: DataFrame) -> DataFrame:
    """Override the model's `probability` with the rule's prediction wherever it is not null."""
    probability = f"coalesce(double({RULE_PREDICTION_COL}), probability)"
    return scored_df.selectExpr(
        f"* EXCEPT ({RULE_PREDICTION_COL}, probability)",
        f"if({RULE_PREDICTION_COL} IS NULL, 'model', 'rule') AS decided_by",
        f"{probability} AS probability",
        f"{probability} >= 0.5D AS predicted_discontinue",
    )


def rule_accuracy_by_week(panel: DataFrame) -> DataFrame:
    """Compute the rule's coverage and accuracy on labelled rows, by week."""
    aggregates = {
        "n_rows": "count(*)",
        "n_decided": f"count({RULE_PREDICTION_COL})",
        "n_correct": f"count_if({RULE_PREDICTION_COL} = {LABEL})",
    }
    labelled_df = add_rule_predictions(panel).filter(f"{LABEL} IS NOT NULL")
    weekly_counts_df = labelled_df.groupBy(WEEK).agg(*to_aliased_columns(aggregates))
    return weekly_counts_df.selectExpr(
        "*",
        "n_decided / n_rows AS coverage",
        "try_divide(n_correct, n_decided) AS decided_accuracy",
        "(n_correct + n_rows - n_decided) / n_rows AS lenient_accuracy",
    )


def label_rate_by_run_shape(panel: DataFrame) -> DataFrame:
    """Compute the discontinuation rate by run characteristics, to check the rule's assumptions."""
    runs_df = summarise_runs(
        panel,
        {
            "span": f"max({WEEK}) - min({WEEK}) + 1",
            "ends_early": f"min({WEEK}) > 1",
            "steady_status": f"min({STATUS}) = max({STATUS})",
            "outcome": last_week_value_sql(LABEL),
        },
    )
    group_exprs = {
        "has_gap": "n_weeks < span",
        "short_run": f"span <= {SHORT_RUN_WEEKS}",
        "ends_early": "ends_early",
        "steady_status": "steady_status",
        "single_catalogue": "catalogue_count = 0",
    }
    aggregates = {
        "n_runs": "count(*)",
        "n_discontinued": "count_if(outcome)",
        "discontinued_rate": "count_if(outcome) / count(*)",
    }
    return (
        runs_df.filter("outcome IS NOT NULL")
        .groupBy(to_aliased_columns(group_exprs))
        .agg(*to_aliased_columns(aggregates))
    )
