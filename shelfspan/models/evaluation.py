"""Evaluate held-out predictions against base-rate and range-status baselines."""

from pyspark.sql import DataFrame

from shelfspan.columns import ENCODED_LABEL, ENCODED_STATUS, ENCODED_WEEK, SPLIT
from shelfspan.functions.numeric import log_loss
from shelfspan.functions.sql_text import double, to_aliased_columns

# Aggregate expressions evaluated over scored, labelled rows.
MODEL_METRICS = {
    "n_rows": "count(*)",
    "n_discontinued": f"sum({ENCODED_LABEL})",
    "log_loss": f"avg({log_loss('probability', ENCODED_LABEL)})",
    "accuracy": f"avg(double(int(probability >= 0.5D) = {ENCODED_LABEL}))",
}


def mean_log_loss(scored: DataFrame, label: str = ENCODED_LABEL) -> float | None:
    """Return the mean log-loss of `probability`, or None if there are no rows."""
    return scored.selectExpr(f"avg({log_loss('probability', label)})").first()[0]


def compute_label_rate(encoded: DataFrame) -> float:
    """Return the fraction of rows labelled as discontinued."""
    return encoded.selectExpr(f"avg({ENCODED_LABEL})").first()[0]


def evaluate_by_week(scored: DataFrame, base_rate: float) -> DataFrame:
    """Compute log-loss and accuracy per split, both by week and overall (`all`).

    Two baselines are included: the log-loss of always predicting `base_rate`, and the accuracy of
    using the range status as the prediction.
    """
    metrics = MODEL_METRICS | {
        "baseline_log_loss": f"avg({log_loss(double(base_rate), ENCODED_LABEL)})",
        "status_accuracy": f"avg(double({ENCODED_STATUS} = {ENCODED_LABEL}))",
    }
    week_scope_expr = f"explode(array('all', string({ENCODED_WEEK}))) AS week_scope"
    return (
        scored.selectExpr(
            SPLIT, ENCODED_LABEL, ENCODED_STATUS, "probability", week_scope_expr
        )
        .groupBy(SPLIT, "week_scope")
        .agg(*to_aliased_columns(metrics))
    )
