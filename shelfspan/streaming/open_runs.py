"""Run-level streaming jobs for features, alerts, outcomes and scores.

A run's state has one slot for each of its 24 weeks, holding that week's latest version. Slots are
max aggregates, so they combine map-side and state stays small however often a run is updated.
Whenever a micro-batch updates a run, the batch operators are reapplied to its slots, so a late or
corrected week also updates all subsequent weeks.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelfspan.columns import CATALOGUE, LABEL, MAX_WEEKS, PRODUCT, STATUS, WEEK
from shelfspan.functions.sql_text import to_aliased_columns
from shelfspan.jobs.scoring import Scorer
from shelfspan.operators.features import OVER_RUN, add_features, build_scoring_features
from shelfspan.operators.feed import (
    DECISION_VERSION,
    IS_DECIDED,
    screen_latest,
    week_version,
)
from shelfspan.operators.panel import KEY_NOT_NULL, KEY_EXPRS, WEEK_EXPRS
from shelfspan.operators.quality import filter_accepted
from shelfspan.sources.keyed_table import KeyedTable
from shelfspan.sources.scratch import cached, stage
from shelfspan.streaming.runner import StreamingJob, start_job

RUN_KEY = ["productkey", "catedition"]

RUN_FEATURES = [
    "start_runtime",
    "n_missing_runtimes",
    "first_product_range_out",
    "n_product_out_flips",
    "last_product_out_flip_time",
    "weeks_since_last_product_out_flip",
    "rate_product_out_flips",
    "cv_forecasted_remaining_sales",
    "cv_actual_completed_sales",
    "cumsum_actual_completed_sales",
    "expected_total_sales",
    "ratio_log_forecast_log_cumsum_average_completed",
    "proportion_expected_completed",
]

_BUCKET_COLUMN = "product_bucket"
_STATUS_WEEK_VALUES = {STATUS: WEEK_EXPRS[STATUS]}


def track_run_features(
    feed: DataFrame, location: str, every: str | None = None
) -> StreamingJob:
    """Maintain one row per run, with its history features as of its latest week."""
    table = KeyedTable(feed.sparkSession, location, RUN_KEY)

    def apply_changes(runs_df: DataFrame) -> None:
        features_df = add_features(
            _state_to_panel_rows(runs_df), ["position", *RUN_FEATURES]
        )
        latest_df = features_df.filter("position = n_weeks")
        table.replace(
            latest_df.selectExpr(*RUN_KEY, WEEK, "n_weeks", STATUS, *RUN_FEATURES)
        )

    return start_job(
        _aggregate_run_state(_to_week_versions(feed)), apply_changes, table, every
    )


def track_flip_alerts(
    feed: DataFrame, location: str, every: str | None = None
) -> StreamingJob:
    """Maintain one alert per status change, retracting alerts invalidated by later data."""
    table = KeyedTable(feed.sparkSession, location, RUN_KEY)

    def apply_changes(runs_df: DataFrame) -> None:
        feature_names = ["flipped", "previous_weeks_out", "n_product_out_flips"]
        flips_df = add_features(_state_to_panel_rows(runs_df), feature_names).filter(
            "flipped"
        )
        alerts_df = flips_df.selectExpr(
            *RUN_KEY,
            WEEK,
            "previous_weeks_out",
            STATUS,
            "n_product_out_flips AS flip_number",
        )
        table.replace(alerts_df, keys=runs_df)

    return start_job(
        _aggregate_run_state(_to_week_versions(feed, _STATUS_WEEK_VALUES)),
        apply_changes,
        table,
        every,
    )


def track_status_outcomes(
    feed: DataFrame, decisions: DataFrame, location: str, every: str | None = None
) -> StreamingJob:
    """Maintain counts comparing status with the decision, per catalogue and week.

    Both streams update the same run state, so they can arrive in either order. The weeks of
    decided runs are stored at `<location>/pairs`, and only affected catalogues are re-aggregated.
    """
    spark = feed.sparkSession
    pairs_table = KeyedTable(
        spark, f"{location}/pairs", RUN_KEY, partition_by="catedition"
    )
    table = KeyedTable(spark, location, ["catedition", WEEK])
    count_exprs = {
        "n_runs": "count(*)",
        "n_range_out": f"count_if({STATUS})",
        "n_discontinued": f"count_if({LABEL})",
        "n_agree": f"count_if({STATUS} = {LABEL})",
    }

    def apply_changes(runs_df: DataFrame) -> None:
        weeks_df = runs_df.selectExpr(*RUN_KEY, f"decision.{LABEL}", "inline(weeks)")
        pairs_table.replace(
            weeks_df.select(*RUN_KEY, WEEK, STATUS, LABEL), keys=runs_df
        )
        table.replace(
            pairs_table.read_partitions(runs_df)
            .groupBy(*table.key)
            .agg(*to_aliased_columns(count_exprs))
        )

    decided_df = decisions.filter(IS_DECIDED).selectExpr(
        *RUN_KEY, f"{DECISION_VERSION} AS decision"
    )
    combined_df = _to_week_versions(feed, _STATUS_WEEK_VALUES).unionByName(
        decided_df, allowMissingColumns=True
    )
    state_df = _aggregate_run_state(combined_df, {"decision": "max(decision)"}).filter(
        "decision IS NOT NULL"
    )
    return start_job(state_df, apply_changes, table, every)


def start_scoring_job(
    feed: DataFrame,
    products: DataFrame,
    scorer: Scorer,
    location: str,
    every: str | None = None,
    n_buckets: int = 32,
) -> StreamingJob:
    """Maintain the scores for each run's latest valid week.

    A new run changes `catalogue_count` for the product's other runs, so all runs are stored at
    `<location>/runs` and every run of an affected product is rescored.

    Runs, product details and intercepts are hash-partitioned by product into `n_buckets` buckets,
    and each micro-batch reads only the affected buckets. `n_buckets` must not change on restart.
    """
    runs_table = KeyedTable(
        feed.sparkSession,
        f"{location}/runs",
        [_BUCKET_COLUMN, *RUN_KEY],
        _BUCKET_COLUMN,
    )
    table = KeyedTable(feed.sparkSession, location, [PRODUCT])

    def with_bucket(df: DataFrame, product_col: str = "productkey") -> DataFrame:
        bucket_expr = f"int(pmod(xxhash64(string({product_col})), {n_buckets}))"
        return df.selectExpr("*", f"{bucket_expr} AS {_BUCKET_COLUMN}")

    details_df = stage(with_bucket(products), "products", _BUCKET_COLUMN)
    bucketed_scorer = scorer.with_intercepts(
        lambda df: stage(with_bucket(df, PRODUCT), "intercepts", _BUCKET_COLUMN)
    )

    def apply_changes(runs_df: DataFrame) -> None:
        runs_table.replace(with_bucket(runs_df))
        keys_df = runs_df.selectExpr(
            "productkey", f"string(productkey) AS {PRODUCT}"
        ).distinct()
        with cached(keys_df) as affected_df:
            buckets = [
                row[0]
                for row in with_bucket(affected_df)
                .select(_BUCKET_COLUMN)
                .distinct()
                .collect()
            ]

            def filter_affected(
                df: DataFrame, product_col: str = "productkey"
            ) -> DataFrame:
                pruned_df = df.filter(col(_BUCKET_COLUMN).isin(buckets)).drop(
                    _BUCKET_COLUMN
                )
                return pruned_df.join(affected_df, product_col, "left_semi")

            weeks_df = _state_to_panel_rows(filter_affected(runs_table.read()))
            valid_df = build_scoring_features(
                filter_accepted(screen_latest(weeks_df, filter_affected(details_df)))
            )
            flagged_df = valid_df.selectExpr(
                "*", f"lead({WEEK}) {OVER_RUN} IS NULL AS is_latest"
            )
            batch_scorer = bucketed_scorer.with_intercepts(
                lambda df: filter_affected(df, PRODUCT)
            )
            table.replace(
                batch_scorer.score(flagged_df.filter("is_latest")), affected_df
            )

    return start_job(
        _aggregate_run_state(_to_week_versions(feed)), apply_changes, table, every
    )


def _to_week_versions(
    feed: DataFrame, value_exprs: Mapping[str, str] = WEEK_EXPRS
) -> DataFrame:
    """Convert each record to a `version` of a run's week. An out-of-range week fails the job."""
    week_expr = KEY_EXPRS[WEEK]
    error_expr = f"raise_error('weeksout is not within 1 to {MAX_WEEKS} in record ' || record_id)"
    validated_week_expr = (
        f"if({week_expr} BETWEEN 1 AND {MAX_WEEKS}, {week_expr}, {error_expr})"
    )
    version_expr = week_version({WEEK: validated_week_expr, **value_exprs})
    return feed.filter(KEY_NOT_NULL).selectExpr(*RUN_KEY, f"{version_expr} AS version")


def _aggregate_run_state(
    versions_df: DataFrame, extra_aggs: Mapping[str, str] | None = None
) -> DataFrame:
    """Aggregate to one row per run, with the latest version of each week so far in `weeks`."""
    slot_exprs = ", ".join(
        f"max(if(version.{WEEK} = {week}, version, NULL))"
        for week in range(1, MAX_WEEKS + 1)
    )
    agg_exprs = {"weeks": f"array_compact(array({slot_exprs}))", **(extra_aggs or {})}
    return versions_df.groupBy(RUN_KEY).agg(*to_aliased_columns(agg_exprs))


def _state_to_panel_rows(runs_df: DataFrame) -> DataFrame:
    """Explode run state into panel rows, filling columns missing from the state with nulls."""
    weeks_df = runs_df.selectExpr(
        *RUN_KEY,
        f"productkey AS {PRODUCT}",
        f"catedition AS {CATALOGUE}",
        "size(weeks) AS n_weeks",
        "inline(weeks)",
    )
    missing_columns = [name for name in WEEK_EXPRS if name not in weeks_df.columns]
    return weeks_df.selectExpr(
        "*", *(f"double(NULL) AS {name}" for name in missing_columns)
    )
