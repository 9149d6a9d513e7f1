"""Walk-forward backtest of the tree model, using only the data available at each point in time.

Features are computed once for all folds. Only `catalogue_count` depends on later catalogues, so
each fold recomputes it from the product's list of catalogues.
"""

from functools import partial

from pyspark.sql import DataFrame

from shelfspan.columns import CATALOGUE, ENCODED_KEY, ENCODED_LABEL, PRODUCT
from shelfspan.functions.frames import union_all
from shelfspan.functions.sql_text import to_aliased_columns, with_expressions
from shelfspan.models.evaluation import MODEL_METRICS
from shelfspan.models.trees import DEFAULT_TREE_SETTINGS, BoostedTrees, TreeSettings
from shelfspan.operators.encoding import FittedTransforms
from shelfspan.operators.features import add_features
from shelfspan.operators.quality import filter_valid_rows
from shelfspan.operators.splits import assign_splits, filter_splits, list_catalogues
from shelfspan.session import run_concurrently
from shelfspan.sources.builds import Build
from shelfspan.sources.scratch import discarding_stages, stage
from shelfspan.sources.small import create_local_df

_CATALOGUE_NUMBER = f"bigint({CATALOGUE})"
_PRODUCT_WINDOW = f"OVER (PARTITION BY {PRODUCT})"
_SCORE_SCHEMA = (
    f"{PRODUCT} string, {CATALOGUE} string, week_key int, {ENCODED_LABEL} int, catalogue_count int,"
    " n_train_rows bigint, seen_product boolean, probability double"
)


@discarding_stages()
def backtest_catalogues(
    panel: DataFrame,
    location: str,
    settings: TreeSettings = DEFAULT_TREE_SETTINGS,
    at_once: int = 8,
) -> Build:
    """Score each held-out catalogue with transforms and a tree model fitted on earlier catalogues.

    Publishes the row-level `scores` table and a `figures` table with log-loss and accuracy per
    catalogue, broken down by whether the product was seen in training.
    """
    spark = panel.sparkSession
    editions_expr = f"collect_set({_CATALOGUE_NUMBER}) {_PRODUCT_WINDOW} AS editions"
    history_df = add_features(panel).selectExpr("*", editions_expr)
    history_df = filter_valid_rows(history_df).selectExpr(
        "*", f"min({_CATALOGUE_NUMBER}) {_PRODUCT_WINDOW} AS first_valid"
    )
    features = stage(history_df, "features", CATALOGUE)
    held_out = list_catalogues(filter_splits(assign_splits(features), "eval", "test"))
    n_fits = min(at_once, len(held_out))
    fold_tasks = [
        partial(_backtest_catalogue, features, edition, settings, n_fits)
        for edition in held_out
    ]

    score_dfs = [
        create_local_df(spark, [], _SCORE_SCHEMA),
        *run_concurrently(spark, fold_tasks, at_once),
    ]
    build = Build.start(spark, location)
    scores_df = build.write("scores", union_all(score_dfs))
    build.write(
        "figures",
        scores_df.groupBy(CATALOGUE, "seen_product").agg(
            *to_aliased_columns(MODEL_METRICS)
        ),
    )
    return build.publish()


def _backtest_catalogue(
    features: DataFrame, edition: int, settings: TreeSettings, n_fits: int
) -> DataFrame:
    count_expr = f"size(filter(editions, known -> known <= {edition}L)) - 1"
    as_of_df = with_expressions(
        features, {"catalogue_count": count_expr, "n_others": count_expr}
    )
    train_df = as_of_df.filter(f"{_CATALOGUE_NUMBER} < {edition}L")
    transforms = FittedTransforms.fit(train_df)
    model = BoostedTrees.fit(
        transforms.encode(train_df), transforms.input_names, settings, n_fits
    )

    test_df = as_of_df.filter(f"{_CATALOGUE_NUMBER} = {edition}L")
    scores_df = model.score(
        transforms.encode(test_df, carry=["n_others", "first_valid"])
    ).selectExpr(
        *ENCODED_KEY,
        ENCODED_LABEL,
        "n_others AS catalogue_count",
        f"{train_df.count()}L AS n_train_rows",
        f"first_valid < {edition}L AS seen_product",
        "probability",
    )
    return stage(scores_df, "replayed")
