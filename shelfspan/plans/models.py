"""Queries that fit, tune, evaluate and apply the models."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelfspan.columns import ENCODED_KEY, ENCODED_LABEL, LABEL, PRODUCT, SPLIT
from shelfspan.jobs import backtest, scoring, training
from shelfspan.jobs.training_data import TrainingTables
from shelfspan.models import collinearity, crossed, intercepts, linear, tuning
from shelfspan.models.joint_boosting import ITERATION_SCHEMA, fit_with_learned_variance
from shelfspan.models.store import Model, load_model, save_model
from shelfspan.models.trees import DEFAULT_TREE_SETTINGS, BoostedTrees, TreeSettings
from shelfspan.operators.encoding import FittedTransforms
from shelfspan.operators.rules import (
    RULE_PREDICTION_COL,
    apply_rule,
    apply_rule_override,
)
from shelfspan.plans.inputs import (
    load_history_panel,
    load_train_features,
    train_for_scoring,
    build_lazy_training_tables,
)
from shelfspan.sources.builds import Build
from shelfspan.sources.scratch import discarding_stages, new_scratch_folder
from shelfspan.sources.small import create_local_df


def train_and_score(
    spark: SparkSession, data_dir: str, model: str = "tree"
) -> DataFrame:
    """Run the full training job and return test scores; defaults to trees with run intercepts."""
    locations = new_scratch_folder(spark, "training"), new_scratch_folder(
        spark, "models"
    )
    return training.train_and_score(spark, data_dir, *locations, model).test_scores


@discarding_stages()
def score_new_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every new week with the saved linear and tree models."""
    artifact_locations = train_for_scoring(spark, data_dir)
    build = scoring.score_new_weeks(
        spark, data_dir, *artifact_locations, new_scratch_folder(spark, "scoring")
    )
    return build.read("scores")


def boosted_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the eval and test splits with plain boosted trees, the baseline for the other models."""
    scored_df = _fit_and_score(spark, data_dir, "boosted_trees", "eval", "test")
    return scored_df.select(*ENCODED_KEY, SPLIT, ENCODED_LABEL, "probability")


def product_effect_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test split with trees whose product intercepts carry over from earlier catalogues."""
    scored_df = _fit_and_score(spark, data_dir, "product_effect_trees", "test")
    score_columns = ["seen_group AS seen_product", "margin", "intercept", "probability"]
    return scored_df.selectExpr(*ENCODED_KEY, ENCODED_LABEL, *score_columns)


def gated_two_head_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the eval and test splits with the gated network, including gate and per-head outputs."""
    scored_df = _fit_and_score(spark, data_dir, "gated_network", "eval", "test")
    score_columns = ["gate", "first_head", "second_head", "probability"]
    return scored_df.select(*ENCODED_KEY, SPLIT, ENCODED_LABEL, *score_columns)


def rule_then_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each test week with the rule for easy cases, falling back to the tree model."""
    tables = build_lazy_training_tables(spark, data_dir)
    encoded_df = tables.transforms.encode(
        apply_rule(tables.unscaled("test")), carry=[RULE_PREDICTION_COL]
    )
    scored_df = _fit_trees_for_unseen_runs(tables).score(encoded_df)
    return apply_rule_override(
        scored_df.select(
            *ENCODED_KEY, ENCODED_LABEL, RULE_PREDICTION_COL, "probability"
        )
    )


@discarding_stages()
def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the tree model's features by gain. Intercepts are fitted later and do not affect trees."""
    tables = build_lazy_training_tables(spark, data_dir)
    return BoostedTrees.fit(tables.train, tables.inputs).diagnose(spark)


def evaluate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute held-out log-loss and accuracy by week, to show how early outcomes are predictable."""
    tables = build_lazy_training_tables(spark, data_dir)
    return training.evaluate(_fit_trees_for_unseen_runs(tables), tables)


def compare_models(
    spark: SparkSession, data_dir: str, models: Sequence[str] = ("tree", "linear", "nn")
) -> DataFrame:
    """Compare held-out log-loss and accuracy across model types, for model selection."""
    return training.compare_models(build_lazy_training_tables(spark, data_dir), models)


@discarding_stages()
def early_stopping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the train and eval learning curves, and save the model at its best iteration."""
    tables = build_lazy_training_tables(spark, data_dir)
    eval_df = tables.split("eval")
    model, learning_curve = tuning.fit_with_early_stopping(
        tables.train, eval_df, tables.inputs
    )
    _save_to_new_folder(spark, model, tables.transforms)
    schema = (
        "round_number int, train_log_loss double, eval_log_loss double, is_best boolean"
    )
    return create_local_df(spark, learning_curve, schema)


@discarding_stages()
def grid_search(
    spark: SparkSession,
    data_dir: str,
    grid: Mapping[str, Sequence[float]] = tuning.SMALL_GRID,
    settings: TreeSettings = DEFAULT_TREE_SETTINGS,
) -> DataFrame:
    """Return each parameter combination's loss on each of five folds; refit and save the best."""
    tuning.expand_grid(grid)  # Fail fast on an invalid grid.
    tables = build_lazy_training_tables(spark, data_dir)
    result = tuning.grid_search(tables.train, tables.inputs, grid, settings)
    _save_to_new_folder(spark, result.model, tables.transforms)
    return result.table(spark)


@discarding_stages()
def run_effect_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the run-intercept variance per boosting iteration; the last row is the final estimate."""
    tables = build_lazy_training_tables(spark, data_dir)
    model, iterations = fit_with_learned_variance(tables.train, tables.inputs)
    _save_to_new_folder(spark, model, tables.transforms)
    return create_local_df(spark, iterations, ITERATION_SCHEMA)


def catalogue_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each held-out catalogue with trees trained only on earlier catalogues."""
    panel = load_history_panel(spark, data_dir)
    return backtest.backtest_catalogues(
        panel, new_scratch_folder(spark, "backtest")
    ).read("scores")


@discarding_stages()
def input_collinearity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each model input's collinearity with the others, for choosing columns to drop."""
    tables = build_lazy_training_tables(spark, data_dir)
    return collinearity.compute_collinearity(tables.train, tables.inputs)


def run_intercepts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each run's odds ratio, controlling for its statuses."""
    return intercepts.fit_run_intercepts(load_history_panel(spark, data_dir))


def crossed_intercepts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jointly estimate the odds ratio of each product and each catalogue."""
    return crossed.fit_crossed_intercepts(load_history_panel(spark, data_dir))


@discarding_stages()
def clustered_logit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return logistic coefficients with cluster-robust standard errors for a run's repeated weeks."""
    model = linear.fit_clustered_logit(_load_linear_training_rows(spark, data_dir))
    _save_to_new_folder(spark, model)
    return model.diagnose(spark)


@discarding_stages()
def exchangeable_gee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return logistic GEE coefficients with an exchangeable correlation among a product's weeks."""
    model = linear.fit_exchangeable_gee(_load_linear_training_rows(spark, data_dir))
    _save_to_new_folder(spark, model)
    correlation = lit(model.correlation).cast("double")
    return model.diagnose(spark).withColumn("working_correlation", correlation)


def _fit_and_score(
    spark: SparkSession, data_dir: str, model: str, *splits: str
) -> DataFrame:
    """Fit and save a model, then reload it and score the given splits."""
    tables = build_lazy_training_tables(spark, data_dir)
    build = training.train_model(tables, model, new_scratch_folder(spark, "models"))
    return training.score_splits(load_model(build, tables.transforms), tables, *splits)


def _fit_trees_for_unseen_runs(tables: TrainingTables) -> BoostedTrees:
    """Fit the `train_and_score` model without intercepts, since they are 0 for held-out runs."""
    return BoostedTrees.fit(tables.train, tables.inputs)


def _save_to_new_folder(
    spark: SparkSession, model: Model, transforms: FittedTransforms | None = None
) -> None:
    save_model(
        Build.start(spark, new_scratch_folder(spark, "model")), model, transforms
    )


def _load_linear_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_train_features(spark, data_dir, [PRODUCT, LABEL, *linear.PREDICTORS])
