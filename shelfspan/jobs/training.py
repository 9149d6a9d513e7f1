"""Train a model from the raw tables, save it and score the test split."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfspan.columns import ENCODED_KEY, ENCODED_LABEL, SPLIT
from shelfspan.functions.frames import union_all
from shelfspan.jobs.model_choice import MODELS, model_name
from shelfspan.jobs.training_data import (
    DEFAULT_OPTIONS,
    TrainingOptions,
    TrainingTables,
    prepare_training_tables,
)
from shelfspan.models.evaluation import evaluate_by_week, compute_label_rate
from shelfspan.models.store import Model, load_model, save_model
from shelfspan.models.tuning import expand_grid
from shelfspan.operators.reports import cohort_report
from shelfspan.session import run_concurrently
from shelfspan.sources.builds import Build


@dataclass(frozen=True)
class TrainingResult:
    """A model reloaded from storage, with its training tables, test scores and diagnostics."""

    model: Model
    tables: TrainingTables
    test_scores: DataFrame
    diagnosis: DataFrame
    cohort_report: DataFrame | None


def train_model(
    tables: TrainingTables, model: str, models_dir: str, **fit_options
) -> Build:
    """Fit a model, specified by type or name, and publish it at `<models_dir>/<name>`."""
    name = model_name(model)
    fitted_model = MODELS[name](tables, **fit_options)
    build = Build.start(tables.train.sparkSession, f"{models_dir}/{name}")
    return save_model(build, fitted_model, tables.transforms)


def score_splits(model: Model, tables: TrainingTables, *splits: str) -> DataFrame:
    """Return the encoded rows of the given splits with the model's predicted `probability`."""
    if model.reads_encoded:
        return model.score(tables.rows(*splits))
    scored_df = model.score(tables.unscaled(*splits))
    return tables.transforms.encode(scored_df, carry=[SPLIT, "probability"])


def evaluate(model: Model, tables: TrainingTables) -> DataFrame:
    """Compute log-loss and accuracy on the eval and test splits, overall and by week."""
    return evaluate_by_week(
        score_splits(model, tables, "eval", "test"), compute_label_rate(tables.train)
    )


def compare_models(tables: TrainingTables, models: Sequence[str]) -> DataFrame:
    """Fit several models on the same tables and return the overall held-out metrics of each."""

    def fit_and_evaluate(name: str) -> DataFrame:
        metrics_df = evaluate(MODELS[name](tables), tables).filter("week_scope = 'all'")
        return metrics_df.selectExpr(f"'{name}' AS model", "* EXCEPT (week_scope)")

    fit_tasks = [partial(fit_and_evaluate, model_name(model)) for model in models]
    return union_all(run_concurrently(tables.encoded.sparkSession, fit_tasks))


def train_and_score(
    spark: SparkSession,
    data_dir: str,
    tables_location: str,
    models_dir: str,
    model: str = "tree",
    options: TrainingOptions = DEFAULT_OPTIONS,
    reuse: bool = False,
    with_report: bool = False,
    **fit_options,
) -> TrainingResult:
    """Prepare or reuse the training tables, fit and save a model, reload it and score with it.

    `fit_options` are passed to the model's fit function, e.g. `settings=TreeSettings(n_trees=300)`.
    """
    name = model_name(model)
    expand_grid(fit_options.get("grid", {}))  # Fail fast on an invalid grid.
    tables = prepare_training_tables(
        spark, data_dir, tables_location, options, reuse=reuse
    )
    report_df = cohort_report(tables.unscaled("train")) if with_report else None
    reloaded_model = load_model(
        train_model(tables, name, models_dir, **fit_options), tables.transforms
    )
    scored_df = score_splits(reloaded_model, tables, "test")
    test_scores = scored_df.select(*ENCODED_KEY, ENCODED_LABEL, "probability")
    return TrainingResult(
        reloaded_model, tables, test_scores, reloaded_model.diagnose(spark), report_df
    )
