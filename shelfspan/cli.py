"""Predict which products will be dropped from the catalogue, with Spark."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import SparkSession

from shelfspan.errors import ConvergenceError, DataQualityError, MissingOutputError
from shelfspan.jobs import backtest, closing, preparation, reporting, scoring, training
from shelfspan.jobs.model_choice import MODEL_TYPES, MODELS, model_name
from shelfspan.jobs.training_data import TrainingOptions
from shelfspan.models.joint_boosting import DEFAULT_JOINT_TREE_SETTINGS
from shelfspan.models.network import NetworkSettings
from shelfspan.models.trees import DEFAULT_TREE_SETTINGS
from shelfspan.models.tuning import SMALL_GRID, expand_grid
from shelfspan.operators.panel import clean_panel
from shelfspan.plans.index import get_named_queries
from shelfspan.session import start_session
from shelfspan.sources.builds import Build
from shelfspan.sources.csv_files import stream_folder_lines
from shelfspan.sources.scratch import discarding_stages
from shelfspan.sources.tables import read_history, read_table, stream_table
from shelfspan.streaming import deliveries, open_runs

# Maps each streaming job name to its start function and streaming source tables.
_STREAM_JOBS = {
    "week-files": (deliveries.load_week_files, ["week_files"]),
    "latest-weeks": (deliveries.upsert_feed, ["week_feed"]),
    "quality": (deliveries.monitor_quality, ["week_feed"]),
    "run-features": (open_runs.track_run_features, ["week_feed"]),
    "alerts": (open_runs.track_flip_alerts, ["week_feed"]),
    "outcomes": (open_runs.track_status_outcomes, ["week_feed", "range_decisions"]),
}

_PATH_ARG_HELP = {
    "products": "CSV file or folder of product details",
    "weeks": "CSV file or folder of weekly rows",
    "data": "folder of the input tables, or the output of `ingest`",
    "tables": "location of the training tables and fitted transforms",
    "models": "folder of the saved models",
    "history": "location of the stored history",
    "features": "location of the stored feature table",
    "out": "location of the output",
}

_ROW_ARG_HELP = {
    "max_fit_rows": "most rows that trees and network are fitted on, drawn by whole runs",
    "partition_rows": "rows in each partition of such a fit",
}
_TREE_ARG_HELP = {
    "n_trees": "number of trees",
    "learning_rate": "weight of each tree, at most 1",
    "num_leaves": "most leaves of a tree",
    "min_leaf_rows": "fewest rows in a leaf",
    "max_bins": "most bins of an input",
}


@discarding_stages()
def main(arguments: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        args.run(start_session(args.master), args)
    except (ConvergenceError, DataQualityError, MissingOutputError) as error:
        raise SystemExit(f"Stopped: {error}") from error


def _run_ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load CSV files into typed tables, quarantining malformed lines."""
    _print_row_counts(
        preparation.ingest_csv(
            spark, args.products, args.weeks, args.out, not args.unlabelled
        )
    )


def _run_prepare(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build the feature table directly from CSV files."""
    sources = args.products, args.weeks
    _print_row_counts(
        preparation.prepare_features_from_csv(spark, *sources, args.out, args.strict)
    )


def _run_features(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build the feature table from the input tables."""
    inputs = read_history(spark, args.data)
    _print_row_counts(preparation.prepare_features(*inputs, args.out, args.strict))


def _run_train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build the training tables, then fit, save and evaluate models."""
    options = TrainingOptions(args.eval_share, args.test_share, args.sample, args.seed)
    fit_options = {
        model: _parse_fit_options(model_name(model), args) for model in args.model
    }
    for i, model in enumerate(args.model):
        result = training.train_and_score(
            spark,
            args.data,
            args.tables,
            args.models,
            model,
            options,
            reuse=args.reuse or i > 0,
            with_report=args.report and i == 0,
            **fit_options[model],
        )
        if result.cohort_report is not None:
            result.cohort_report.orderBy("section", "group_value").show(truncate=False)
        print(model_name(model))
        result.diagnosis.show(truncate=False)
        metrics_df = training.evaluate(result.model, result.tables)
        metrics_df.filter("week_scope = 'all'").drop("week_scope").orderBy(
            "split"
        ).show()


def _run_report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the cohort report from saved training tables, without reading the raw input."""
    report_df = reporting.build_report_from_saved_tables(spark, args.tables)
    report_df.orderBy("section", "group_value").show(report_df.count(), truncate=False)


def _run_backtest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score each held-out catalogue with a tree model trained only on earlier catalogues."""
    options = _parse_fit_options("boosted_trees", args)
    panel = clean_panel(*read_history(spark, args.data))
    metrics_df = backtest.backtest_catalogues(panel, args.out, **options).read(
        "figures"
    )
    metrics_df.orderBy(metrics_df.columns[:2]).show(metrics_df.count())


def _run_score(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score new weeks with the saved transforms, linear model and tree model."""
    locations = args.data, args.tables, args.models, args.out
    from_feed = args.source == "week_feed"
    _print_row_counts(
        scoring.score_new_weeks(spark, *locations, args.reuse, from_feed, args.trees)
    )


def _run_close(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge runs with a final decision into the stored history and refresh their features."""
    for table in closing.close_catalogues(
        spark, args.data, args.history, args.features
    ):
        if args.compact:
            table.compact()
        print(f"{table.location}: {table.read().count():,} rows")


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Update a table incrementally as data arrives, resuming from the last checkpoint."""
    start_job, source_tables = _STREAM_JOBS[args.job]
    job = start_job(
        *(stream_table(spark, args.data, name) for name in source_tables),
        args.out,
        args.every,
    )
    job.finish().show(truncate=False)


def _run_stream_csv(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest and deduplicate rows from weekly CSV files as they land in a directory."""
    job = deliveries.load_week_lines(
        stream_folder_lines(spark, args.weeks), args.out, args.every
    )
    job.finish().show(truncate=False)


def _run_stream_scores(spark: SparkSession, args: argparse.Namespace) -> None:
    """Update the scores of open runs as new weeks arrive."""
    scorer = scoring.Scorer.load(spark, args.tables, args.models, trees=args.trees)
    feed = stream_table(spark, args.data, "week_feed")
    products = read_table(spark, args.data, "product_details")
    job = open_runs.start_scoring_job(feed, products, scorer, args.out, args.every)
    job.finish().show(truncate=False)


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query, and show or write its result."""
    result_df = get_named_queries()[args.name](spark, args.data)
    if args.out:
        result_df.write.parquet(args.out)
    else:
        result_df.show(args.rows, truncate=False)


def _parse_fit_options(model: str, args: argparse.Namespace) -> dict[str, object]:
    """Build a model's fit options from the CLI arguments, exiting if a value is invalid."""

    def get_overrides(*names: str) -> dict[str, float]:
        return {
            name: vars(args)[name] for name in names if vars(args).get(name) is not None
        }

    try:
        if model == "gated_network":
            return {
                "settings": NetworkSettings(**get_overrides(*_ROW_ARG_HELP, "seed"))
            }
        if not model.endswith("_trees"):
            return {}
        overrides = get_overrides(*_ROW_ARG_HELP, *_TREE_ARG_HELP, "seed")
        defaults = (
            DEFAULT_JOINT_TREE_SETTINGS
            if model == "joint_effect_trees"
            else DEFAULT_TREE_SETTINGS
        )
        settings = replace(defaults, **overrides)
        if model != "tuned_trees":
            return {"settings": settings}
        grid = dict(
            args.grid
            or (axis for axis in SMALL_GRID.items() if axis[0] not in overrides)
        )
        expand_grid(grid, settings)
        return {"settings": settings, "grid": grid}
    except ValueError as error:
        raise SystemExit(f"Stopped: {error}") from error


def _parse_grid_axis(text: str) -> tuple[str, list[float]]:
    name, _, values = text.partition("=")
    name = name.replace("-", "_")
    return name, list(map(_get_setting_type(name), values.split(",")))


def _get_setting_type(setting: str) -> type:
    return float if setting == "learning_rate" else int


def _print_row_counts(build: Build) -> None:
    for table in build.contents:
        print(f"{build.path(table)}: {build.read(table).count():,} rows")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="shelfspan", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *path_args: str
    ) -> argparse.ArgumentParser:
        sub = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        sub.set_defaults(run=handler)
        for path_arg in path_args:
            sub.add_argument(
                f"--{path_arg}", required=True, help=_PATH_ARG_HELP[path_arg]
            )
        return sub

    ingest = add_command("ingest", _run_ingest, "products", "weeks", "out")
    ingest.add_argument(
        "--unlabelled", action="store_true", help="the weeks need no label"
    )

    for sub in (
        add_command("prepare", _run_prepare, "products", "weeks", "out"),
        add_command("features", _run_features, "data", "out"),
    ):
        sub.add_argument(
            "--strict", action="store_true", help="stop rather than set rows aside"
        )

    train = add_command("train", _run_train, "data", "tables", "models")
    model_choices = [*MODEL_TYPES, *MODELS]
    train.add_argument(
        "--model", nargs="+", choices=model_choices, default=["tree", "linear"]
    )
    train.add_argument(
        "--eval-share", type=float, default=0.1, help="share of the catalogues"
    )
    train.add_argument(
        "--test-share", type=float, default=0.1, help="share of the catalogues"
    )
    train.add_argument(
        "--sample", type=float, default=1.0, help="runs to draw per product"
    )
    train.add_argument(
        "--seed", type=int, default=0, help="seed of the sample and the fits"
    )
    train.add_argument(
        "--report", action="store_true", help="also show the cohort report"
    )
    train.add_argument(
        "--grid",
        nargs="+",
        type=_parse_grid_axis,
        help="for tuned_trees, such as num_leaves=4,32",
    )
    for sub in (train, add_command("backtest", _run_backtest, "data", "out")):
        for name, help_text in (_TREE_ARG_HELP | _ROW_ARG_HELP).items():
            sub.add_argument(
                f"--{name.replace('_', '-')}",
                type=_get_setting_type(name),
                help=help_text,
            )
    add_command("report", _run_report, "tables")

    score = add_command("score", _run_score, "data", "tables", "models", "out")
    score.add_argument(
        "--source", choices=["week_feed", "catalogue_weeks"], default="week_feed"
    )
    for sub in (train, score):
        sub.add_argument(
            "--reuse", action="store_true", help="take prepared tables if whole"
        )

    close = add_command("close", _run_close, "data", "history", "features")
    close.add_argument(
        "--compact", action="store_true", help="rewrite both, for faster reading"
    )

    stream = add_command("stream", _stream, "data", "out")
    stream.add_argument("job", choices=_STREAM_JOBS)
    stream_scores = add_command(
        "stream-scores", _run_stream_scores, "data", "tables", "models", "out"
    )
    for sub in (
        stream,
        stream_scores,
        add_command("stream-csv", _run_stream_csv, "weeks", "out"),
    ):
        sub.add_argument(
            "--every", help="keep running, with a batch every, say, '5 minutes'"
        )
    tree_models = ["tree", *(name for name in MODELS if name.endswith("_trees"))]
    for sub in (score, stream_scores):
        sub.add_argument(
            "--trees", choices=tree_models, default="tree", help="the trees to use"
        )

    queries = get_named_queries()
    query = add_command("query", _run_query, "data")
    query.add_argument(
        "name", choices=queries, metavar="name", help="one of those listed below"
    )
    query.add_argument("--out", help="new folder to write the result to")
    query.add_argument("--rows", type=int, default=20, help="how many rows to show")
    query.formatter_class = argparse.RawDescriptionHelpFormatter
    query.epilog = "\n".join(
        f"{name}\n    {inspect.getdoc(query_fn).splitlines()[0]}"
        for name, query_fn in queries.items()
    )
    return parser
