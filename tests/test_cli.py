"""End-to-end tests for common CLI workflows."""

import pytest

from shelfspan.cli import main
from shelfspan.plans.sql import load_statement
from shelfspan.sources.builds import Build, list_builds
from tests.comparing import assert_same_table, run_sql
from tests.inputs import read_table_rows


def run(command: str, *args: str, **options) -> None:
    main([command, *args, *(f"--{name}={value}" for name, value in options.items())])


def test_pipeline_from_csv_files_to_scores(spark, data_root, tmp_path, capsys):
    sources = {"products": "product_files", "weeks": "week_files"}
    for folder, name in sources.items():
        (tmp_path / folder).mkdir()
        for row in read_table_rows(data_root / "sf0.01", name):
            (tmp_path / folder / f"{row['file_id']}.csv").write_bytes(
                row["csv_text"].encode()
            )
    paths = {name: tmp_path / name for name in ("data", "tables", "models")}

    run(
        "ingest",
        products=tmp_path / "products",
        weeks=tmp_path / "weeks",
        out=paths["data"],
    )
    run("train", "--report", "--n-trees=5", **paths)
    run("report", tables=paths["tables"])
    run("score", **paths, source="catalogue_weeks", out=tmp_path / "out")

    stdout = capsys.readouterr().out
    assert all(
        term in stdout
        for term in ("growth_by_label", "gain_share", "robust_se", "log_loss")
    )
    assert "rate_by_supplier" in stdout
    assert len(list_builds(spark, str(paths["tables"]))) == 1
    scores = Build.latest(spark, str(tmp_path / "out" / "scores")).read("scores")
    labelled = run_sql(load_statement("csv_to_feature_table"), data_root / "sf0.01")
    assert scores.count() == scores.dropna().count() >= labelled.num_rows


def test_tuned_trees_use_given_grid_and_settings(spark, small_data, tmp_path):
    paths = {
        "data": small_data,
        "tables": tmp_path / "tables",
        "models": tmp_path / "models",
    }
    tuning_args = "--model=tuned_trees", "--n-trees=2", "--max-fit-rows=3000", "--grid"
    with pytest.raises(SystemExit, match="MLlib allows a learning_rate"):
        run("train", *tuning_args, "learning_rate=0.1,10", **paths)
    assert not paths["tables"].exists()

    run("train", *tuning_args, "num_leaves=4,5", "max_bins=8", **paths)
    saved_settings = Build.latest(spark, str(paths["models"] / "tuned_trees")).notes[
        "settings"
    ]
    expected = {"n_trees": 2, "num_leaves": 4, "max_bins": 8, "max_fit_rows": 3000}
    assert expected.items() <= saved_settings.items()


def test_named_query_writes_to_output_path(spark, small_data, tmp_path):
    run("query", "weekly_revenue", data=small_data, out=tmp_path / "revenue")
    output_df = spark.read.parquet(str(tmp_path / "revenue"))
    assert_same_table(output_df, run_sql(load_statement("weekly_revenue"), small_data))


def test_stream_prints_its_output_table(spark, small_data, tmp_path, capsys):
    run("stream", "quality", data=small_data, out=tmp_path)
    assert "n_with_nan" in capsys.readouterr().out


def test_failed_quality_check_exits_with_error_message(spark, awkward_data, tmp_path):
    with pytest.raises(SystemExit, match="Stopped: product_details repeats"):
        run("features", "--strict", data=awkward_data, out=tmp_path)
