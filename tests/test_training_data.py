from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from shelfspan.columns import (
    CATALOGUE,
    ENCODED_KEY,
    ENCODED_LABEL,
    RUN_KEY,
    SPLIT,
    SPLITS,
)
from shelfspan.errors import DataQualityError, MissingOutputError
from shelfspan.functions.numeric import round_fraction
from shelfspan.functions.sql_text import to_aliased_columns
from shelfspan.jobs import training_data
from shelfspan.jobs.reporting import build_report_from_saved_tables
from shelfspan.jobs.reuse import load_if_reusable
from shelfspan.jobs.scoring import prepare_inference_table
from shelfspan.jobs.training_data import (
    TrainingOptions,
    TrainingTables,
    prepare_training_tables,
)
from shelfspan.models.matrix import feature_names, build_model_matrix
from shelfspan.operators.categories import bin_rare_levels, select_frequent_levels
from shelfspan.operators.encoding import FittedTransforms, attach_label
from shelfspan.operators.features import build_feature_table
from shelfspan.operators.scaling import (
    apply_scaling,
    collect_feature_stats,
    compute_scaling_statistics,
    undo_scaling,
)
from shelfspan.operators.splits import assign_splits
from shelfspan.plans.reports import sample_runs
from shelfspan.plans.sql import load_statement
from shelfspan.plans.training_data import sampled_training_tables
from shelfspan.sources.builds import Build, list_builds
from shelfspan.sources.small import create_local_df
from tests.comparing import (
    assert_same_table,
    get_physical_plan,
    collect_sorted_rows,
    run_sql,
)
from tests.inputs import append_table_file, panel, product, record, make_week_row


class TestSplits:
    @pytest.mark.parametrize(
        ("n", "held_out"), [(5, 0), (6, 1), (15, 2), (25, 2), (35, 4)]
    )
    def test_holdout_count_rounds_half_to_even(self, n, held_out):
        assert round_fraction(n, 0.1) == held_out

    def test_splits_use_separate_shares_and_numeric_catalogue_order(self, spark):
        catalogues_df = create_local_df(
            spark, zip(["8", "99", "100", "107"]), f"{CATALOGUE} string"
        )
        splits_df = assign_splits(catalogues_df, eval_share=0.5, test_share=0.25)
        assert dict(collect_sorted_rows(splits_df)) == {
            "8": "train",
            "99": "eval",
            "100": "eval",
            "107": "test",
        }


class TestScaling:
    @staticmethod
    def column(spark, *values):
        return create_local_df(spark, zip(values), "x double")

    @pytest.mark.parametrize("train", [[0.1], [0.1] * 7])
    def test_constant_feature_scales_to_zero_and_other_values_are_clipped(
        self, spark, train
    ):
        feature_stats = collect_feature_stats(
            compute_scaling_statistics(self.column(spark, *train), ["x"])
        )
        assert feature_stats[0].std_stat == (0 if len(train) > 1 else None)
        scaled_df = apply_scaling(self.column(spark, 0.1, 6.0, None), feature_stats)
        assert collect_sorted_rows(scaled_df) == [(None,), (0.0,), (6.0,)]

    def test_undo_scaling_restores_only_unclipped_values(self, spark):
        feature_stats = collect_feature_stats(
            compute_scaling_statistics(self.column(spark, 1.0, 2.0, 3.0), ["x"])
        )
        input_df = self.column(spark, 2.3, 50.0)
        assert collect_sorted_rows(
            undo_scaling(apply_scaling(input_df, feature_stats), feature_stats)
        ) == [(2.3,), (8.0,)]
        unclipped_df = apply_scaling(input_df, feature_stats, clip_range=None)
        assert collect_sorted_rows(undo_scaling(unclipped_df, feature_stats)) == [
            (2.3,),
            (50.0,),
        ]

    def test_computes_statistics_for_many_columns_without_explode(self, spark):
        column_exprs = {f"x{n:02}": f"double(id * {n})" for n in range(21)}
        train_df = spark.range(3).select(to_aliased_columns(column_exprs))
        stats_df = compute_scaling_statistics(train_df, train_df.columns[::-1])
        assert "explode" not in get_physical_plan(stats_df)
        assert stats_df.collect() == [
            (name, 0, 2 * n, n, n) for n, name in enumerate(column_exprs)
        ]
        assert collect_sorted_rows(
            compute_scaling_statistics(train_df.limit(0), ["x01"])
        ) == [("x01", *[None] * 4)]

    def test_rejects_unsupported_scaling_method(self, spark):
        for scaling_fn in (apply_scaling, undo_scaling):
            with pytest.raises(ValueError, match="min_max"):
                scaling_fn(self.column(spark, 1.0), [], method="min_max")
        with pytest.raises(ValueError, match="min_max"):
            TrainingOptions(scaling_method="min_max")


class TestLevels:
    @pytest.mark.parametrize(
        ("suppliers", "kept"),
        [("aaaabbfedc", ["a", "b", "c"]), ("aaaaaaaabb", []), ("", [])],
    )
    def test_keeps_levels_up_to_inclusive_cumulative_share_threshold(
        self, spark, suppliers, kept
    ):
        train_df = create_local_df(spark, zip(suppliers), "supplier string")
        assert collect_sorted_rows(
            select_frequent_levels(train_df, {"supplier": 0.7})
        ) == [("supplier", kept)]

    def test_binning_is_idempotent(self, spark):
        levels_df = create_local_df(
            spark,
            [("supplier", ["a"])],
            "column_name string, values_to_keep array<string>",
        )
        input_df = create_local_df(spark, zip(["a", "z", None]), "supplier string")
        binned_df = bin_rare_levels(input_df, levels_df, ["supplier"])
        assert collect_sorted_rows(binned_df) == [
            ("a",),
            ("other_unknown",),
            ("other_unknown",),
        ]
        assert collect_sorted_rows(
            bin_rare_levels(binned_df, levels_df, ["supplier"])
        ) == collect_sorted_rows(binned_df)


@pytest.fixture(scope="module")
def location(tmp_path_factory):
    return str(tmp_path_factory.mktemp("training"))


@pytest.fixture(scope="module")
def tables(spark, small_data, location):
    return prepare_training_tables(spark, small_data, location)


class TestTrainingJob:
    def test_saved_splits_share_one_schema_with_a_column_per_indicator(
        self, spark, tables, location
    ):
        build = Build.latest(spark, location)
        schemas = {spark.read.parquet(build.path(name)).schema for name in SPLITS}
        assert len(schemas) == 1
        assert set(schemas.pop().names) == {*ENCODED_KEY, *tables.inputs, ENCODED_LABEL}
        assert FittedTransforms.load(build) == tables.transforms

    def test_derived_features_are_not_stored_and_are_recomputed_exactly(
        self, spark, tmp_path
    ):
        forecasts = [0.1, 0.15, 3e9, 1e-7, 0.0, 7.3]
        week_rows = [
            make_week_row(out=n, forecastperweek=value)
            for n, value in enumerate(forecasts, start=1)
        ]
        append_table_file(tmp_path, "catalogue_weeks", week_rows)
        data_dir = append_table_file(tmp_path, "product_details", [product()])
        location = f"{tmp_path}/out"
        prepare_training_tables(spark, data_dir, location)
        build = Build.latest(spark, location)
        assert (
            build.read("unscaled").filter("expected_total_sales IS NOT NULL").isEmpty()
        )
        restored_df = TrainingTables.load(build).features.drop(SPLIT)
        assert collect_sorted_rows(restored_df) == collect_sorted_rows(
            build_feature_table(panel(spark, week_rows))
        )

    @pytest.mark.parametrize(("last_price", "test"), [(5.0, "101"), (None, "100")])
    def test_unscaled_rows_are_saved_in_one_file_per_split(
        self, spark, tmp_path, last_price, test
    ):
        week_rows = [make_week_row(edition=n) for n in range(91, 101)]
        week_rows.append(make_week_row(edition=101, salepriceincvat=last_price))
        append_table_file(tmp_path, "catalogue_weeks", week_rows)
        data_dir = append_table_file(tmp_path, "product_details", [product()])
        location = f"{tmp_path}/out"
        built_tables = prepare_training_tables(spark, data_dir, location)
        loaded_tables = TrainingTables.load(Build.latest(spark, location))
        assert len(loaded_tables.features.inputFiles()) == (3 if last_price else 2)
        assert collect_sorted_rows(loaded_tables.unscaled("test"), CATALOGUE) == [
            (test,)
        ]
        assert collect_sorted_rows(loaded_tables.split("test"), CATALOGUE) == [(test,)]
        assert_same_table(loaded_tables.features, built_tables.features)

    def test_high_cardinality_column_with_repeats_is_dictionary_encoded(
        self, spark, tmp_path
    ):
        n_rows, n_distinct = 200_000, 25_000
        repeated_value_expr = f"sqrt(pmod(xxhash64(id), {n_distinct}))"
        distinct_prefix_expr = (
            f"if(id < {n_distinct}, sqrt(id), {repeated_value_expr}) AS price"
        )
        ids_df = spark.range(n_rows, numPartitions=1)
        key_exprs = (f"'90' AS {name}" for name in ENCODED_KEY)
        train_df = ids_df.selectExpr(
            *key_exprs, f"'train' AS {SPLIT}", distinct_prefix_expr
        )
        build = Build.start(spark, str(tmp_path))
        TrainingTables(FittedTransforms([], {}), train_df, train_df).save(build)
        (part_file,) = Path(build.path("train")).glob("part-*")
        assert pq.read_metadata(part_file).row_group(0).column(3).has_dictionary_page
        assert part_file.stat().st_size < 3 * n_rows

    def test_dictionary_encoding_is_disabled_for_continuous_feature(
        self, spark, tables, tmp_path
    ):
        build = Build.start(spark, str(tmp_path))
        constant_df = tables.encoded.withColumns(
            {"expected_total_sales": tables.encoded.price * 0}
        )
        TrainingTables(tables.transforms, constant_df, tables.features).save(build)
        parquet_file = pq.ParquetFile(next(Path(build.path("train")).glob("part-*")))
        column_index = parquet_file.schema.names.index("expected_total_sales")
        assert (
            not parquet_file.metadata.row_group(0)
            .column(column_index)
            .has_dictionary_page
        )

    def test_attaching_label_to_features_restores_the_split(self, tables):
        features_df, labels_df = tables.features_and_label("eval")
        assert ENCODED_LABEL not in features_df.columns
        assert_same_table(attach_label(features_df, labels_df), tables.split("eval"))

    def test_model_matrix_preserves_feature_names(self, tables):
        assert feature_names(build_model_matrix(tables.train, tables.inputs)) == sorted(
            tables.inputs
        )

    def test_holdout_rows_do_not_leak_into_fitted_transforms(self, tables):
        modified_df = tables.unscaled(*SPLITS).selectExpr(
            "* EXCEPT (price, supplier)",
            f"if({SPLIT} = 'train', price, 1e9) AS price",
            f"if({SPLIT} = 'train', supplier, 'new') AS supplier",
        )
        assert_same_table(TrainingTables.from_features(modified_df).train, tables.train)

    def test_fit_raises_when_a_statistic_overflows(self, tables):
        overflow_df = tables.unscaled("train").selectExpr(
            "* EXCEPT (price)", "price * 1e200 AS price"
        )
        with pytest.raises(
            DataQualityError, match=r"scaling_info fails.*std_stat.*'price'"
        ):
            FittedTransforms.fit(overflow_df)

    def test_reuse_reads_no_raw_input_and_writes_nothing(
        self, spark, small_data, tables, location, monkeypatch
    ):
        monkeypatch.setattr(
            training_data, "read_history", lambda *_: pytest.fail("read raw input")
        )
        paths_before = sorted(Path(location).rglob("*"))
        reused_tables = prepare_training_tables(spark, small_data, location, reuse=True)
        assert reused_tables.reused
        assert sorted(Path(location).rglob("*")) == paths_before
        assert_same_table(reused_tables.encoded, tables.encoded)

    def test_corrupt_table_triggers_full_rebuild(
        self, spark, small_data, tables, location, tmp_path
    ):
        corrupt_build = Build.start(spark, str(tmp_path))
        tables.save(corrupt_build)
        corrupt_build.publish(**Build.latest(spark, location).notes)
        # Zero-fill the file but keep its size, so the corruption is only detectable on read.
        file = next(Path(corrupt_build.path("eval")).glob("part-*"))
        file.write_bytes(bytes(file.stat().st_size))

        rebuilt_tables = prepare_training_tables(
            spark, small_data, str(tmp_path), reuse=True
        )
        assert not rebuilt_tables.reused
        assert not any(
            corrupt_build.name in file for file in rebuilt_tables.encoded.inputFiles()
        )
        assert_same_table(rebuilt_tables.encoded, tables.encoded)

    def test_non_read_error_propagates_without_triggering_rebuild(
        self, spark, tmp_path
    ):
        Build.start(spark, str(tmp_path)).publish(recipe={})
        failing_df = spark.range(1).selectExpr("raise_error('cancelled')")
        with pytest.raises(PySparkException, match="cancelled"):
            load_if_reusable(spark, str(tmp_path), {}, lambda _: failing_df.collect())

    def test_report_raises_when_train_split_is_missing(self, spark, tables, tmp_path):
        training_data.publish_transforms(spark, tables.transforms, str(tmp_path))
        with pytest.raises(MissingOutputError, match="train is missing"):
            build_report_from_saved_tables(spark, str(tmp_path))

    def test_sampled_tables_are_scaled_with_sample_train_statistics(
        self, spark, small_data
    ):
        sample_df = sampled_training_tables(spark, small_data, proportion=0.3)
        run_keys_sql = ", ".join(
            map(repr, collect_sorted_rows(sample_df.select(RUN_KEY).distinct()))
        )
        all_features_sql = load_statement("feature_table")
        sampled_features_sql = f"FROM ({all_features_sql}) WHERE ({', '.join(RUN_KEY)}) IN ({run_keys_sql})"
        expected_sql = load_statement("training_tables").replace(
            all_features_sql, sampled_features_sql
        )
        assert_same_table(sample_df, run_sql(expected_sql, small_data))

    def test_sample_contains_complete_runs_with_features_from_full_panel(
        self, spark, small_data, tables, location
    ):
        options = TrainingOptions(proportion=0.3, seed=4)
        sampled_tables = prepare_training_tables(
            spark, small_data, location, options, False, reuse=True
        )
        sampled_features_df = sampled_tables.unscaled(*SPLITS).drop(SPLIT)
        all_features_df = spark.createDataFrame(
            run_sql(load_statement("feature_table"), small_data)
        )
        assert not sampled_tables.reused
        assert len(list_builds(spark, location)) == 1
        sampled_runs_df = sample_runs(
            spark, small_data, options.proportion, options.seed
        )
        assert_same_table(
            sampled_features_df,
            all_features_df.join(sampled_runs_df, RUN_KEY, "left_semi"),
        )

    def test_raises_when_train_split_is_empty(self, spark, tmp_path):
        append_table_file(
            tmp_path, "catalogue_weeks", [make_week_row(discontinuedtf=None)]
        )
        data_dir = append_table_file(tmp_path, "product_details", [product()])
        with pytest.raises(DataQualityError, match="train split is empty"):
            prepare_training_tables(spark, data_dir, str(tmp_path / "out"))


class TestInferenceJob:
    def test_unknown_levels_set_no_indicator_and_invalid_rows_are_quarantined(
        self, spark, tables, tmp_path
    ):
        unknown_product = product(supplier=None, hierarchylevel1=-5, hierarchylevel2=-5)
        feed_records = [
            record(1, 0, 1, 200, 2),
            record(2, 0, 1, 200, 1, salepriceincvat=None),
        ]
        append_table_file(tmp_path, "product_details", [unknown_product])
        job_args = (
            append_table_file(tmp_path, "week_feed", feed_records),
            tables.transforms,
            str(tmp_path / "out"),
        )
        build = prepare_inference_table(spark, *job_args)

        inference_df = build.read("inference")
        assert inference_df.columns == tables.train.drop(ENCODED_LABEL).columns
        indicators_df = tables.transforms.list_indicators(inference_df)
        assert collect_sorted_rows(indicators_df, "week_key", "indicators") == [(2, "")]
        assert collect_sorted_rows(build.read("rejected_features"), "rejection") == [
            ("price",)
        ]

        assert prepare_inference_table(spark, *job_args, reuse=True).name == build.name
        next(Path(build.path("inference")).glob("part-*")).unlink()
        assert prepare_inference_table(spark, *job_args, reuse=True).name != build.name

    def test_raises_when_fitted_table_is_missing(self, spark, tables, tmp_path):
        build = Build.start(spark, str(tmp_path))
        tables.transforms.save(build)
        del build.contents["categorical_info"]
        with pytest.raises(MissingOutputError, match="categorical_info is missing"):
            FittedTransforms.load(build.publish())
