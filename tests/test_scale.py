"""Tests for query plan properties that matter on a large cluster: shuffles, skew and pruning."""

import re

import pytest
from pyspark.sql.functions import expr, lit, spark_partition_id

from shelfspan.columns import CATALOGUE, SPLIT, SPLITS
from shelfspan.jobs.training_data import split_features
from shelfspan.operators import panel as panel_operator
from shelfspan.operators.categories import bin_rare_levels, select_frequent_levels
from shelfspan.operators.features import add_features, build_feature_table
from shelfspan.operators.panel import clean_panel, find_dropped_rows, validate_weeks
from shelfspan.operators.reports import select_cohort_report_inputs, range_out_revenue
from shelfspan.operators.splits import filter_splits, list_catalogues
from shelfspan.plans import audits
from shelfspan.plans.inputs import load_history_panel
from shelfspan.sources.csv_files import (
    WEEK_CSV_SCHEMA,
    split_texts_into_lines,
    parse_lines,
    select_rejected_lines,
)
from shelfspan.sources.scratch import stage
from shelfspan.sources.tables import read_table
from tests.comparing import (
    LARGE_DATA_CONF,
    assert_same_table,
    get_physical_plan,
    collect_sorted_rows,
    settings,
)
from tests.inputs import append_table_file, product, table, make_week_row


@pytest.fixture(autouse=True)
def as_if_large(spark):
    with settings(spark, LARGE_DATA_CONF):
        yield


def make_skewed_inputs(spark):
    """Build weeks and products with one catalogue, one supplier and a hot key in a third of the week rows."""
    ids_df = spark.range(1, 30_001, numPartitions=64)

    def replicate_row(row, key_expr):
        literals = {name: lit(value) for name, value in row.items()}
        return ids_df.withColumns({**literals, "productkey": expr(key_expr)}).drop("id")

    return replicate_row(
        make_week_row(status="RO"), "if(id % 3 = 0, 1, id)"
    ), replicate_row(product(), "id")


@pytest.fixture
def lopsided_panel(spark):
    return clean_panel(*make_skewed_inputs(spark))


def get_max_partition_share(df):
    """Return the fraction of rows in the largest partition."""
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def get_shuffle_keys(df):
    matches = re.findall(
        r"Exchange hashpartitioning\((.*), \d+\)", get_physical_plan(df)
    )
    return sorted(re.sub(r"#\d+L?", "", keys) for keys in matches)


def test_features_reuse_product_join_shuffle(spark, small_data):
    panel_df = load_history_panel(spark, small_data)
    features_df = add_features(panel_df)
    week_key = "product_group, catalogue_group, weeks_out"
    assert (
        get_shuffle_keys(features_df)
        == get_shuffle_keys(panel_df)
        == ["product_group"] * 3 + [week_key]
    )
    assert get_physical_plan(features_df).count("Window ") == 3
    assert "Python" not in get_physical_plan(features_df)


def test_large_history_is_shuffled_once_into_bounded_partitions(
    spark, small_data, monkeypatch
):
    expected_df = add_features(load_history_panel(spark, small_data))
    monkeypatch.setattr(panel_operator, "WEEKS_PER_TASK", 200)
    weeks_df = read_table(spark, small_data, "catalogue_weeks")
    products_df = read_table(spark, small_data, "product_details")
    assert_same_table(add_features(clean_panel(weeks_df, products_df)), expected_df)

    weeks_df, products_df = (stage(df, "input") for df in make_skewed_inputs(spark))
    monkeypatch.setattr(panel_operator, "WEEKS_PER_TASK", 1000)
    features_df = add_features(
        clean_panel(weeks_df.filter("productkey != 1"), products_df)
    )
    expected_shuffle_keys = [
        "product_group"
    ] * 3  # One shuffle for weeks, two for products
    assert get_shuffle_keys(features_df) == expected_shuffle_keys
    assert get_max_partition_share(features_df) < 0.06


def test_hot_product_in_large_history_is_pre_aggregated_before_shuffle(
    spark, monkeypatch
):
    expected_df = validate_weeks(*make_skewed_inputs(spark))
    monkeypatch.setattr(panel_operator, "WEEKS_PER_TASK", 2000)
    validated_df = validate_weeks(*make_skewed_inputs(spark))
    assert validated_df.rdd.getNumPartitions() >= 15
    assert_same_table(validated_df, expected_df)


def test_scan_prunes_unused_columns_and_pushes_down_null_key_filters(spark, small_data):
    plan = get_physical_plan(load_history_panel(spark, small_data))
    assert "springsummer" not in plan
    key_filters = "IsNotNull(productkey), IsNotNull(catedition), IsNotNull(weeksout)"
    assert f"PushedFilters: [{key_filters}]" in plan


@pytest.mark.parametrize("query", [audits.validation_gate, audits.panel_reconciliation])
def test_audit_report_shuffles_by_week_key_once(spark, small_data, query):
    report_df = query(spark, small_data)
    report_df.collect()
    final_plan = get_physical_plan(report_df).split("Initial Plan")[0]
    assert len(re.findall(r"- Exchange hashpartitioning\(.*weeks_out", final_plan)) == 1


@pytest.mark.parametrize("operator", [add_features, range_out_revenue])
def test_hot_key_supplier_and_catalogue_do_not_skew_partitions(
    lopsided_panel, operator
):
    assert get_max_partition_share(operator(lopsided_panel)) < 0.45


def test_hot_catalogue_is_staged_in_parallel(lopsided_panel):
    assert (
        len(
            stage(
                build_feature_table(lopsided_panel), "features", CATALOGUE
            ).inputFiles()
        )
        == 8
    )


def test_each_split_is_read_with_partition_pruning(spark, small_data):
    features_df = split_features(spark, small_data)
    for split in SPLITS:
        plan = get_physical_plan(filter_splits(features_df, split))
        assert re.search(rf"PartitionFilters: \[[^\]]*{CATALOGUE}", plan)
        assert "DataFilters: []" in plan


def test_task_stages_one_file_per_split_regardless_of_catalogue_count(spark, tmp_path):
    append_table_file(
        tmp_path, "catalogue_weeks", [make_week_row(edition=n) for n in range(90, 110)]
    )
    features_df = split_features(
        spark, append_table_file(tmp_path, "product_details", [product()])
    )
    assert len(features_df.inputFiles()) == 3
    assert collect_sorted_rows(features_df.groupBy(SPLIT).count()) == [
        ("eval", 2),
        ("test", 2),
        ("train", 16),
    ]


def test_split_assignment_ignores_catalogues_without_feature_rows(spark, tmp_path):
    weeks = [make_week_row(edition=n) for n in range(91, 101)] + [
        make_week_row(edition=101, salepriceincvat=None)
    ]
    append_table_file(tmp_path, "catalogue_weeks", weeks)
    features_df = split_features(
        spark, append_table_file(tmp_path, "product_details", [product()])
    )
    holdout_df = filter_splits(features_df, "eval", "test")
    assert collect_sorted_rows(holdout_df, SPLIT, CATALOGUE) == [
        ("eval", "99"),
        ("test", "100"),
    ]


def test_staged_features_omit_derivable_values(spark, tmp_path):
    append_table_file(
        tmp_path,
        "catalogue_weeks",
        [make_week_row(out=2), make_week_row(out=1, forecastperweek=0.3)],
    )
    data_dir = append_table_file(tmp_path, "product_details", [product()])
    features_df = split_features(spark, data_dir)
    stored_df = spark.read.parquet(*features_df.inputFiles())
    assert stored_df.filter("proportion_expected_completed IS NOT NULL").isEmpty()
    assert collect_sorted_rows(features_df.drop(SPLIT)) == collect_sorted_rows(
        build_feature_table(load_history_panel(spark, data_dir))
    )


def test_cohort_report_stages_only_cohort_rows_and_one_row_per_catalogue(
    spark, small_data
):
    features_df = stage(
        build_feature_table(load_history_panel(spark, small_data)), "features"
    )
    staged_df = select_cohort_report_inputs(features_df)
    cohort_size = features_df.filter("catalogue_count = 0 AND weeks_out = 1").count()
    assert list_catalogues(staged_df) == list_catalogues(features_df)
    assert staged_df.count() == cohort_size + len(list_catalogues(features_df))


def test_binning_with_few_frequent_levels_avoids_shuffling_hot_supplier(
    spark, lopsided_panel
):
    panel_df = stage(lopsided_panel, "panel")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        assert (
            get_shuffle_keys(
                bin_rare_levels(panel_df, select_frequent_levels(panel_df))
            )
            == []
        )


def test_quarantined_rows_of_hot_key_are_salted_across_partitions(spark):
    weeks_df, products_df = make_skewed_inputs(spark)
    validated_df = validate_weeks(weeks_df, products_df.filter("productkey != 1"))
    dropped_df = find_dropped_rows(weeks_df, validated_df, rows_per_salt=100)
    assert dropped_df.count() == 10_001
    assert get_max_partition_share(dropped_df) < 0.3


def test_single_large_file_is_parsed_in_parallel(spark):
    files_df = table(
        spark, "week_files", [{"file_id": 1, "csv_text": "a,b\n" * 200_000}]
    )
    assert get_max_partition_share(split_texts_into_lines(files_df)) < 0.25


def test_filter_on_parsed_lines_does_not_repeat_parsing(spark, small_data):
    lines_df = parse_lines(
        split_texts_into_lines(read_table(spark, small_data, "week_files")),
        WEEK_CSV_SCHEMA,
    )
    expected_parse_count = 2  # Once for headers, once for lines
    plan = get_physical_plan(select_rejected_lines(lines_df))
    assert plan.count("regexp_extract_all") == expected_parse_count
