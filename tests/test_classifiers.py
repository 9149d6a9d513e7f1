"""Tests for the tree and neural network classifiers on simulated runs with known log-odds."""

from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from pyspark import SparkContext
from pyspark.ml.classification import GBTClassifier
from pyspark.sql.functions import expr

from shelfspan.columns import CATALOGUE, ENCODED_LABEL, ENCODED_WEEK, PRODUCT, RUN_KEY
from shelfspan.errors import FitWarning
from shelfspan.models import matrix
from shelfspan.models.cuts import pack_inputs, unpack_bins
from shelfspan.models.evaluation import mean_log_loss
from shelfspan.models.intercepts import fit_intercepts
from shelfspan.models.joint_boosting import (
    DEFAULT_JOINT_TREE_SETTINGS,
    fit_with_learned_variance,
)
from shelfspan.models.matrix import prepare_training_vectors
from shelfspan.models.mixed_trees import MixedTrees
from shelfspan.models.network import (
    GatedNetwork,
    NetworkSettings,
    forward,
    loss_gradient,
)
from shelfspan.models.trees import BoostedTrees, TreeSettings
from shelfspan.models.tuning import (
    fit_with_early_stopping,
    assign_fold_by_run,
    expand_grid,
    grid_search,
    find_stopping_point,
)
from shelfspan.operators.encoding import FittedTransforms
from shelfspan.sources.scratch import stage
from tests.brute_force import bisect_intercept, log_loss, sigmoid
from tests.comparing import (
    assert_same_table,
    count_jobs,
    simulate_executor_loss,
    collect_sorted_rows,
)

INPUT_COLUMNS = ["constant", "noise", "strong", "weak"]
SMALL_TREE_SETTINGS = TreeSettings(n_trees=4, num_leaves=4)
TRANSFORMS = FittedTransforms([], {})


def simulate_runs(spark, product_ids, run_variance=0.0, weeks=20):
    """Simulate one run per product. `truth` is the probability without the run's intercept."""
    rng = np.random.default_rng(product_ids.start)
    n_rows = len(product_ids) * weeks
    strong, weak, noise = rng.normal(size=(3, n_rows))
    margin = 1.5 * np.sign(strong) + 0.7 * np.sign(weak) * (strong > 0)
    intercept = np.repeat(rng.normal(0, run_variance**0.5, len(product_ids)), weeks)
    columns = {
        PRODUCT: np.repeat(product_ids, weeks).astype(str),
        CATALOGUE: ["90"] * n_rows,
        ENCODED_WEEK: np.tile(np.arange(weeks), len(product_ids)),
        **dict(zip(INPUT_COLUMNS, (np.ones(n_rows), noise, strong, weak), strict=True)),
        "truth": sigmoid(margin),
        ENCODED_LABEL: (rng.random(n_rows) < sigmoid(margin + intercept)).astype(
            np.int32
        ),
    }
    return stage(spark.createDataFrame(pa.table(columns)), "simulated")


@pytest.fixture(scope="module")
def train(spark):
    return simulate_runs(spark, range(300))


@pytest.fixture(scope="module")
def held_out(spark):
    return simulate_runs(spark, range(290, 400))


@pytest.fixture(scope="module")
def mixed(train):
    return MixedTrees.fit(train, INPUT_COLUMNS, [PRODUCT], SMALL_TREE_SETTINGS)


def compute_excess_loss(model, df):
    """Return the model's log loss minus the log loss of the true probabilities."""
    oracle_loss = mean_log_loss(df.withColumnRenamed("truth", "probability"))
    return mean_log_loss(model.score(df)) - oracle_loss


def refuse_vectors(_):
    pytest.fail("made a vector of every row")


class TestTrees:
    def test_held_out_loss_is_near_optimal(self, mixed, held_out):
        assert compute_excess_loss(mixed.trees, held_out) < 0.02

    @pytest.mark.parametrize("n_runs", [200, 1500])
    def test_fit_matches_mllib(self, spark, n_runs):
        one_hot_cols = {
            f"is_{n}": expr(f"int(floor(4 * weak) = {n - 6})") for n in range(12)
        }
        inputs = [*INPUT_COLUMNS, *one_hot_cols]
        settings = TreeSettings(n_trees=5, partition_rows=9000)
        train = simulate_runs(spark, range(n_runs)).withColumns(one_hot_cols)
        vectors = prepare_training_vectors(train, inputs, settings)
        booster = GBTClassifier(maxIter=5, stepSize=0.1, minInstancesPerNode=50, seed=0)
        expected = BoostedTrees(booster.fit(vectors), inputs, settings)
        model = BoostedTrees.fit_vectors(vectors, inputs, settings)
        assert_same_table(model.score(train), expected.score(train))

    def test_fit_is_independent_of_row_order(self, mixed, train, held_out):
        refitted = BoostedTrees.fit(
            train.orderBy("noise").repartition(3), INPUT_COLUMNS, SMALL_TREE_SETTINGS
        )
        assert_same_table(refitted.score(held_out), mixed.trees.score(held_out))

    def test_training_vectors_keep_partition_and_order_after_executor_loss(
        self, spark, train
    ):
        vectors = prepare_training_vectors(train.repartition(5), INPUT_COLUMNS)
        before = vectors.selectExpr("spark_partition_id()", "*").collect()
        simulate_executor_loss(spark)
        assert vectors.selectExpr("spark_partition_id()", "*").collect() == before

    def test_max_fit_rows_samples_whole_runs_without_limiting_intercepts_or_scores(
        self, train, held_out
    ):
        capped_settings = replace(SMALL_TREE_SETTINGS, max_fit_rows=2000)
        run_sizes = (
            prepare_training_vectors(train, INPUT_COLUMNS, capped_settings)
            .groupBy(PRODUCT)
            .count()
            .toPandas()
        )
        assert set(run_sizes["count"]) == {20}
        assert 1500 < run_sizes["count"].sum() <= 2000

        model = MixedTrees.fit(train, INPUT_COLUMNS, [PRODUCT], capped_settings)
        assert model.intercepts.count() == 300
        assert model.score(held_out).dropna().count() == held_out.count()
        assert compute_excess_loss(model.trees, held_out) < 0.03

    @pytest.mark.parametrize("num_leaves", [1, 256])
    def test_scoring_without_vectors_matches_mllib(
        self, monkeypatch, train, held_out, num_leaves
    ):
        one_hot_cols = {
            f"is_{n}": expr(f"int({PRODUCT} % 40 = {n})") for n in range(40)
        }
        inputs = [*INPUT_COLUMNS, *one_hot_cols]
        df = held_out.withColumns(one_hot_cols)
        settings = TreeSettings(n_trees=2, num_leaves=num_leaves, min_leaf_rows=1)
        model = BoostedTrees.fit(train.withColumns(one_hot_cols), inputs, settings)
        expected = model.score(matrix.with_input_vector(df, inputs)).drop(
            matrix.FEATURES_COL
        )
        monkeypatch.setattr(matrix, "array_to_vector", refuse_vectors)
        assert_same_table(model.score(df), expected, tolerance=1e-14)

    def test_leaf_count_does_not_exceed_num_leaves(self, train):
        settings = TreeSettings(n_trees=1, num_leaves=17, min_leaf_rows=1)
        (tree,) = BoostedTrees.fit(train, INPUT_COLUMNS, settings).ensemble.trees
        assert 8 < (tree.numNodes + 1) / 2 <= 17
        assert TreeSettings().depth == 5

    def test_ranks_features_by_gain(self, spark, mixed):
        gains = mixed.diagnose(spark).orderBy("gain_rank").collect()
        assert [row.feature for row in gains[:2]] == ["strong", "weak"]
        assert sum(row.gain_share for row in gains) == pytest.approx(1)
        assert next(row.gain_share for row in gains if row.feature == "constant") == 0

    def test_intercepts_match_bisection_and_are_zero_for_unseen_groups(
        self, mixed, train, held_out
    ):
        train_groups = mixed.trees.score(train).toPandas().groupby(PRODUCT)
        for product, scores in mixed.score(held_out).toPandas().groupby(PRODUCT):
            expected = 0.0
            if product in train_groups.groups:
                train_scores = train_groups.get_group(product)
                expected = bisect_intercept(
                    train_scores.margin, 1, train_scores[ENCODED_LABEL]
                )
            assert set(scores.seen_group) == {product in train_groups.groups}
            np.testing.assert_allclose(scores.intercept, expected, atol=1e-9)
            np.testing.assert_allclose(
                scores.probability, sigmoid(scores.margin + expected)
            )

    def test_cell_lists_have_one_row_per_sorted_run_and_intercepts_ignore_order(
        self, mixed, train
    ):
        sorted_cells = mixed.trees.cell_lists(
            train.orderBy(PRODUCT).coalesce(1), [PRODUCT]
        )
        assert (
            collect_sorted_rows(sorted_cells.selectExpr("size(cells) AS n"))
            == [(20,)] * 300
        )
        shuffled_cells = mixed.trees.cell_lists(train.orderBy("noise"), [PRODUCT])
        assert_same_table(
            fit_intercepts(shuffled_cells, [PRODUCT]).drop("cells"), mixed.intercepts
        )

    def test_inputs_pack_losslessly_into_one_array_per_row(self, spark):
        values = np.random.default_rng(0).integers(2, size=(61, 50))
        values[:, 0], values[-1] = 1, np.arange(50) % 3
        df = spark.createDataFrame(
            pa.table({f"x{n}": column for n, column in enumerate(values)})
        )
        thresholds = [np.array([0.5])] * 60 + [np.array([0.5, 1.5])]
        packed = (
            df.select(pack_inputs(df.columns, thresholds)).toArrow()[0].combine_chunks()
        )
        assert packed.value_lengths().to_pylist() == [4] * 50
        np.testing.assert_array_equal(unpack_bins(thresholds, packed), values)

    @pytest.mark.parametrize("run_variance", [0.25, 3.0])
    def test_joint_fit_recovers_run_variance(self, spark, run_variance):
        df = simulate_runs(spark, range(500), run_variance, weeks=24)
        model, iterations = fit_with_learned_variance(
            df, INPUT_COLUMNS, replace(DEFAULT_JOINT_TREE_SETTINGS, num_leaves=4)
        )
        assert len(iterations) < DEFAULT_JOINT_TREE_SETTINGS.n_trees
        assert (
            model.unseen_variance
            == iterations[-1].variance
            == pytest.approx(run_variance, rel=0.25)
        )
        assert iterations[-1].marginal_log_loss < iterations[0].marginal_log_loss
        assert (
            compute_excess_loss(
                model, simulate_runs(spark, range(500, 700), run_variance)
            )
            < 0.01
        )

    def test_joint_fit_runs_depth_plus_two_jobs_per_tree(self, spark, train):
        def fit(n_trees):
            with pytest.warns(FitWarning):
                fit_with_learned_variance(
                    train, INPUT_COLUMNS, replace(SMALL_TREE_SETTINGS, n_trees=n_trees)
                )

        assert count_jobs(spark, lambda: fit(3)) - count_jobs(
            spark, lambda: fit(1)
        ) == 2 * (2 + 2)

    def test_joint_fit_warns_when_tree_limit_is_reached(self, train):
        with pytest.warns(FitWarning, match="after 1 trees"):
            fit_with_learned_variance(
                train, INPUT_COLUMNS, replace(DEFAULT_JOINT_TREE_SETTINGS, n_trees=1)
            )


@pytest.mark.parametrize(
    ("kind", "options"),
    [
        (BoostedTrees, SMALL_TREE_SETTINGS),
        (GatedNetwork, NetworkSettings(tolerance=1, n_halvings=1)),
    ],
)
def test_model_is_independent_of_cluster_size(
    spark, monkeypatch, held_out, kind, options
):
    df = simulate_runs(spark, range(2000, 3500))
    scores = []
    for cores in (1, 4):
        monkeypatch.setattr(SparkContext, "defaultParallelism", cores)
        parallelism_keys = [
            "spark.sql.shuffle.partitions",
            "spark.sql.leafNodeDefaultParallelism",
        ]
        session = spark.newSession()
        for key in parallelism_keys:
            session.conf.set(key, cores)
        train = session.read.parquet(*df.inputFiles()).repartition(cores)
        model = kind.fit(train, INPUT_COLUMNS, replace(options, partition_rows=10_000))
        scores.append(model.score(held_out))
    assert_same_table(*scores)


class TestTuning:
    @pytest.mark.parametrize(
        ("losses", "expected"),
        [([3, 2, 1], (3, 3)), ([2, 1, 1, 1, 0], (2, 4)), ([1, 2, 0, 5, 5, -1], (3, 5))],
    )
    def test_early_stopping_respects_patience_and_prefers_earliest_tie(
        self, losses, expected
    ):
        assert find_stopping_point(losses, patience=2) == expected

    def test_loss_curve_without_vectors_matches_mllib(
        self, monkeypatch, mixed, train, held_out
    ):
        vectors = matrix.to_labelled_vectors(held_out, INPUT_COLUMNS)
        expected = np.array(mixed.trees.ensemble.evaluateEachIteration(vectors)) / 2
        monkeypatch.setattr(matrix, "array_to_vector", refuse_vectors)
        _, curve = fit_with_early_stopping(
            train, held_out, INPUT_COLUMNS, SMALL_TREE_SETTINGS
        )
        np.testing.assert_allclose(
            [point.eval_log_loss for point in curve], expected, rtol=1e-12
        )

    def test_loss_curve_is_empty_without_held_out_rows(self, train):
        assert (
            fit_with_early_stopping(
                train, train.limit(0), INPUT_COLUMNS, SMALL_TREE_SETTINGS
            )[1]
            == []
        )

    def test_grid_search_scores_out_of_fold(self, spark, train):
        grid = {"num_leaves": [2, 4], "max_bins": [8, 16]}
        result = grid_search(
            train,
            INPUT_COLUMNS,
            grid,
            replace(SMALL_TREE_SETTINGS, n_trees=2),
            n_folds=3,
        )
        trials = result.table(spark).toPandas()
        assert list(trials.groupby(list(grid)).n_rows.sum()) == [train.count()] * 4
        assert set(trials[trials.is_best].mean_log_loss) == {trials.mean_log_loss.min()}
        assert result.best.num_leaves == 4

        folds_df = train.withColumn("fold", assign_fold_by_run(train, 3, seed=0))
        assert folds_df.select(*RUN_KEY, "fold").distinct().count() == 300
        trial = result.trials[-1]
        reference_model = BoostedTrees.fit(
            folds_df.where(f"fold != {trial.fold}"), INPUT_COLUMNS, trial.settings
        )
        scored = reference_model.score(folds_df.where(f"fold = {trial.fold}"))
        assert trial.log_loss == pytest.approx(mean_log_loss(scored))

    def test_grid_candidates_share_spark_jobs_within_a_fold(self, spark, train):
        def search(*rates):
            grid_search(
                train, INPUT_COLUMNS, {"learning_rate": rates}, settings, n_folds=2
            )

        settings = replace(SMALL_TREE_SETTINGS, n_trees=12)
        one_rate_jobs, two_rate_jobs = (
            count_jobs(spark, partial(search, *rates)) for rates in ([0.1], [0.1, 0.2])
        )
        assert two_rate_jobs - one_rate_jobs < 2 * settings.n_trees * settings.depth

    @pytest.mark.parametrize(("n_runs", "n_losses"), [(5, 5), (2, 2), (1, 0)])
    def test_folds_are_empty_only_with_fewer_runs_than_folds(
        self, spark, n_runs, n_losses
    ):
        df = simulate_runs(spark, range(n_runs))
        settings = replace(SMALL_TREE_SETTINGS, n_trees=1)
        result = grid_search(df, INPUT_COLUMNS, {"num_leaves": [3, 2]}, settings)
        trials = [trial for trial in result.trials if trial.settings == result.best]
        assert result.best.num_leaves == 2
        assert [trial.n_rows for trial in trials] == [20] * n_runs + [0] * (5 - n_runs)
        assert sum(trial.log_loss is not None for trial in trials) == n_losses
        assert result.table(spark).where("mean_log_loss IS NULL").isEmpty() == (
            n_losses > 0
        )

    @pytest.mark.parametrize(
        "grid",
        [
            {"learning_rate": [1, 10]},
            {"max_bins": [1]},
            {"num_leaves": []},
            {"depth": [3]},
        ],
    )
    def test_invalid_grid_raises(self, grid):
        with pytest.raises(ValueError, match="MLlib allows|A grid lists"):
            expand_grid(grid)


class TestNetwork:
    def test_gradient_matches_finite_differences(self):
        rng = np.random.default_rng(0)
        inputs = rng.normal(size=(30, 3))
        labels = rng.integers(0, 2, 30)
        weights = rng.normal(size=4 * 5 + 6 * 3)

        def loss(params):
            _, gate, first_output, second_output = forward(params, inputs)
            return log_loss(gate * first_output + (1 - gate) * second_output, labels)

        deltas = 1e-6 * np.eye(len(weights))
        numerical_gradient = [
            (loss(weights + delta) - loss(weights - delta)) / 2e-6 for delta in deltas
        ]
        np.testing.assert_allclose(
            loss_gradient(weights, inputs, labels), numerical_gradient, atol=1e-7
        )

    def test_warns_when_max_epochs_is_reached(self, train):
        with pytest.warns(FitWarning, match="after 1 epochs"):
            GatedNetwork.fit(train, INPUT_COLUMNS, NetworkSettings(max_epochs=1))
