import math
import operator
import pickle
from dataclasses import replace

import numpy as np
import pytest
from pyspark import SparkContext, TaskContext
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.linalg import SparseVector
from pyspark.sql.functions import col

from tallyworks import runtime
from tallyworks.errors import ConvergenceError
from tallyworks.features.inputs import ExpressionFeatures
from tallyworks.functions.hashing import uniform_sql
from tallyworks.models import training
from tallyworks.models.base import FitSpec, VectorModel, with_scores, with_vector
from tallyworks.models.mllib import (
    GradientBoostingLearner,
    RandomForestLearner,
    PerceptronLearner,
    weighted_vectors,
)
from tallyworks.models.training import training_set
from tallyworks.operators.reshape import as_expressions, repeat_rows
from tallyworks.operators.sampling import class_sizes, with_balanced_copies
from tests import textbook
from tests.support import measured, rows, to_pandas

FEATURES = ExpressionFeatures(
    {**as_expressions(["signal", "weak", "noise"]), "twin": "signal", "zero": "0"}
)


@pytest.fixture(scope="module")
def planted(frame):
    """Return synthetic labeled data with a strong predictor, a weak predictor and a noise feature."""
    rng = np.random.default_rng(0)
    x = rng.normal(size=(900, 3))
    labels = rng.random(900) < textbook.sigmoid(x @ [2.5, 1, 0] - 2)
    records = [
        (i, int(label), i % 3 + 1, *row)
        for i, (label, row) in enumerate(zip(labels, x))
    ]
    return frame(
        records,
        "id bigint, label int, fold int, signal double, weak double, noise double",
    )


@pytest.fixture(scope="module")
def data(planted):
    with training_set(
        planted, "id", FEATURES, n_folds=3, balanced=True, n_bags=3
    ) as dataset:
        yield dataset


def collect_arrays(data):
    pdf = to_pandas(data.frame)
    return (
        np.stack(pdf.features),
        pdf.label.to_numpy(),
        pdf.fold.to_numpy(),
        np.stack(pdf.weights),
    )


def test_fit_weight_matches_its_slot_in_weights_array(data):
    for spec in (
        FitSpec(RandomForestLearner()),
        FitSpec(RandomForestLearner(), held_out=2),
        FitSpec(RandomForestLearner(), held_out=3, bag=2),
    ):
        assert data.frame.where(
            data.weight(spec) != col("weights")[data.slot(spec)]
        ).isEmpty()


@pytest.mark.parametrize(
    "copies", [training._MOST_EXACT_COPIES, training._MOST_EXACT_COPIES + 1]
)
def test_bootstrap_counts_are_poisson_across_normal_approximation_threshold(
    spark, copies
):
    counts_df = spark.range(4000).selectExpr(
        training._bootstrap_count(f"{copies}L", "id", 0, 1, 0)
    )
    counts = np.sort(to_pandas(counts_df).iloc[:, 0])
    exact_cdf = np.cumsum(
        [
            math.exp(k * math.log(copies) - copies - math.lgamma(k + 1))
            for k in range(2 * copies)
        ]
    )
    empirical_cdf = counts.searchsorted(np.arange(2 * copies), "right") / len(counts)
    assert np.abs(empirical_cdf - exact_cdf).max() < 1.63 / math.sqrt(len(counts))


def test_fits_run_sequentially_when_rows_exceed_cache_budget(planted, monkeypatch):
    active_fits, concurrency_levels = [], []

    def fit_and_track_concurrency(
        estimator, df, original_fit=RandomForestClassifier.fit
    ):
        active_fits.append(estimator)
        concurrency_levels.append(len(active_fits))
        try:
            return original_fit(estimator, df)
        finally:
            active_fits.remove(estimator)

    monkeypatch.setattr(RandomForestClassifier, "fit", fit_and_track_concurrency)
    monkeypatch.setattr(runtime, "CACHED_ROWS_PER_CORE", 1)
    with training_set(planted, "id", FEATURES) as dataset:
        dataset.fit(
            *[FitSpec(RandomForestLearner(trees=trees, depth=1)) for trees in (1, 2, 3)]
        )
    assert concurrency_levels == [1, 1, 1]


def test_tree_models_share_sparse_vectors_across_folds_and_match_dense_fits(
    spark, data
):
    converted_rows = spark.sparkContext.accumulator(0)

    def make_sparse_features(matrix):
        converted_rows.add(len(matrix))
        return np.hstack([matrix, matrix > 1, np.zeros((len(matrix), 20))])

    specs = [
        FitSpec(learner, fold, bag=1)
        for learner in (RandomForestLearner(3, 3), GradientBoostingLearner(2, 2))
        for fold in (1, 2)
    ]
    with data.with_features(["feature"] * 30, make_sparse_features) as wide_data:
        models = wide_data.fit(*specs)
        assert converted_rows.value <= 2 * 900
        assert isinstance(wide_data.vectors(specs[0]).first()["_vector"], SparseVector)
        for spec, model in zip(specs[::2], models[::2]):
            dense_df = (
                with_vector(wide_data.frame, range(30))
                .withColumn("weight", wide_data.weight(spec))
                .where("weight > 0")
            )
            expected = (
                spec.learner.estimator(30)
                .setFeaturesCol("_vector")
                .setWeightCol("weight")
                .fit(dense_df)
            )
            assert (
                model.transformer.toDebugString.splitlines()[1:]
                == expected.toDebugString.splitlines()[1:]
            )


def assert_agrees_with_mllib(data, specs):
    for spec, model in zip(specs, PerceptronLearner.fit_many(data, specs), strict=True):
        repeated_df = repeat_rows(
            weighted_vectors(data, spec), "id", "weight", most=data.heaviest(spec).max()
        )
        mllib_model = (
            spec.learner.estimator(len(model.columns))
            .setFeaturesCol("_vector")
            .fit(repeated_df)
        )
        assert model.weights == pytest.approx(
            mllib_model.weights.toArray(), rel=1e-6, abs=1e-6
        )
        reference_model = VectorModel(
            mllib_model.setProbabilityCol("_chances"), model.columns
        )
        scores = to_pandas(
            with_scores(data.frame, {"ours": model, "theirs": reference_model}).select(
                "ours", "theirs"
            )
        )
        assert list(scores.ours) == pytest.approx(list(scores.theirs), abs=1e-7)


def test_mlp_on_weighted_rows_matches_mllib_on_repeated_rows(data):
    specs = [
        FitSpec(PerceptronLearner(3, 25), 2, 1),
        FitSpec(PerceptronLearner(40, 12), 1, 3, columns=(2, 0)),
        FitSpec(PerceptronLearner(2, 0)),
    ]
    assert_agrees_with_mllib(data, specs)


def test_mlp_batches_span_blocks_but_not_partitions(spark, planted, monkeypatch):
    monkeypatch.setattr(training, "_FEWEST_TASK_ROWS", 300)
    config_key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    spark.conf.set(config_key, "37")
    try:
        with training_set(planted, "id", FEATURES, balanced=True, n_bags=1) as dataset:
            assert_agrees_with_mllib(dataset, [FitSpec(PerceptronLearner(4, 8), bag=1)])
    finally:
        spark.conf.unset(config_key)


def test_mlp_fits_share_data_passes_across_folds(spark, data):
    def count_tasks(folds):
        with measured(spark) as metrics:
            PerceptronLearner.fit_many(
                data, [FitSpec(PerceptronLearner(3, 10), fold, bag=1) for fold in folds]
            )
        return metrics["tasks"]

    assert count_tasks([0, *data.folds]) < 1.5 * count_tasks([0])


def test_mlp_rejects_non_finite_features(planted):
    features = ExpressionFeatures({"signal": "signal"})
    with training_set(planted, "id", features) as dataset:
        with dataset.with_features(
            ["broken"], lambda matrix: matrix * np.inf
        ) as non_finite_data:
            with pytest.raises(ConvergenceError):
                non_finite_data.fit(FitSpec(PerceptronLearner()))


def test_bootstrap_sampling_uses_idle_cores_and_preserves_row_order(
    spark, planted, monkeypatch
):
    rows_in_other_partitions = spark.sparkContext.accumulator(0)
    original_all_weights = training._all_weights
    spark.udf.register(
        "helped",
        lambda key: rows_in_other_partitions.add(
            int(TaskContext.get().partitionId() > 0)
        )
        or True,
        "boolean",
    )
    monkeypatch.setattr(
        training,
        "_all_weights",
        lambda *args: f"if(helped(id), {original_all_weights(*args)}, NULL)",
    )
    monkeypatch.setattr(SparkContext, "defaultParallelism", 4)
    with training_set(planted, "id", FEATURES, n_folds=3, n_bags=2) as dataset:
        assert rows_in_other_partitions.value > 900 / 2
        blocks = dataset.blocks.fold(
            lambda matrix, _, weights, __: [np.hstack([matrix, weights])], operator.add
        )
        x, _, _, weights = collect_arrays(dataset)
    assert (np.vstack(blocks) == np.hstack([x, weights])).all()


def get_cached_bytes(spark):
    return {
        info.id(): info.memSize() + info.diskSize()
        for info in spark.sparkContext._jsc.sc().getRDDStorageInfo()
    }


def test_derived_features_are_not_cached(spark, data):
    cached_before = get_cached_bytes(spark)
    with data.with_features(
        ["one"] * 500, lambda ids: np.ones((len(ids), 500)), "id"
    ) as wide_data:
        assert wide_data.blocks.fold(lambda matrix, *_: matrix.sum()) == 900 * 500
        assert (
            sum(
                size
                for rdd_id, size in get_cached_bytes(spark).items()
                if rdd_id not in cached_before
            )
            < 900 * 500
        )

    projected_data = data.with_columns([2, 0])
    expected = collect_arrays(data)[0][:, [2, 0]]
    assert (
        projected_data.names == ["noise", "signal"]
        and (collect_arrays(projected_data)[0] == expected).all()
    )
    assert projected_data.blocks.fold(
        lambda matrix, *_: matrix.sum(axis=0)
    ) == pytest.approx(expected.sum(axis=0))


def test_bootstrap_sampling_runs_once_for_blocks_and_max_weights(
    spark, planted, monkeypatch
):
    evaluated_rows = spark.sparkContext.accumulator(0)
    original_all_weights = training._all_weights
    spark.udf.register("counted", lambda key: evaluated_rows.add(1) or True, "boolean")
    monkeypatch.setattr(
        training,
        "_all_weights",
        lambda *args: f"if(counted(id), {original_all_weights(*args)}, NULL)",
    )
    with training_set(planted, "id", FEATURES, n_folds=3, n_bags=2) as dataset:
        assert dataset.blocks.fold(lambda matrix, *_: len(matrix)) == 900
        assert evaluated_rows.value == 900
        _, labels, _, weights = collect_arrays(dataset)
    assert dataset.highest_weights.T.tolist() == [
        weights[labels == label].max(axis=0).tolist() for label in (0, 1)
    ]


@pytest.mark.parametrize(
    ("n_rows", "n_fits", "n_tasks"),
    [
        (0, 1, 1),
        (22_000, 1, 4),
        (222_000, 50, 1),
        (2_200_000, 1, 48),
        (2_200_000, 50, 9),
        (25_000_000, 1, 100),
    ],
)
def test_task_sizing_prefers_larger_tasks_over_more_tasks(n_rows, n_fits, n_tasks):
    assert training._n_tasks(n_rows, n_fits) == n_tasks


def test_aggregation_transfer_size_does_not_grow_with_row_count(
    spark, planted, monkeypatch
):
    monkeypatch.setattr(training, "_FEWEST_TASK_ROWS", 50)
    monkeypatch.setattr(training, "_ENOUGH_TASKS", 4)

    def measure_transferred_bytes(n_rows):
        with training_set(
            planted.where(f"id < {n_rows}"), "id", FEATURES
        ) as dataset, measured(spark) as metrics:
            dataset.blocks.fold(
                lambda *_: np.random.default_rng(0).random(100_000),
                summary_bytes=800_000,
            )
        return metrics["shuffled_bytes"] + metrics["result_bytes"]

    assert measure_transferred_bytes(900) < 1.2 * measure_transferred_bytes(200)


def test_balancing_does_not_shuffle_majority_class(spark, no_small_tables):
    payload_expr = "transform(sequence(1, 200), i -> xxhash64(id, i)) AS wide"
    df = spark.range(2000).selectExpr(
        "id", "int(id % 10 = 0) AS label", "int(id % 3 + 1) AS fold", payload_expr
    )
    balanced_df = with_balanced_copies(df, "id", class_sizes(df), n_folds=3, seed=0)
    with measured(spark) as metrics:
        actual = to_pandas(balanced_df)
    assert sorted(actual.id) == list(range(2000))
    assert list(actual.copies.str[0].groupby(actual.label).sum()) == [1800, 1800]
    assert metrics["shuffled_bytes"] < 2000 * 200 * 8 / 4


@pytest.mark.parametrize(("learner", "score"), [(RandomForestLearner(), 1.0)])
def test_scores_with_single_class_training_data(planted, learner, score):
    with training_set(planted.where("label = 1"), "id", FEATURES) as single_class_data:
        scored_df = with_scores(
            single_class_data.frame, {"p": single_class_data.fit(FitSpec(learner))[0]}
        )
        assert rows(scored_df.select("p").distinct()) == [(score,)]
