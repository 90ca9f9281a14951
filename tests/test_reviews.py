import datetime
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr

from tallyworks.errors import ConvergenceError
from tallyworks.models import word_logistic
from tallyworks.models.word_logistic import WordLogistic
from tallyworks.plans.reviews import ratings, sql, words
from tallyworks.plans.reviews.study import run_review_study
from tallyworks.sources.csv_files import write_csv
from tallyworks.streaming.ratings import business_rating_stream
from tests.support import (
    assert_matches_sql,
    assert_same,
    measured,
    read_pandas,
    rows,
    run_sql,
    to_pandas,
)
from tests.textbook import hash_keys, fit_ridge_logistic, sigmoid

QUERIES = [
    ratings.review_numeric_summary,
    ratings.review_star_distribution,
    ratings.top_rated_businesses,
    ratings.most_useful_users,
    ratings.rating_by_month,
    ratings.rating_by_day,
    ratings.reliable_reviews,
    ratings.review_length_trend,
    business_rating_stream,
    words.review_term_counts,
    words.review_naive_bayes,
    words.review_predictive_tokens,
    words.review_misclassified,
    words.review_confusion_matrix,
]

# Synthetic test data: review texts with non-Latin scripts, line breaks, or no tokens.
TEXTS = [
    None,
    "",
    "a b !",
    'Good, "GOOD"\nfood',
    "bad bad x_1",
    "Café 東京 😀😀",
    "good  bad\r\n",
    "only42",
]


def review(review_id):
    return {
        "review_id": review_id,
        "business_id": (
            ["eleven", "ten", "Ten", None][min(review_id // 11, 3)]
            if review_id != 11
            else "unrated"
        ),
        "user_id": [None, "a", "B", "b"][review_id % 4],
        "review_date": (
            None
            if review_id % 9 == 0
            else datetime.date(2010 + review_id % 2, review_id % 3 + 1, 1)
        ),
        "stars": None if review_id == 11 else [1, 5, 5, 3, 1, 7, 0][review_id % 7],
        "review_text": TEXTS[review_id % len(TEXTS)]
        and f"{TEXTS[review_id % len(TEXTS)]} w{review_id}"[: 8 + review_id],
        "cool": [9, 10, None][review_id % 3],
        "useful": None if review_id % 4 == 1 else 2,
        "funny": 0 if review_id == 3 else None,
    }


@pytest.fixture(scope="module")
def awkward(tables):
    return tables(
        business_reviews=[
            review(review_id) for review_id in [*range(60), *range(40, 60), 41]
        ]
    )


@pytest.fixture(scope="module")
def one_class(tables):
    return tables(
        business_reviews=[{**review(review_id), "stars": 5} for review_id in range(20)]
    )


@pytest.mark.parametrize("data", ["sample", "awkward"])
@pytest.mark.parametrize("query", QUERIES)
def test_query_matches_reference_sql(spark, request, query, data):
    data_dir = request.getfixturevalue(data)
    assert_matches_sql(
        query(spark, data_dir), getattr(sql, query.__name__.upper()), data_dir
    )


def test_classification_report_matches_confusion_matrix(spark, sample):
    confusion_counts = (
        run_sql(sql.REVIEW_CONFUSION_MATRIX, sample)
        .to_pandas()
        .query("subset == 'all'")
    )
    matrix = confusion_counts.pivot(
        index="stars", columns="predicted_stars", values="n"
    ).to_numpy()
    report = to_pandas(words.review_classification_report(spark, sample)).sort_values(
        "line"
    )[:5]
    assert np.allclose(report.recall, matrix.diagonal() / matrix.sum(axis=1))
    assert np.allclose(
        report.precision, matrix.diagonal() / matrix.sum(axis=0).clip(min=1)
    )
    assert np.allclose(report.accuracy, matrix.trace() / matrix.sum())


def test_single_class_is_always_predicted_and_has_no_predictive_tokens(
    spark, one_class
):
    assert rows(
        words.review_logistic(spark, one_class).drop("review_id").distinct()
    ) == [(5, 5, 1.0)]
    assert words.review_predictive_tokens(spark, one_class).count() == 0


def test_logistic_regression_converges_to_optimum(spark, small_sample):
    reviews = read_pandas(small_sample, "business_reviews").query("1 <= stars <= 5")
    term_counts = run_sql(sql.REVIEW_TERM_COUNTS, small_sample).to_pandas()
    x = (
        term_counts.pivot(index="review_id", columns="token", values="n")
        .reindex(reviews.review_id)
        .fillna(0)
        .to_numpy()
    )
    is_test = (hash_keys(reviews.review_id, 1) < "4").to_numpy()
    classes, labels = np.unique(reviews.stars[~is_test], return_inverse=True)

    # The optimum lies in the span of the training rows, which is small enough for Newton's method.
    design = np.column_stack(
        [np.ones(len(x)), x @ np.linalg.svd(x[~is_test], full_matrices=False)[2].T]
    )
    train_design = design[~is_test]
    penalty = np.tile([1e-9] + [1] * (design.shape[1] - 1), len(classes))
    weights = np.zeros((len(classes), design.shape[1]))
    for _ in range(60):
        probs = np.exp(design @ weights.T)
        probs /= probs.sum(axis=1, keepdims=True)
        gradient = (
            (probs[~is_test] - np.eye(len(classes))[labels]).T @ train_design
        ).ravel() + penalty * weights.ravel()
        covariances = [np.diag(p) - np.outer(p, p) for p in probs[~is_test]]
        hessian = np.einsum(
            "nab,ni,nj->aibj", covariances, train_design, train_design, optimize=True
        ).reshape(len(penalty), -1)
        weights -= 0.5 * np.linalg.solve(hessian + np.diag(penalty), gradient).reshape(
            weights.shape
        )

    actual = (
        to_pandas(words.review_logistic(spark, small_sample))
        .set_index("review_id")
        .loc[reviews.review_id[is_test]]
    )
    assert (
        actual.predicted_stars == classes[probs[is_test].argmax(axis=1)]
    ).mean() >= 0.95
    assert np.abs(actual.probability - probs[is_test].max(axis=1)).mean() < 0.01


def test_binary_model_uses_single_weight_vector(spark, small_sample):
    corpus = words.Corpus(
        ratings.read_reviews(spark, small_sample), words.EXTREME_STARS
    )
    train_pdf = to_pandas(corpus.training())
    x = pd.DataFrame(map(Counter, train_pdf.tokens)).fillna(0).to_numpy()
    weights = fit_ridge_logistic(x, (train_pdf.label == 5).to_numpy())
    five_star_probs = sigmoid(weights[0] + x @ weights[1:])

    actual = to_pandas(
        WordLogistic.fit(corpus.training()).predict(corpus.distinct())
    ).set_index("doc_id")
    assert np.allclose(
        actual.probability[train_pdf.doc_id],
        np.maximum(five_star_probs, 1 - five_star_probs),
        atol=0.005,
    )


def test_vocabulary_over_broadcast_limit_produces_same_model(spark, small_sample):
    corpus = words.Corpus(
        ratings.read_reviews(spark, small_sample).where("review_id % 5 = 0"), (1, 3, 5)
    )
    broadcast_model, sharded_model = (
        WordLogistic.fit(corpus.training(), 1e-2, broadcast_terms=limit)
        for limit in (10**6, 50)
    )
    assert (
        sharded_model.weights.size
        == to_pandas(corpus.training()).tokens.explode().nunique() + 1
        > 3 * 50
    )
    assert_same(
        sharded_model.predict(corpus.distinct()),
        broadcast_model.predict(corpus.distinct()),
        1e-6,
    )


def test_driver_result_size_does_not_grow_with_partition_count(spark):
    def measure_result_bytes(n_partitions):
        tokens_expr = (
            "transform(sequence(1, 500), i -> 'w' || (id * 500 + i)) AS tokens"
        )
        train_df = spark.range(0, 40, 1, n_partitions).selectExpr(
            "int(id % 5) AS label", "1 AS copies", tokens_expr
        )
        with measured(spark) as metrics, pytest.raises(ConvergenceError):
            WordLogistic.fit(train_df, max_passes=2)
        return metrics["result_bytes"]

    assert measure_result_bytes(8) < 1.5 * measure_result_bytes(1)


def test_large_vocabulary_gradient_is_not_collected_to_driver(spark):
    tokens_expr = "transform(sequence(1, 1500), i -> 'w' || (id * 1500 + i)) AS tokens"
    train_df = spark.range(0, 40, 1, 2).selectExpr(
        "int(id % 5) AS label", "1 AS copies", tokens_expr
    )

    def measure_result_bytes(n_passes):
        with measured(spark) as metrics, pytest.raises(ConvergenceError):
            WordLogistic.fit(train_df, max_passes=n_passes)
        return metrics["result_bytes"]

    gradient_bytes = 40 * 1500 * 5 * 8
    assert measure_result_bytes(2) - measure_result_bytes(1) < gradient_bytes / 10


def assert_sharding_preserves_predictions(spark):
    tokens_expr = (
        "slice(array('w' || id % 2, 'w' || id % 3, 'w0'), 1, int(id % 4)) AS tokens"
    )
    documents_df = spark.range(0, 30, 1, 3).selectExpr(
        "id AS doc_id", "int(id % 5 < 2) AS label", "id AS copies", tokens_expr
    )
    broadcast_model, sharded_model = (
        WordLogistic.fit(documents_df, broadcast_terms=limit) for limit in (100, 1)
    )
    assert_same(
        sharded_model.predict(documents_df), broadcast_model.predict(documents_df)
    )


def test_more_shards_than_terms_produces_same_model(spark, monkeypatch):
    monkeypatch.setattr(word_logistic, "_SHARD_TERMS", 0.8)
    assert_sharding_preserves_predictions(spark)


def test_shards_retain_optimizer_history_during_repeated_backtracking(
    spark, monkeypatch
):
    def backtrack_repeatedly(evaluate, **_):
        _, gradients, _ = np.eye(3 * word_logistic._SLOTS).reshape(
            3, word_logistic._SLOTS, -1
        )
        evaluate(0, 0 * gradients[0])
        for attempt in range(word_logistic._SLOTS):
            evaluate(1, -gradients[0] / 3**attempt)
        return -gradients[0] / 100

    monkeypatch.setattr(word_logistic, "_minimize", backtrack_repeatedly)
    assert_sharding_preserves_predictions(spark)


def test_unseen_tokens_are_ignored_and_unconverged_fit_raises(spark, awkward):
    corpus = words.Corpus(ratings.read_reviews(spark, awkward))
    model = WordLogistic.fit(corpus.training())
    padded_df = corpus.test().withColumn(
        "tokens", expr("concat(tokens, transform(sequence(1, 30), i -> 'new' || i))")
    )
    assert_same(model.predict(padded_df), model.predict(corpus.test()))
    with pytest.raises(ConvergenceError):
        WordLogistic.fit(corpus.training(), max_passes=2)


def test_review_study_reads_csv_and_publishes_result_tables(
    spark, awkward, tmp_path, warehouse
):
    write_csv(ratings.read_reviews(spark, awkward), str(tmp_path / "csv"))
    accuracy = to_pandas(run_review_study(str(tmp_path / "csv"), warehouse)).set_index(
        ["subset", "model"]
    )

    assert len(accuracy) == 6
    for subset, counts in (
        run_sql(sql.REVIEW_CONFUSION_MATRIX, awkward).to_pandas().groupby("subset")
    ):
        actual = accuracy.loc[subset, "naive_bayes"]
        assert actual.n_test == counts.n.sum()
        assert (
            actual.accuracy
            == counts.n[counts.stars == counts.predicted_stars].sum() / counts.n.sum()
        )
    assert (accuracy.loc["reliable"].eval("n_train + n_test") == 1).all()
    assert accuracy.loc["reliable"].accuracy.isna().all()

    assert_matches_sql(
        warehouse.read("confusion").where("subset != 'reliable'"),
        sql.REVIEW_CONFUSION_MATRIX,
        awkward,
    )
    assert_matches_sql(
        warehouse.read("misjudged_reviews"), sql.REVIEW_MISCLASSIFIED, awkward
    )
    assert_matches_sql(
        warehouse.read("predictive_tokens"), sql.REVIEW_PREDICTIVE_TOKENS, awkward
    )
    null_counts = read_pandas(awkward, "business_reviews").isna().sum()
    assert_same(
        warehouse.read("null_counts").drop("data_type"),
        [(name, 81, n) for name, n in null_counts.items()],
    )
