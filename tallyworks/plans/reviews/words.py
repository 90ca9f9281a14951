"""Predict star ratings from review text."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, first, lit

from tallyworks.functions.hashing import in_holdout
from tallyworks.functions.strings import word_tokens
from tallyworks.models import text
from tallyworks.models.evaluation import (
    class_report,
    confusion_counts,
    confusion_matrix,
    misclassified,
)
from tallyworks.models.word_logistic import WordLogistic
from tallyworks.operators.reshape import stack
from tallyworks.plans.reviews.ratings import read_reviews
from tallyworks.runtime import run_concurrently

ALL_STARS = (1, 2, 3, 4, 5)
EXTREME_STARS = (1, 5)

TEST_FRACTION = 0.25
SPLIT_SEED = 1

_REVIEW_COLUMN_RENAMES = {
    "doc_id": "review_id",
    "label": "stars",
    "prediction": "predicted_stars",
}


class Corpus:
    """Reviews with the given star ratings, split into training and test sets by review ID."""

    def __init__(self, reviews: DataFrame, stars: Sequence[int] = ALL_STARS):
        self.stars = stars
        self.rows = reviews.filter(col("stars").isin(*stars)).select(
            col("review_id").alias("doc_id"),
            col("stars").alias("label"),
            in_holdout("review_id", TEST_FRACTION, SPLIT_SEED).alias("is_test"),
            "review_text",
        )

    def training(self) -> DataFrame:
        """Return the tokenized training set. Duplicates all count, so they stay separate rows to avoid a shuffle."""
        return self.rows.filter("NOT is_test").withColumns(
            {"copies": lit(1), "tokens": word_tokens("review_text")}
        )

    def distinct(self) -> DataFrame:
        """Deduplicate the training and test reviews by ID, recording each one's row count in ``copies``."""
        # Rows sharing an ID are duplicates. Grouping by ID alone lets downstream per-review steps reuse this shuffle.
        agg_exprs = [first(column).alias(column) for column in self.rows.columns[1:]]
        deduplicated = self.rows.groupBy("doc_id").agg(
            *agg_exprs, count("*").alias("copies")
        )
        return deduplicated.withColumn("tokens", word_tokens("review_text"))

    def test(self) -> DataFrame:
        return self.distinct().filter(in_holdout("doc_id", TEST_FRACTION, SPLIT_SEED))

    def predict(self, model_cls: type[text.NaiveBayes | WordLogistic]) -> DataFrame:
        """Fit ``model_cls`` on the training set and return predictions for the test set."""
        return model_cls.fit(self.training()).predict(self.test())

    def confusion(self, predictions: DataFrame) -> DataFrame:
        """Compute the test set confusion matrix of actual and predicted star ratings."""
        return confusion_matrix(predictions, self.stars, "copies").withColumnsRenamed(
            _REVIEW_COLUMN_RENAMES
        )

    def misjudged(self, predictions: DataFrame) -> DataFrame:
        """Return the misclassified reviews with their text. The highest rating is the positive class."""
        errors = misclassified(predictions, max(self.stars)).select(
            "doc_id", "label", "prediction", "error_type"
        )
        return errors.join(
            self.test().select("doc_id", "review_text"), "doc_id"
        ).withColumnsRenamed(_REVIEW_COLUMN_RENAMES)

    def telling_tokens(self, k: int = 10) -> DataFrame:
        """Return the ``k`` most predictive tokens per class for one-star and five-star training reviews."""
        return text.predictive_tokens(self.training(), EXTREME_STARS, k).selectExpr(
            "label AS stars",
            "place",
            "token",
            "counts[0] AS count_one",
            "counts[1] AS count_five",
            "ratio",
        )


def _load_corpus(
    spark: SparkSession, sf_dir: str, stars: Sequence[int] = ALL_STARS
) -> Corpus:
    return Corpus(read_reviews(spark, sf_dir, spread=True), stars)


def review_term_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the document-term matrix of all rated reviews using the training vocabulary."""
    corpus = _load_corpus(spark, sf_dir)
    return text.term_counts(
        corpus.distinct(), corpus.training(), ["is_test"]
    ).withColumnsRenamed(_REVIEW_COLUMN_RENAMES)


def review_naive_bayes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the star rating of each test review with naive Bayes."""
    predictions = _load_corpus(spark, sf_dir).predict(text.NaiveBayes)
    return predictions.select(*_REVIEW_COLUMN_RENAMES, "log_score").withColumnsRenamed(
        _REVIEW_COLUMN_RENAMES
    )


def review_logistic(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the star rating of each test review with multiclass logistic regression."""
    predictions = _load_corpus(spark, sf_dir).predict(WordLogistic)
    return predictions.select(
        *_REVIEW_COLUMN_RENAMES, "probability"
    ).withColumnsRenamed(_REVIEW_COLUMN_RENAMES)


def review_predictive_tokens(
    spark: SparkSession, sf_dir: str, k: int = 10
) -> DataFrame:
    """Return the ``k`` most predictive tokens per class for one-star and five-star reviews."""
    return _load_corpus(spark, sf_dir, EXTREME_STARS).telling_tokens(k)


def review_misclassified(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the one-star and five-star test reviews that naive Bayes misclassifies."""
    corpus = _load_corpus(spark, sf_dir, EXTREME_STARS)
    return corpus.misjudged(corpus.predict(text.NaiveBayes))


def review_classification_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute naive Bayes precision, recall and F1 for each star rating, along with their averages."""
    predictions = _load_corpus(spark, sf_dir).predict(text.NaiveBayes)
    return class_report(
        confusion_counts(predictions, weight="copies"), ALL_STARS
    ).filter("accuracy IS NOT NULL")


def review_confusion_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the naive Bayes confusion matrices for the ``all`` and ``extremes`` subsets."""

    def build_matrix(stars: Sequence[int]) -> DataFrame:
        corpus = _load_corpus(spark, sf_dir, stars)
        return corpus.confusion(corpus.predict(text.NaiveBayes))

    subsets = {"all": ALL_STARS, "extremes": EXTREME_STARS}
    matrices = run_concurrently(
        spark, *[partial(build_matrix, stars) for stars in subsets.values()]
    )
    return stack(dict(zip(subsets, matrices)), "subset")
