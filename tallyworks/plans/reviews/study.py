"""End-to-end review study: train and evaluate two text classifiers on three review subsets."""

from __future__ import annotations

from functools import partial
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallyworks.models.text import NaiveBayes
from tallyworks.models.word_logistic import WordLogistic
from tallyworks.operators.profiling import null_counts
from tallyworks.operators.reshape import complete, stack
from tallyworks.plans.reviews.ratings import VOTE_COLUMNS, has_votes_below_limit
from tallyworks.plans.reviews.words import EXTREME_STARS, Corpus
from tallyworks.runtime import run_concurrently, materialize
from tallyworks.sources.exports import load_csv
from tallyworks.sources.tables import repartition_if_small
from tallyworks.sources.warehouse import Warehouse

REVIEW_TYPES = {
    "review_id": "bigint",
    "stars": "int",
    "review_text": "string",
    **dict.fromkeys(VOTE_COLUMNS, "int"),
}

MODELS = {"naive_bayes": NaiveBayes, "logistic": WordLogistic}


def run_review_study(csv_path: str, warehouse: Warehouse) -> DataFrame:
    """Load reviews from CSV and return each model's test accuracy on each subset.

    The subsets are ``all`` (every rated review), ``extremes`` and ``reliable``, each with its own vocabulary.
    In addition to ``accuracy``, writes the typed ``reviews``, their ``unreadable_values`` and ``null_counts``,
    the naive Bayes ``confusion`` matrices, and ``misjudged_reviews`` and ``predictive_tokens`` for the
    ``extremes`` subset.
    """
    spark = warehouse.spark
    typed_reviews = load_csv(csv_path, REVIEW_TYPES, warehouse, "reviews")
    reviews = repartition_if_small(typed_reviews, *warehouse.paths("reviews"))
    extremes = Corpus(reviews, EXTREME_STARS)
    corpora = {
        "all": Corpus(reviews),
        "extremes": extremes,
        "reliable": Corpus(reviews.filter(has_votes_below_limit())),
    }

    def fit_predict(subset: str, model: str) -> DataFrame:
        return materialize(
            corpora[subset]
            .predict(MODELS[model])
            .select("doc_id", "label", "copies", "prediction")
        )

    runs = list(product(corpora, MODELS))
    predictions = dict(
        zip(
            runs, run_concurrently(spark, *[partial(fit_predict, *run) for run in runs])
        )
    )

    scored = stack(
        {s: stack({m: predictions[s, m] for m in MODELS}, "model") for s in corpora},
        "subset",
    )
    accuracy_expr = expr(
        "sum(if(label = prediction, copies, 0)) / sum(copies) AS accuracy"
    )
    split_sizes = stack(
        {subset: corpus.rows for subset, corpus in corpora.items()}, "subset"
    ).groupBy("subset")
    split_sizes = split_sizes.agg(
        expr("count_if(NOT is_test) AS n_train"), expr("count_if(is_test) AS n_test")
    )
    accuracy = (
        complete(
            scored.groupBy("subset", "model").agg(accuracy_expr),
            "subset string, model string",
            runs,
        )
        .join(split_sizes, "subset", "left")
        .fillna({"n_train": 0, "n_test": 0})
    )
    confusion = {
        subset: corpus.confusion(predictions[subset, "naive_bayes"])
        for subset, corpus in corpora.items()
    }
    tables = {
        "accuracy": accuracy.select("subset", "model", "n_train", "n_test", "accuracy"),
        "null_counts": null_counts(typed_reviews),
        "confusion": stack(confusion, "subset"),
        "misjudged_reviews": extremes.misjudged(predictions["extremes", "naive_bayes"]),
        "predictive_tokens": extremes.telling_tokens(),
    }
    return warehouse.replace_all(tables)["accuracy"]
