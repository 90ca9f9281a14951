"""Bag-of-words text classification.

Input DataFrames have one row per document, with a unique ``doc_id``, an integer ``label``, a ``tokens``
array, and ``copies``, the number of times the document occurs in the dataset.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col, count, explode_outer, expr, lit

from tallyworks.functions.sqltext import array_of, literal
from tallyworks.operators.joins import Lookup
from tallyworks.operators.ordering import with_row_index
from tallyworks.operators.ranking import top_k_rows
from tallyworks.operators.reshape import stack
from tallyworks.runtime import collect_bounded


def class_documents(documents: DataFrame) -> dict[int, int]:
    """Return the document count for each label, in ascending label order."""
    return dict(
        sorted(
            collect_bounded(
                documents.groupBy("label").agg(F.sum("copies")), "classes", 1000
            )
        )
    )


def occurrences(documents: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode documents into one row per ``token`` occurrence."""
    # A plain explode makes Spark add a filter for empty arrays, which would tokenize every document again.
    return documents.select(*keep_cols, explode_outer("tokens").alias("token")).filter(
        "token IS NOT NULL"
    )


def class_token_counts(documents: DataFrame, classes: Sequence[int]) -> DataFrame:
    """Return each ``token`` with an array of per-class ``counts`` and its total count ``n``."""
    counts_sql = array_of(
        (f"sum(if(label = {label}, copies, 0))" for label in classes), "bigint"
    )
    by_token = occurrences(documents, "label", "copies").groupBy("token")
    return by_token.agg(expr(counts_sql).alias("counts"), F.sum("copies").alias("n"))


def term_counts(
    documents: DataFrame, train_df: DataFrame, keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Build a long-format document-term matrix using the full vocabulary of ``train_df``.

    ``term_index`` is the token's index in the sorted vocabulary, and ``n`` is its count in the document.
    """
    frequencies = occurrences(train_df).groupBy("token").count()
    vocab = Lookup(
        with_row_index(frequencies, "term_index", ["token"]), ["token"], "count"
    )
    tokens_df = occurrences(documents, "doc_id", *keep_cols)
    counts = tokens_df.groupBy(*tokens_df.columns).agg(
        count("*").cast("int").alias("n")
    )
    return (
        vocab.attach(counts)
        .dropna(subset="term_index")
        .select("doc_id", "token", "term_index", "n", *keep_cols)
    )


def with_best_class(
    scored: DataFrame, scores_col: str, classes: Sequence[int], output_col: str
) -> DataFrame:
    """Replace the ``scores_col`` array with its maximum as ``output_col`` and the matching class as ``prediction``.

    Ties resolve to the first class.
    """
    labels_sql = array_of(map(str, classes), "int")
    prediction = expr(
        f"get({labels_sql}, int(array_position({scores_col}, {output_col})) - 1)"
    )
    return (
        scored.withColumn(output_col, array_max(scores_col))
        .withColumn("prediction", prediction)
        .drop(scores_col)
    )


@dataclass(frozen=True)
class NaiveBayes:
    """Multinomial naive Bayes with Laplace smoothing, stored as a DataFrame to support any vocabulary size."""

    documents: Mapping[int, int]
    occurrences: Sequence[int]
    tokens: Lookup

    @classmethod
    def fit(cls, train_df: DataFrame) -> NaiveBayes:
        doc_counts = class_documents(train_df)
        token_lookup = Lookup(
            class_token_counts(train_df, list(doc_counts)), ["token"], "n"
        )
        totals_sql = array_of(
            (f"coalesce(sum(counts[{i}]), 0)" for i in range(len(doc_counts))), "bigint"
        )
        return cls(
            doc_counts,
            token_lookup.table.agg(expr(totals_sql)).first()[0],
            token_lookup,
        )

    def predict(self, documents: DataFrame) -> DataFrame:
        """Return each document's ``prediction`` and ``log_score``, or no rows if the training set was empty."""
        n_documents = sum(self.documents.values())
        score_exprs = [
            f"{literal(math.log(doc_count / n_documents))} + coalesce(sum(log1p(counts[{i}])), 0)"
            f" - count(counts) * {literal(math.log(max(token_count + self.tokens.size, 1)))}"
            for i, (doc_count, token_count) in enumerate(
                zip(self.documents.values(), self.occurrences)
            )
        ]
        tokens_df = documents.select(
            "doc_id", "label", "copies", explode_outer("tokens").alias("token")
        )
        scored = self.tokens.attach(tokens_df).groupBy("doc_id", "label", "copies")
        scored = scored.agg(expr(array_of(score_exprs)).alias("scores"))
        return with_best_class(
            scored, "scores", list(self.documents), "log_score"
        ).dropna(subset="prediction")


def predictive_tokens(
    train_df: DataFrame, classes: tuple[int, int], k: int = 10
) -> DataFrame:
    """Return the top ``k`` tokens for each of two classes, ranked by the ``ratio`` of in-class to other-class rate.

    A token's rate in a class is its occurrence count plus one, divided by the class's document count.
    """
    train_df = train_df.filter(col("label").isin(*classes))
    doc_counts = class_documents(train_df)
    token_counts = class_token_counts(train_df, classes).filter(
        lit(len(doc_counts) == 2)
    )
    top_tokens_by_class = {}
    for class_idx, other_idx in ((0, 1), (1, 0)):
        # Rank by a single division of integer counts so that equal ratios tie exactly.
        odds = expr(f"(counts[{class_idx}] + 1) / (counts[{other_idx}] + 1)")
        doc_count_ratio = doc_counts.get(classes[other_idx], 1) / doc_counts.get(
            classes[class_idx], 1
        )
        top_tokens = top_k_rows(token_counts.drop("n"), [odds.desc(), "token"], k)
        top_tokens_by_class[classes[class_idx]] = top_tokens.withColumn(
            "ratio", odds * doc_count_ratio
        )
    return stack(top_tokens_by_class, "label")
