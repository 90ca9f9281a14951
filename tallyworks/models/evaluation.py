"""Model-agnostic evaluation metrics for scored DataFrames. Use ``by`` to evaluate several models in one pass."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, expr, when

from tallyworks.operators.ordering import running_totals
from tallyworks.operators.reshape import complete, expand_rows

THRESHOLDS = ("0.4", "0.5", "0.6", "0.7")


def predict_label(score: Column | str) -> Column:
    """Return 1 if the score is above 0.5 and 0 otherwise. A null score yields null."""
    return ((col(score) if isinstance(score, str) else score) > 0.5).cast("int")


def confusion_counts(
    scored: DataFrame, by: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """Return the row count ``n``, optionally weighted, for each observed ``label`` and ``prediction`` pair."""
    n = F.sum(weight) if weight else count("*")
    return (
        scored.dropna(subset=["label", "prediction"])
        .groupBy(*by, "label", "prediction")
        .agg(n.alias("n"))
    )


def confusion_matrix(
    scored: DataFrame, classes: Sequence[int], weight: str | None = None
) -> DataFrame:
    """Return ``confusion_counts`` for every pair of ``classes``, filling missing pairs with 0."""
    class_pairs = product(classes, repeat=2)
    return complete(
        confusion_counts(scored, weight=weight),
        "label int, prediction int",
        class_pairs,
        {"n": 0},
    )


def class_report(
    counts: DataFrame, classes: Sequence[int], by: Sequence[str] = ()
) -> DataFrame:
    """Compute precision, recall, F1, support and overall accuracy from ``confusion_counts``.

    The result has one row per class, a macro average and a support-weighted average, identified by the
    ``line`` column. Ratios with a zero denominator are reported as 0.
    """
    aggs = [
        expr("sum(n) AS n"),
        expr("sum(if(label = prediction, n, 0)) / sum(n) AS accuracy"),
    ]
    metrics = []
    for i, label in enumerate(classes):
        aggs += [
            expr(
                f"sum(if(label = {label} AND prediction = {label}, n, 0)) AS right_{i}"
            ),
            expr(f"sum(if(prediction = {label}, n, 0)) AS called_{i}"),
            expr(f"sum(if(label = {label}, n, 0)) AS support_{i}"),
        ]
        denominators = {
            "precision": f"called_{i}",
            "recall": f"support_{i}",
            "f1": f"(called_{i} + support_{i}) / 2",
        }
        metrics.append(
            {
                name: f"coalesce(try_divide(right_{i}, {sql}), 0)"
                for name, sql in denominators.items()
            }
        )

    def average_metrics(weight_template: str) -> dict[str, str]:
        return {
            name: " + ".join(
                f"{exprs[name]} * {weight_template.format(i)}"
                for i, exprs in enumerate(metrics)
            )
            for name in metrics[0]
        }

    rows = [
        *[
            {"line": f"'{label}'", **metrics[i], "support": f"support_{i}"}
            for i, label in enumerate(classes)
        ],
        {"line": "'macro'", **average_metrics(f"1 / {len(classes)}"), "support": "n"},
        {"line": "'weighted'", **average_metrics("support_{} / n"), "support": "n"},
    ]
    return expand_rows(
        counts.groupBy(*by).agg(*aggs),
        [{**row, "accuracy": "accuracy"} for row in rows],
        by,
    )


def at_thresholds(
    scored: DataFrame, thresholds: Sequence[str] = THRESHOLDS
) -> DataFrame:
    """Expand each row into one row per ``threshold``, predicting 0 when ``1 - score >= threshold``."""
    decimal_thresholds = [Decimal(threshold) for threshold in thresholds]
    scale = max(-threshold.as_tuple().exponent for threshold in decimal_thresholds)
    rows = [
        {
            "threshold": f"cast({cutoff} AS decimal({scale + 1},{scale}))",
            "prediction": f"int(1 - score < {cutoff}D)",
        }
        for cutoff in decimal_thresholds
    ]
    return expand_rows(
        scored, rows, [column for column in scored.columns if column != "prediction"]
    )


def binary_confusion(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the four confusion matrix counts and the accuracy of 0/1 predictions in wide format."""
    cells = {"true_0": (0, 0), "false_1": (0, 1), "false_0": (1, 0), "true_1": (1, 1)}
    return scored.groupBy(*by).agg(
        *[
            expr(f"count_if(label = {y} AND prediction = {y_pred}) AS {name}")
            for name, (y, y_pred) in cells.items()
        ],
        expr("avg(int(label = prediction)) AS accuracy"),
    )


def ranked_scores(
    scored: DataFrame, by: Sequence[str] = (), positive: int = 1
) -> DataFrame:
    """Count positives and negatives per distinct ``score``, with cumulative counts in descending score order.

    The result is the input to ``roc_curve`` and ``roc_area``. Tied scores are aggregated before sorting. The input
    ``score`` is the probability of class 1; if ``positive`` is 0, ``1 - score`` is used instead.
    """
    counts = (
        scored.dropna(subset=["score"])
        .groupBy(*by, expr("score" if positive else "1 - score").alias("score"))
        .agg(
            count_if(col("label") == positive).alias("positives"),
            count_if(col("label") == 1 - positive).alias("negatives"),
        )
    )
    return running_totals(
        counts, [desc("score")], {"true_pos": "positives", "false_pos": "negatives"}, by
    )


def roc_curve(ranked: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute every point on the ROC and precision-recall curves from ``ranked_scores``."""
    return ranked.selectExpr(
        *by,
        "score AS threshold",
        "true_pos",
        "false_pos",
        "try_divide(true_pos, true_pos_all) AS recall",
        "try_divide(false_pos, false_pos_all) AS false_pos_rate",
        "try_divide(true_pos, true_pos + false_pos) AS precision",
    )


def roc_area(ranked: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``n``, ``accuracy`` at a 0.5 threshold and the exact ``auc`` from ``ranked_scores``.

    Tied pairs count as half. Pairs are counted with integer arithmetic, so models with the same ranking get
    exactly the same AUC.
    """
    twice_u_statistic = "sum(cast(negatives AS decimal(18,0)) * cast(2 * true_pos - positives AS decimal(18,0)))"
    return ranked.groupBy(*by).agg(
        expr("sum(positives + negatives) AS n"),
        expr(
            "try_divide(sum(if(score > 0.5, positives, negatives)), sum(positives + negatives)) AS accuracy"
        ),
        expr(
            f"try_divide(double({twice_u_statistic}), 2D * sum(positives) * sum(negatives)) AS auc"
        ),
    )


def misclassified(scored: DataFrame, positive: int) -> DataFrame:
    """Return misclassified rows with an ``error_type`` column marking false positives and false negatives."""
    error_type = when(col("prediction") == positive, "false_positive").otherwise(
        "false_negative"
    )
    return scored.filter("label != prediction").withColumn("error_type", error_type)
