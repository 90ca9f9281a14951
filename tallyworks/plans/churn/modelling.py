"""Feature sets for the churn models, and an interpretable logistic regression on the selected features."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr, lit

from tallyworks.features.inputs import ExpressionFeatures
from tallyworks.functions.sqltext import literal
from tallyworks.models.base import FitSpec, Model
from tallyworks.models.evaluation import (
    predict_label,
    ranked_scores,
    roc_area,
    roc_curve,
)
from tallyworks.models.logistic import LinearModel, Logistic
from tallyworks.models.training import training_set
from tallyworks.models.validation import out_of_fold
from tallyworks.operators.encoding import LevelTable, fit_levels, interactions, one_hot
from tallyworks.operators.reshape import melt
from tallyworks.plans.churn.subscribers import (
    CATEGORICAL_COLUMNS,
    SELECTED_CATEGORICAL,
    SELECTED_NUMERIC,
    KEY,
    N_FOLDS,
    NUMERIC_COLUMNS,
    Subscribers,
)
from tallyworks.runtime import run_concurrently, materialize, small_frame
from tallyworks.stats.anova import point_biserial, significant_pairs

FEATURE_SETS = ("kept", "dropped", "all")
INTERCEPT = "(intercept)"


def _find_interaction_pairs(subscribers: Subscribers) -> list[tuple[str, str]]:
    """Return the selected (categorical, numeric) pairs with a significant correlation for at least one level."""
    corr_df = point_biserial(
        subscribers.rows, subscribers.kept_numbers, SELECTED_CATEGORICAL
    )
    return sorted(
        significant_pairs(corr_df).select("category_column", "numeric_column").collect()
    )


def build_feature_sets(
    subscribers: Subscribers, categorical: Sequence[str] = CATEGORICAL_COLUMNS
) -> dict[str, dict[str, str]]:
    """Build the SQL expressions for three feature sets. One-hot encoding drops the last level as the baseline.

    ``kept`` has the selected, non-collinear features, plus interaction terms for correlated categorical-numeric
    pairs. ``dropped`` has the remaining features, and ``all`` has both, without interactions.
    """
    tasks = partial(_find_interaction_pairs, subscribers), partial(
        fit_levels, subscribers.rows, categorical
    )
    pairs, levels = run_concurrently(subscribers.rows.sparkSession, *tasks)
    all_features = {**subscribers.numbers, **one_hot(levels.values(), drop_last=True)}
    selected_features = {
        **subscribers.kept_numbers,
        **one_hot(map(levels.get, SELECTED_CATEGORICAL), drop_last=True),
    }
    dropped_features = {
        name: sql for name, sql in all_features.items() if name not in selected_features
    }
    for category_column, numeric_column in pairs:
        selected_features.update(
            interactions(
                levels[category_column],
                numeric_column,
                subscribers.numbers[numeric_column],
            )
        )
    return dict(zip(FEATURE_SETS, (selected_features, dropped_features, all_features)))


def _build_selected_features(subscribers: Subscribers) -> ExpressionFeatures:
    return ExpressionFeatures(
        build_feature_sets(subscribers, SELECTED_CATEGORICAL)["kept"]
    )


def coefficients(model: Model, feature_names: Sequence[str]) -> Mapping[str, float]:
    """Return a logistic model's intercept and weights by term, or an empty mapping if the model is undefined."""
    if not isinstance(model, LinearModel):
        return {}
    return {
        INTERCEPT: model.intercept,
        **{feature_names[i]: weight for i, weight in zip(model.columns, model.weights)},
    }


def churn_design_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the design matrix of each of the three feature sets in long format, keeping only non-zero entries."""
    subscribers = Subscribers.read(spark, sf_dir)
    tasks = partial(_find_interaction_pairs, subscribers), partial(
        LevelTable.fit, subscribers.rows, CATEGORICAL_COLUMNS
    )
    pairs, levels = run_concurrently(spark, *tasks)
    prepared_df = subscribers.rows.withColumns(
        {f"_{name}": expr(sql) for name, sql in subscribers.numbers.items()}
    )
    passthrough_columns = [KEY, *[f"_{name}" for name in SELECTED_NUMERIC]]
    numeric_df = melt(prepared_df, subscribers.numbers, passthrough_columns).withColumn(
        "column_name", col("feature")
    )
    one_hot_df = levels.indicator_rows(
        prepared_df, passthrough_columns, drop_last=True
    ).withColumn("value", lit(1.0))

    # Map each column to ``all`` and to ``kept`` or ``dropped``, with an extra ``kept`` row per interaction pair.
    selected_columns = (*SELECTED_NUMERIC, *SELECTED_CATEGORICAL)
    set_mapping = [
        (category_column, "kept", numeric_column)
        for category_column, numeric_column in pairs
    ]
    for column in (*NUMERIC_COLUMNS, *CATEGORICAL_COLUMNS):
        set_mapping += [
            (column, "all", None),
            (column, "kept" if column in selected_columns else "dropped", None),
        ]
    set_mapping = small_frame(
        spark, set_mapping, "column_name string, feature_set string, factor string"
    )
    factor_cases = " ".join(
        f"WHEN {literal(name)} THEN _{name}" for name in SELECTED_NUMERIC
    )
    entries_df = numeric_df.unionByName(one_hot_df).join(
        broadcast(set_mapping), "column_name"
    )
    return entries_df.selectExpr(
        "feature_set",
        KEY,
        "concat_ws('_', feature, factor) AS feature",
        f"CASE factor {factor_cases} ELSE value END AS value",
    ).filter("value != 0")


def churn_logistic_coefficients(
    spark: SparkSession, sf_dir: str, learner: Logistic = Logistic()
) -> DataFrame:
    """Return the logistic regression coefficients of the selected features; positive means higher churn risk."""
    subscribers = Subscribers.read(spark, sf_dir)
    features = _build_selected_features(subscribers)
    with training_set(subscribers.training(), KEY, features) as train_set:
        [model] = train_set.fit(FitSpec(learner))
    return small_frame(
        spark,
        coefficients(model, features.names).items(),
        "term string, coefficient double",
    )


def churn_out_of_fold_scores(
    spark: SparkSession, sf_dir: str, learner: Logistic = Logistic()
) -> DataFrame:
    """Return the out-of-fold churn probability and prediction for each subscriber in the training set."""
    subscribers = Subscribers.read(spark, sf_dir)
    features = _build_selected_features(subscribers)
    with training_set(
        subscribers.folded_training(), KEY, features, N_FOLDS
    ) as train_set:
        scored_df = out_of_fold(train_set, {"p_churn": FitSpec(learner)}).withColumn(
            "prediction", predict_label("p_churn")
        )
    return scored_df.selectExpr(
        KEY, "fold", "label AS churn_flag", "p_churn", "prediction"
    )


def churn_staying_roc(spark: SparkSession, sf_dir: str, positive: int = 0) -> DataFrame:
    """Return all points of the out-of-fold ROC curve and its AUC. The positive class defaults to 0 (retained)."""
    scores_df = churn_out_of_fold_scores(spark, sf_dir).selectExpr(
        "churn_flag AS label", "p_churn AS score"
    )
    ranked_df = materialize(ranked_scores(scores_df, positive=positive))
    auc = lit(roc_area(ranked_df).first().auc).cast("double")
    return (
        roc_curve(ranked_df)
        .drop("precision")
        .withColumnRenamed("recall", "true_pos_rate")
        .withColumn("auc", auc)
    )
