import math
import random

import pytest

from tallyworks.models import evaluation
from tallyworks.plans.scores import reports, sql
from tests.support import assert_matches_sql, assert_same

QUERIES = [
    reports.ensemble_vote,
    reports.ensemble_information_criterion,
    reports.classification_report,
    reports.threshold_sweep,
    reports.roc_precision_recall_curves,
    reports.model_leaderboard,
]

SCORES = [0.0, 0.3, 0.4, 0.5, 0.6, 0.7, 1.0] * 3 + [None, math.nan, -1.0, 1.5]


def cases(outcomes, **overrides):
    rng = random.Random(4)
    return [
        {"case_id": i, "outcome": outcome}
        | {column: rng.choice(SCORES) for column in reports.SCORE_COLUMNS.values()}
        | overrides
        for i, outcome in enumerate(outcomes)
    ]


@pytest.fixture(scope="module")
def awkward(tables):
    return tables(scored_cases=cases([0, 1, 0, 1, None, 2] * 12))


@pytest.fixture(scope="module")
def one_class_and_a_failed_model(tables):
    return tables(scored_cases=cases([0] * 10, p_bayes=None))


@pytest.mark.parametrize("data", ["sample", "awkward", "one_class_and_a_failed_model"])
@pytest.mark.parametrize("query", QUERIES)
def test_query_matches_reference_sql(spark, request, query, data):
    data_dir = request.getfixturevalue(data)
    assert_matches_sql(
        query(spark, data_dir), getattr(sql, query.__name__.upper()), data_dir
    )


def test_multiclass_report_handles_class_with_no_predictions(frame):
    counts_df = frame(
        [(1, 1, 6), (1, 2, 2), (2, 2, 1), (3, 1, 3)],
        "label int, prediction int, n bigint",
    )
    expected = [
        ("1", 6 / 9, 6 / 8, 12 / 17, 8),
        ("2", 1 / 3, 1.0, 0.5, 1),
        ("3", 0.0, 0.0, 0.0, 3),
        ("macro", 1 / 3, 1.75 / 3, (12 / 17 + 0.5) / 3, 12),
        ("weighted", (48 / 9 + 1 / 3) / 12, 7 / 12, (96 / 17 + 0.5) / 12, 12),
    ]
    assert_same(
        evaluation.class_report(counts_df, [1, 2, 3]),
        [(*row, 7 / 12) for row in expected],
    )


@pytest.fixture(scope="module")
def four_cases(tables):
    scores = {
        "outcome": [1, 1, 0, 0],
        "p_forest": [0.9, 0.45, 0.55, 0.1],
        "p_boosted": [0.8, 0.7, 0.2, 0.1],
        "p_logistic": [0.5, 0.5, 0.5, 0.5],
        "p_bayes": [0.0, 0.0, 1.0, 1.0],
        "p_neural": [0.65, 0.35, 0.65, 0.35],
    }
    return tables(
        scored_cases=[
            dict(zip(scores, case), case_id=i)
            for i, case in enumerate(zip(*scores.values()))
        ]
    )


def test_threshold_sweep_matches_hand_computed_values(spark, four_cases):
    forest_df = reports.threshold_sweep(spark, four_cases).filter("model = 'forest'")
    assert_same(
        forest_df.selectExpr(
            "string(threshold)", "true_0", "false_1", "false_0", "true_1", "accuracy"
        ),
        [
            ("0.4", 2, 0, 1, 1, 0.75),
            ("0.5", 1, 1, 1, 1, 0.5),
            ("0.6", 1, 1, 0, 2, 0.75),
            ("0.7", 1, 1, 0, 2, 0.75),
        ],
    )


def test_leaderboard_matches_hand_computed_values(spark, four_cases):
    expected = [
        ("boosted", 4, 1.0, 1.0, 1),
        ("forest", 4, 0.5, 0.75, 2),
        ("weighted_vote", 4, 0.5, 0.75, 2),
        ("logistic", 4, 0.5, 0.5, 4),
        ("neural", 4, 0.5, 0.5, 4),
        ("equal_vote", 4, 0.5, 0.5, 4),
        ("bayes", 4, 0.0, 0.0, 7),
    ]
    assert_same(reports.model_leaderboard(spark, four_cases), expected)


def test_roc_supports_either_class_as_positive_label(frame):
    scored_df = frame(
        [(1, 0.75), (0, 0.75), (0, 0.5), (0, 0.25)], "label int, score double"
    )
    class_1_df, class_0_df = (
        evaluation.ranked_scores(scored_df, positive=positive) for positive in (1, 0)
    )
    roc_columns = ["threshold", "true_pos", "false_pos"]
    assert_same(
        evaluation.roc_curve(class_1_df).select(roc_columns),
        [(0.75, 1, 1), (0.5, 1, 2), (0.25, 1, 3)],
    )
    assert_same(
        evaluation.roc_curve(class_0_df).select(roc_columns),
        [(0.75, 1, 0), (0.5, 2, 0), (0.25, 3, 1)],
    )
    assert (
        evaluation.roc_area(class_0_df).first().auc
        == evaluation.roc_area(class_1_df).first().auc
        == 2.5 / 3
    )
