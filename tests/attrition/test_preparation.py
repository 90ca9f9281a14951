import numpy as np
import pytest
from tallyworks.features.inputs import SparseInput
from tallyworks.plans.attrition import preparation, sql
from tallyworks.plans.attrition.employees import KEY, NUMERIC, Employees
from tests import textbook
from tests.support import assert_matches_sql, assert_same, to_pandas


def test_fitted_model_input_can_be_reloaded(spark, awkward, warehouse):
    result = preparation.attrition_model_input(
        spark, awkward.folder, output=warehouse.folder
    )
    employees = Employees.read(spark, awkward.folder)
    restored = SparseInput.load(warehouse)
    assert restored.numbers == employees.fit_input().numbers
    assert_same(restored.rows(employees.labelled(), [KEY, "label", "is_test"]), result)


def test_model_input_handles_high_cardinality(spark, many_levels):
    result = preparation.attrition_model_input(spark, many_levels.folder)
    assert_matches_sql(result, sql.ATTRITION_MODEL_INPUT, many_levels.folder)


def test_upsampling(spark, usual, relabelled):
    result = preparation.attrition_upsample(spark, usual.folder)
    sampled = to_pandas(result).sort_values("position")
    n_majority, n_minority = usual.training.value_counts()[[0, 1]]
    assert list(sampled.position) == list(range(2 * n_majority))
    assert list(sampled.label) == list(usual.training[sampled[KEY]])
    assert (
        sampled[sampled.label == 0][KEY].nunique() == n_majority == sampled.label.sum()
    )
    unsampled_fraction = 1 - sampled[sampled.label == 1][KEY].nunique() / n_minority
    assert abs(unsampled_fraction - np.exp(-n_majority / n_minority)) < 1 / np.sqrt(
        n_minority
    )
    assert abs(sampled.label[:n_majority].mean() - 0.5) < 2 / np.sqrt(n_majority)
    assert_same(preparation.attrition_upsample(spark, relabelled), result)


def test_bootstrap_samples(spark, usual):
    sampled = to_pandas(preparation.attrition_bootstrap(spark, usual.folder))
    copies = sampled.pivot(index=KEY, columns=["sample_no", "factor"], values="copies")
    n = len(usual.training)
    assert set(copies.index) == set(usual.training.index) and copies.shape[1] == 6
    for (_, factor), counts in copies.items():
        assert abs(counts.sum() - factor * n) < 5 * np.sqrt(factor * n)
        assert abs((counts == 0).mean() - np.exp(-factor)) < 2.5 / np.sqrt(n)
    assert np.abs(copies.corr() - np.eye(6)).to_numpy().max() < 5 / np.sqrt(n)


def test_feature_importances_rank_signal_above_noise(spark, usual):
    actual = to_pandas(preparation.attrition_model_importance(spark, usual.folder))
    importance = actual.pivot(index="feature", columns="method", values="importance")
    assert list(importance.index) == list(usual.model_input.columns) and (
        importance >= 0
    ).all(axis=None)
    assert np.allclose(importance[["forest", "boosted"]].sum(), 1)
    assert (
        importance.loc[["over_time_No", "over_time_Yes"]].sum()
        > importance.loc["monthly_rate"]
    ).all()


def test_importance_vote_selects_features_by_majority(spark, usual):
    actual = to_pandas(preparation.attrition_importance_vote(spark, usual.folder))
    noise_floors = actual.groupby("method").noise_floor.agg(["min", "max"])
    assert (
        len(actual) == 4 * usual.model_input.shape[1]
        and (noise_floors["min"] == noise_floors["max"]).all()
    )
    assert np.allclose(
        noise_floors.loc[["forest", "boosted"]], 1 / usual.model_input.shape[1]
    )
    assert (
        0 < noise_floors["min"].information < 0.01 and noise_floors["min"].logistic > 0
    )
    assert (actual.vote == (actual.score > 0.3 * actual.noise_floor)).all()
    assert (actual.keep == (actual.groupby("feature").vote.transform("sum") >= 3)).all()
    assert (
        actual.keep[actual.feature.str.startswith("over_time")].any()
        and not actual.keep.all()
    )


def test_recursive_elimination_drops_smallest_absolute_weight(spark, staff):
    steps = to_pandas(
        preparation.attrition_recursive_elimination(spark, staff.folder)
    ).sort_values("rk")
    assert list(steps.rk) == list(
        range(1, staff.model_input.columns.isin(NUMERIC).sum() + 1)
    )
    for step in steps.itertuples():
        x = staff.model_input.loc[
            staff.training.index, steps.feature[: step.rk]
        ].to_numpy()
        weights = textbook.fit_lasso_logistic(x, staff.training.to_numpy())
        assert step.weight == pytest.approx(weights[-1], abs=0.002)
        assert abs(weights[-1]) <= abs(weights).min() + 0.002


@pytest.mark.parametrize(
    "query",
    [preparation.attrition_forward_selection, preparation.attrition_backward_selection],
)
def test_sequential_selection(spark, staff, query):
    x = staff.model_input.loc[
        staff.training.index, staff.model_input.columns.isin(NUMERIC)
    ]
    y = staff.training.to_numpy()
    folds = staff.training.groupby(staff.training).cumcount().to_numpy() % 5

    def cross_validate(features):
        values = x[sorted(features)].to_numpy()
        predictions = np.full(len(y), -1)
        for fold in range(5 * values.any()):
            held_out = folds == fold
            predictions[held_out] = (
                textbook.gaussian_log_odds(
                    values[~held_out], y[~held_out], values[held_out]
                )
                > 0
            )
        return round(textbook.balanced_accuracy_score(y, predictions), 12)

    is_forward = query is preparation.attrition_forward_selection
    selected, expected = set() if is_forward else set(x), []
    while len(selected) != 10:
        best = max(
            sorted(set(x) - selected if is_forward else selected),
            key=lambda name: cross_validate(selected ^ {name}),
        )
        selected ^= {best}
        expected.append((len(expected) + 1, best, cross_validate(selected)))
    assert_same(query(spark, staff.folder), expected)


def test_selection_requires_five_rows_per_class(spark, tables):
    employees = [
        {KEY: i, "attrition": "Yes" if i < 4 else "No", "age": i} for i in range(40)
    ]
    assert (
        preparation.attrition_forward_selection(
            spark, tables(employees=employees)
        ).count()
        == 0
    )


def test_engineered_features_do_not_leak_test_labels(spark, usual, relabelled):
    result = preparation.attrition_engineered_features(spark, usual.folder)
    x = to_pandas(result).pivot(index=KEY, columns="feature", values="value")
    assert list(x.index) == list(usual.model_input.index) and x.notna().all(axis=None)
    assert "monthly_rate" not in x
    weights = textbook.fit_ridge_logistic(
        x.loc[usual.training.index].to_numpy(), usual.training.to_numpy()
    )
    assert (
        textbook.roc_auc_score(usual.test, x.loc[usual.test.index] @ weights[1:]) > 0.8
    )
    assert_same(
        preparation.attrition_engineered_features(spark, relabelled).drop("label"),
        result.drop("label"),
    )
