import numpy as np
import pandas as pd
import pytest

from tallyworks.features.outliers import expected_path_length
from tallyworks.features.power import PowerTransform
from tallyworks.plans.attrition import transforms
from tallyworks.plans.attrition.employees import KEY, NUMERIC, Employees
from tests import textbook
from tests.support import assert_same, rows, to_pandas


def yeo_johnson(x, power):
    def box_cox(magnitude, exponent):
        return (
            np.log1p(magnitude)
            if abs(exponent) < 1e-9
            else ((1 + magnitude) ** exponent - 1) / exponent
        )

    return np.where(x >= 0, box_cox(abs(x), power), -box_cox(abs(x), 2 - power))


def fit_yeo_johnson_lambda(x):
    def log_likelihood(power):
        return (power - 1) * (np.sign(x) * np.log1p(abs(x))).mean() - np.log(
            yeo_johnson(x, power).var()
        ) / 2

    coarse_lambda = max(np.linspace(-20, 20, 161), key=log_likelihood)
    return max(
        np.clip(coarse_lambda + np.linspace(-0.25, 0.25, 251), -20, 20),
        key=log_likelihood,
    )


def test_power_transform(spark, staff):
    for feature, actual in to_pandas(
        transforms.employee_power_transform(spark, staff.folder)
    ).groupby("feature"):
        x = staff.scaled[feature][actual[KEY]].to_numpy()
        powers = actual[["lambda_1", "lambda_2"]].iloc[0]
        if np.isnan(x).all():
            assert powers.isna().all() and actual.transformed.isna().all()
            continue
        for power in powers:
            assert power == pytest.approx(
                fit_yeo_johnson_lambda(x) if x.any() else 1, abs=0.005
            )
            x = yeo_johnson(x, power)
        assert actual.transformed.to_numpy() == pytest.approx(
            textbook.minmax(x), abs=1e-9
        )


def test_power_transform_handles_negative_values(frame):
    x = 1 - np.random.default_rng(0).exponential(2, 300)
    fitted = PowerTransform.fit(
        frame([(value,) for value in x], "x double"), {"x": "x"}
    )
    assert fitted.lambdas[0]["x"] == pytest.approx(fit_yeo_johnson_lambda(x), abs=0.005)


def test_isolation_scores_approximate_reference_forest(spark, few):
    x = pd.concat(
        [few.scaled, pd.get_dummies(few.levels.astype(object), dtype=float)], axis=1
    ).to_numpy()
    rng = np.random.default_rng(1)
    path_lengths = np.zeros(len(x))

    def accumulate_path_lengths(sample, indices, depth):
        splittable_columns = np.flatnonzero(np.ptp(sample, axis=0))
        if depth == 8 or not len(splittable_columns):
            path_lengths[indices] += depth + expected_path_length(len(sample))
            return
        column = rng.choice(splittable_columns)
        split = rng.uniform(sample[:, column].min(), sample[:, column].max())
        for op in (np.less, np.greater_equal):
            accumulate_path_lengths(
                sample[op(sample[:, column], split)],
                indices[op(x[indices, column], split)],
                depth + 1,
            )

    for _ in range(600):
        accumulate_path_lengths(rng.permutation(x)[:256], np.arange(len(x)), 0)
    expected = 2 ** -(path_lengths / 600 / expected_path_length(256))

    actual = to_pandas(
        transforms.employee_isolation_outliers(spark, few.folder)
    ).sort_values(KEY)
    assert (
        np.abs(actual.score - expected).mean() < 0.02
        and np.corrcoef(actual.score, expected)[0, 1] > 0.8
    )
    assert (actual.flag == np.where(actual.score > 0.5, -1, 1)).all()


def test_injected_outlier_scores_highest(spark, tables):
    employees = [
        {KEY: i, "age": 30 + i % 5, "distance_from_home": 900 if i == 17 else i % 7}
        for i in range(100)
    ]
    scored = to_pandas(
        transforms.employee_isolation_outliers(spark, tables(employees=employees))
    ).set_index(KEY)
    assert scored.score.idxmax() == 17 and scored.flag[17] == -1
    assert scored.score[0] == scored.score[35]


def test_principal_components(spark, staff):
    centred = (staff.scaled - staff.scaled.mean()).fillna(0)
    _, singular_values, axes = np.linalg.svd(centred, full_matrices=False)
    expected = [
        (key, i + 1, score, singular_values[i] ** 2 / (singular_values**2).sum())
        for i, axis in enumerate(axes[:7])
        for key, score in (centred @ (axis * np.sign(axis[abs(axis).argmax()]))).items()
    ]
    assert_same(transforms.employee_pca(spark, staff.folder), expected)


def test_kernel_pca_approximates_exact_solution(spark, staff):
    assert_near_exact_kernel_components(spark, staff)


def test_kernel_pca_captures_rare_outliers(spark, with_outliers):
    assert_near_exact_kernel_components(spark, with_outliers(1))


def assert_near_exact_kernel_components(spark, dataset):
    x = dataset.scaled.fillna(0).to_numpy()
    squared_norms = (x**2).sum(axis=1)
    kernel = np.exp(-(squared_norms[:, None] + squared_norms - 2 * x @ x.T) / 14)
    exact_eigvals, exact_eigvecs = np.linalg.eigh(
        kernel - kernel.mean(axis=0) - kernel.mean(axis=1)[:, None] + kernel.mean()
    )

    actual = to_pandas(transforms.employee_kernel_pca(spark, dataset.folder)).pivot(
        index=KEY, columns="component"
    )
    scores = actual["score"].to_numpy()
    eigenvalues = actual["eigenvalue"].iloc[0].to_numpy()
    assert eigenvalues == pytest.approx(exact_eigvals[:-21:-1] / len(x), rel=0.05)
    assert scores.mean(axis=0) == pytest.approx(0, abs=1e-9)
    assert np.cov(scores.T, bias=True) == pytest.approx(np.diag(eigenvalues), abs=1e-10)
    assert abs(np.corrcoef(scores[:, 0], exact_eigvecs[:, -1])[0, 1]) > 0.999


def test_fisher_score(spark, staff):
    x = staff.filled.loc[:, staff.filled[staff.label.notna()].nunique() > 1]
    labelled = x[staff.label.notna()]
    class_means = labelled.groupby(staff.label).mean()
    residuals = labelled - labelled.groupby(staff.label).transform("mean")
    covariance = residuals.T @ residuals / (len(labelled) - 2)
    axis = np.linalg.solve(covariance, class_means.loc[1] - class_means.loc[0])
    expected = (x - labelled.mean()) @ axis / np.sqrt(axis @ covariance @ axis)
    assert_same(
        transforms.attrition_fisher_score(spark, staff.folder), expected.items()
    )


def test_fisher_score_is_null_for_collinear_features(spark, tables):
    employees = [
        {KEY: i, "attrition": "Yes" if i % 3 else "No", "age": i, "daily_rate": 2 * i}
        for i in range(12)
    ]
    assert {
        score
        for _, score in rows(
            transforms.attrition_fisher_score(spark, tables(employees=employees))
        )
    } == {None}


def test_categorical_pca_quantifications_are_locally_optimal(spark, staff, warehouse):
    actual = to_pandas(
        transforms.run_categorical_pca(Employees.read(spark, staff.folder), warehouse)
    )
    non_constant = staff.levels.loc[:, staff.levels.nunique() > 1]
    levels = non_constant.apply(lambda column: column.fillna(column.mode()[0]))
    level_stats = actual.set_index(["feature", "level"]).sort_index()
    x = levels.apply(
        lambda column: column.astype(str).map(level_stats.quantification[column.name])
    )

    def explained_variance(matrix):
        return np.linalg.eigvalsh(np.corrcoef(matrix.T))[-2:].sum()

    stored_df = (
        to_pandas(warehouse.read("quantified_employees")).set_index(KEY).sort_index()
    )
    scores = stored_df[["component_1", "component_2"]]
    assert (
        np.allclose(stored_df[x.columns], x)
        and np.allclose(x.mean(), 0)
        and np.allclose(x.var(ddof=0), 1)
    )
    assert (level_stats.n.groupby("feature").sum() == len(x)).all()
    assert scores.var(ddof=0).sum() == pytest.approx(explained_variance(x))
    assert explained_variance(x) >= explained_variance(
        levels.apply(lambda column: column.astype("category").cat.codes)
    )
    for feature in x:
        assert list(scores.corrwith(x[feature])) == pytest.approx(
            list(level_stats.loc[feature].iloc[0, -2:]), abs=1e-9
        )
        level_means = (scores / scores.std()).groupby(levels[feature]).transform("mean")
        best_quantification = np.linalg.svd(level_means, full_matrices=False)[0][:, 0]
        assert (
            explained_variance(x.assign(**{feature: best_quantification}))
            < explained_variance(x) * 1.0001
        )


def test_kmeans_elbow_approximates_converged_reference(spark, usual):
    x = usual.scaled.to_numpy()
    actual = to_pandas(transforms.employee_kmeans_elbow(spark, usual.folder)).set_index(
        "k"
    )
    assert list(actual.index) == list(range(1, 50))
    assert actual.wcss[1] == pytest.approx(((x - x.mean(axis=0)) ** 2).sum(), rel=1e-12)
    assert np.allclose(actual.wcss_change, actual.wcss.diff(), equal_nan=True)
    for k in (2, 5, 10, 25, 49):
        assert actual.wcss[k] < 1.04 * min(
            textbook.kmeans_cost(x, k, seed) for seed in range(5)
        )


def test_kmeans_assigns_rare_outliers_to_separate_clusters(spark, with_outliers):
    dataset = with_outliers(10)
    actual = to_pandas(
        transforms.employee_kmeans_elbow(spark, dataset.folder)
    ).set_index("k")
    for k in (10, 20, 49):
        assert actual.wcss[k] < 1.1 * min(
            textbook.kmeans_cost(dataset.scaled.to_numpy(), k, seed)
            for seed in range(2)
        )


def test_more_clusters_than_distinct_rows(spark, tables):
    folder = tables(employees=[{KEY: i, "age": i % 2} for i in range(6)])
    assert_same(
        transforms.employee_kmeans_elbow(spark, folder, 3),
        [(1, 1.5, None), (2, 0.0, -1.5), (3, 0.0, 0.0)],
    )
    assert {
        row[2] for row in rows(transforms.employee_kmeans_features(spark, folder))
    } == {0.0}


def test_cluster_features(spark, usual, relabelled):
    result = transforms.employee_kmeans_features(spark, usual.folder)
    actual = to_pandas(result).set_index(KEY).sort_index()
    centroid_distances = np.linalg.norm(
        usual.scaled - usual.scaled.groupby(actual.cluster).transform("mean"), axis=1
    )
    assert (
        set(actual.cluster) == set(range(10))
        and np.abs(actual.distance - centroid_distances).max() <= 0.02
    )
    reference_cost = min(
        textbook.kmeans_cost(usual.scaled.to_numpy(), 10, seed) for seed in range(5)
    )
    assert (actual.distance**2).sum() < 1.04 * reference_cost
    assert np.allclose(
        actual[["cluster_scaled", "distance_scaled"]],
        textbook.minmax(actual[["cluster", "distance"]]),
    )
    assert_same(transforms.employee_kmeans_features(spark, relabelled), result)


@pytest.fixture(scope="module", params=["usual", "many_levels"])
def mined(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def rules(mined):
    """Reference association rules from all frequent itemsets of up to five items, as (antecedent, consequent, metrics)."""
    one_hot = pd.get_dummies(
        mined.attributes.astype(object), prefix_sep="="
    ).sort_index(axis=1)
    n, counts = len(one_hot), {}

    def count_itemsets(prefix, candidates):
        frequent = [
            (item, bits) for item, bits in candidates if 10 * bits.bit_count() >= n
        ]
        for i, (item, bits) in enumerate(frequent):
            counts[(*prefix, item)] = bits.bit_count()
            if len(prefix) < 4:
                count_itemsets(
                    (*prefix, item),
                    [
                        (other, bits & other_bits)
                        for other, other_bits in frequent[i + 1 :]
                    ],
                )

    count_itemsets(
        (),
        [
            (item, int.from_bytes(np.packbits(column)))
            for item, column in one_hot.items()
        ],
    )
    expected_rules = []
    for itemset, n_joint in counts.items():
        for consequent in itemset * (len(itemset) > 1):
            antecedent = tuple(item for item in itemset if item != consequent)
            n_lhs = counts[antecedent]
            n_rhs = counts[(consequent,)]
            if 10 * n_joint >= 3 * n_lhs and n_joint * n >= 3 * n_lhs * n_rhs:
                expected_rules.append(
                    (
                        antecedent,
                        consequent,
                        (
                            n_joint,
                            n_joint / n,
                            n_joint / n_lhs,
                            n_joint * n / n_lhs / n_rhs,
                        ),
                    )
                )
    return expected_rules


@pytest.fixture(scope="module")
def groups(mined, rules):
    itemsets = {
        frozenset((*antecedent, consequent)) for antecedent, consequent, _ in rules
    }
    attributes = [{item.split("=")[0]: 1 for item in itemset} for itemset in itemsets]
    indicators = pd.DataFrame(attributes, columns=mined.attributes.columns)
    frequent = (
        indicators.loc[:, indicators.count() > indicators.count().mean()]
        .notna()
        .astype(int)
    )
    return {
        anchor: counts[counts > counts.mean()]
        for anchor, counts in (frequent.T @ frequent).items()
    }


def test_association_rules(spark, mined, rules):
    expected = [
        ("|".join(antecedent), consequent, *metrics)
        for antecedent, consequent, metrics in rules
    ]
    assert expected
    assert_same(transforms.employee_association_rules(spark, mined.folder), expected)


def test_rule_thresholds_are_inclusive(spark, tables):
    employees = [
        {KEY: i, "gender": "x" if i < 10 else None, "job_level": 1 if i < 3 else None}
        for i in range(30)
    ]
    expected = [
        ("gender=x", "job_level=1", 3, 0.1, 0.3, 3.0),
        ("job_level=1", "gender=x", 3, 0.1, 1.0, 3.0),
    ]
    assert_same(
        transforms.employee_association_rules(spark, tables(employees=employees)),
        expected,
    )
    assert (
        transforms.employee_group_features(
            spark, tables(employees=employees[1:])
        ).count()
        == 0
    )


def test_rule_groups(spark, mined, groups):
    expected = [
        (anchor, *member)
        for anchor, members in groups.items()
        for member in members.items()
    ]
    assert_same(transforms.employee_rule_groups(spark, mined.folder), expected)


def test_group_features(spark, mined, groups):
    values = pd.concat([mined.scaled, mined.codes], axis=1)
    expected = []
    for anchor, members in groups.items():
        group_values = values[members.index]
        expected += zip(
            values.index,
            [anchor] * len(values),
            group_values.sum(axis=1),
            group_values.prod(axis=1),
        )
    assert_same(transforms.employee_group_features(spark, mined.folder), expected)


@pytest.mark.parametrize("data", ["usual", "awkward", "many_levels"])
def test_weighted_score(spark, request, data):
    dataset = request.getfixturevalue(data)
    expected = []
    for block, values in {
        "numeric": dataset.scaled[list(NUMERIC)],
        "categorical": dataset.codes,
    }.items():
        tests = {
            name: textbook.chi_square_test(dataset.attributes[name], dataset.label)
            for name in values
        }
        significant = {
            name: statistic for name, (_, _, statistic, p) in tests.items() if p < 0.05
        }
        weights = textbook.minmax(pd.Series(significant, dtype=float))
        expected += [
            (key, block, score)
            for key, score in textbook.minmax(values[weights.index] @ weights).items()
        ]
    assert_same(
        transforms.attrition_chi2_weighted_score(spark, dataset.folder), expected
    )
