from itertools import combinations

import pytest

from tallyworks.plans.attrition import preparation, profile, sql, transforms
from tallyworks.plans.attrition.employees import CATEGORICAL, NUMERIC
from tests import textbook
from tests.support import assert_matches_sql, assert_same

QUERIES = [
    profile.employee_numeric_summary,
    profile.employee_column_profile,
    profile.employee_histograms,
    profile.employee_value_counts,
    profile.attrition_group_density,
    profile.attrition_mutual_information,
    transforms.employee_scaled_values,
    preparation.attrition_model_input,
]


@pytest.mark.parametrize("query", QUERIES)
def test_query_matches_reference_sql(spark, query, staff):
    assert_matches_sql(
        query(spark, staff.folder), getattr(sql, query.__name__.upper()), staff.folder
    )


def test_rank_correlations(spark, staff):
    values, ranks = staff.filled, staff.filled.rank()
    expected = [
        (
            a,
            b,
            textbook.correlation(values[a], values[b])[0],
            *textbook.correlation(ranks[a], ranks[b]),
        )
        for a, b in combinations(sorted(NUMERIC), 2)
    ]
    assert_same(profile.employee_rank_correlations(spark, staff.folder), expected)


def test_levene_equal_variance(spark, staff):
    abs_deviations = (staff.scaled - staff.scaled.quantile(0.5)).abs()
    expected = []
    for pair in combinations(sorted(NUMERIC), 2):
        pair_df = abs_deviations[list(pair)].melt()
        statistic = p = None
        if not pair_df.value.hasnans:
            *_, statistic, p = textbook.nested_f_test(
                pair_df.value, [], [pair_df.feature], [pair_df.feature]
            )
        expected.append((*pair, statistic, p, None if p is None else p < 0.05))
    assert_same(profile.employee_levene_pairs(spark, staff.folder), expected, 1e-7)


def test_chi_square_between_categorical_features(spark, staff):
    levels = staff.levels
    tests = [
        (a, b, *textbook.chi_square_test(levels[a], levels[b]))
        for a, b in combinations(sorted(CATEGORICAL), 2)
    ]
    assert_same(
        profile.employee_chi2_pairs(spark, staff.folder),
        [(*test, test[-1] < 0.05) for test in tests],
    )


def test_chi_square_feature_selection(spark, staff):
    tests = [
        (name, *textbook.chi_square_test(values, staff.label))
        for name, values in staff.attributes.items()
    ]
    assert_same(
        profile.attrition_chi2_select(spark, staff.folder),
        [(*test, test[-1] < 0.05) for test in tests],
    )
