import datetime
import hashlib
import math
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, expr, lit

from tallyworks.functions import (
    dates,
    distributions,
    hashing,
    numbers,
    parsing,
    sqltext,
    strings,
)


@pytest.fixture
def apply(frame):
    def apply_to_values(function, values, data_type="string"):
        df = frame([(value,) for value in values], f"x {data_type}")
        return [row[0] for row in df.select(function(col("x"))).collect()]

    return apply_to_values


@pytest.mark.parametrize(
    ("data_type", "cases"),
    [
        (
            "int",
            {
                "7": 7,
                "+7": 7,
                "-007": -7,
                " 7": None,
                "7\n": None,
                "7.0": None,
                "2147483648": None,
                "٣": None,
            },
        ),
        (
            "bigint",
            {
                "9223372036854775807": 2**63 - 1,
                "9223372036854775808": None,
                "1,204": None,
            },
        ),
        (
            "boolean",
            {"TRUE": True, "False": False, "y": None, "1": None, "true ": None},
        ),
        (
            "double",
            {
                "1e3": 1000.0,
                ".5": 0.5,
                "5.": 5.0,
                "NaN": None,
                "1d": None,
                "0x1p3": None,
                ".": None,
            },
        ),
        (
            "date",
            {
                "2022-01-31": datetime.date(2022, 1, 31),
                "2020-02-29T23:59:00Z": datetime.date(2020, 2, 29),
                "2022-02-30": None,
                "2022-1-3": None,
                "2022-01-31 10:00": None,
                "0000-01-01": None,
            },
        ),
    ],
)
def test_parsing_is_strict(apply, data_type, cases):
    assert apply(lambda _: expr(parsing.parse_sql("x", data_type)), cases) == list(
        cases.values()
    )


def test_coerce_numeric_returns_finite_value_or_null(apply):
    cases = {
        " 12.5 ": 12.5,
        "-1E2": -100.0,
        " ": None,
        "n/a": None,
        "1,204.50": None,
        "1e999": None,
        None: None,
    }
    assert apply(lambda _: parsing.coerce_numeric("x"), cases) == list(cases.values())


def test_parse_grouped_number(apply):
    cases = {
        "12,345": 12345,
        " 7\n": 7,
        "\xa01,0": 10,
        "—": None,
        "": None,
        "1 2": None,
        "-3": None,
        "9" * 30: None,
    }
    assert apply(parsing.parse_grouped_number, cases) == list(cases.values())


def test_percent_rounds_half_away_from_zero_and_never_raises(frame):
    cases = [
        (1, 800, "0.13"),
        (-1, 800, "-0.13"),
        (5, 5, "100.00"),
        (1, 0, None),
        (None, 3, None),
        (2**62, 1, None),
    ]
    df = frame([case[:2] for case in cases], "a bigint, b bigint")
    assert [row[0] for row in df.select(numbers.percent("a", "b")).collect()] == [
        c[2] and Decimal(c[2]) for c in cases
    ]


def test_month_start_and_month_name(frame):
    df = frame([(datetime.date(2021, 12, 31),), (None,)], "day date")
    assert df.select(dates.month_start("day"), dates.month_name("day")).collect() == [
        ("2021-12-01", "December"),
        (None, None),
    ]


def test_string_helpers(apply):
    assert apply(
        lambda text: strings.remove_first(text, "ab"), ["xabyab", "x", "ab"]
    ) == ["xyab", "x", ""]
    assert apply(strings.file_name, ["a_b/c/d.csv", "d.csv"]) == ["d.csv", "d.csv"]
    assert apply(lambda name: strings.slug_url(name, "/{}/x"), ["New  York"]) == [
        "/New--York/x"
    ]
    assert apply(
        lambda value: strings.recode(value, {"a": "b"}, True), ["a", "c", None]
    ) == ["b", "c", None]
    assert apply(lambda value: strings.recode(value, {"a": 1}), ["a", "A"]) == [1, None]


def test_word_tokens_preserves_accents_and_measures_length_in_code_points(apply):
    texts = ["Café, a B2 x_y don't ΟΔΟΣ 東京 𝒜", "", None]
    assert apply(strings.word_tokens, texts) == [
        ["café", "b2", "x_y", "don", "οδος", "東京"],
        [],
        [],
    ]


@pytest.mark.parametrize(
    "value",
    [
        "it's",
        "back\\slash\\",
        "${env:HOME}",
        "😀\n",
        "",
        0.1 + 0.2,
        -1e-300,
        -5,
        True,
        None,
    ],
)
def test_sql_literals_round_trip(spark, value):
    assert spark.range(1).selectExpr(sqltext.literal(value)).first()[0] == value


def test_holdout_is_determined_by_key_hash(spark):
    for key, is_test in (
        spark.range(300).select("id", hashing.in_holdout("id", 0.25, 7)).collect()
    ):
        assert is_test == (hashlib.md5(f"7:{key}".encode()).hexdigest() < "4")


def test_surrogate_keys_do_not_collide_on_nulls_or_separators(frame):
    keys = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("a", "null"),
        ('a","b', "c"),
        ("a", 'b","c'),
    ]
    df = frame(keys, "x string, y string")
    assert df.select(hashing.surrogate_key("x", "y")).distinct().count() == 6


@pytest.mark.parametrize(
    ("draw", "mean", "variance"),
    [
        (hashing.uniform_sql("id"), 0.5, 1 / 12),
        (hashing.normal_sql("id"), 0, 1),
        (hashing.poisson_sql(1, hashing.uniform_sql("id")), 1, 1),
        (hashing.poisson_sql(10, hashing.uniform_sql("id")), 10, 10),
    ],
    ids=["uniform", "normal", "poisson-1", "poisson-10"],
)
def test_hash_based_samples_have_expected_mean_and_variance(
    spark, draw, mean, variance
):
    n = 100_000
    actual_mean, actual_variance = (
        spark.range(n).selectExpr(f"avg({draw})", f"var_pop({draw})").first()
    )
    assert abs(actual_mean - mean) < 4 * math.sqrt(variance / n)
    assert actual_variance == pytest.approx(variance, rel=0.03)


def test_p_values_at_published_critical_values(spark):
    p_values_df = spark.range(1).select(
        distributions.chi_square_tail(lit(3.841459), lit(1)),
        distributions.chi_square_tail(lit(18.307038), lit(10)),
        distributions.f_tail(lit(3.325835), lit(5), lit(10)),
        distributions.f_tail(lit(3.841459), lit(1), lit(10**12)),
        distributions.correlation_p_value(lit(-0.5759830), lit(12)),
    )
    assert list(p_values_df.first()) == pytest.approx([0.05] * 5, abs=1e-6)


@pytest.mark.parametrize(
    ("statistic", "dof"), [(0.3, 1), (3.84, 1), (2.5, 5), (1.05, 3000)]
)
def test_f_tail_is_continuous_at_large_sample_threshold(spark, statistic, dof):
    residual_dofs = [distributions._LARGE_SAMPLE, distributions._LARGE_SAMPLE + 1]
    p_value_cols = [
        distributions.f_tail(lit(statistic), lit(dof), lit(residual_dof))
        for residual_dof in residual_dofs
    ]
    below, above = spark.range(1).select(p_value_cols).first()
    assert below == pytest.approx(above, rel=2e-4)


def test_p_values_for_extreme_and_null_inputs(spark):
    null_col = lit(None).cast("double")
    p_values_df = spark.range(1).select(
        distributions.chi_square_tail(lit(0.0), lit(3)),
        distributions.chi_square_tail(lit(1e12), lit(3)),
        distributions.f_tail(lit(0.0), lit(1), lit(5)),
        distributions.f_tail(lit(1e30), lit(1), lit(5)),
        distributions.correlation_p_value(lit(1.0), lit(5)),
        distributions.f_tail(null_col, lit(1), lit(5)),
        distributions.correlation_p_value(null_col, lit(5)),
    )
    assert list(p_values_df.first()) == [1.0, 0.0, 1.0, 0.0, 0.0, None, None]
