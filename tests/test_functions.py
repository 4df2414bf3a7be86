"""Test type conversions, exact ratios and age calculations against plain Python."""

import math
import re
from datetime import date
from decimal import Decimal
from fractions import Fraction
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import ArithmeticException
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from pricetide.frames import create_literal_df
from pricetide.functions.conversions import parse_date, parse_number
from pricetide.functions.exact import Mean, Ratio
from pricetide.functions.periods import age_bucket, months_elapsed
from pricetide.functions.predicates import exceeds_max_length
from pricetide.schema import AMOUNT_TYPE, PRECISE_METRIC_TYPE, RATING_TYPE
from tests.support import listed


def round_half_away_from_zero(value: Fraction, scale: int = 2) -> Decimal:
    unscaled = math.floor(abs(value) * 10**scale + Fraction(1, 2))
    return Decimal(unscaled if value >= 0 else -unscaled).scaleb(-scale)


def apply_conversion(spark, inputs, conversion) -> dict:
    df = create_literal_df(spark, zip(inputs), "text string")
    return dict(df.select("text", conversion(F.col("text"))).collect())


def generate_short_strings() -> list[str]:
    alphabet = "059.+- e\t"
    return [
        "".join(chars)
        for length in range(5)
        for chars in product(alphabet, repeat=length)
    ]


def test_parse_number_accepts_only_plain_decimals(spark):
    def reference_parse(text):
        if not re.fullmatch(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *", text):
            return None
        value = round_half_away_from_zero(Fraction(Decimal(text)))
        return value if abs(value) < 100 else None

    long_inputs = ["0.004" + "9" * 60, "0" * 60 + "1"]
    inputs = [
        *generate_short_strings(),
        *long_inputs,
        "99.994",
        "99.995",
        "\u0663",
        "NaN",
    ]
    actual = apply_conversion(
        spark, inputs, lambda text: parse_number(text, RATING_TYPE)
    )
    assert actual == {text: reference_parse(text) for text in inputs}


def test_parse_number_accepts_only_plain_integers_in_range(spark):
    def reference_parse(text):
        is_integer = re.fullmatch(r" *[+-]?[0-9]+ *", text)
        return int(text) if is_integer and -(2**63) <= int(text) < 2**63 else None

    inputs = [
        *generate_short_strings(),
        *map(str, (2**63 - 1, 2**63, -(2**63))),
        "0" * 60 + "1",
    ]
    actual = apply_conversion(
        spark, inputs, lambda text: parse_number(text, LongType())
    )
    assert actual == {text: reference_parse(text) for text in inputs}


@pytest.mark.parametrize(
    ("layout", "valid", "invalid"),
    [
        (
            "yyyy-MM-dd",
            {
                " 2024-02-29  ": date(2024, 2, 29),
                "0001-01-01": date.min,
                "9999-12-31": date.max,
            },
            [
                "2023-02-29",
                "0000-01-01",
                "2021-3-04",
                "2021-03",
                "2021-03-04\n",
                "2021-03-04 9:00",
            ],
        ),
        (
            "yyyyMMdd",
            {"20000101": date(2000, 1, 1)},
            ["20211301", "00000101", "2021034"],
        ),
        ("MM/dd/yyyy", {"10/10/1582": date(1582, 10, 10)}, ["13/01/2021", "3/4/2021"]),
        ("dd.MM.yyyy", {"04.03.2021": date(2021, 3, 4)}, ["04-03-2021"]),
    ],
)
def test_parse_date_accepts_only_valid_dates_matching_format(
    spark, layout, valid, invalid
):
    actual = apply_conversion(
        spark, [*valid, *invalid], lambda text: parse_date(text, layout)
    )
    assert actual == valid | dict.fromkeys(invalid)


def test_parse_date_rejects_incomplete_format(spark):
    with pytest.raises(ValueError, match="yyyy-MM"):
        parse_date(F.lit("2021-03"), "yyyy-MM")


SUMS = st.decimals(-(10**6), 10**6, places=2)
COUNTS = st.sampled_from([1, 2, 3, 4, 8, 200, 999_983])


@settings(max_examples=5, deadline=None, derandomize=True)
@given(
    st.lists(
        st.tuples(SUMS, COUNTS, SUMS.filter(bool), COUNTS), min_size=50, max_size=50
    )
)
def test_mean_arithmetic_has_no_intermediate_rounding(spark, cases):
    current = Mean(F.col("a"), F.col("m"))
    previous = Mean(F.col("b"), F.col("n"))
    df = create_literal_df(
        spark, cases, "a decimal(28,2), m long, b decimal(28,2), n long"
    )
    result_df = df.select(
        current.rounded(PRECISE_METRIC_TYPE),
        (current - previous).rounded(AMOUNT_TYPE),
        current.percent_change_from(previous).rounded(AMOUNT_TYPE),
    )
    for (a, m, b, n), row in zip(cases, result_df.collect()):
        exact_current = Fraction(a) / m
        exact_previous = Fraction(b) / n
        assert tuple(row) == (
            round_half_away_from_zero(exact_current, 6),
            round_half_away_from_zero(exact_current - exact_previous),
            round_half_away_from_zero(
                100 * (exact_current - exact_previous) / exact_previous
            ),
        )


def test_means_stay_exact_over_trillions_of_rows(spark):
    count = 10**13
    boundary_total = Decimal("19.995") * count
    cases = [
        (boundary_total, count),
        (boundary_total - Decimal("0.01"), count),
        (None, 0),
    ]
    mean = Mean(F.col("total"), F.col("n"))
    result_df = create_literal_df(spark, cases, "total decimal(28,2), n long").select(
        mean.rounded(AMOUNT_TYPE).alias("coarse"),
        mean.rounded(PRECISE_METRIC_TYPE).alias("fine"),
        (mean - mean).rounded(AMOUNT_TYPE).alias("difference"),
    )
    assert listed(result_df) == [
        ("20.00", "19.995000", "0.00"),
        ("19.99", "19.995000", "0.00"),
        (None, None, None),
    ]


def test_ratio_with_zero_denominator_is_null(spark):
    ratio = Ratio(F.lit(1), F.col("id")).rounded(AMOUNT_TYPE).alias("ratio")
    assert listed(spark.range(2).select(ratio)) == [(None,), ("1.00",)]


def test_ratio_raises_on_overflow(spark):
    df = create_literal_df(spark, [(Decimal(2**64 // 200 + 1),)], "total decimal(28,2)")
    with pytest.raises(ArithmeticException):
        df.select(Ratio(F.col("total"), F.lit(1)).rounded(AMOUNT_TYPE)).collect()


def test_months_elapsed_counts_calendar_boundaries(spark):
    end_dates = (date(2021, 2, 1), date(2021, 1, 1), date(2019, 12, 31))
    date_pairs = [(date(2021, 1, 31), end) for end in end_dates]
    df = create_literal_df(spark, date_pairs, "start date, end date")
    assert listed(df.select(months_elapsed("start", "end").alias("n"))) == [
        (1,),
        (0,),
        (-13,),
    ]


def test_age_bucket_bounds_are_inclusive(spark):
    bounds = {
        None: [-1],
        "01": [0, 6],
        "02": [7, 12],
        "03": [13, 24],
        "04": [25, 36],
        "05": [37],
    }
    expected = {age: bucket for bucket, ages in bounds.items() for age in ages}
    df = create_literal_df(spark, zip(expected), "age int")
    assert (
        dict(df.select("age", age_bucket(F.col("age")).substr(1, 2)).collect())
        == expected
    )


def test_max_length_counts_characters_after_trimming_spaces(spark):
    expected = {None: False, "  ab  ": False, "\U0001f4f1é": False, "ab\t": True}
    assert (
        apply_conversion(
            spark, list(expected), lambda _: exceeds_max_length({"text": 2})
        )
        == expected
    )
