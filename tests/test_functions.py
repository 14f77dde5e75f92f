"""Test column expressions against Python reference implementations on generated input."""

import re
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.odd_rows import BAD_PICKUPS, TOPPING_LISTS, MEASURES, WEEK_DATES
from tillroll.functions import dates, numbers, text

few_examples = settings(max_examples=8, deadline=None, derandomize=True, database=None)
LONGS = st.integers(-(2**63), 2**63 - 1)


def batches_of(values: st.SearchStrategy) -> st.SearchStrategy:
    return st.lists(values, min_size=40, max_size=80)


def apply(spark, function, types: str, arguments: list) -> list:
    """Apply a column function to each argument or argument tuple and collect the results."""
    rows = [value if isinstance(value, tuple) else (value,) for value in arguments]
    schema = ", ".join(f"c{i} {dtype}" for i, dtype in enumerate(types.split()))
    df = spark.createDataFrame(rows, schema)
    return [
        result for (result,) in df.select(function(*map(col, df.columns))).collect()
    ]


def exact_ratio(numerator: int | None, denominator: int | None) -> Decimal | None:
    if numerator is None or not denominator:
        return None
    quotient = Fraction(numerator, denominator)
    hundredths = int(abs(quotient) * 100 + Fraction(1, 2))
    return Decimal(hundredths if quotient > 0 else -hundredths) / 100


@few_examples
@given(
    batches_of(
        st.tuples(LONGS | st.integers(-999, 999), LONGS | st.integers(-400, 400))
    )
)
@example(
    [
        (201, 200),
        (-201, 200),
        (201, -200),
        (1, 0),
        (None, 1),
        (1, None),
        (0, 5),
        (1, 200),
    ]
)
@example(
    [
        (sign * (201 * 10**16 + offset), 2 * 10**18)
        for sign in (1, -1)
        for offset in (-1, 0, 1)
    ]
)
@example([(10**16 - 1, 2 * 10**18), (2**63 - 1, 1), (-(2**63), -1)])
def test_ratios_are_rounded_exactly(spark, pairs):
    actual = apply(spark, numbers.rounded_ratio, "long long", pairs)
    assert actual == [exact_ratio(*pair) for pair in pairs]


def test_percentage_does_not_overflow_on_large_totals(spark):
    assert apply(spark, numbers.percentage, "long long", [(2**61, 2**62)]) == [50]


@few_examples
@given(batches_of(st.text("0123456789..,- km", max_size=14)))
@example([*MEASURES, "999999999.9994", "0" * 50 + "1." + "4" * 50, "9" * 60])
def test_parse_measure_keeps_only_digits_and_decimal_points(spark, texts):
    def reference_parse(value: str | None) -> Decimal | None:
        cleaned = "".join(
            character for character in value or "" if character in "0123456789."
        )
        if (
            cleaned.count(".") > 1
            or not cleaned.strip(".")
            or Decimal(cleaned) >= Decimal("999999999.9995")
        ):
            return None
        return Decimal(cleaned).quantize(Decimal("0.001"), ROUND_HALF_UP)

    assert apply(spark, text.parse_measure, "string", texts) == list(
        map(reference_parse, texts)
    )


@few_examples
@given(batches_of(st.text("12, ", max_size=8)))
@example(TOPPING_LISTS)
def test_split_list_uses_comma_space_delimiter(spark, texts):
    expected = [
        [] if value in (None, "", "null") else value.split(", ") for value in texts
    ]
    assert apply(spark, text.split_list, "string", texts) == expected


@few_examples
@given(
    batches_of(
        st.builds(
            "{}/{}/{:02}".format,
            *(st.integers(0, max_value) for max_value in (32, 13, 100)),
        )
    )
)
@example(WEEK_DATES)
def test_two_digit_years_parse_as_1970_to_2069(spark, texts):
    def reference_parse(value: str | None) -> date | None:
        if not re.fullmatch(r"\d{1,2}/\d{1,2}/\d{2}", value or ""):
            return None
        day, month, year = map(int, value.split("/"))
        try:
            return date(year + (1900 if year >= 70 else 2000), month, day)
        except ValueError:
            return None

    assert apply(spark, dates.parse_short_date, "string", texts) == list(
        map(reference_parse, texts)
    )


@pytest.mark.parametrize("ansi", [True, False])
def test_parse_timestamp_requires_exact_format(spark, set_conf, ansi):
    set_conf("spark.sql.ansi.enabled", ansi)
    malformed = [*BAD_PICKUPS, "2021-03-14 02:30:60", "0000-01-01 00:00:00"]
    actual = apply(
        spark, dates.parse_timestamp, "string", ["2021-03-14 02:30:00", *malformed]
    )
    assert actual == [datetime(2021, 3, 14, 2, 30)] + [None] * len(malformed)


@pytest.mark.parametrize("zone", ["America/New_York", "Asia/Kathmandu", "UTC"])
def test_elapsed_time_ignores_dst_transitions(spark, set_conf, zone):
    set_conf("spark.sql.session.timeZone", zone)
    intervals = [
        (datetime(2021, 3, 14, 1, 30), datetime(2021, 3, 14, 2, 30, 0, 600_000)),
        (datetime(2021, 11, 7, 3), datetime(2021, 11, 7, 0)),
    ]
    actual = apply(
        spark, dates.minutes_between, "timestamp_ntz timestamp_ntz", intervals
    )
    assert actual == [60.01, -180.0]


def test_week_blocks_start_on_january_first(spark):
    days = [
        date(2021, 1, 1),
        date(2021, 1, 7),
        date(2021, 1, 8),
        date(2020, 12, 31),
        None,
    ]
    assert apply(spark, dates.week_block, "date", days) == [1, 1, 2, 53, None]


def test_time_buckets_have_equal_width_before_unix_epoch(spark):
    timestamps = [
        datetime(1969, 12, 31, 23),
        datetime(1969, 12, 31, 23, 59, 59, 999_999),
    ]
    timestamps += [datetime(1970, 1, 1), datetime(1970, 1, 1, 1)]
    buckets = apply(
        spark, lambda ts: dates.time_bucket(ts, 60), "timestamp_ntz", timestamps
    )
    assert buckets == [-1, -1, 0, 1]
