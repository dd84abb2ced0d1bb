"""Test column expressions on edge cases."""

from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import product

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from motorpool.functions import intervals
from motorpool.functions.dates import Period, age_on, parse_date
from motorpool.functions.lists import element, list_length, explode_lists
from motorpool.functions.money import as_money, balance
from tests.support import assert_same_rows, day, make_df, records


def test_parse_date_accepts_only_valid_iso_dates(spark):
    valid = ["2024-02-29", "0001-01-01", "1582-10-10", "9999-12-31"]
    # Synthetic dates that are intentionally invalid.
    invalid = [
        "2023-02-29",
        "2024-13-01",
        "2024-09",
        "2024-1-05",
        "20240105",
        "05/01/2024",
        "",
        None,
    ]
    invalid += [
        " 2024-01-05",
        "2024-01-05\n",
        "2024-01-05T00:00",
        "0000-01-01",
        "２０２４-01-05",
    ]
    df = make_df(spark, "text string", [(text,) for text in valid + invalid])
    expected = [(text, day(text)) for text in valid] + [
        (text, None) for text in invalid
    ]
    assert_same_rows(df.select("text", parse_date("text")), expected)


def test_interval_predicates_on_all_small_cases(spark):
    days = [None, *(date(2024, 1, n) for n in range(1, 5))]
    cases = list(product(days, repeat=4))

    def get_covered_days(start, end):
        low, high = sorted((start, end))
        return {low} | {low + timedelta(n) for n in range((high - low).days)}

    def get_expected_flags(a, b, c, d):
        if None in (a, b, c, d):
            return [None] * 4
        return [
            bool(get_covered_days(a, b) & get_covered_days(c, d)),
            a <= d and c <= b,
            bool(get_covered_days(a, b + timedelta(1)) & get_covered_days(c, d)),
            a <= c and d <= b,
        ]

    predicates = ("overlaps", "overlaps_closed", "overlaps_turnaround", "contains")
    flags = [
        getattr(intervals, name)(("a", "b"), ("c", "d")).alias(name)
        for name in predicates
    ]
    result_df = make_df(spark, "a date, b date, c date, d date", cases).select(
        "*", *flags
    )
    assert_same_rows(result_df, [(*case, *get_expected_flags(*case)) for case in cases])


@pytest.mark.parametrize(
    ("start", "end", "inclusive", "days"),
    [
        (5, 9, True, (5, 9)),
        (5, 9, False, (5, 8)),
        (5, 5, True, (5, 5)),
        (5, 5, False, (5, 5)),
        (6, 5, True, (6, 6)),
        (9, 5, True, (6, 8)),
        (9, 5, False, (5, 8)),
    ],
)
def test_period_bounds(start, end, inclusive, days):
    period = Period(date(2024, 1, start), date(2024, 1, end), inclusive)
    assert (period.first.day, period.last.day) == days


def test_period_months_returns_full_calendar_months():
    months = Period.parse("2023-12-31..2024-02-01").months()
    assert [(month.first.month, month.n_days) for month in months] == [
        (12, 31),
        (1, 31),
        (2, 29),
    ]


@pytest.mark.parametrize("bound", [None, "2024-01-01", datetime(2024, 1, 1)])
def test_period_rejects_non_date_bounds(bound):
    with pytest.raises(ValueError, match="two dates"):
        Period(bound, date(2024, 1, 1))


def test_age_counts_completed_years(spark):
    cases = [
        ("2000-02-28", 23),
        ("2000-02-29", 22),
        ("2000-03-01", 22),
        ("2023-02-28", 0),
    ]
    df = make_df(spark, "dob date", [(day(dob),) for dob, _ in cases])
    ages_df = df.select(
        F.col("dob").cast("string"), age_on("dob", F.lit(day("2023-02-28")))
    )
    assert_same_rows(ages_df, cases)


def test_balance_is_exact_and_money_cast_raises_on_overflow(spark):
    money_type = "decimal(18,2)"
    cases = [(Decimal("0.10"), 3, Decimal("0.30")), (Decimal(10**15), 1000, Decimal(1))]
    df = make_df(spark, f"daily {money_type}, days int, deposit {money_type}", cases)
    assert_same_rows(df.select(balance()), [(Decimal("0.00"),), (Decimal(10**18 - 1),)])
    with pytest.raises(PySparkException, match="too large for decimal"):
        df.select(as_money(balance())).collect()


def test_list_indexing_is_one_based_and_null_out_of_bounds(spark):
    df = make_df(spark, "n int, xs array<int>", [(1, [7, None]), (2, []), (3, None)])
    element_cols = [element("xs", F.lit(pos)).alias(str(pos)) for pos in (-1, 0, 1, 3)]
    expected = [(1, 2, None, None, 7, None), (2, *[None] * 5), (3, *[None] * 5)]
    assert_same_rows(df.select("n", list_length("xs"), *element_cols), expected)


def test_explode_lists_emits_one_row_per_element_of_first_list(spark):
    rows = [(1, [5, None], [6], [7, 8, 9]), (2, [], [6], [7]), (3, [5], None, None)]
    df = make_df(spark, "n int, xs array<int>, ys array<int>, zs array<int>", rows)
    exploded_df = explode_lists(df, ["n"], {"x": "xs", "y": "ys", "z": "zs"})
    assert list(records(exploded_df)[0]) == ["n", "pos", "x", "y", "z"]
    assert_same_rows(
        exploded_df, [(1, 1, 5, 6, 7), (1, 2, None, None, 8), (3, 1, 5, None, None)]
    )
