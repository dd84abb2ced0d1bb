"""Tests that the SQL report functions return the same results as the equivalent jobs."""

from datetime import date

import pytest

from motorpool.functions.dates import Period
from motorpool.functions.money import Tariff
from motorpool.plans import exchange, revenue
from motorpool.sources import open_tables
from motorpool.sources.sql import run_query
from tests.support import assert_same_rows, get_query_plan

JANUARY = Period(date(2024, 1, 15), date(2024, 1, 31))


@pytest.fixture(scope="module")
def sample(spark, data_dir):
    return open_tables(spark, data_dir / "sf0.001")


def test_period_bounds_accept_columns_and_reversed_ranges(spark, sample):
    end_dates = [date(2024, 2, day) for day in (1, 8, 9, 10, 20)]
    periods = [Period(end_dates[3], end) for end in end_dates]
    tariff = Tariff.parse("12.5,0.01")
    query = "SELECT e, compute_revenue(:start, e) FROM explode(:ends) AS t(e)"
    result = run_query(
        sample, query, {"start": end_dates[3], "ends": end_dates}, tariff
    )
    expected = revenue.compute_revenue(spark, sample, periods, tariff)
    assert_same_rows(result, expected.select("period_end", "revenue"))


def test_sql_functions_work_in_filters_and_aggregates(spark, sample):
    query = """SELECT count(*), sum(Revenue_Per_Location(zip, ?, ?)) FROM locations
        WHERE revenue_per_location(zip, '2024-01-15', '2024-01-31') > 0"""
    positive_revenue_df = revenue.revenue_per_location(spark, sample, JANUARY).where(
        "revenue > 0"
    )
    result = exchange.sql(spark, sample, query, ["2024-01-15", "2024-01-31"])
    assert_same_rows(result, positive_revenue_df.selectExpr("count(*)", "sum(revenue)"))


def test_revenue_is_zero_for_unknown_location_or_null_period(sample):
    query = """SELECT revenue_per_location(-1, :a, :b) AS x, revenue_per_location(NULL, :a, :b) AS y,
        compute_revenue(NULL, :b) AS z"""
    assert_same_rows(
        run_query(sample, query, {"a": JANUARY.start, "b": JANUARY.end}), [(0, 0, 0)]
    )


@pytest.mark.parametrize(
    "text",
    [
        "SELECT compute_revenue(?, ?)",
        "SELECT zip, revenue_per_location(zip, ?, ?) FROM locations",
        "SELECT * FROM top_n_location(5, ?, ?)",
    ],
)
def test_sql_function_scans_bookings_once_with_date_filter_pushdown(
    sample, configure, text
):
    configure({"spark.sql.maxMetadataStringLength": 999})
    plan = get_query_plan(run_query(sample, text, [JANUARY.start, JANUARY.end]))
    assert (
        plan.count("bookings.parquet")
        == plan.count("LessThanOrEqual(sdate,2024-01-31)")
        == 1
    )
    assert "Cartesian" not in plan and "Python" not in plan
