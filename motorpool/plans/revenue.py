"""Net revenue: rent, plus fees for hired drivers, minus a flat cost for each car used.

A booking or hire that overlaps a period counts in full, not prorated. Rent uses the assigned car's
rate and is attributed to that car's location. The reports do not validate their input; rows that
violate a business rule are still included.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from motorpool.defaults import PLANNING_HORIZON, REPORT_PERIOD, STATEMENT_PERIODS
from motorpool.functions.dates import (
    Period,
    to_epoch_day,
    days_inclusive,
    last_rental_day,
)
from motorpool.functions.money import STANDARD_TARIFF, Tariff, amount, rent
from motorpool.operators.calendars import busy_spans, sum_by_day
from motorpool.operators.joins import repartition_by_row_count, union_by_name
from motorpool.operators.ranking import rank_within, top_ranked
from motorpool.rentals import car_spans, driver_spans, priced_rentals
from motorpool.schema import MODEL_KEY
from motorpool.sources import Database, Source, Tables, open_tables
from motorpool.sources.tables import empty_table

REVENUE_COMPONENTS = ["booking_revenue", "driver_revenue", "fleet_cost"]
_PERIOD_COLUMNS = ["period_start", "period_end"]


def with_net_revenue(df: DataFrame) -> DataFrame:
    """Fill null revenue components with 0 and add the net ``revenue`` column."""
    filled = df.withColumns({name: amount(name) for name in REVENUE_COMPONENTS})
    return filled.withColumn(
        "revenue", F.expr("booking_revenue + driver_revenue - fleet_cost")
    )


def sum_revenue_components(df: DataFrame, *key: str) -> DataFrame:
    """Sum each revenue component by ``key``."""
    return df.groupBy(*key).agg(
        *(F.sum(name).alias(name) for name in REVENUE_COMPONENTS)
    )


def _explode_periods(periods: Sequence[Period]) -> Column:
    bounds = ", ".join(
        f"struct(DATE '{period.start}', DATE '{period.end}', "
        f"DATE '{period.first}', DATE '{period.last}')"
        for period in dict.fromkeys(periods)
    )
    return F.expr(f"inline(array({bounds}))").alias(
        *_PERIOD_COLUMNS, "period_first", "period_last"
    )


def car_ledger(
    tables: Tables, periods: Sequence[Period], tariff: Tariff = STANDARD_TARIFF
) -> DataFrame:
    """Compute revenue components per period and ``plate``, with the car's ``zip``.

    Bookings and hires are filtered at the scan and share a single join to ``assigns``. They are
    then aggregated by plate, so cars and rates are looked up per car rather than per rental. Fees
    for hires without a known car are kept in rows with a null ``zip``.
    """
    overall_period = Period(min(p.first for p in periods), max(p.last for p in periods))
    tables = tables.near(*periods)
    null_int = F.lit(None).cast("int")
    hire_days = days_inclusive("fromdate", "todate")
    rentals = tables.bookings.select(
        "bid", "sdate", last_rental_day(), "days", null_int
    )
    hires = tables.hires.select("bid", "fromdate", "todate", null_int, hire_days)
    per_plate = (
        rentals.union(hires)
        .toDF("bid", "first", "last", "days", "hire_days")
        .where(overall_period.touches("first", "last"))
        .join(tables.assigns, "bid", "left")
        .select("*", _explode_periods(periods))
        .where("first <= period_last AND last >= period_first")
        .groupBy(*_PERIOD_COLUMNS, "plate")
        .agg(
            F.count("days").alias("n_bookings"),
            F.sum("days").alias("days"),
            F.sum("hire_days").alias("hire_days"),
        )
    )
    cars = tables.car_details.join(tables.car_models, MODEL_KEY, "left")
    is_used = F.expr("zip IS NOT NULL AND n_bookings > 0")
    return per_plate.join(cars, "plate", "left").select(
        *_PERIOD_COLUMNS,
        "plate",
        "zip",
        "n_bookings",
        rent().alias("booking_revenue"),
        amount(F.col("hire_days") * tariff.driver_fee).alias("driver_revenue"),
        amount(F.when(is_used, tariff.car_cost)).alias("fleet_cost"),
    )


def compute_revenue(
    spark: SparkSession,
    source: Source,
    periods: Sequence[Period] = STATEMENT_PERIODS,
    tariff: Tariff = STANDARD_TARIFF,
) -> DataFrame:
    """Compute total net revenue and its three components, one row per period."""
    ledger = car_ledger(open_tables(spark, source), periods, tariff)
    period_spine = spark.range(1).select(_explode_periods(periods))
    return with_net_revenue(
        sum_revenue_components(union_by_name([ledger, period_spine]), *_PERIOD_COLUMNS)
    )


def revenue_end_exclusive(
    spark: SparkSession,
    source: Source,
    periods: Sequence[Period] = STATEMENT_PERIODS,
    tariff: Tariff = STANDARD_TARIFF,
) -> DataFrame:
    """Compute net revenue per period, treating the end date as exclusive."""
    return compute_revenue(
        spark, source, [period.without_end_day() for period in periods], tariff
    )


def revenue_per_location(
    spark: SparkSession,
    source: Source,
    period: Period = REPORT_PERIOD,
    tariff: Tariff = STANDARD_TARIFF,
    zips: Sequence[int] | None = None,
) -> DataFrame:
    """Compute net revenue for all locations, or those in ``zips``, including inactive ones."""
    tables = open_tables(spark, source)
    totals = sum_revenue_components(car_ledger(tables, [period], tariff), "zip")
    locations = (
        tables.locations
        if zips is None
        else tables.locations.where(F.col("zip").isin(*zips))
    )
    return with_net_revenue(
        locations.select("zip", "lname").join(totals, "zip", "left")
    )


def top_n_location(
    spark: SparkSession,
    source: Source,
    n: int = 5,
    period: Period = REPORT_PERIOD,
    tariff: Tariff = STANDARD_TARIFF,
) -> DataFrame:
    """Return the top ``n`` locations by net revenue in ``period``, ordered by rank and name.

    Ties all take the rank of their last position, so a tie crossing the cutoff is fully excluded.
    """
    revenues = revenue_per_location(spark, source, period, tariff).select(
        "lname", "revenue"
    )
    return top_ranked(revenues, "revenue", n).orderBy("rank", "lname")


def top_n_location_end_exclusive(
    spark: SparkSession,
    source: Source,
    n: int = 400,
    period: Period = REPORT_PERIOD,
    tariff: Tariff = STANDARD_TARIFF,
) -> DataFrame:
    """Return the top ``n`` locations by net revenue, treating the end date as exclusive."""
    return top_n_location(spark, source, n, period.without_end_day(), tariff)


def monthly_location_revenue(
    spark: SparkSession,
    source: Source,
    period: Period = PLANNING_HORIZON,
    tariff: Tariff = STANDARD_TARIFF,
) -> DataFrame:
    """Compute every location's net revenue and rank for each month of ``period`` in one pass.

    A rental counts in full in every month it overlaps, so monthly totals are not additive.
    The ranking processes one row per location and month, regardless of the number of rentals.
    """
    tables = open_tables(spark, source)
    months = period.months()
    totals = sum_revenue_components(
        car_ledger(tables, months, tariff), "zip", "period_start"
    )
    location_months = tables.locations.select("zip", _explode_periods(months))
    revenues = with_net_revenue(
        location_months.join(totals, ["zip", "period_start"], "left")
    )
    return revenues.select(
        "zip",
        F.col("period_start").alias("month_start"),
        "revenue",
        rank_within("revenue", ["period_start"]).alias("rank"),
    )


def rolling_revenue(
    spark: SparkSession,
    source: Source,
    period: Period = PLANNING_HORIZON,
    window_days: int = 30,
    tariff: Tariff = STANDARD_TARIFF,
) -> DataFrame:
    """Compute net revenue over the trailing ``window_days`` for each day of ``period``.

    A rental counts from its first day until its last day leaves the window, so it is represented
    as one date span instead of one row per window. Each car's overlapping spans are merged first
    to avoid double-counting its cost.
    """
    scan_range = (to_epoch_day(period.first) - window_days, to_epoch_day(period.last))
    source_tables = open_tables(spark, source)
    tables = source_tables.near_days([scan_range])
    n_rentals = tables.assigns.count()
    if not isinstance(source_tables, Database):
        n_rows = max(n_rentals, tables.bookings.count())
        repartitioned = {
            name: repartition_by_row_count(tables[name], n_rows, "bid")
            for name in ("assigns", "bookings")
        }
        tables = tables.replacing(**repartitioned)
    extended_last_day = F.col("last_day") + (window_days - 1)
    cars = tables.car_details.join(tables.car_models, MODEL_KEY, "left").select(
        "plate", "daily"
    )
    rental_spans = car_spans(tables).withColumn("last_day", extended_last_day)
    # There are far fewer cars than rentals, so use a shuffle hash join to avoid sorting rentals.
    rentals = rental_spans.join(cars.hint("shuffle_hash"), "plate")
    usage_spans = busy_spans(rental_spans, ["plate"], n_rentals).join(
        cars, "plate", "left_semi"
    )
    hires = driver_spans(tables).withColumn("last_day", extended_last_day)
    hire_days = days_inclusive("fromdate", "todate")
    spans = union_by_name(
        [
            rentals.select("first_day", "last_day", rent().alias("booking_revenue")),
            hires.select("first_day", "last_day", hire_days.alias("hire_days")),
            usage_spans.withColumn("n_cars", F.lit(1)),
        ]
    )
    rolling_totals = sum_by_day(
        spans, ["booking_revenue", "hire_days", "n_cars"], period
    ).select(
        F.col("on_date").alias("period_end"),
        "booking_revenue",
        (F.col("hire_days") * tariff.driver_fee).alias("driver_revenue"),
        (F.col("n_cars") * tariff.car_cost).alias("fleet_cost"),
    )
    return with_net_revenue(rolling_totals)


def booking_revenue(
    spark: SparkSession, source: Source, period: Period = REPORT_PERIOD
) -> DataFrame:
    """Return the bookings that overlap ``period``, each priced at its assigned car's rate."""
    rentals = priced_rentals(open_tables(spark, source).near(period))
    period_rentals = rentals.where(period.touches("sdate", last_rental_day()))
    return period_rentals.select(
        "bid", "sdate", "days", "plate", "zip", *MODEL_KEY, "daily", "amount"
    )


def driver_revenue(
    spark: SparkSession,
    source: Source,
    period: Period = REPORT_PERIOD,
    tariff: Tariff = STANDARD_TARIFF,
) -> DataFrame:
    """Aggregate hires, days and fees in ``period`` for each licensed or hired driver."""
    tables = open_tables(spark, source).near(period)
    days = days_inclusive("fromdate", "todate")
    hire_totals = (
        tables.hires.where(period.touches("fromdate", "todate"))
        .groupBy("eid")
        .agg(F.count("*").alias("n_hires"), F.sum(days).alias("hire_days"))
    )
    driver_totals = tables.drivers.join(hire_totals, "eid", "full").fillna(
        0, ["n_hires", "hire_days"]
    )
    return driver_totals.withColumn(
        "revenue", amount(F.col("hire_days") * tariff.driver_fee)
    )


def fleet_cost(
    spark: SparkSession,
    source: Source,
    period: Period = REPORT_PERIOD,
    tariff: Tariff = STANDARD_TARIFF,
) -> DataFrame:
    """Compute booking revenue, cost and ``margin`` for each car used in ``period``."""
    rentals_only = open_tables(spark, source).replacing(
        hires=empty_table(spark, "hires")
    )
    ledger = car_ledger(rentals_only, [period], tariff)
    return ledger.where("zip IS NOT NULL AND n_bookings > 0").selectExpr(
        "plate",
        "zip",
        "n_bookings",
        "booking_revenue",
        "fleet_cost",
        "booking_revenue - fleet_cost AS margin",
    )
