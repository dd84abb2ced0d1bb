"""Common queries on individual cars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motorpool.defaults import REPORT_PERIOD
from motorpool.functions.dates import Period, end_date, last_rental_day
from motorpool.functions.money import amount
from motorpool.operators.ranking import with_global_rank
from motorpool.plans.allocation import free_cars_per_booking
from motorpool.rentals import priced_rentals
from motorpool.schema import POOL_KEY
from motorpool.sources import Source, open_tables


def unused_cars(spark: SparkSession, source: Source) -> DataFrame:
    """Return cars that have never been assigned to a booking."""
    tables = open_tables(spark, source)
    return tables.car_details.join(
        tables.assigns.select("plate").distinct(), "plate", "left_anti"
    )


def cars_in_use(
    spark: SparkSession, source: Source, period: Period = REPORT_PERIOD
) -> DataFrame:
    """Return one row counting the period's rentals of known cars and the exact distinct cars."""
    tables = open_tables(spark, source).near(period)
    active = tables.bookings.where(period.touches("sdate", last_rental_day()))
    rentals = tables.assigns.join(active, "bid").join(
        tables.car_details, "plate", "left_semi"
    )
    return rentals.agg(
        F.count("*").alias("n_rentals"), F.count_distinct("plate").alias("n_cars")
    )


def rentals_in_the_way(
    spark: SparkSession, source: Source, period: Period = REPORT_PERIOD
) -> DataFrame:
    """Return rentals that block their car from being allocated for the entire period."""
    tables = open_tables(spark, source).near(period)
    overlapping = tables.bookings.where(period.touches("sdate", end_date()))
    rentals = overlapping.join(tables.assigns, "bid")
    return rentals.select("bid", "plate", "sdate", end_date().alias("edate"))


def cars_free_in_period(
    spark: SparkSession, source: Source, period: Period = REPORT_PERIOD
) -> DataFrame:
    """Return the cars in each pool that are available for the entire period."""
    tables = open_tables(spark, source)
    unavailable = rentals_in_the_way(spark, tables, period).select("plate").distinct()
    return tables.car_details.join(unavailable, "plate", "left_anti").select(
        *POOL_KEY, "plate"
    )


def first_free_car(spark: SparkSession, source: Source) -> DataFrame:
    """Return the lowest available plate for each unassigned booking that has an available car."""
    assignable = free_cars_per_booking(spark, source).where("n_free > 0")
    return assignable.selectExpr("bid", "first_plate AS plate")


def car_earnings_rank(spark: SparkSession, source: Source) -> DataFrame:
    """Rank cars by all-time rent, where ``rank`` counts the cars that earned at least as much."""
    tables = open_tables(spark, source)
    rent_per_car = (
        priced_rentals(tables).groupBy("plate").agg(F.sum("amount").alias("rent"))
    )
    cars = tables.car_details.join(rent_per_car, "plate", "left")
    cars = cars.select("plate", amount("rent").alias("rent"))
    return with_global_rank(cars, "rent", ["plate"]).select("plate", "rent", "rank")
