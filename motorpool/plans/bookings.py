"""Common queries on bookings and their revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motorpool.defaults import REPORT_PERIOD
from motorpool.functions.dates import Period, end_date, last_rental_day, lead_days
from motorpool.functions.money import as_money, balance, rent, total
from motorpool.operators.joins import not_in
from motorpool.rentals import booking_backlog, priced_rentals, open_handovers
from motorpool.schema import MODEL_KEY, POOL_KEY
from motorpool.sources import Source, open_tables


def booking_calendar(spark: SparkSession, source: Source) -> DataFrame:
    """Return booking, pickup and due dates and lead time, with display names for a calendar."""
    return open_tables(spark, source).bookings.select(
        "bid",
        F.col("bdate").alias("booked_on"),
        F.col("sdate").alias("pickup_on"),
        end_date().alias("due_on"),
        lead_days().alias("lead_days"),
    )


def bookings_to_confirm(
    spark: SparkSession, source: Source, long_days: int = 14, short_notice_days: int = 2
) -> DataFrame:
    """Return bookings to confirm by phone: long ones, and multi-day ones made at short notice."""
    days = F.col("days")
    should_confirm = (days >= long_days) | (
        (lead_days() <= short_notice_days) & (days != 1)
    )
    bookings = open_tables(spark, source).bookings
    return bookings.where(should_confirm).select(
        "bid", "email", "bdate", "sdate", "days"
    )


def pickups_in_period(
    spark: SparkSession, source: Source, period: Period = REPORT_PERIOD
) -> DataFrame:
    """Return bookings that start in the period."""
    bookings = open_tables(spark, source).near(period).bookings
    return bookings.where(period.includes("sdate")).select("bid", "sdate", *POOL_KEY)


def bookings_in_period(
    spark: SparkSession, source: Source, period: Period = REPORT_PERIOD
) -> DataFrame:
    """Return bookings active on any day of the period, whether or not a car is assigned."""
    is_active = period.touches("sdate", last_rental_day())
    bookings = open_tables(spark, source).near(period).bookings
    return bookings.where(is_active).select("bid", "sdate", "days", "zip")


def bookings_inside_period(
    spark: SparkSession, source: Source, period: Period = REPORT_PERIOD
) -> DataFrame:
    """Return bookings fully contained in the period, to avoid double counting across periods."""
    is_contained = period.includes("sdate") & period.includes(end_date())
    bookings = open_tables(spark, source).near(period).bookings
    return bookings.where(is_contained).select("bid", "sdate", "days", "zip")


def returns_due_per_day(spark: SparkSession, source: Source) -> DataFrame:
    """Count bookings by location and due date."""
    bookings = open_tables(spark, source).bookings
    return bookings.groupBy("zip", end_date().alias("due_on")).agg(
        F.count("*").alias("n_due")
    )


def assigned_bookings(spark: SparkSession, source: Source) -> DataFrame:
    """Return each assigned booking with its car's plate."""
    tables = open_tables(spark, source)
    return tables.bookings.join(tables.assigns, "bid").select(
        "bid", "sdate", "days", "plate"
    )


def waiting_customers(spark: SparkSession, source: Source) -> DataFrame:
    """Return the count and earliest start date of unassigned bookings per customer."""
    tables = open_tables(spark, source)
    unassigned = not_in(tables.bookings, tables.assigns, "bid")
    return unassigned.groupBy("email").agg(
        F.count("*").alias("n_waiting"), F.min("sdate").alias("first_sdate")
    )


def backlog_by_urgency(spark: SparkSession, source: Source) -> DataFrame:
    """Return unassigned bookings ordered by start date, then booking ID."""
    backlog = booking_backlog(open_tables(spark, source))
    return backlog.select("bid", "sdate", "days", *POOL_KEY).orderBy("sdate", "bid")


def booking_quotes(spark: SparkSession, source: Source) -> DataFrame:
    """Return the quoted rent and deposit for each booking of a known model."""
    tables = open_tables(spark, source)
    pricing = tables.bookings.join(tables.car_models, MODEL_KEY)
    return pricing.select(
        "bid", *MODEL_KEY, "days", "daily", "deposit", rent().alias("rent")
    )


def rent_per_model(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate all-time rent by the assigned car's model, regardless of the model booked."""
    rentals = priced_rentals(open_tables(spark, source))
    return rentals.groupBy(*MODEL_KEY).agg(
        F.count("*").alias("n_rentals"), total("amount").alias("rent")
    )


def open_balances(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the balance to charge or refund for each rental that has not been returned yet."""
    tables = open_tables(spark, source)
    rentals = tables.bookings.join(open_handovers(tables), "bid", "left_semi")
    pricing = rentals.join(tables.car_models, MODEL_KEY)
    balance_col = as_money(balance()).alias("balance")
    return pricing.select("bid", rent().alias("rent"), "deposit", balance_col)


def settlement_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Sum the charges and refunds of all returns into one row, with zeros if there are none."""
    cost = F.col("cost")
    return open_tables(spark, source).returned.agg(
        total(F.when(cost > 0, cost)).alias("charged"),
        total(F.when(cost < 0, -cost)).alias("refunded"),
        total(cost).alias("net"),
    )


def refund_cards(spark: SparkSession, source: Source) -> DataFrame:
    """List each refund with the card given at return, falling back to the booking's card."""
    tables = open_tables(spark, source)
    booking_cards = tables.bookings.selectExpr("bid", "ccnum AS booked_ccnum")
    refunds = tables.returned.where("cost < 0").join(booking_cards, "bid", "left")
    return refunds.selectExpr(
        "bid", "coalesce(ccnum, booked_ccnum) AS ccnum", "-cost AS refund"
    )


def card_charges(spark: SparkSession, source: Source) -> DataFrame:
    """Return final charges cast for payment systems, with a string ID and integer cents."""
    charges = open_tables(spark, source).returned.where("cost > 0")
    return charges.selectExpr(
        "CAST(bid AS string) AS payment_id",
        "ccnum",
        "CAST(cost * 100 AS bigint) AS cents",
    )
