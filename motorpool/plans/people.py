"""Common customer and employee queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motorpool.defaults import REPORT_PERIOD
from motorpool.functions.dates import Period, days_inclusive
from motorpool.functions.money import STANDARD_TARIFF, Tariff, amount
from motorpool.sources import Source, open_tables


def customers_without_phone(spark: SparkSession, source: Source) -> DataFrame:
    """Return customers with no phone number."""
    customers = open_tables(spark, source).customers
    return customers.where(F.isnull("phone")).select("email", "fsname", "lsname")


def active_customers(
    spark: SparkSession, source: Source, period: Period = REPORT_PERIOD
) -> DataFrame:
    """Return customers who made a booking in ``period``."""
    tables = open_tables(spark, source)
    active_emails = (
        tables.bookings.where(period.includes("bdate")).select("email").distinct()
    )
    return tables.customers.join(active_emails, "email", "left_semi").select(
        "email", "fsname", "lsname"
    )


def handover_contacts(spark: SparkSession, source: Source) -> DataFrame:
    """Return employee contact details for each handover, with nulls for unknown employees."""
    tables = open_tables(spark, source)
    contacts = tables.handover.join(tables.employees, "eid", "left")
    return contacts.select("bid", "eid", "ename", "ephone")


def hires_in_period(
    spark: SparkSession, source: Source, period: Period = REPORT_PERIOD
) -> DataFrame:
    """Return driver hires that overlap ``period``."""
    hires = open_tables(spark, source).near(period).hires
    return hires.where(period.touches("fromdate", "todate")).drop("ccnum")


def hire_fees(
    spark: SparkSession, source: Source, tariff: Tariff = STANDARD_TARIFF
) -> DataFrame:
    """Return each hire's duration in days (start and end inclusive) and its fee."""
    days = days_inclusive("fromdate", "todate")
    return open_tables(spark, source).hires.select(
        "bid",
        "eid",
        days.alias("hire_days"),
        amount(days * tariff.driver_fee).alias("fee"),
    )


def staff_as_requests(spark: SparkSession, source: Source) -> DataFrame:
    """Format each employee as the arrays ``add_employees`` takes, for export to another store."""
    tables = open_tables(spark, source)
    return tables.employees.join(tables.drivers, "eid", "left").selectExpr(
        "eid",
        "array(eid) AS eids",
        "array(ename) AS enames",
        "array(ephone) AS ephones",
        "array(zip) AS zips",
        "IF(pdvl IS NULL, array(), array(pdvl)) AS pdvls",
    )
