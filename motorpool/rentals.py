"""Views of the rental tables shared by several jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motorpool.functions.money import rent
from motorpool.operators.calendars import with_booked_span, with_span
from motorpool.operators.joins import union_by_name
from motorpool.schema import MODEL_KEY
from motorpool.sources import Tables


def booking_backlog(tables: Tables) -> DataFrame:
    """Return bookings with no assigned car."""
    return tables.bookings.join(tables.assigns, "bid", "left_anti")


def open_handovers(tables: Tables) -> DataFrame:
    """Return handovers whose car has not been returned."""
    return tables.handover.join(tables.returned, "bid", "left_anti")


def car_spans(tables: Tables, with_end_day: bool = False) -> DataFrame:
    """Return each assigned booking with the date span for which its ``plate`` is reserved.

    Args:
        with_end_day: Include the car's return day in the span.
    """
    rentals = tables.assigns.select("bid", "plate").join(tables.bookings, "bid")
    return with_booked_span(rentals, with_end_day)


def driver_spans(tables: Tables) -> DataFrame:
    """Return each hire with the date span for which its driver (``eid``) is reserved."""
    return with_span(tables.hires, "fromdate", "todate")


def priced_rentals(tables: Tables) -> DataFrame:
    """Return bookings that have a known car and model, with the rent as ``amount``.

    ``zip``, ``brand``, ``model`` and ``daily`` come from the assigned car, not the booking.
    """
    rates = tables.car_models.select(*MODEL_KEY, "daily")
    cars = tables.car_details.select("plate", "zip", *MODEL_KEY).join(rates, MODEL_KEY)
    rentals = tables.bookings.drop("zip", *MODEL_KEY).join(tables.assigns, "bid")
    return rentals.join(cars, "plate").withColumn("amount", rent())


def count_trips_by_route(tables: Tables) -> DataFrame:
    """Count completed rentals by origin (``from_zip``) and destination (``to_zip``)."""
    origins = tables.bookings.selectExpr("bid", "zip AS from_zip")
    destinations = tables.employees.selectExpr("eid", "zip AS to_zip")
    routes = tables.returned.join(origins, "bid").join(destinations, "eid")
    return routes.groupBy("from_zip", "to_zip").agg(F.count("*").alias("n_rentals"))


def employee_references(tables: Tables) -> DataFrame:
    """Return foreign key reference counts and a ``removable`` flag for each employee.

    Hires reference ``drivers``, so they only block deletion of employees with a driver row. The
    driver row itself does not block deletion, because changes to the employee cascade to it.
    """
    table_names = ("employees", "drivers", "handover", "returned", "hires")
    references = union_by_name(
        tables[name].selectExpr("eid", f"'{name}' AS source") for name in table_names
    )
    counts = references.groupBy("eid").agg(
        *(F.expr(f"count_if(source = '{name}') AS {name}") for name in table_names)
    )
    reference_counts = counts.where("employees > 0").selectExpr(
        "eid",
        "drivers > 0 AS is_driver",
        "handover AS n_handovers",
        "returned AS n_returns",
        "IF(drivers > 0, hires, 0) AS n_hires",
    )
    return reference_counts.withColumn(
        "removable", F.expr("n_handovers + n_returns + n_hires = 0")
    )
