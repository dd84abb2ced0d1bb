"""Operational reports for the rental desks."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motorpool.defaults import EXPORT_DATE
from motorpool.functions.dates import end_date
from motorpool.functions.money import as_money, balance
from motorpool.operators.key_filters import bloom_filter_condition
from motorpool.operators.ranking import with_position
from motorpool.rentals import open_handovers
from motorpool.schema import MODEL_KEY
from motorpool.scratch import materialize
from motorpool.sources import Source, open_store, open_tables


def pickup_schedule(
    spark: SparkSession, source: Source, store_dir: str | None = None
) -> DataFrame:
    """Write all pickups to the ``pickup_schedule`` table, numbered by location, date and car.

    Reading the table's files in filename order yields the rows in ``pos`` order.
    """
    store = open_store(spark, source, store_dir)
    pickups = (
        store.bookings.join(store.assigns, "bid", "left")
        .join(store.hires.selectExpr("bid", "eid AS driver_eid"), "bid", "left")
        .join(store.customers, "email", "left")
        .select("bid", "zip", "sdate", "plate", "driver_eid", "phone")
    )
    numbered = with_position(
        pickups, ["zip", "sdate", F.asc_nulls_last("plate"), "bid"]
    )
    store.commit(
        replace={"pickup_schedule": numbered.select("bid", "pos", *pickups.columns[1:])}
    )
    return store["pickup_schedule"]


def booking_lifecycle(spark: SparkSession, source: Source) -> DataFrame:
    """Return one wide row per booking with its lifecycle stage and a flag for skipped stages."""
    tables = open_tables(spark, source)
    stage_dfs = [
        tables.assigns,
        tables.hires.selectExpr("bid", "eid AS driver_eid"),
        tables.handover.selectExpr("bid", "eid AS handover_eid"),
        tables.returned.selectExpr("bid", "eid AS return_eid", "cost"),
    ]
    joined = tables.bookings.select("bid")
    for stage_df in stage_dfs:
        joined = joined.join(stage_df, "bid", "left")
    return joined.selectExpr(
        "*",
        """CASE WHEN return_eid IS NOT NULL THEN 'returned'
            WHEN handover_eid IS NOT NULL THEN 'handed_over'
            WHEN plate IS NOT NULL THEN 'assigned'
            ELSE 'booked' END AS stage""",
        """(return_eid IS NOT NULL AND handover_eid IS NULL)
            OR (coalesce(handover_eid, driver_eid) IS NOT NULL AND plate IS NULL) AS has_gap""",
    )


def overdue_returns(
    spark: SparkSession, source: Source, as_of: date = EXPORT_DATE
) -> DataFrame:
    """List rentals that were handed over and are past due, with their outstanding balance."""
    tables = open_tables(spark, source)
    past_due = tables.bookings.withColumn("due_date", end_date()).where(
        F.col("due_date") < as_of
    )
    # Few rentals are still open, so prune the rest with a Bloom filter before the shuffle.
    open_ids = materialize(open_handovers(tables).select("bid"))
    past_due, assigns = (
        df.where(bloom_filter_condition(df, open_ids))
        for df in (past_due, tables.assigns)
    )
    return (
        past_due.join(open_ids.hint("merge"), "bid", "left_semi")
        .join(assigns, "bid", "left")
        .join(tables.car_models, MODEL_KEY, "left")
        .select(
            "bid",
            "email",
            "zip",
            "plate",
            "due_date",
            F.datediff(F.lit(as_of), "due_date").alias("days_overdue"),
            as_money(balance()).alias("balance"),
        )
    )
