"""Incrementally update revenue per location as assignments arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from motorpool.functions.dates import Period
from motorpool.functions.money import STANDARD_TARIFF, Tariff
from motorpool.operators.joins import in_range_of, union_by_name, skew_safe_semi_join
from motorpool.plans.revenue import car_ledger, sum_revenue_components, with_net_revenue
from motorpool.scratch import materialize
from motorpool.sources import Store
from motorpool.streaming.feeds import for_each_batch


def get_revenue_table_name(period: Period) -> str:
    """Return the name of the table that :func:`track_revenue` writes for ``period``."""
    return f"revenue_{period.first:%Y%m%d}_{period.last:%Y%m%d}"


def track_revenue(
    assigns: DataFrame,
    store: Store,
    period: Period,
    tariff: Tariff = STANDARD_TARIFF,
    every: str | None = None,
) -> StreamingQuery:
    """Update a period's net revenue per location with each micro-batch of assignments.

    Rent and fees are additive. Fleet cost is charged once per car, so a second table tracks the
    cars already charged. Bookings, cars, models and hires are read from ``store``.
    """
    revenue_table = get_revenue_table_name(period)
    charged_cars_table = f"{revenue_table}_cars"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        in_bid_range = in_range_of(batch_df, "bid")
        tables = store.replacing(
            assigns=batch_df,
            bookings=store.bookings.where(in_bid_range).join(
                batch_df, "bid", "left_semi"
            ),
            hires=store.hires.where(in_bid_range).join(batch_df, "bid", "left_semi"),
        )
        ledger = car_ledger(tables, [period], tariff).where("zip IS NOT NULL")
        previous_totals = []
        if store.holds(revenue_table):
            previous_totals = [store[revenue_table]]
            ledger = ledger.join(
                store[charged_cars_table].withColumn("paid", F.lit(True)),
                "plate",
                "left",
            )
            ledger = ledger.withColumn("fleet_cost", F.expr("IF(paid, 0, fleet_cost)"))
        ledger = materialize(ledger)
        affected_zips = skew_safe_semi_join(
            store.car_details, batch_df, ["plate"]
        ).select("zip")
        totals = sum_revenue_components(
            union_by_name([ledger, affected_zips, *previous_totals]), "zip"
        )
        store.commit(
            append={
                charged_cars_table: ledger.where("fleet_cost != 0").select("plate")
            },
            replace={revenue_table: with_net_revenue(totals)},
            job=revenue_table,
            batch=batch_id,
        )

    return for_each_batch(assigns, store, revenue_table, process_batch, every)
