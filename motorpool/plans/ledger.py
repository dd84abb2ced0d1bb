"""Ledger of charges and refunds per payment card."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motorpool.functions.dates import days_inclusive, end_date
from motorpool.functions.money import STANDARD_TARIFF, Tariff, amount, as_money
from motorpool.operators.joins import union_by_name
from motorpool.operators.ranking import with_running_total
from motorpool.schema import MODEL_KEY
from motorpool.scratch import materialize, scratch_scope
from motorpool.sources import Source, Tables, open_store


def card_ledger(
    spark: SparkSession,
    source: Source,
    store_dir: str | None = None,
    tariff: Tariff = STANDARD_TARIFF,
) -> DataFrame:
    """Write each booking's deposit, driver fee and settlement to the ``card_ledger`` table.

    Each entry includes its card's running total, ordered by date, booking and entry type.
    """
    store = open_store(spark, source, store_dir)
    with scratch_scope(spark):
        entries = materialize(_build_ledger_entries(store, tariff))
        ledger = with_running_total(
            entries, "amount", "ccnum", ["entry_date", "bid", "entry_type"]
        )
        ledger = ledger.withColumn("running_total", amount("running_total"))
        store.commit(replace={"card_ledger": ledger})
    return store["card_ledger"]


def _build_ledger_entries(tables: Tables, tariff: Tariff) -> DataFrame:
    """Build the deposit, driver fee and settlement entries.

    Deposits use the booking date, fees the hire start date, and settlements the return due date.
    """
    fee = as_money(days_inclusive("fromdate", "todate") * tariff.driver_fee)
    priced_bookings = tables.bookings.join(tables.car_models, MODEL_KEY)
    hires = tables.hires.join(tables.bookings, "bid", "left_semi")
    returns = tables.returned.withColumnRenamed("ccnum", "offered").join(
        tables.bookings, "bid"
    )
    entries_by_type = {
        "deposit": priced_bookings.select("bid", "ccnum", "bdate", "deposit"),
        "driver_fee": hires.select("bid", "ccnum", "fromdate", fee),
        "settlement": returns.select(
            "bid", F.coalesce("offered", "ccnum"), end_date(), "cost"
        ),
    }
    columns = ["ccnum", "entry_date", "amount"]
    return union_by_name(
        rows.toDF("bid", *columns).selectExpr(
            "bid", f"'{entry_type}' AS entry_type", *columns
        )
        for entry_type, rows in entries_by_type.items()
    )
