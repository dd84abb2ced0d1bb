"""Entry point for the nightly pipeline that closes a business day."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motorpool.admission.batch import Policy
from motorpool.admission.calendars import commit_changes
from motorpool.admission.journal import apply_requests
from motorpool.admission.ordering import decide_and_retry_returns
from motorpool.defaults import RUN_DATE
from motorpool.functions.dates import Period, last_rental_day
from motorpool.operators.joins import union_by_name
from motorpool.operators.key_filters import bloom_filter_condition
from motorpool.plans import audits, desk, revenue
from motorpool.plans.allocation import allocate
from motorpool.scratch import materialize, scratch_scope
from motorpool.sources import Source, Store, Tables, open_store

# Maps each output table to the step that writes it and a predicate for rows that need attention.
_OUTPUTS = {
    "last_allocation": ("allocate", "plate IS NULL"),
    "rule_scorecard": ("audit", "n_any > 0"),
    "overdue_returns": ("audit", "true"),
    "revenue_month_to_date": ("publish", "revenue < 0"),
    "location_revenue": ("publish", "revenue < 0"),
    "top_locations": ("publish", "revenue < 0"),
}

# A step's output: (rows to append, tables to overwrite), both keyed by table name.
_Changes = tuple[dict[str, DataFrame], dict[str, DataFrame]]


def nightly_close(
    spark: SparkSession,
    source: Source,
    store_dir: str | None = None,
    today: date = RUN_DATE,
) -> DataFrame:
    """Close the day before ``today``: admit and settle, allocate, audit and publish.

    Requests of all kinds are processed in arrival order. A return that arrived before its handover
    is then retried once.

    Each step is one commit to the store. A restarted run skips completed steps and produces the
    same tables. If new requests have arrived, all steps run again.

    Returns one row per ``step`` and ``subject``, with the number of stored rows and how many of
    them need attention: rejected requests, unassigned bookings, locations with rule violations,
    overdue cars and negative revenue.
    """
    store = open_store(spark, source, store_dir)
    apply_requests(
        store, store.requests, policy=Policy(today), decide=decide_and_retry_returns
    )
    n_processed = store.journal.count()
    for name, step in (
        ("allocate", _allocate),
        ("audit", _audit),
        ("publish", _publish),
    ):
        job = f"close of {today}: {name}"
        if not store.has_done(job, n_processed):
            with scratch_scope(spark):
                commit_changes(store, *step(store, today), job=job, batch=n_processed)
    return _build_overview(store)


def _allocate(store: Store, today: date) -> _Changes:
    allocations = materialize(allocate(store).select("bid", "plate"))
    return {"assigns": allocations.where("plate IS NOT NULL")}, {
        "last_allocation": allocations
    }


def _audit(store: Store, today: date) -> _Changes:
    return {}, {
        "rule_scorecard": audits.rule_scorecard(store.spark, store),
        "overdue_returns": desk.overdue_returns(store.spark, store, today),
    }


def _publish(store: Store, today: date) -> _Changes:
    business_date = today - timedelta(days=1)
    month_to_date = Period(business_date.replace(day=1), business_date)
    tables = _prune_assigns_to_period(month_to_date, store)
    return {}, {
        "revenue_month_to_date": revenue.compute_revenue(
            store.spark, tables, [month_to_date]
        ),
        "location_revenue": revenue.revenue_per_location(
            store.spark, tables, month_to_date
        ),
        "top_locations": revenue.top_n_location(
            store.spark, tables, period=month_to_date
        ),
    }


def _prune_assigns_to_period(period: Period, tables: Tables) -> Tables:
    """Prune assignments with no revenue in ``period`` to avoid shuffling them.

    Uses a Bloom filter, so some false positives may remain.
    """
    period_tables = tables.near(period)
    bookings = period_tables.bookings.where(period.touches("sdate", last_rental_day()))
    hires = period_tables.hires.where(period.touches("fromdate", "todate"))
    may_have_revenue = bloom_filter_condition(
        tables.assigns, union_by_name(rows.select("bid") for rows in (bookings, hires))
    )
    return tables.replacing(assigns=tables.assigns.where(may_have_revenue))


def _build_overview(store: Store) -> DataFrame:
    requests = store.journal.selectExpr(
        "IF(kind = 'return_car', 'settle', 'admit') AS step",
        "kind AS subject",
        "reason IS NOT NULL AS flagged",
    )
    count_exprs = [
        F.count("*").alias("n_rows"),
        F.count_if("flagged").alias("n_flagged"),
    ]
    summaries = [requests.groupBy("step", "subject").agg(*count_exprs)]
    for table, (step, flag_condition) in _OUTPUTS.items():
        totals = (
            store[table].selectExpr(f"{flag_condition} AS flagged").agg(*count_exprs)
        )
        summaries.append(
            totals.selectExpr(f"'{step}' AS step", f"'{table}' AS subject", "*")
        )
    return union_by_name(summaries).orderBy("step", "subject")
