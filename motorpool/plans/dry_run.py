"""Dry-run validation of candidate rows, without making or persisting admission decisions."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motorpool.admission.screening import join_lookup
from motorpool.filesystem import escape_glob
from motorpool.operators.calendars import (
    with_booked_span,
    with_span,
    materialize_with_start_pages,
)
from motorpool.operators.joins import union_by_name, skew_safe_semi_join
from motorpool.operators.overlaps import find_blocking_spans
from motorpool.rentals import car_spans, driver_spans
from motorpool.schema import TABLES, ddl
from motorpool.scratch import scratch_scope
from motorpool.session import run_concurrently
from motorpool.sources import Source, Tables, open_tables
from motorpool.sources.requests import each_once, with_parsed_dates
from motorpool.sources.tables import empty_table


def dry_run_requests(
    spark: SparkSession, source: Source, candidates_dir: str | None = None
) -> DataFrame:
    """List every rule that each proposed assignment, handover or hire would violate.

    Args:
        candidates_dir: Directory of Parquet requests to validate instead of the source's feed.
    """
    tables = open_tables(spark, source)
    if candidates_dir is None:
        return broken_rules(tables.requests, tables)
    candidates = spark.read.schema(ddl("requests")).parquet(escape_glob(candidates_dir))
    return broken_rules(candidates, tables)


def broken_rules(candidates: DataFrame, tables: Tables) -> DataFrame:
    """Return ``seq, kind, bid`` and the sorted ``broken_rules`` names for each candidate.

    Candidates follow the requests schema; missing columns are treated as null. Unlike admission,
    this validates each candidate independently against the stored rows and reports all
    violations instead of stopping at the first.
    """
    spark = tables.spark
    requests = union_by_name(
        [candidates, empty_table(spark, "requests").drop(*candidates.columns)]
    )
    with scratch_scope(spark) as retain:
        validators = (_validate_assigns, _validate_handovers, _validate_hires)
        return retain(
            union_by_name(
                run_concurrently(
                    spark, [partial(fn, requests, tables) for fn in validators]
                )
            )
        )


def _validate_assigns(requests: DataFrame, tables: Tables) -> DataFrame:
    joined = _join_stored_rows(requests, "assigns", tables, "bookings", "car_details")
    spans = with_booked_span(joined, prefix="bookings_")
    same_model = (
        "car_details_brand = bookings_brand AND car_details_model = bookings_model"
    )
    rules = {
        "duplicate": "assigns_bid IS NOT NULL",
        "car_model": f"({same_model}) IS NOT TRUE",
        "car_location": "(car_details_zip = bookings_zip) IS NOT TRUE",
        "car_clash": "blocker IS NOT NULL",
    }
    return _report_broken_rules(
        _with_blockers(spans, car_spans(tables), "plate"), rules
    )


def _validate_handovers(requests: DataFrame, tables: Tables) -> DataFrame:
    joined = _join_stored_rows(
        requests, "handover", tables, "assigns", "bookings", "employees"
    )
    rules = {
        "duplicate": "handover_bid IS NOT NULL",
        "unassigned": "assigns_bid IS NULL",
        "employee_location": "(employees_zip = bookings_zip) IS NOT TRUE",
    }
    return _report_broken_rules(joined, rules)


def _validate_hires(requests: DataFrame, tables: Tables) -> DataFrame:
    joined = _join_stored_rows(
        requests, "hires", tables, "assigns", "bookings", "drivers"
    )
    spans = with_span(joined, "fromdate", "todate")
    in_range = "fromdate >= bookings_sdate AND datediff(todate, bookings_sdate) <= bookings_days"
    rules = {
        "duplicate": "hires_bid IS NOT NULL",
        "unassigned": "assigns_bid IS NULL",
        "unknown_driver": "drivers_eid IS NULL",
        "no_card": "ccnum IS NULL",
        "bad_dates": "(fromdate <= todate) IS NOT TRUE",
        "outside_booking": f"fromdate <= todate AND ({in_range}) IS NOT TRUE",
        "driver_clash": "blocker != bid OR last_blocker != bid",
    }
    return _report_broken_rules(
        _with_blockers(spans, driver_spans(tables), "eid"), rules
    )


def _join_stored_rows(
    requests: DataFrame, kind: str, tables: Tables, *lookup_names: str
) -> DataFrame:
    """Deduplicate requests of one kind and join them to their target table and lookup tables."""
    df = with_parsed_dates(each_once(requests, [kind]))
    for name in (kind, *lookup_names):
        lookup = tables[name].drop("email", "ccnum", "ename", "color", "pdvl")
        df = join_lookup(df, lookup, TABLES[name].key, name)
    return df


def _with_blockers(
    requested: DataFrame, stored: DataFrame, resource_col: str
) -> DataFrame:
    """Add the min and max booking IDs that overlap each requested span on the same resource."""
    requested, requested_pages = materialize_with_start_pages(requested)
    stored = stored.selectExpr("bid AS seq", resource_col, "first_day", "last_day")
    stored, stored_pages = materialize_with_start_pages(
        skew_safe_semi_join(stored, requested, [resource_col])
    )
    blockers = find_blocking_spans(
        requested, stored, resource_col, "seq", requested_pages | stored_pages
    )
    return requested.join(blockers, "seq", "left")


def _report_broken_rules(df: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    violations = [F.when(F.expr(rules[name]), name) for name in sorted(rules)]
    return df.select(
        "seq", "kind", "bid", F.array_compact(F.array(violations)).alias("broken_rules")
    )
