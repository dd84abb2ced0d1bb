"""Apply requests to a store idempotently."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motorpool.admission.batch import (
    Batch,
    Decider,
    Policy,
    AdmissionResult,
    fits_small_batch,
)
from motorpool.admission.calendars import (
    Calendar,
    get_up_to_date_calendars,
    build_calendar_entries,
)
from motorpool.admission.ordering import decide_in_order
from motorpool.operators.joins import in_range_of, skew_safe_semi_join
from motorpool.schema import REQUEST_KINDS, TABLES
from motorpool.scratch import materialize, measure, scratch_scope
from motorpool.sources import Store, Tables
from motorpool.sources.requests import each_once, each_once_in_bulk, with_parsed_dates

_TEXT_KEYS = ("email", "plate", "brand", "model")


def apply_requests(
    store: Store,
    requests: DataFrame,
    kinds: Collection[str] | None = None,
    policy: Policy | None = None,
    decide: Decider = decide_in_order,
) -> None:
    """Accept or reject the requests that ``store`` has not processed yet, and commit the results.

    Accepted rows, the ``quarantine`` of rejected requests and the ``journal`` of all requests are
    committed together. The journal is also used to detect reruns and duplicate deliveries.

    Args:
        kinds: Process only these kinds. By default all are processed and unknown ones are rejected.
    """
    with scratch_scope(store.spark):
        is_known_kind = F.col("kind").isin(*REQUEST_KINDS)
        new_requests = _filter_new_requests(store, requests, kinds)
        text_keys = F.concat_ws(
            "", *(name for name in _TEXT_KEYS if name in new_requests.columns)
        )
        (
            batch_df,
            num_requests,
            key_bytes,
            *bid_bounds,
            batch_kinds,
            has_unknown_kinds,
        ) = measure(
            new_requests,
            F.count("*"),
            F.sum(F.octet_length(text_keys)),
            *(
                agg_func("bid" if "bid" in new_requests.columns else F.lit(0))
                for agg_func in (F.min, F.max)
            ),
            F.collect_set(F.when(is_known_kind, F.col("kind"))),
            F.bool_or(~is_known_kind),
        )
        results, calendar_entries = [], {}
        if batch_kinds:
            batch_stats = (
                num_requests,
                key_bytes,
                tuple(bid_bounds),
                frozenset(batch_kinds),
            )
            batch = Batch(
                batch_df,
                *batch_stats,
                policy or Policy(),
                get_up_to_date_calendars(store),
            )
            results.append(decide(batch, store))
            calendar_entries = build_calendar_entries(batch, results[0], store)
        if has_unknown_kinds:
            unknown_df = batch_df.where(~is_known_kind)
            results.append(
                AdmissionResult(
                    unknown_df.selectExpr("seq", "'unknown kind' AS reason")
                )
            )
        if results:
            _commit(
                store,
                batch_df,
                num_requests,
                AdmissionResult.of_all(results),
                calendar_entries,
            )


def _filter_new_requests(
    store: Store, requests: DataFrame, kinds: Collection[str] | None
) -> DataFrame:
    deduplicated_df = (
        each_once if fits_small_batch(requests.count()) else each_once_in_bulk
    )(requests, kinds)
    if not store.holds("journal") and store.journal.isEmpty():
        return deduplicated_df
    # With the journal on the left of the semi join, Spark can broadcast a small batch instead of
    # shuffling the journal.
    processed_df = skew_safe_semi_join(
        store.journal.where(in_range_of(requests, "seq")), requests, ["seq"]
    )
    return deduplicated_df.join(processed_df, "seq", "left_anti")


def _commit(
    store: Store,
    requests: DataFrame,
    num_requests: int,
    result: AdmissionResult,
    entries: dict[Calendar, DataFrame],
) -> None:
    """Commit the result, sorting files by key so that later batches' range filters skip most of them."""
    decided_df = requests.join(result.verdicts, "seq")
    journal_df = decided_df.sortWithinPartitions("seq")
    if not fits_small_batch(num_requests):
        # Materialize so that writing the quarantine does not shuffle all requests again.
        decided_df = journal_df = materialize(journal_df)
    added = {
        name: df.drop("seq").sortWithinPartitions(*TABLES[name].key)
        for name, df in result.added.items()
    }
    store.commit(
        append={
            **added,
            **{calendar.name: df for calendar, df in entries.items()},
            "journal": journal_df,
            "quarantine": decided_df.where("reason IS NOT NULL").select(
                *requests.columns, "reason"
            ),
        },
        patch=result.patches(),
        derived={calendar.name: calendar.sources for calendar in entries},
    )


def verdicts(tables: Tables, kinds: Collection[str] | None = None) -> DataFrame:
    """Return journal entries with parsed dates and an ``accepted`` flag, optionally filtered by kind."""
    entries = tables.journal
    if kinds is not None:
        entries = entries.where(F.col("kind").isin(*kinds))
    return with_parsed_dates(entries).withColumn("accepted", F.isnull("reason"))
