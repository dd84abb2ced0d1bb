"""Car and driver reservation calendars, persisted in the store and maintained incrementally.

Without them, each batch would have to join all assignments to all bookings to find when its cars
are reserved. A calendar is partitioned by month and sorted by owner, so a batch reads only the
months it needs, and commits its new reservations together with its verdicts. Allocation and
housekeeping do the same for the reservations they create, move or release.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from typing import Any, NamedTuple

from pyspark.sql import DataFrame

from motorpool.admission.batch import Batch, AdmissionResult
from motorpool.operators.joins import union_by_name
from motorpool.rentals import car_spans, driver_spans
from motorpool.scratch import materialize, scratch_scope
from motorpool.sources import Patch, Store, Tables


class Calendar(NamedTuple):
    """A derived table with one row per booking (``bid``) and the span its ``owner`` is reserved for.

    Attributes:
        kind: The request kind that creates reservations in this calendar.
        sources: The tables that ``spans`` joins on the booking id to derive the calendar.
    """

    name: str
    kind: str
    owner: str
    sources: tuple[str, ...]
    spans: Callable[[Tables], DataFrame]

    def rows(self, tables: Tables) -> DataFrame:
        return self.spans(tables).select(self.owner, "first_day", "last_day", "bid")


CAR_CALENDAR = Calendar(
    "car_calendar", "assigns", "plate", ("assigns", "bookings"), car_spans
)
DRIVER_CALENDAR = Calendar("driver_calendar", "hires", "eid", ("hires",), driver_spans)


def refresh_calendars(store: Store, kinds: Collection[str] | None = None) -> None:
    """Rebuild any stale calendars required by the given request kinds.

    Admission and :func:`commit_changes` then keep them up to date. Any other change to their source
    tables, such as a bulk load, invalidates them until this is called again.
    """
    required = [
        calendar
        for calendar in (CAR_CALENDAR, DRIVER_CALENDAR)
        if kinds is None or calendar.kind in kinds
    ]
    if stale := [
        calendar for calendar in required if not store.is_current(calendar.name)
    ]:
        store.commit(
            replace={calendar.name: calendar.rows(store) for calendar in stale},
            by_month=[calendar.name for calendar in stale],
            derived={calendar.name: calendar.sources for calendar in stale},
        )


def get_up_to_date_calendars(store: Store) -> frozenset[str]:
    return frozenset(
        calendar.name
        for calendar in (CAR_CALENDAR, DRIVER_CALENDAR)
        if store.is_current(calendar.name)
    )


def get_car_reservations(tables: Tables, with_end_day: bool = False) -> DataFrame:
    """Return car reservations, reading the stored calendar if it is up to date to avoid a join.

    Args:
        with_end_day: Also count the day the car is returned as reserved.
    """
    spans = (
        tables[CAR_CALENDAR.name]
        if tables.is_current(CAR_CALENDAR.name)
        else CAR_CALENDAR.rows(tables)
    )
    return (
        spans.withColumn("last_day", spans["last_day"] + 1) if with_end_day else spans
    )


def commit_changes(
    store: Store,
    append: Mapping[str, DataFrame] | None = None,
    replace: Mapping[str, DataFrame] | None = None,
    patch: Mapping[str, Patch] | None = None,
    **options: Any,
) -> None:
    """Like :meth:`Store.commit`, but also update the calendars in the same commit.

    Only the entries for changed bookings are recomputed. A stale calendar stays stale, and
    overwriting a source table invalidates its calendar.
    """
    append, patch, derived = dict(append or {}), dict(patch or {}), {}
    with scratch_scope(store.spark):
        for calendar in (CAR_CALENDAR, DRIVER_CALENDAR):
            changed_sources = {*append, *patch}.intersection(calendar.sources)
            replaced_sources = set(replace or ()).intersection(calendar.sources)
            if (
                replaced_sources
                or not changed_sources
                or not store.is_current(calendar.name)
            ):
                continue
            entries = materialize(
                _recompute_changed_entries(calendar, store, append, patch)
            )
            if patched_bids := [
                patch[name].keys.select("bid")
                for name in changed_sources
                if name in patch
            ]:
                patch[calendar.name] = Patch.removing(
                    materialize(union_by_name(patched_bids).distinct()), entries
                )
            else:
                append[calendar.name] = entries
            derived[calendar.name] = calendar.sources
        store.commit(append, replace, patch=patch, derived=derived, **options)


def _recompute_changed_entries(
    calendar: Calendar,
    store: Store,
    append: Mapping[str, DataFrame],
    patch: Mapping[str, Patch],
) -> DataFrame:
    """Recompute the calendar entries for bookings with an inserted or updated row in any source."""
    updated_sources = {name: store[name] for name in calendar.sources}
    changed_dfs = []
    for name in calendar.sources:
        if name in patch:
            existing_df = store[name].join(patch[name].keys, "bid", "left_semi")
            changed_dfs.append(patch[name].apply(existing_df))
            updated_sources[name] = patch[name].apply(store[name])
        elif name in append:
            changed_dfs.append(append[name])
            updated_sources[name] = union_by_name([store[name], append[name]])
    changed_bids = materialize(union_by_name(df.select("bid") for df in changed_dfs))
    if changed_bids.isEmpty():
        return calendar.rows(Tables(store.spark))
    filtered_sources = {
        name: df.join(changed_bids, "bid", "left_semi")
        for name, df in updated_sources.items()
    }
    return calendar.rows(store.replacing(**filtered_sources))


def build_calendar_entries(
    batch: Batch, result: AdmissionResult, tables: Tables
) -> dict[Calendar, DataFrame]:
    """Derive new entries for the batch's calendars from the rows that ``result`` adds to ``tables``.

    A new booking can also create an entry, by supplying the dates for an orphaned assignment.
    """
    entries = {}
    for calendar in (CAR_CALENDAR, DRIVER_CALENDAR):
        changed_sources = [name for name in calendar.sources if name in result.added]
        if calendar.name not in batch.calendars or not changed_sources:
            continue
        lookups = batch.named_in(tables, *changed_sources)
        entry_dfs = []
        for name in changed_sources:
            added_df = result.added[name].drop("seq")
            entry_dfs.append(calendar.rows(lookups.replacing(**{name: added_df})))
            lookups = lookups.replacing(
                **{name: union_by_name([lookups[name], added_df])}
            )
        entries[calendar] = union_by_name(entry_dfs)
    return entries
