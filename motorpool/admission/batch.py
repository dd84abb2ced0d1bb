"""Input and result types for request admission."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motorpool.functions.ranges import Range, covering_ranges, overlaps_ranges_sql
from motorpool.operators.joins import in_list, union_by_name, skew_safe_semi_join
from motorpool.operators.key_filters import bloom_filter_condition
from motorpool.schema import REQUEST_KINDS, TABLES, Table
from motorpool.sources import Patch, Tables
from motorpool.sources.requests import filter_by_kind, with_parsed_dates
from motorpool.sources.tables import empty_table

# Sentinel ``seq`` that orders stored rows before all requests.
MIN_SEQ = -(2**63)

# Limits on request count and total string key size for broadcasting a batch's keys.
_MAX_BROADCAST_KEYS = 1_000_000
_MAX_BROADCAST_BYTES = 32 << 20

# These keys are not correlated with time, so range filters on them prune nothing. They are pushed
# down as IN lists instead, if the request count and total string key size are within these limits.
_IN_LIST_KEYS = ("email", "plate", "eid")
_MAX_LISTED_KEYS = 1000
_MAX_IN_LIST_BYTES = 64 << 10


def fits_small_batch(num_requests: int) -> bool:
    """Return whether the request count is within the broadcast limit."""
    return num_requests <= _MAX_BROADCAST_KEYS


@dataclass(frozen=True)
class Policy:
    """Settings that affect admission verdicts.

    Attributes:
        today: The latest valid date of birth.
        card_override: Settle a return on the card presented at the desk, if there is one.
    """

    today: date = field(default_factory=date.today)
    card_override: bool = False


@dataclass(frozen=True)
class Batch:
    """A batch of requests to process, deduplicated by ``seq``.

    Attributes:
        size: The number of requests.
        key_bytes: The total size of all string keys, in bytes.
        bids: The minimum and maximum ``bid`` in the batch.
        kinds: The recognised request kinds in the batch.
        calendars: The names of the stored calendars that are up to date.
    """

    requests: DataFrame
    size: int
    key_bytes: int
    bids: tuple[int | None, int | None]
    kinds: frozenset[str]
    policy: Policy
    calendars: frozenset[str] = frozenset()

    @property
    def is_small(self) -> bool:
        return fits_small_batch(self.size) and self.key_bytes <= _MAX_BROADCAST_BYTES

    @cached_property
    def _key_lists(self) -> dict[str, list]:
        columns = [name for name in _IN_LIST_KEYS if name in self.requests.columns]
        if self.size > _MAX_LISTED_KEYS or self.key_bytes > _MAX_IN_LIST_BYTES:
            return {}
        return dict(
            zip(columns, self.requests.agg(*map(F.collect_set, columns)).first())
        )

    @cached_property
    def bid_ranges(self) -> list[Range]:
        """Ranges covering the booking ids, split so one old id does not force a scan of all newer ones."""
        if "bid" not in self.requests.columns or self.bids[0] is None:
            return []
        if not self.is_small:
            return [self.bids]
        bids = self.requests.select("bid").dropna().toArrow()["bid"].to_numpy()
        return covering_ranges(bids, bids)

    @cached_property
    def _bid_filters(self) -> dict[tuple[str, ...], Column]:
        return {}

    def sifted(self, stored_df: DataFrame, *kinds: str) -> DataFrame:
        """Bloom-filter stored rows by the ``bid`` values in requests of ``kinds``, allowing false positives."""
        cache_key = (dict(stored_df.dtypes)["bid"], *kinds)
        if cache_key not in self._bid_filters:
            request_bids = filter_by_kind(self.requests, *kinds).select("bid")
            self._bid_filters[cache_key] = bloom_filter_condition(
                stored_df, request_bids
            )
        return stored_df.where(self._bid_filters[cache_key])

    def rows(self, kind: str) -> DataFrame:
        """Return ``seq`` and the typed columns for requests of the given kind."""
        requests = self.requests
        if kind not in self.kinds:
            requests = empty_table(requests.sparkSession, "requests")
        return with_parsed_dates(filter_by_kind(requests, kind).drop("sent_at", "kind"))

    def named_in(self, tables: Tables, *kinds: str) -> Tables:
        """Return the tables prefiltered for primary key lookups by requests of the given kinds.

        A daily batch is small relative to the stored data, but an outer join would still shuffle
        the stored side. To limit that, a small batch first filters each table by its own keys, and
        a large batch applies a Bloom filter to the tables keyed by ``bid``.
        """
        return _FilteredByKey(tables, self, kinds)

    def matching(self, stored_df: DataFrame, key: list[str], *kinds: str) -> DataFrame:
        """Return the stored rows whose ``key`` matches a request of the given kinds."""
        request_keys = union_by_name(self.rows(kind).select(key) for kind in kinds)
        for column in key:
            if column in _IN_LIST_KEYS and (values := self._key_lists.get(column)):
                # Parquet skips row groups whose statistics or dictionary exclude all these values.
                stored_df = stored_df.where(in_list(column, values))
        if self.is_small:
            return stored_df.join(F.broadcast(request_keys), key, "left_semi")
        return skew_safe_semi_join(stored_df, request_keys, key)


class _FilteredByKey(Tables):
    def __init__(self, tables: Tables, batch: Batch, kinds: Sequence[str]) -> None:
        super().__init__(tables.spark, base=tables)
        self._batch = batch
        self._kinds = sorted(batch.kinds.intersection(kinds))

    def _read(self, name: str) -> DataFrame:
        df = super()._read(name)
        key = list(TABLES[name].key)
        if TABLES[name].unique or not (kinds := self._kinds_with(key)):
            return df
        if key == ["bid"]:
            # Unlike a join, a range filter is pushed down, so the scan skips files of other bookings.
            df = df.where(overlaps_ranges_sql("bid", "bid", self._batch.bid_ranges))
            if not self._batch.is_small:
                return self._batch.sifted(df, *kinds)
        return self._batch.matching(df, key, *kinds) if self._batch.is_small else df

    def _kinds_with(self, key: list[str]) -> list[str]:
        return [kind for kind in self._kinds if set(key) <= set(REQUEST_KINDS[kind])]


@dataclass(frozen=True)
class AdmissionResult:
    """The verdicts and table changes produced by a set of requests.

    Attributes:
        verdicts: One row per request: ``seq``, the ``reason`` if it is rejected, and any additional
            journal columns.
        added: For each table, the accepted rows with the ``seq`` that inserted them.
        histories: For each table with updates or deletes, every row version, with its validity
            interval as the seqs ``since`` and ``until``. A null bound is open-ended.
    """

    verdicts: DataFrame
    added: dict[str, DataFrame] = field(default_factory=dict)
    histories: dict[str, DataFrame] = field(default_factory=dict)

    @classmethod
    def of_all(cls, results: Sequence[AdmissionResult]) -> AdmissionResult:
        """Merge results that cover disjoint requests and change disjoint tables."""
        return cls(
            union_by_name(result.verdicts for result in results),
            {name: df for result in results for name, df in result.added.items()},
            {name: df for result in results for name, df in result.histories.items()},
        )

    def applied_to(self, tables: Tables) -> Tables:
        """Return the tables as downstream steps see them, with changed rows versioned by ``since``."""
        updated_tables = {
            name: union_by_name([tables[name], df.withColumnRenamed("seq", "since")])
            for name, df in self.added.items()
        }
        return tables.replacing(**updated_tables, **self.histories)

    def outcome_of(self, tables: Tables) -> Tables:
        """Return the final state of the tables after the last request."""
        updated_tables = {
            name: union_by_name([tables[name], df.drop("seq")])
            for name, df in self.added.items()
        }
        return tables.replacing(**updated_tables, **self.survivors())

    def survivors(self) -> dict[str, DataFrame]:
        """Return the current rows of each table in ``histories``."""
        return {
            name: history.where("until IS NULL").select(*TABLES[name].columns)
            for name, history in self.histories.items()
        }

    def patches(self) -> dict[str, Patch]:
        """Return the equivalent of :meth:`survivors` as patches to the stored tables."""
        return {
            name: _as_patch(history, TABLES[name])
            for name, history in self.histories.items()
        }


def _as_patch(history: DataFrame, table: Table) -> Patch:
    key = list(table.key)
    was_stored = f"{since_sql(history)} = {MIN_SEQ}L"
    deleted_keys = history.where(f"{was_stored} AND until IS NOT NULL").select(key)
    inserted_df = history.where(f"NOT {was_stored} AND until IS NULL").select(
        *table.columns
    )
    return Patch(
        deleted_keys,
        lambda rows: inserted_df.unionByName(rows.join(deleted_keys, key, "left_anti")),
    )


Decider = Callable[[Batch, Tables], AdmissionResult]


def since_sql(rows: DataFrame) -> str:
    """Return SQL for the seq after which a row exists, defaulting to ``MIN_SEQ`` for stored rows."""
    return f"coalesce(since, {MIN_SEQ}L)" if "since" in rows.columns else f"{MIN_SEQ}L"
