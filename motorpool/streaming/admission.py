"""Admit requests as they arrive."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from motorpool.admission.batch import Policy
from motorpool.admission.calendars import refresh_calendars
from motorpool.admission.journal import apply_requests, verdicts
from motorpool.schema import TABLES
from motorpool.sources import Store
from motorpool.sources.requests import filter_by_kind
from motorpool.streaming.feeds import for_each_batch


def start_admission_stream(
    requests: DataFrame,
    store: Store,
    kinds: Collection[str] | None = None,
    policy: Policy | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Validate and apply each micro-batch of requests using the same rules as the batch jobs.

    The store already holds all required state: the accepted rows, the car and driver calendars,
    and the journal used to detect duplicate deliveries. None of it is duplicated in streaming
    state, and verdicts do not depend on batch boundaries as long as batches arrive in ascending
    ``seq`` order.
    """
    job = "-".join(["admit", *sorted(kinds or ["all"])])
    if kinds is not None:
        requests = filter_by_kind(requests, *kinds)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        refresh_calendars(store, kinds)
        apply_requests(store, batch_df, kinds, policy)

    return for_each_batch(requests, store, job, process_batch, every)


def get_admitted_rows(store: Store, table: str, kind: str | None = None) -> DataFrame:
    """Return the rows inserted into ``table`` by requests of one kind, with each request's ``seq``.

    Args:
        kind: A request kind that inserts a single row. Defaults to the table name.
    """
    key = list(TABLES[table].key)
    accepted = verdicts(store, [kind or table]).where("accepted").select(*key, "seq")
    return accepted.join(store[table], key)
