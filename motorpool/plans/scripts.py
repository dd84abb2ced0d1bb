"""Import SQL scripts originally used to load a relational database."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motorpool.operators.joins import union_by_name
from motorpool.operators.ranking import with_position
from motorpool.operators.reconcile import fingerprint
from motorpool.scratch import scratch_scope
from motorpool.sources import Source, Store, open_store
from motorpool.sources.scripts import VALUE_COLUMNS, read_scripts


def import_sql_script(
    spark: SparkSession,
    source: Source,
    scripts: Sequence[str],
    store_dir: str | None = None,
    enqueue: bool = False,
) -> DataFrame:
    """Parse INSERT and CALL statements into typed requests, preserving script order.

    Writes and returns the ``script_requests`` table, where ``pos`` is the statement number.
    A multi-row insert produces one request per row. Unparseable statements are written to
    ``script_quarantine`` with their file, line and reason, and do not fail the import.

    Args:
        scripts: Paths to script files or directories.
        enqueue: Also append the requests to the store's feed for ``replay_request_log``.
            This is idempotent: the same requests from the same files are enqueued only once.
    """
    store = open_store(spark, source, store_dir)
    with scratch_scope(spark):
        parsed = read_scripts(spark, scripts)
        to_replace = {
            "script_requests": parsed.requests,
            "script_quarantine": parsed.unreadable,
        }
        job_id = f"enqueue {fingerprint(parsed.requests)}" if enqueue else None
        should_enqueue = enqueue and not store.has_done(job_id)
        to_append = (
            {"requests": _assign_sequence_numbers(store, parsed.requests)}
            if should_enqueue
            else {}
        )
        store.commit(to_append, to_replace, job_id)
    return store["script_requests"].select("pos", "kind", *VALUE_COLUMNS)


def _assign_sequence_numbers(store: Store, requests: DataFrame) -> DataFrame:
    existing_seqs = union_by_name(
        store[name].select("seq") for name in ("requests", "journal")
    )
    seq = F.col("seq") + (existing_seqs.agg(F.max("seq")).first()[0] or 0)
    numbered = with_position(requests, ["pos", "row"], "seq")
    return numbered.select(seq.alias("seq"), "kind", *VALUE_COLUMNS)
