"""First-come, first-served conflict resolution for requests that claim multiple resources.

A *claim* is a row ``(seq, resource, mask)``: request ``seq`` requires the parts of ``resource``
encoded by the bits of ``mask``, such as a key or some days of a calendar page. In ``seq`` order,
a request is accepted unless an earlier accepted request holds one of its parts. A rejected
request holds nothing, so an outcome can depend on a chain of earlier outcomes and cannot be
computed with a single join.

A claim with a zero mask is a *dependency*: its request is rejected unless an earlier accepted
request holds the resource.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator, Sequence
from itertools import count, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motorpool.operators.calendars import split_into_pages
from motorpool.operators.groups import for_each_group, with_lane_and_chunk
from motorpool.operators.joins import join_summary, union_by_name
from motorpool.scratch import materialize, measure
from motorpool.session import task_rows

# A pass that leaves more than this fraction of claims unresolved has stalled on long chains.
_STALL_THRESHOLD = 0.75


def build_key_claims(df: DataFrame, table: str, key_cols: Sequence[str]) -> DataFrame:
    """Build a claim for each row on its ``key_cols`` value in ``table``."""
    resource_sql = (
        f"concat('{table}', to_json(struct({', '.join(key_cols)}))) AS resource"
    )
    return df.selectExpr("seq", resource_sql, "1L AS mask")


def build_key_dependencies(
    df: DataFrame, table: str, key_cols: Sequence[str]
) -> DataFrame:
    """Build a dependency for each row on an earlier request inserting its key into ``table``."""
    return build_key_claims(df, table, key_cols).withColumn("mask", F.expr("0L"))


def build_day_claims(
    spans: DataFrame, owner_col: str, start_pages: Collection[int]
) -> DataFrame:
    """Build claims on each span's days in the calendar identified by ``owner_col``."""
    resource_sql = f"concat(page, ' of ', {owner_col}) AS resource"
    return split_into_pages(spans, start_pages).selectExpr("seq", resource_sql, "mask")


def find_rejected_requests(claims: DataFrame) -> DataFrame:
    """Return the ``seq`` of every rejected request, exactly as sequential processing would.

    Most claims have no conflict and are filtered out first. While too many remain for one task,
    each pass accepts the requests with no earlier conflict and removes them along with every
    request they block, which resolves a hot resource in one pass. Once that stalls on long
    conflict chains, the remaining requests are partitioned into independent lanes and replayed
    one chunk at a time. No task receives much more than ``spark.motorpool.taskRows`` claims.
    """
    max_task_rows = task_rows(claims.sparkSession)
    rejected_dfs, chunks = [], None
    pending, n_pending = _filter_conflicting_claims(claims)
    while n_pending > max_task_rows:
        if chunks is None:
            resolved = accepted = materialize(_find_unblocked_claims(pending))
        else:
            resolved = pending.join(next(chunks), "seq")
            rejected_dfs.append(
                materialize(
                    for_each_group(
                        resolved, ["lane"], _resolve_sequentially, "seq bigint"
                    )
                )
            )
            accepted = materialize(resolved.join(rejected_dfs[-1], "seq", "left_anti"))
        remaining = pending.join(resolved, "seq", "left_anti")
        active_claims = union_by_name(
            [remaining, accepted.selectExpr("*", "true AS won")]
        ).where("mask != 0")
        resource_state = active_claims.groupBy("resource").agg(
            F.expr("bit_or(mask) FILTER (WHERE won) AS held"),
            F.expr("min(seq) FILTER (WHERE won) AS held_since"),
            F.min("seq").alias("claimed_since"),
        )
        remaining = join_summary(remaining, resource_state, "resource", "left")
        blocked = remaining.where(
            "mask & held != 0 OR mask = 0 AND (claimed_since < seq) IS NOT TRUE"
        )
        rejected_dfs.append(materialize(blocked.select("seq").distinct()))
        unsatisfied = remaining.where("mask != 0 OR (held_since < seq) IS NOT TRUE")
        n_previous, (pending, n_pending) = n_pending, _filter_conflicting_claims(
            unsatisfied.join(rejected_dfs[-1], "seq", "left_anti")
        )
        if chunks is None and n_pending > _STALL_THRESHOLD * n_previous:
            chunks = _iter_chunks(pending)
    return union_by_name(
        [
            *rejected_dfs,
            pending.groupBy().applyInArrow(_resolve_sequentially, "seq bigint"),
        ]
    )


def _filter_conflicting_claims(claims: DataFrame) -> tuple[DataFrame, int]:
    """Return the claims on resources with a dependency or overlapping masks, and their count."""
    conflict_sql = (
        "min(mask) = 0 OR sum(bit_count(mask)) > bit_count(bit_or(mask)) AS in_doubt"
    )
    resources = claims.groupBy("resource").agg(F.expr(conflict_sql)).where("in_doubt")
    conflicting = join_summary(claims, resources, "resource").select(
        "seq", "resource", "mask"
    )
    return measure(conflicting, F.count("*"))


def _find_unblocked_claims(claims: DataFrame) -> DataFrame:
    """Return the claims of requests with no dependencies and no earlier conflicting claim."""
    earliest_claims = claims.groupBy("resource", "mask").agg(F.min("seq"))
    earliest_claims = earliest_claims.toDF("rival_resource", "rival_mask", "rival_seq")
    has_earlier_conflict = F.expr(
        "resource = rival_resource AND mask & rival_mask != 0 AND rival_seq < seq"
    )
    blocked = claims.join(earliest_claims, has_earlier_conflict, "left_semi").union(
        claims.where("mask = 0")
    )
    return claims.join(blocked.select("seq"), "seq", "left_anti")


def _iter_chunks(claims: DataFrame) -> Iterator[DataFrame]:
    """Yield the ``seq`` and ``lane`` of the requests in each successive chunk, across all lanes."""
    chunked_claims = with_lane_and_chunk(claims)
    for chunk in count():
        yield chunked_claims.where(f"chunk = {chunk}").select("seq", "lane").distinct()


def _resolve_sequentially(claims: pa.Table) -> pa.Table:
    """Return the rejected requests, assuming nothing outside ``claims`` can block a request."""
    claims = claims.sort_by("seq")
    rows = zip(*(claims[name].to_pylist() for name in ("seq", "resource", "mask")))
    held_masks: dict[str, int] = {}
    rejected = []
    for seq, request_rows in groupby(rows, key=itemgetter(0)):
        requested = [(resource, mask) for _, resource, mask in request_rows]
        if any(
            held_masks.get(name, 0) & mask if mask else name not in held_masks
            for name, mask in requested
        ):
            rejected.append(seq)
        else:
            for resource, mask in requested:
                held_masks[resource] = held_masks.get(resource, 0) | mask
    return pa.table({"seq": pa.array(rejected, pa.int64())})
