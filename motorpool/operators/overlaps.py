"""Spans of one resource that share a day.

A self-join on the resource would compare every two of its spans. These operators join on
calendar pages instead, and only :func:`overlapping_pairs`, whose result they are, forms pairs.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motorpool.operators.calendars import (
    filter_conflicting_groups,
    page_sql,
    split_into_pages,
    materialize_with_start_pages,
)
from motorpool.operators.key_filters import bloom_filter_condition
from motorpool.scratch import materialize
from motorpool.session import shuffle_partitions

# A page with more spans than this is paired up by several tasks.
_SPANS_PER_SHARD = 512

_IS_START_PAGE = f"page = {page_sql('first_day')}"


def _filter_conflicting_pages(
    spans: DataFrame, resource: str, id_: str, start_pages: Collection[int] | None
) -> DataFrame:
    """The pieces of spans on pages where some day is taken twice, which few pages are."""
    spans = spans.select(id_, resource, "first_day", "last_day")
    if start_pages is None:
        spans, start_pages = materialize_with_start_pages(spans)
    return materialize(
        filter_conflicting_groups(
            split_into_pages(spans, start_pages), [resource, "page"]
        )
    )


def count_overlaps(
    spans: DataFrame,
    resource: str,
    id_: str,
    start_pages: Collection[int] | None = None,
) -> DataFrame:
    """The spans that overlap others, with ``n_overlaps`` and the lowest id, ``first_overlap``.

    Spans with the same days on a page are summed up as one shape, and only shapes are compared.
    A page has at most 528 of them. Each span then reads its answer off its own shape, so its
    cost does not depend on how many others it overlaps.

    Args:
        start_pages: Pages that include the start of every span. Without them, the spans are first
            written out to find those.
    """
    on = [resource, "page"]
    pieces = _filter_conflicting_pages(spans, resource, id_, start_pages)
    shapes = pieces.groupBy(*on, "mask").agg(
        F.count("*").alias("n_spans"),
        F.expr(f"count_if({_IS_START_PAGE}) AS n_starting"),
        F.min(id_).alias("lowest"),
    )
    pages = shapes.groupBy(*on).agg(
        F.expr("collect_list(struct(mask, n_spans, n_starting, lowest)) AS shapes")
    )
    clashing = (
        pages.selectExpr(*on, "shapes", "explode(shapes.mask) AS own_mask")
        .selectExpr(*on, "own_mask", "inline(shapes)")
        .where("mask & own_mask != 0 AND (mask != own_mask OR n_spans > 1)")
        .groupBy(*on, "own_mask")
        .agg(
            F.expr("sum(n_spans - int(mask = own_mask)) AS n_others"),
            F.sum("n_starting").alias("n_starting"),
            F.expr("min(lowest) FILTER (WHERE mask = own_mask) AS lowest_alike"),
            F.expr("min(lowest) FILTER (WHERE mask != own_mask) AS lowest_other"),
        )
        .withColumnRenamed("own_mask", "mask")
    )
    # Two spans are counted on the page where the later one starts. The lowest span of a shape
    # cannot learn a partner from that shape, so the others of the shape report themselves to it.
    counted = f"IF({_IS_START_PAGE}, n_others, n_starting)"
    partner = f"least(lowest_other, nullif(lowest_alike, {id_}))"
    findings = pieces.join(clashing, [*on, "mask"]).selectExpr(
        resource,
        f"""stack(2,
            {id_}, first_day, last_day, {counted}, {partner},
            nullif(lowest_alike, {id_}), NULL, NULL, 0L, {id_}
        ) AS ({id_}, first_day, last_day, n, partner)""",
    )
    return (
        findings.where(f"{id_} IS NOT NULL")
        .groupBy(id_, resource)
        .agg(
            F.max("first_day").alias("first_day"),
            F.max("last_day").alias("last_day"),
            F.sum("n").alias("n_overlaps"),
            F.min("partner").alias("first_overlap"),
        )
    )


def find_overlapping_pairs(
    spans: DataFrame,
    resource: str,
    id_: str,
    start_pages: Collection[int] | None = None,
) -> DataFrame:
    """Each two overlapping spans once, as ``low_id``, ``high_id`` and the span they share.

    A span is only compared with those on the page where it starts. A page is short, so a fixed
    share of the comparisons are hits and the work follows the size of the result. Crowded
    pages are salted into shards.
    """
    pieces = _filter_conflicting_pages(spans, resource, id_, start_pages).withColumn(
        "n_shards", F.expr(f"ceil(n_contenders / {_SPANS_PER_SHARD})")
    )
    running = pieces.selectExpr(
        resource,
        "page",
        f"pmod(xxhash64({id_}), n_shards) AS shard",
        f"{id_} AS other_id",
        "first_day AS other_first",
        "last_day AS other_last",
    )
    starting = pieces.where(_IS_START_PAGE).withColumn(
        "shard", F.expr("explode(sequence(0L, n_shards - 1))")
    )
    # The pairs can far outnumber the spans, so the input's size must neither merge partitions nor
    # earn a broadcast.
    shard = [resource, "page", "shard"]
    starting = starting.repartition(shuffle_partitions(spans.sparkSession), *shard)
    pairs = starting.join(running.hint("merge"), shard).where(
        f"""first_day <= other_last
        AND (other_first < first_day OR other_first = first_day AND other_id < {id_})"""
    )
    return pairs.selectExpr(
        f"least({id_}, other_id) AS low_id",
        f"greatest({id_}, other_id) AS high_id",
        resource,
        "first_day",
        "least(last_day, other_last) AS last_day",
    )


def find_blocking_spans(
    wanted: DataFrame,
    held: DataFrame,
    resource: str,
    order: str,
    start_pages: Collection[int],
    sift: bool = False,
) -> DataFrame:
    """For each wanted span that overlaps held ones, the lowest and highest ``order`` among those.

    Both sides have the column ``order``, which must be unique among the wanted spans. The result
    has that column, ``blocker`` and ``last_blocker``. Held spans are summed up as shapes first.

    Args:
        start_pages: The pages on which the spans of either side start.
        sift: Drop most held spans on unwanted pages before the shuffle. That reads ``wanted`` twice
            more, and pays off if very many are held.
    """
    on = [resource, "page"]
    span = [order, resource, "first_day", "last_day"]
    asked, taken = (
        split_into_pages(spans.select(span), start_pages) for spans in (wanted, held)
    )
    if sift:
        taken = taken.where(bloom_filter_condition(taken, asked.select(on)))
    shapes = taken.groupBy(*on, F.col("mask").alias("shape")).agg(
        F.min(order).alias("low"), F.max(order).alias("high")
    )
    hits = asked.join(shapes, on).where("mask & shape != 0")
    return hits.groupBy(order).agg(
        F.expr("min(low) blocker"), F.expr("max(high) last_blocker")
    )
