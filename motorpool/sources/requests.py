"""Filter, deduplicate and parse the raw feed of change requests."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motorpool.functions.dates import parse_date
from motorpool.operators.key_filters import bloom_filter_condition
from motorpool.schema import DATE_COLUMNS, request_columns
from motorpool.scratch import materialize


def filter_by_kind(requests: DataFrame, *kinds: str) -> DataFrame:
    """Filter requests to the given kinds and select only the columns relevant to them."""
    filtered_df = requests.where(F.col("kind").isin(*kinds))
    return filtered_df.selectExpr("seq", "sent_at", "kind", *request_columns(kinds))


def each_once(requests: DataFrame, kinds: Collection[str] | None = None) -> DataFrame:
    """Deduplicate redelivered requests, optionally filtering to the given kinds.

    Redeliveries are identical in every column. ``distinct`` combines them map-side before the
    shuffle, so a heavily duplicated request does not create a skewed partition.
    """
    return (requests if kinds is None else filter_by_kind(requests, *kinds)).distinct()


def each_once_in_bulk(
    requests: DataFrame, kinds: Collection[str] | None = None
) -> DataFrame:
    """Deduplicate a large feed, shuffling full rows only if their ``seq`` may be duplicated."""
    df = requests if kinds is None else filter_by_kind(requests, *kinds)
    duplicate_keys_df = materialize(
        df.groupBy("seq").count().where("count > 1").select("seq")
    )
    maybe_duplicate = bloom_filter_condition(df, duplicate_keys_df)
    return df.where(~maybe_duplicate).union(each_once(df.where(maybe_duplicate)))


def with_parsed_dates(requests: DataFrame) -> DataFrame:
    """Parse the date columns from strings. Invalid dates become null."""
    parsed_dates = {
        name: parse_date(name) for name in DATE_COLUMNS if name in requests.columns
    }
    return requests.withColumns(parsed_dates) if parsed_dates else requests
