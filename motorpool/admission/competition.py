"""Resolve conflicts between validated requests that claim the same key, car or driver."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motorpool.admission.batch import AdmissionResult
from motorpool.admission.screening import reject_rows
from motorpool.operators.claims import build_key_claims, find_rejected_requests
from motorpool.operators.joins import union_by_name
from motorpool.schema import TABLES, Table
from motorpool.scratch import materialize

_CONFLICT_REASON = "an earlier request took what this one needs"


def accept_first_per_key(df: DataFrame, table: Table) -> AdmissionResult:
    """Accept the earliest valid row per key, for tables where only the primary key can conflict."""
    df = materialize(df.select("seq", *table.columns, "reason"))
    first_seqs = (
        df.where("reason IS NULL").groupBy(*table.key).agg(F.min("seq").alias("seq"))
    )
    flagged_df = df.join(first_seqs.selectExpr("seq", "true AS won"), "seq", "left")
    return _build_result(
        reject_rows(flagged_df, {_CONFLICT_REASON: "won IS NULL"}), table
    )


def accept_first_per_claim(
    df: DataFrame, table: Table, *extra_claims: DataFrame
) -> AdmissionResult:
    """Accept valid rows in order, unless their keys or other claims conflict with an accepted row.

    Args:
        df: One row per request. It is read several times, so pass a materialized DataFrame.
        extra_claims: Resources that the valid rows claim in addition to their keys.
    """
    claims = union_by_name(
        [*_build_key_claims(df.where("reason IS NULL"), table), *extra_claims]
    )
    return _build_result(_reject_conflicts(df, claims), table)


def accept_atomically(
    rows_by_table: Mapping[str, DataFrame],
    rejections: Sequence[DataFrame] = (),
    dependencies: Sequence[DataFrame] = (),
) -> AdmissionResult:
    """Accept or reject each request atomically, even if it inserts many rows into several tables.

    Args:
        rows_by_table: For each table, the validated rows of all requests, already materialized.
        rejections: The ``seq`` and ``reason`` of additional requests to reject unconditionally.
        dependencies: Keys that a request requires an earlier request to have inserted.
    """
    claims = union_by_name(
        claim
        for name, df in rows_by_table.items()
        for claim in _build_key_claims(df.where("reason IS NULL"), TABLES[name])
    )
    duplicate_claims = claims.groupBy("seq", "resource").count().where("count > 1")
    reason_dfs = [
        *(df.select("seq", "reason") for df in rows_by_table.values()),
        duplicate_claims.selectExpr("seq", "'the request repeats a key' AS reason"),
        *rejections,
    ]
    requests = materialize(
        union_by_name(reason_dfs).groupBy("seq").agg(F.min("reason").alias("reason"))
    )
    valid_requests = requests.where("reason IS NULL")
    valid_claims = union_by_name([claims, *dependencies]).join(
        valid_requests, "seq", "left_semi"
    )
    verdicts = materialize(
        _reject_conflicts(requests, valid_claims).select("seq", "reason")
    )
    accepted_df = verdicts.where("reason IS NULL")
    added = {
        name: df.join(accepted_df, "seq", "left_semi").select(
            "seq", *TABLES[name].columns
        )
        for name, df in rows_by_table.items()
    }
    return AdmissionResult(verdicts, added)


def _build_key_claims(df: DataFrame, table: Table) -> list[DataFrame]:
    return [build_key_claims(df, table.name, key) for key in table.candidate_keys]


def _reject_conflicts(requests: DataFrame, claims: DataFrame) -> DataFrame:
    flagged_df = requests.join(
        find_rejected_requests(claims).selectExpr("seq", "true AS lost"), "seq", "left"
    )
    return reject_rows(flagged_df, {_CONFLICT_REASON: "lost"})


def _build_result(df: DataFrame, table: Table) -> AdmissionResult:
    decided_df = materialize(df.select("seq", *table.columns, "reason"))
    accepted_df = decided_df.where("reason IS NULL").drop("reason")
    return AdmissionResult(
        decided_df.select("seq", "reason"), {table.name: accepted_df}
    )
