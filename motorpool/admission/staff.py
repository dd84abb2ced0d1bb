"""Process requests that delete or re-key employees.

Both changes cascade to the employee's row in ``drivers``, and both are rejected while a
handover, a return or a hire references the employee.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motorpool.admission import roster
from motorpool.admission.batch import Batch, AdmissionResult, since_sql
from motorpool.admission.master_data import extract_new_staff
from motorpool.admission.screening import validate_foreign_keys, validate_values
from motorpool.operators.groups import for_each_group, with_lane_and_chunk
from motorpool.operators.joins import join_summary, union_by_name, skew_safe_semi_join
from motorpool.rentals import employee_references
from motorpool.schema import DRIVERS, EMPLOYEES
from motorpool.scratch import materialize, measure
from motorpool.session import run_concurrently
from motorpool.sources import Tables

_TASK_COLUMNS = ["lane", "chunk"]
_EID_KEY_SQL = "concat('eid ', eid)"
_NEW_EID_KEY_SQL = "concat('eid ', new_eid)"
_LICENCE_KEY_SQL = "concat('pdvl ', pdvl)"
_BOOKING_KEY_SQL = "concat('bid ', work.bid)"


def decide_deletions(batch: Batch, tables: Tables) -> AdmissionResult:
    """Process a delete-only batch, where only the first request per employee can take effect."""
    requests = batch.rows("delete_employee")
    earliest = requests.groupBy("eid").agg(F.min("seq").alias("until"))
    targets = materialize(employee_references(tables).join(earliest, "eid"))
    outcome = """CASE
        WHEN NOT removable THEN 'restricted' WHEN seq = until THEN 'deleted' ELSE 'not_found' END"""
    verdicts = (
        requests.join(targets, "eid", "left")
        .withColumn("outcome", F.expr(outcome))
        .selectExpr(
            "seq",
            "outcome",
            "outcome = 'deleted' AND is_driver AS driver_changed",
            f"""CASE outcome WHEN 'restricted' THEN '{roster.EMPLOYEE_STILL_REFERENCED}'
                WHEN 'not_found' THEN '{roster.NO_SUCH_EMPLOYEE}' END AS reason""",
        )
    )
    deleted = targets.where("removable").select("eid", "until")
    histories = {
        name: tables[name].join(deleted, "eid", "left")
        for name in ("employees", "drivers")
    }
    return AdmissionResult(verdicts, histories=histories)


class StaffChanges:
    """A batch's requests that insert, delete or re-key staff, prepared for replay.

    A released key can be reused, so these requests have to be replayed in order. They are
    partitioned into lanes that share no key or licence, and the lanes are replayed in parallel.
    A lane that is too large for one task is split into chunks.

    Args:
        work: Pending handovers, returns and hires. Those that could block a delete or re-key are
            also replayed, to determine whether they will. They get no verdict here.
    """

    def __init__(
        self, batch: Batch, tables: Tables, work: DataFrame | None = None
    ) -> None:
        self._stored = tables
        steps = materialize(_build_validated_steps(batch, tables))
        invalid_steps = steps.where("reason IS NOT NULL")
        self._refused = invalid_steps.groupBy("seq").agg(
            *(
                F.min(column).alias(column)
                for column in ("reason", "outcome", "driver_changed")
            )
        )
        steps = steps.join(invalid_steps, "seq", "left_anti")
        if work is not None:
            steps = materialize(
                union_by_name([steps, _get_affected_work(work, steps, tables)])
            )

        # Deleting a driver releases their licence, so a request for it depends on that delete.
        licence_holders = steps.select("seq", "pdvl").join(tables.drivers, "pdvl")
        resources_sql = f"array_compact(array({_EID_KEY_SQL}, {_NEW_EID_KEY_SQL}, {_LICENCE_KEY_SQL}, {_BOOKING_KEY_SQL}))"
        resources = union_by_name([steps, licence_holders]).selectExpr(
            "seq", f"explode({resources_sql}) AS resource"
        )
        self._touches = with_lane_and_chunk(materialize(resources))
        self._steps = steps.join(
            self._touches.select("seq", *_TASK_COLUMNS).distinct(), "seq"
        )

    def decide(self, tables: Tables) -> AdmissionResult:
        """Replay the requests, checking ``tables`` for referencing handovers, returns and hires.

        Chunks of a lane run optimistically in parallel against the current rows. Results are valid
        up to and including the first chunk that changes a row, and the next pass runs twice that
        many chunks. Long runs of no-op requests therefore take few passes, and a lane with
        frequent changes avoids excessive recomputation.
        """
        null_bounds = ["CAST(NULL AS bigint) AS since", "CAST(NULL AS bigint) AS until"]
        histories = {
            name: self._stored[name].selectExpr("*", *null_bounds)
            for name in ("employees", "drivers")
        }
        all_inputs = steps, resources = (
            _with_reference_flags(self._steps, tables),
            self._touches,
        )
        lanes = resources.groupBy("lane").agg(F.max("chunk").alias("last"))
        lanes = lanes.selectExpr("*", "0L AS low", "last AS high")
        verdicts, n_pending_lanes = [self._refused], 0
        while True:
            records = union_by_name(
                [steps, _get_current_rows(histories, resources)]
            ).select(roster.COLUMNS)
            replayed = for_each_group(
                records, _TASK_COLUMNS, roster.replay, records.schema
            )
            replayed, is_chunked = measure(replayed, F.expr("bool_or(chunk > 0)"))
            if is_chunked or n_pending_lanes:
                first_changes = (
                    replayed.where(F.col("record").isin(*histories))
                    .groupBy("lane")
                    .min("chunk")
                )
                lanes = lanes.join(first_changes.toDF("lane", "acting"), "lane", "left")
                lanes = lanes.withColumn("settled", F.coalesce("acting", "high"))
                lanes, n_pending_lanes = measure(
                    lanes, F.expr("count_if(settled < last)")
                )
                replayed = replayed.join(lanes, "lane").where("chunk <= settled")
            verdicts.append(
                replayed.where("record = 'verdict'").select(self._refused.columns)
            )
            histories = {
                name: _update_history(df, replayed, name)
                for name, df in histories.items()
            }
            if not n_pending_lanes:
                return AdmissionResult(union_by_name(verdicts), histories=histories)
            lanes = lanes.where("settled < last").selectExpr(
                "lane",
                "last",
                "settled + 1 AS low",
                "settled + 2 * (settled - low + 1) AS high",
            )
            in_next_pass = F.expr("chunk BETWEEN low AND high")
            steps, resources = (
                df.join(lanes, "lane").where(in_next_pass) for df in all_inputs
            )
            histories["employees"], histories["drivers"] = run_concurrently(
                tables.spark, [partial(materialize, df) for df in histories.values()]
            )


def _build_validated_steps(batch: Batch, tables: Tables) -> DataFrame:
    """Build one validated ``record`` for each row that a request inserts, deletes or re-keys."""
    employees, drivers, empty_requests = extract_new_staff(batch)
    employees = validate_values(employees, EMPLOYEES, batch.policy.today)
    if batch.kinds & {"employees", "add_employees"}:
        employees = validate_foreign_keys(employees, tables, *EMPLOYEES.parents)
    drivers = validate_values(drivers, DRIVERS, batch.policy.today)
    changes = union_by_name(
        [
            batch.rows("delete_employee").selectExpr("*", "'delete' AS record"),
            batch.rows("rekey_employee").selectExpr("*", "'rekey' AS record"),
        ]
    )
    return union_by_name(
        [
            employees.selectExpr(
                "seq", "'employ' AS record", *EMPLOYEES.columns, "reason"
            ),
            drivers.selectExpr(
                "seq", "'license' AS record", *DRIVERS.columns, "reason"
            ),
            changes.selectExpr(
                "*",
                f"IF(eid IS NULL, '{roster.NO_SUCH_EMPLOYEE}', NULL) AS reason",
                "IF(eid IS NULL, 'not_found', NULL) AS outcome",
                "false AS driver_changed",
                f"CAST(NULL AS {roster.WORK_SCHEMA}) AS work",
            ),
            empty_requests,
        ]
    )


def _get_affected_work(work: DataFrame, steps: DataFrame, tables: Tables) -> DataFrame:
    """Return all work for bookings where a requested employee might be deleted or re-keyed."""
    changes = steps.where("record IN ('delete', 'rekey')")
    affected_eids = changes.selectExpr("seq", "explode(array(eid, new_eid)) AS eid")
    candidate_eids = _with_reference_flags(affected_eids, tables).where(
        "served IS NOT TRUE"
    )
    work = work.withColumn("bid", F.col("work.bid"))
    return skew_safe_semi_join(
        work, skew_safe_semi_join(work, candidate_eids, ["eid"]), ["bid"]
    )


def _with_reference_flags(steps: DataFrame, tables: Tables) -> DataFrame:
    """Flag steps whose eid has an earlier handover or return (``served``) or hire (``hired``)."""
    flag_by_table = {"handover": "served", "returned": "served", "hires": "hired"}
    references = union_by_name(
        tables[name].selectExpr("eid", f"{since_sql(tables[name])} AS {flag}")
        for name, flag in flag_by_table.items()
    )
    first_references = references.groupBy("eid").agg(
        F.min("served").alias("served"), F.min("hired").alias("hired")
    )
    return join_summary(steps, first_references, "eid", "left").withColumns(
        {"served": F.expr("served < seq"), "hired": F.expr("hired < seq")}
    )


def _get_current_rows(
    histories: dict[str, DataFrame], resources: DataFrame
) -> DataFrame:
    """Return, for each task, the current rows matching a key or licence that it accesses."""
    resource_exprs = {
        "employees": _EID_KEY_SQL,
        "drivers": f"explode(array({_EID_KEY_SQL}, {_LICENCE_KEY_SQL}))",
    }
    current_rows = union_by_name(
        history.where("until IS NULL").selectExpr(
            "*", f"'{name}' AS record", f"{resource_exprs[name]} AS resource"
        )
        for name, history in histories.items()
    )
    task_resources = resources.select("resource", *_TASK_COLUMNS).distinct()
    return current_rows.join(task_resources, "resource").drop("resource").distinct()


def _update_history(history: DataFrame, replayed: DataFrame, table: str) -> DataFrame:
    """Upsert the row versions opened or closed in ``replayed`` into a table's history."""
    changed = replayed.where(F.col("record") == table).select(history.columns)
    join_condition = F.expr("eid = changed_eid AND since <=> changed_since")
    changed_keys = changed.selectExpr("eid AS changed_eid", "since AS changed_since")
    return history.join(changed_keys, join_condition, "left_anti").union(changed)
