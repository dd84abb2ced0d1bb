"""Process a batch of mixed request kinds so that each request sees the changes accepted before it.

The batch is not iterated row by row. It is processed one table at a time, parents first, and each
accepted row records the ``seq`` that inserted it. Downstream steps then only need to compare
sequence numbers to check whether a parent existed at the time of a request.
"""

from __future__ import annotations

from dataclasses import replace
from functools import partial
from itertools import count

from motorpool.admission import master_data, rental_steps
from motorpool.admission.batch import Batch, Decider, AdmissionResult
from motorpool.admission.staff import StaffChanges, decide_deletions
from motorpool.operators.joins import union_by_name
from motorpool.operators.reconcile import has_same_rows
from motorpool.scratch import materialize
from motorpool.session import run_concurrently
from motorpool.sources import Tables

# Maps each step to the request kinds it handles. Steps within a stage are independent.
_Stage = dict[Decider, set[str]]

_ROOT_STAGE: _Stage = {
    master_data.decide_customers: {"customers"},
    master_data.decide_locations: {"locations"},
}
_FLEET_STAGE: _Stage = {
    master_data.decide_fleet: {"car_models", "car_details", "add_car"}
}
_NEW_STAFF_STAGE: _Stage = {
    master_data.decide_new_staff: {"employees", "drivers", "add_employees"}
}
_RESERVATION_STAGES: list[_Stage] = [
    {rental_steps.decide_bookings: {"bookings"}},
    {rental_steps.decide_assigns: {"assigns"}},
]
_WORK_STAGES: list[_Stage] = [
    {rental_steps.decide_handovers: {"handover"}, rental_steps.decide_hires: {"hires"}},
    {rental_steps.decide_returns: {"returned", "return_car"}},
]


def decide_in_order(batch: Batch, tables: Tables) -> AdmissionResult:
    """Return the same result as applying the requests one at a time in ``seq`` order."""
    if batch.kinds == {"delete_employee"}:
        return decide_deletions(batch, tables)
    if batch.kinds.isdisjoint({"delete_employee", "rekey_employee"}):
        results, _ = _run_stages(
            [
                _ROOT_STAGE,
                _FLEET_STAGE | _NEW_STAFF_STAGE,
                *_RESERVATION_STAGES,
                *_WORK_STAGES,
            ],
            batch,
            tables,
        )
        return AdmissionResult.of_all(results)
    root_results, tables = _run_stages([_ROOT_STAGE], batch, tables)
    (reservation_results, tables), changes = run_concurrently(
        tables.spark,
        [
            partial(_run_stages, [_FLEET_STAGE, *_RESERVATION_STAGES], batch, tables),
            partial(StaffChanges, batch, tables),
        ],
    )
    return AdmissionResult.of_all(
        [
            *root_results,
            *reservation_results,
            *_resolve_staff_work_cycle(changes, batch, tables),
        ]
    )


def decide_and_retry_returns(batch: Batch, tables: Tables) -> AdmissionResult:
    """Process the batch in order, then retry each ``return_car`` that precedes its handover in it."""
    initial_result = decide_in_order(batch, tables)
    if not {"handover", "return_car"} <= batch.kinds:
        return initial_result
    handovers = initial_result.added["handover"].selectExpr("bid", "seq AS handed_over")
    returns = batch.requests.where("kind = 'return_car'").join(handovers, "bid")
    out_of_order_df = materialize(
        returns.where("seq < handed_over").drop("handed_over")
    )
    retry_batch = replace(
        batch, requests=out_of_order_df, kinds=frozenset({"return_car"})
    )
    retry_result = rental_steps.decide_returns(
        retry_batch, initial_result.outcome_of(tables)
    )
    return AdmissionResult(
        union_by_name(
            [
                initial_result.verdicts.join(out_of_order_df, "seq", "left_anti"),
                retry_result.verdicts,
            ]
        ),
        initial_result.added
        | {
            "returned": union_by_name(
                result.added["returned"] for result in (initial_result, retry_result)
            )
        },
        initial_result.histories,
    )


def _run_stages(
    stages: list[_Stage], batch: Batch, tables: Tables
) -> tuple[list[AdmissionResult], Tables]:
    results = []
    for stage in stages:
        active_steps = [step for step, kinds in stage.items() if kinds & batch.kinds]
        for result in run_concurrently(
            tables.spark, [partial(step, batch, tables) for step in active_steps]
        ):
            results.append(result)
            tables = result.applied_to(tables)
    return results, tables


def _resolve_staff_work_cycle(
    changes: StaffChanges, batch: Batch, tables: Tables
) -> list[AdmissionResult]:
    """Resolve the only dependency cycle: work requires an employee, then restricts changes to them.

    Staff and work are processed alternately until the staff verdicts reach a fixed point. A verdict
    depends only on earlier ones, so each iteration is correct for a longer prefix of the batch. Two
    iterations usually suffice. If not, there are long dependency chains, so only the candidate work
    is replayed together with the staff changes, which fully resolves each chain within one task.
    """
    staff_result = changes.decide(tables)
    for iteration in count(1):
        work_results, updated_tables = _run_stages(
            _WORK_STAGES, batch, staff_result.applied_to(tables)
        )
        if not work_results:
            return [staff_result]
        revised_result = changes.decide(updated_tables)
        accepted_dfs = [
            result.verdicts.where("reason IS NULL")
            for result in (staff_result, revised_result)
        ]
        if has_same_rows(*accepted_dfs):
            return [revised_result, *work_results]
        staff_result = revised_result
        if iteration == 2:
            changes_with_work = StaffChanges(
                batch, tables, rental_steps.get_candidate_work(batch, tables)
            )
            staff_result = changes_with_work.decide(tables)
