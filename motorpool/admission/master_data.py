"""Accept or reject new customers, locations, models, cars, employees and drivers."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame

from motorpool.admission.batch import Batch, AdmissionResult
from motorpool.admission.competition import (
    accept_atomically,
    accept_first_per_claim,
    accept_first_per_key,
)
from motorpool.admission.screening import (
    join_lookup,
    validate_foreign_keys,
    validate_constraints,
    validate_unique_keys,
    validate_values,
)
from motorpool.functions.lists import list_length, explode_lists
from motorpool.operators.claims import build_key_dependencies
from motorpool.operators.joins import union_by_name
from motorpool.schema import (
    CAR_DETAILS,
    CAR_LISTS,
    CAR_MODELS,
    CUSTOMERS,
    DRIVERS,
    EMPLOYEES,
    LOCATIONS,
    STAFF_LISTS,
    Table,
)
from motorpool.scratch import materialize
from motorpool.session import run_concurrently
from motorpool.sources import Tables


def decide_customers(batch: Batch, tables: Tables) -> AdmissionResult:
    lookups = batch.named_in(tables, "customers")
    df = validate_constraints(
        batch.rows("customers"), CUSTOMERS, lookups, batch.policy.today
    )
    return accept_first_per_key(df, CUSTOMERS)


def decide_locations(batch: Batch, tables: Tables) -> AdmissionResult:
    df = validate_constraints(
        batch.rows("locations"), LOCATIONS, tables, batch.policy.today
    )
    return accept_first_per_claim(
        materialize(df.select("seq", *LOCATIONS.columns, "reason")), LOCATIONS
    )


def decide_fleet(batch: Batch, tables: Tables) -> AdmissionResult:
    """Process requests that add a model, a car, or a model together with a list of cars."""
    bulk_requests = batch.rows("add_car")
    models = union_by_name(
        [batch.rows("car_models"), bulk_requests.select("seq", *CAR_MODELS.columns)]
    )
    exploded_cars = explode_lists(bulk_requests, ["seq", *CAR_MODELS.key], CAR_LISTS)
    cars = union_by_name([batch.rows("car_details"), exploded_cars])
    return _decide_parent_child(CAR_MODELS, models, CAR_DETAILS, cars, batch, tables)


def decide_new_staff(batch: Batch, tables: Tables) -> AdmissionResult:
    """Process single and bulk inserts of employees and drivers, assuming no deletes or key changes."""
    employees, drivers, empty_list_rejections = extract_new_staff(batch)
    return _decide_parent_child(
        EMPLOYEES, employees, DRIVERS, drivers, batch, tables, [empty_list_rejections]
    )


def extract_new_staff(batch: Batch) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the requested employee rows, the requested driver rows and rejections for empty lists."""
    bulk_requests = batch.rows("add_employees")
    exploded_staff = explode_lists(bulk_requests, ["seq"], STAFF_LISTS)
    licensed_staff = exploded_staff.where("pdvl IS NOT NULL").select(
        "seq", "pos", *DRIVERS.columns
    )
    return (
        union_by_name([batch.rows("employees"), exploded_staff.drop("pdvl")]),
        union_by_name([batch.rows("drivers"), licensed_staff]),
        bulk_requests.where(list_length("eids").isNull()).selectExpr(
            "seq", "'eids is empty' AS reason"
        ),
    )


def _decide_parent_child(
    parent: Table,
    parent_df: DataFrame,
    child: Table,
    child_df: DataFrame,
    batch: Batch,
    tables: Tables,
    rejections: Sequence[DataFrame] = (),
) -> AdmissionResult:
    """Process requests that insert parent rows, child rows, or both.

    A child exploded from a list has a ``pos`` and is inserted with its parent. A standalone child
    may depend on a parent from an earlier request, and its key may in turn block a later request
    that inserts another parent. Parent dependencies are resolved together with key claims, so one
    pass over the batch handles dependency chains of any length.
    """
    today, key = batch.policy.today, list(parent.key)
    parent_df = validate_constraints(parent_df, parent, tables, today).select(
        "seq", *parent.columns, "reason"
    )
    other_parents = [table for table in child.parents if table is not parent]
    child_df = validate_foreign_keys(
        validate_values(child_df, child, today), tables, *other_parents
    )
    child_df = join_lookup(
        validate_unique_keys(child_df, child, tables),
        tables[parent.name],
        key,
        "parent",
    )
    child_df = child_df.selectExpr(
        "seq",
        *child.columns,
        "reason",
        f"pos IS NULL AND parent_{key[0]} IS NULL AS waits",
    )
    parent_df, child_df = run_concurrently(
        tables.spark, [partial(materialize, parent_df), partial(materialize, child_df)]
    )
    rows_by_table = {parent.name: parent_df, child.name: child_df}
    if child.name not in batch.kinds:
        return accept_atomically(rows_by_table, rejections)
    dependent_df = child_df.where("waits AND reason IS NULL")
    result = accept_atomically(
        rows_by_table,
        rejections,
        [build_key_dependencies(dependent_df, parent.name, key)],
    )

    parent_inserts = result.added[parent.name].selectExpr(*key, "seq AS since")
    orphaned_df = dependent_df.join(parent_inserts, key, "left").where(
        "since IS NULL OR since > seq"
    )
    orphan_reasons = orphaned_df.selectExpr(
        "seq", f"'{'/'.join(key)} is not in {parent.name}' AS orphaned"
    )
    verdicts = result.verdicts.join(orphan_reasons, "seq", "left")
    return replace(
        result, verdicts=verdicts.selectExpr("seq", "nvl(orphaned, reason) AS reason")
    )
