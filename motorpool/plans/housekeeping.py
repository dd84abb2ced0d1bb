"""Delete, re-key and archive stored rows while preserving referential integrity.

Each job is a single commit that rewrites only the files containing changed rows. Employees are
deleted and re-keyed through requests instead, because those changes cascade to their licence.
"""

from __future__ import annotations

import string
from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from motorpool.admission.calendars import commit_changes
from motorpool.defaults import EXPORT_DATE, LAST_MONTH_START, LAST_QUARTER_START
from motorpool.filesystem import escape_glob
from motorpool.functions.dates import end_date
from motorpool.operators.components import label_nodes
from motorpool.operators.joins import join_summary, union_by_name
from motorpool.operators.reconcile import fingerprint
from motorpool.schema import TABLES, Table, key_as_text
from motorpool.scratch import materialize, measure, scratch_scope
from motorpool.session import task_rows
from motorpool.sources import Patch, Source, Store, Tables, open_store

# Child tables are listed before their parent tables.
RECORD_TABLES = ("returned", "handover", "hires", "drivers")
RESTRICTED_TABLES = (
    *RECORD_TABLES,
    *("assigns", "bookings", "car_details", "customers", "car_models", "locations"),
)
RENTAL_TABLES = ("bookings", "assigns", "handover", "returned", "hires")


def restricted_delete(
    spark: SparkSession,
    source: Source,
    store_dir: str | None = None,
    started_before: date = EXPORT_DATE,
    built_before: int = 2020,
) -> DataFrame:
    """Delete past assignments and bookings, old cars, and unused customers, models and locations.

    Only unreferenced rows are deleted. Returns each target row with its ``n_references`` and a
    ``deleted`` flag.
    """
    store = open_store(spark, source, store_dir)
    past_bookings = store.bookings.where(F.col("sdate") < started_before)
    old_cars = store.car_details.where(F.col("pyear") < built_before)
    full_tables = {
        name: store[name] for name in ("customers", "car_models", "locations")
    }
    targets = {
        "assigns": past_bookings,
        "bookings": past_bookings,
        "car_details": old_cars,
    }
    return delete_rows(store, targets | full_tables)


def withdraw_records(
    spark: SparkSession,
    source: Source,
    store_dir: str | None = None,
    cutoff: date = LAST_MONTH_START,
) -> DataFrame:
    """Delete returns, handovers and hires dated before ``cutoff``, and all unused licences.

    Handovers referenced by a return and licences referenced by a hire are retained. Deleting a
    licence does not delete the employee. Returns each target row with its ``n_references`` and a
    ``deleted`` flag.
    """
    store = open_store(spark, source, store_dir)
    targets = {
        "returned": store.bookings.where(end_date() < cutoff),
        "handover": store.bookings.where(F.col("sdate") < cutoff),
        "hires": store.hires.where(F.col("todate") < cutoff),
        "drivers": store.drivers,
    }
    report = delete_rows(store, targets)
    return report.selectExpr(
        "table_name", "bigint(key1) AS row_key", "n_references", "deleted"
    )


def delete_keys(
    spark: SparkSession,
    source: Source,
    table: str,
    keys_dir: str,
    store_dir: str | None = None,
) -> DataFrame:
    """Delete unreferenced rows whose keys are listed in the Parquet files in ``keys_dir``."""
    keys = spark.read.parquet(escape_glob(keys_dir))
    return delete_rows(open_store(spark, source, store_dir), {table: keys})


def delete_rows(store: Store, targets: Mapping[str, DataFrame]) -> DataFrame:
    """Delete rows by key from each target table, skipping rows that are still referenced.

    Child tables are processed first, so a booking can be deleted together with its assignment.
    Unknown keys are ignored.
    """
    tables, patches, reports = store, {}, []
    for table in _get_restricted_tables(targets):
        key = list(table.key)
        matched_keys = (
            tables[table.name].select(key).join(targets[table.name], key, "left_semi")
        )
        counts = materialize(_with_reference_count(matched_keys, table, tables))
        patches[table.name] = Patch.removing(
            counts.where("n_references = 0").select(key)
        )
        tables = tables.replacing(
            **{table.name: patches[table.name].apply(tables[table.name])}
        )
        reports.append(
            _build_report(counts, table, "n_references", "n_references = 0 AS deleted")
        )
    commit_changes(store, patch=patches)
    return union_by_name(reports)


def restricted_rekey(
    spark: SparkSession, source: Source, store_dir: str | None = None
) -> DataFrame:
    """Uppercase the ASCII letters in customer, car and model keys where constraints allow."""
    store = open_store(spark, source, store_dir)

    def with_uppercase_key(name: str) -> DataFrame:
        letters = (string.ascii_lowercase, string.ascii_uppercase)
        new_key = {
            f"new_{column}": F.translate(column, *letters)
            for column in TABLES[name].key
        }
        return store[name].withColumns(new_key)

    table_names = ("customers", "car_details", "car_models")
    return rekey_rows(store, {name: with_uppercase_key(name) for name in table_names})


def change_keys(
    spark: SparkSession,
    source: Source,
    table: str,
    changes_dir: str,
    store_dir: str | None = None,
    label: str = "",
) -> DataFrame:
    """Re-key rows from a Parquet key mapping with columns such as ``plate`` and ``new_plate``.

    Idempotent: the same changes are applied only once, unless given a new ``label``.
    """
    changes = spark.read.parquet(escape_glob(changes_dir))
    return rekey_rows(open_store(spark, source, store_dir), {table: changes}, label)


def refile_records(store: Store, corrections: DataFrame, label: str = "") -> DataFrame:
    """Reassign returns, handovers and hires to other bookings, and licences to other employees.

    Takes ``table_name``, ``old_key`` and ``new_key``, and returns them with the ``outcome`` from
    :func:`rekey_rows`. Business rules are not checked; the audits report any resulting violations.
    """
    unsupported = corrections.where(
        ~F.col("table_name").isin(*RECORD_TABLES).eqNullSafe(True)
    )
    if invalid_row := unsupported.select("table_name").first():
        raise ValueError(f"{invalid_row[0]} is none of {RECORD_TABLES}")
    changes = {}
    for name in RECORD_TABLES:
        [key] = TABLES[name].key
        table_corrections = corrections.where(F.col("table_name") == name)
        changes[name] = table_corrections.selectExpr(
            f"old_key AS {key}", f"new_key AS new_{key}"
        )
    return rekey_rows(store, changes, label).selectExpr(
        "table_name",
        "bigint(key1) AS old_key",
        "bigint(new_key1) AS new_key",
        "outcome",
    )


def rekey_rows(
    store: Store, changes: Mapping[str, DataFrame], label: str = ""
) -> DataFrame:
    """Update primary keys in the given tables, child tables first and in order of old key.

    Each change has the table's key columns plus a ``new_<column>`` for each. Its ``outcome`` is:

    - ``unchanged`` if the new key equals the old key
    - ``incomplete`` if the new key contains a null
    - ``restricted`` if another row references the old key
    - ``taken`` if another row has the new key at that point
    - ``no_parent`` if the key is also a foreign key and would have no parent row
    - ``updated`` otherwise

    Unknown keys are ignored. If a row has several changes, the lowest new key is used.

    Reapplying changes could re-key a row twice. To stay idempotent, the store tracks them by
    fingerprint and ``label``, and a rerun only returns the original report.
    """
    with scratch_scope(store.spark):
        mappings = [
            (table, _build_key_mapping(changes[table.name], table))
            for table in _get_restricted_tables(changes)
        ]
        requested = union_by_name(
            _build_change_report(rows, table) for table, rows in mappings
        )
        job = f"rekey_{fingerprint(requested.withColumn('label', F.lit(label)))}"
        if not store.has_done(job):
            tables, patches, reports = store, {}, []
            for table, rows in mappings:
                validated = materialize(_validate_key_changes(rows, table, tables))
                updates = validated.where("outcome = 'updated'").select(
                    *table.key, "new"
                )
                patches[table.name] = Patch(
                    updates, partial(_apply_key_changes, updates, table)
                )
                tables = tables.replacing(
                    **{
                        table.name: _apply_key_changes(
                            updates, table, tables[table.name]
                        )
                    }
                )
                reports.append(_build_change_report(validated, table, "outcome"))
            commit_changes(
                store, replace={job: union_by_name(reports)}, patch=patches, job=job
            )
    return store[job]


def _build_key_mapping(changes: DataFrame, table: Table) -> DataFrame:
    """Deduplicate changes to one row per old key, keeping the lowest ``new`` key."""

    def cast_key(prefix: str) -> list[Column]:
        return [
            F.col(prefix + name).cast(table.columns[name]).alias(name)
            for name in table.key
        ]

    min_key = F.min(F.struct(cast_key("new_")))
    if len(table.key) == 1:
        # min() over a struct forces a sort-based aggregation; min() over a number does not.
        [new_key] = cast_key("new_")
        min_key = F.struct(
            F.when(F.every(new_key.isNotNull()), F.min(new_key)).alias(*table.key)
        )
    return materialize(changes.groupBy(cast_key("")).agg(min_key.alias("new")))


def _apply_key_changes(moves: DataFrame, table: Table, rows: DataFrame) -> DataFrame:
    new_key = {column: F.coalesce(f"new.{column}", column) for column in table.key}
    return (
        rows.join(moves, list(table.key), "left")
        .withColumns(new_key)
        .select(*table.columns)
    )


def _build_change_report(rows: DataFrame, table: Table, *columns: str) -> DataFrame:
    new_key = key_as_text([f"new.{column}" for column in table.key], "new_key")
    return _build_report(rows, table, *new_key, *columns)


def _validate_key_changes(
    key_mapping: DataFrame, table: Table, tables: Tables
) -> DataFrame:
    """Validate each key change and add its ``outcome``.

    The intermediate columns ``old`` and ``wanted`` hold the current and requested keys. They are
    structs only for composite keys.
    """
    key = list(table.key)
    key_expr, new_key = (
        (F.struct(*key), "new") if len(key) > 1 else (F.col(*key), f"new.{key[0]}")
    )
    stored_keys = tables[table.name].select(*key, key_expr.alias("old"))
    changes = _with_reference_count(stored_keys.join(key_mapping, key), table, tables)
    changes = changes.withColumn("wanted", F.col(new_key))
    used_keys = stored_keys.selectExpr("old AS wanted", "true AS held")
    if parent := next(
        (parent for parent in table.parents if parent.key == table.key), None
    ):
        parent_keys = tables[parent.name].select(
            key_expr.alias("wanted"), F.lit(True).alias("has_parent")
        )
        # Avoid broadcast joins: key-only data takes far more memory than its file size suggests.
        for keys in (parent_keys, used_keys):
            changes = changes.join(keys.hint("merge"), "wanted", "left")
    else:
        changes = join_summary(changes, used_keys.distinct(), "wanted", "left")
        changes = changes.withColumn("has_parent", F.lit(True))
    has_null_key = " OR ".join(f"new.{column} IS NULL" for column in key)
    initial_outcome = f"""CASE WHEN wanted = old THEN 'unchanged' WHEN {has_null_key} THEN 'incomplete'
        WHEN n_references > 0 THEN 'restricted' WHEN held AND wanted > old THEN 'taken'
        WHEN held IS NULL AND has_parent IS NULL THEN 'no_parent' END AS outcome"""
    changes = materialize(
        changes.selectExpr("old", "wanted", "held", "has_parent", initial_outcome)
    )
    updated_keys = materialize(
        _resolve_key_conflicts(changes.where("outcome IS NULL AND has_parent")).toDF(
            "mover"
        )
    )
    # A key with no parent row still counts as taken while an orphan row holds it.
    join_condition = F.expr("mover = IF(has_parent, old, wanted)")
    final_outcome = F.expr(
        "IF(mover IS NULL, 'taken', IF(has_parent, 'updated', 'no_parent'))"
    )
    resolved = changes.where("outcome IS NULL").join(
        updated_keys, join_condition, "left"
    )
    validated = union_by_name(
        [
            changes.where("outcome IS NOT NULL"),
            resolved.withColumn("outcome", final_outcome),
        ]
    )
    if len(key) > 1:
        return validated.selectExpr("old.*", "wanted AS new", "outcome")
    return validated.selectExpr(
        f"old AS {key[0]}", f"struct(wanted AS {key[0]}) AS new", "outcome"
    )


def _resolve_key_conflicts(changes: DataFrame) -> DataFrame:
    """Return the ``old`` keys of changes whose ``wanted`` key is free when they are applied.

    A key in use can only go to the first change ordered after the row that holds it, and only if
    that row is re-keyed. Changes therefore form dependency chains, each of which succeeds as a
    whole if its first change targets an unused key. One join resolves the head of each chain, so
    only the remaining edges need a connected components pass.
    """
    candidates = changes.groupBy("wanted", "held").agg(F.min("old").alias("old"))
    candidates, n_dependents = measure(candidates, F.count("held"))
    unblocked = candidates.where("held IS NULL").select("old")
    if not n_dependents:
        return unblocked
    predecessors = candidates.selectExpr("old AS wanted", "held IS NULL AS freed")
    dependents = materialize(
        candidates.where("held").join(predecessors.hint("merge"), "wanted")
    )
    to_node = F.to_json if dict(changes.dtypes)["old"].startswith("struct") else F.col
    edges = dependents.where("NOT freed").select(
        to_node("old").alias("a"), to_node("wanted").alias("b")
    )
    components = materialize(label_nodes(edges)).hint("merge")
    dependents = dependents.withColumn("node", to_node("old"))
    unblocked_heads = components.join(dependents.where("freed"), "node", "left_semi")
    unblocked_nodes = components.join(
        unblocked_heads.select("component").hint("merge"), "component", "left_semi"
    )
    successors = dependents.where("NOT freed").join(
        unblocked_nodes.hint("merge"), "node", "left_semi"
    )
    return union_by_name(
        rows.select("old")
        for rows in (unblocked, dependents.where("freed"), successors)
    )


def _get_restricted_tables(targets: Mapping[str, DataFrame]) -> list[Table]:
    if unsupported := sorted(set(targets) - set(RESTRICTED_TABLES)):
        raise ValueError(
            f"{unsupported} cannot be changed this way, only {RESTRICTED_TABLES}"
        )
    return [TABLES[name] for name in RESTRICTED_TABLES if name in targets]


def _with_reference_count(rows: DataFrame, table: Table, tables: Tables) -> DataFrame:
    """Add ``n_references``, the number of child rows that reference each row's key in ``table``."""
    key = list(table.key)
    children = [child for child in TABLES.values() if table in child.parents]
    if not children:
        return rows.selectExpr("*", "0L AS n_references")
    foreign_keys = union_by_name(tables[child.name].select(key) for child in children)
    counts = foreign_keys.groupBy(*key).agg(F.count("*").alias("n_references"))
    return join_summary(rows, counts, key, "left").fillna({"n_references": 0})


def _build_report(rows: DataFrame, table: Table, *columns: str) -> DataFrame:
    return rows.selectExpr(
        f"'{table.name}' AS table_name", *key_as_text(table.key), *columns
    )


def archive_closed_rentals(
    spark: SparkSession,
    source: Source,
    store_dir: str | None = None,
    cutoff: date = LAST_QUARTER_START,
) -> DataFrame:
    """Move returned rentals that ended before ``cutoff`` to ``archived_<table>``.

    The archive is partitioned by ``place``, the month in which the rental ended. Returns the row
    count and booking ID range per table and ``place``, which is ``live`` for unarchived rows.
    Other jobs read only the live tables, so an archived rental no longer reserves its key or car.
    """
    store = open_store(spark, source, store_dir)
    ended = store.bookings.where((F.col("sdate") < cutoff) & (end_date() < cutoff))
    for table_name in ("assigns", "handover", "returned"):
        ended = ended.join(store[table_name], "bid", "left_semi")
    ended = ended.join(store.hires.where(F.col("todate") >= cutoff), "bid", "left_anti")
    with scratch_scope(spark):
        end_month = F.date_format(end_date(), "yyyy-MM")
        closed, n_closed = measure(
            ended.select("bid", end_month.alias("place")), F.count("*")
        )
        if n_closed > task_rows(spark):
            # The five tables are written concurrently, and each would broadcast its own copy.
            closed = closed.hint("merge")
        patches = {
            name: Patch.moving(closed, f"archived_{name}") for name in RENTAL_TABLES
        }
        commit_changes(
            store,
            patch=patches,
            split_by={patch.into: "place" for patch in patches.values()},
        )
    rows = union_by_name(
        store[prefix + name].selectExpr(
            f"'{name}' AS table_name", partition_expr, "bid"
        )
        for name in RENTAL_TABLES
        for prefix, partition_expr in (("", "'live' AS place"), ("archived_", "place"))
    )
    return rows.groupBy("table_name", "place").agg(
        F.count("*").alias("n_rows"),
        F.min("bid").alias("first_bid"),
        F.max("bid").alias("last_bid"),
    )
