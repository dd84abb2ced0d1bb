"""Tests that writes are atomic and that rerunning a job after a crash yields the same state."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from motorpool import scratch
from motorpool.plans import allocation, desk, exchange, intake, quality, summaries
from motorpool.plans.nightly import nightly_close
from motorpool.schema import TABLES
from motorpool.scratch import materialize, scratch_scope
from motorpool.sources import Store, open_store, open_tables
from motorpool.sources import store as store_module
from tests.one_by_one import ReferenceModel
from tests.support import assert_same_rows, make_df, make_tables, records, write_export
from tests.worlds import generate_random_dataset


class SimulatedCrash(Exception):
    pass


@pytest.fixture
def stop_at_commit(monkeypatch):
    """Crash the nth commit (1-based) after its data is written but before it is published."""
    original_publish = store_module.publish_text

    def inject_crash(commit_number):
        call_counter = iter(range(1, 1000))

        def publish_or_crash(*args):
            if next(call_counter) == commit_number:
                raise SimulatedCrash
            original_publish(*args)

        monkeypatch.setattr(store_module, "publish_text", publish_or_crash)

    return inject_crash


@pytest.fixture(scope="module")
def world():
    return generate_random_dataset(
        11, 200, ["bookings", "assigns", "handover", "return_car", "add_car", "?"]
    )


@pytest.fixture(scope="module")
def export(world, tmp_path_factory):
    return write_export(tmp_path_factory.mktemp("export"), world)


def test_failed_commit_leaves_all_tables_unchanged(spark, tmp_path):
    store_path = str(tmp_path / "odd [name] {here}")
    store = Store(spark, store_path, make_tables(spark, drivers=[(1, "stored")]))
    new_df = make_df(spark, "eid bigint, pdvl string", [(2, "new")])
    with pytest.raises(PySparkException):
        store.commit(
            append={"drivers": new_df},
            replace={"other": new_df.selectExpr("int(pdvl) AS n")},
        )
    assert not Store(spark, store_path).holds("drivers")

    snapshot_df = store.drivers
    store.commit(append={"drivers": new_df}, job="load")
    assert_same_rows(
        open_tables(spark, store_path).drivers, [(1, "stored"), (2, "new")]
    )
    assert_same_rows(snapshot_df, [(1, "stored")])
    assert Store(spark, store_path).has_done("load")


def test_repeated_appends_are_compacted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store_module, "_PARTS_PER_MERGE", 3)
    store = Store(spark, str(tmp_path))
    for number in range(11):
        store.commit(
            append={"numbers": spark.range(number, number + 1, numPartitions=1)}
        )
    assert_same_rows(store["numbers"], [(number,) for number in range(11)])
    assert len({Path(file).parent for file in store["numbers"].inputFiles()}) == 3


def test_reopened_store_inherits_tables_from_its_source(spark, world, export, tmp_path):
    first_path = tmp_path / "first"
    second_path = tmp_path / "second"
    new_df = make_df(spark, "eid bigint, pdvl string", [(1, "new")])
    open_store(spark, export, first_path).commit(replace={"drivers": new_df})
    open_store(spark, first_path, second_path).commit()
    open_store(spark, second_path, second_path).commit()
    reopened = open_tables(spark, second_path)
    assert_same_rows(reopened.drivers, new_df)
    assert_same_rows(reopened.employees, world["employees"])


def test_concurrent_commit_is_rejected(spark, tmp_path):
    first_writer = Store(spark, str(tmp_path))
    second_writer = Store(spark, str(tmp_path))
    first_writer.commit(replace={"numbers": spark.range(1)})
    with pytest.raises(FileExistsError):
        second_writer.commit(replace={"numbers": spark.range(2)})
    assert Store(spark, str(tmp_path))["numbers"].count() == 1


def test_request_is_applied_to_both_tables_exactly_once(
    spark, world, export, tmp_path, stop_at_commit
):
    stop_at_commit(1)
    with pytest.raises(SimulatedCrash):
        intake.add_car(spark, export, str(tmp_path))
    assert Store(spark, str(tmp_path)).version == 0

    first_run, rerun = (
        records(intake.add_car(spark, export, str(tmp_path))) for _ in range(2)
    )
    assert_same_rows(rerun, first_run)
    reference = ReferenceModel(world)
    reference.replay(["add_car"])
    store = Store(spark, str(tmp_path))
    assert store.version == 1
    for name in ("car_models", "car_details"):
        assert_same_rows(store[name], reference.tables[name])


def test_nightly_close_resumes_after_crash(
    spark, world, export, tmp_path, stop_at_commit
):
    stop_at_commit(3)
    with pytest.raises(SimulatedCrash):
        nightly_close(spark, export, str(tmp_path))
    summary = records(nightly_close(spark, export, str(tmp_path)))
    assert_same_rows(nightly_close(spark, str(tmp_path)), summary)

    reference = ReferenceModel(world)
    decisions = reference.retry_early_returns(reference.replay())
    plates = [row["plate"] for row in reference.allocate()]
    store = Store(spark, str(tmp_path))
    assert store.version == 4
    for name in TABLES:
        assert_same_rows(store[name], reference.tables[name])
    counts = {row["subject"]: (row["n_rows"], row["n_flagged"]) for row in summary}
    assert counts["last_allocation"] == (len(plates), plates.count(None))
    for kind in ("assigns", "return_car", "?"):
        accepted_flags = [row["accepted"] for row in decisions if row["kind"] == kind]
        assert counts[kind] == (len(accepted_flags), accepted_flags.count(False))
    assert counts["location_revenue"][0] == len(world["locations"])


def test_create_tables_overwrites_existing_store(spark, world, export, tmp_path):
    Store(spark, str(tmp_path)).commit(replace={"leftover": spark.range(3)}, job="old")
    exchange.create_tables(spark, export, str(tmp_path))
    store = Store(spark, str(tmp_path))
    assert not store.holds("leftover") and not store.has_done("old")
    for name, table in TABLES.items():
        assert store.holds(name) and dict(store[name].dtypes) == table.columns
        assert_same_rows(store[name], world[name])


def test_quarantine_removes_all_orphans_without_data_loss(
    spark, world, export, tmp_path
):
    first_run = records(quality.quarantine_orphans(spark, export, str(tmp_path)))
    assert_same_rows(
        quality.quarantine_orphans(spark, export, str(tmp_path)), first_run
    )
    store = Store(spark, str(tmp_path))
    without_requests = store.replacing(requests=store.requests.where("false"))
    assert quality.check_foreign_key(spark, without_requests).isEmpty()
    for name in ("bookings", "assigns", "hires"):
        orphans_df = store[f"orphaned_{name}"].drop("removal_round")
        assert_same_rows(
            store[name].unionByName(orphans_df), world[name], list(TABLES[name].columns)
        )


def test_pickup_schedule_is_sorted_across_files(
    spark, export, world, tmp_path, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    desk.pickup_schedule(spark, export, str(tmp_path))
    files = sorted(tmp_path.glob("tables/pickup_schedule/*/*.parquet"))
    positions = [
        pos for file in files for pos in pq.read_table(file)["pos"].to_pylist()
    ]
    assert len(files) > 1 and positions == list(range(1, len(world["bookings"]) + 1))


def test_monthly_revenue_refresh_is_idempotent(spark, export, tmp_path):
    first_run = records(summaries.refresh_monthly_revenue(spark, export, str(tmp_path)))
    assert_same_rows(
        summaries.refresh_monthly_revenue(spark, export, str(tmp_path)), first_run
    )


def test_auto_assign_is_idempotent(spark, world, export, tmp_path):
    reference = ReferenceModel(world)
    reference.allocate()
    allocation.auto_assign(spark, export, str(tmp_path))
    assert (
        allocation.auto_assign(spark, str(tmp_path))
        .where("plate IS NOT NULL")
        .isEmpty()
    )
    assert_same_rows(Store(spark, str(tmp_path)).assigns, reference.tables["assigns"])


def test_scratch_tables_are_deleted_on_scope_exit(spark):
    with scratch_scope(spark) as retain:
        retained_df = retain(spark.range(2))
        [file, *_] = materialize(spark.range(3)).inputFiles()
        path = Path(file.removeprefix("file:"))
        assert path.exists()
    assert not path.exists() and retained_df.count() == 2


def test_measure_returns_scratch_table_and_metrics(spark):
    for n_rows, max_id in ((3, 2), (0, None)):
        df, *metrics = scratch.measure(spark.range(n_rows), F.count("*"), F.max("id"))
        assert [df.count(), max_id] == metrics == [n_rows, max_id]
