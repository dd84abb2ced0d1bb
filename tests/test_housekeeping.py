"""Test that deletes, re-keying, archiving and migration match row-by-row processing."""

import random
from datetime import date

import pyarrow.parquet as pq
import pytest

from motorpool.catalog import load_reference_sql
from motorpool.plans import housekeeping, ledger
from motorpool.plans.dry_run import broken_rules
from motorpool.plans.migration import load_under_rules
from motorpool.schema import TABLES
from motorpool.sources import Store, open_store
from tests.branch import august, make_booking, branch, make_car, make_hire
from tests.one_by_one import (
    ReferenceModel,
    RequestRejected,
    get_end_date,
    get_pool_key,
    apply_key_corrections_sequentially,
)
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_df,
    read_export,
    write_export,
)
from tests.worlds import generate_random_dataset


def test_deletes_booking_and_assignment_unless_handed_over(spark):
    bookings = [make_booking(bid, 1, 1) for bid in (1, 2, 3, 4)]
    tables = branch(
        spark, bookings=bookings, assigns=[(1, "p"), (2, "p")], handover=[(2, 1)]
    )
    store = open_store(spark, tables)
    keys_df = make_df(spark, "bid bigint", [(1,), (1,), (2,), (3,), (9,)])
    report_df = housekeeping.delete_rows(
        store, {"bookings": keys_df, "assigns": keys_df}
    )
    expected = [
        ("assigns", "1", True),
        ("assigns", "2", False),
        ("bookings", "1", True),
    ]
    expected += [("bookings", "2", False), ("bookings", "3", True)]
    assert_same_rows(report_df, expected, ["table_name", "key1", "deleted"])
    housekeeping.delete_rows(store, {"bookings": keys_df, "assigns": keys_df})
    assert_same_rows(store.bookings.select("bid"), [(2,), (4,)])
    assert_same_rows(store.assigns, [(2, "p")])
    with pytest.raises(ValueError, match="employees"):
        housekeeping.delete_rows(store, {"employees": keys_df})


def test_chained_rekeys_reuse_freed_keys(spark):
    rng = random.Random(1)
    key_changes = {
        zip_: rng.choice([None, zip_, *rng.sample(range(90), 20)]) for zip_ in range(60)
    }
    key_changes |= {zip_: zip_ - 1 for zip_ in range(101, 400)}
    names_by_zip = {zip_: f"branch {zip_}" for zip_ in key_changes}
    referenced_zips = {7, 8, 300}
    tables = branch(
        spark,
        locations=[(zip_, name, "") for zip_, name in names_by_zip.items()],
        employees=[],
        car_details=[make_car(str(zip_), zip=zip_) for zip_ in referenced_zips],
    )
    expected = []
    for old_zip, new_zip in sorted(key_changes.items()):
        conditions = [
            new_zip == old_zip,
            new_zip is None,
            old_zip in referenced_zips,
            new_zip in names_by_zip,
            True,
        ]
        outcome = ["unchanged", "incomplete", "restricted", "taken", "updated"][
            conditions.index(True)
        ]
        if outcome == "updated":
            names_by_zip[new_zip] = names_by_zip.pop(old_zip)
        expected.append((str(old_zip), outcome))
    store = open_store(spark, tables)
    key_changes_df = make_df(
        spark, "zip bigint, new_zip bigint", [*key_changes.items(), (999, 1000)]
    )
    for batch_df in (key_changes_df, key_changes_df.orderBy("new_zip")):
        report_df = housekeeping.rekey_rows(store, {"locations": batch_df})
        assert_same_rows(report_df, expected, ["key1", "outcome"])
        assert_same_rows(
            store.locations.select("zip", "lname"), list(names_by_zip.items())
        )
    assert store.version == 1


def test_rekey_is_idempotent_per_label(spark):
    store = open_store(spark, branch(spark, car_details=[make_car("A"), make_car("B")]))
    key_changes_df = make_df(
        spark, "plate string, new_plate string", [("A", "B"), ("B", "C")]
    )
    for label, expected_plates in (("", "AC"), ("", "AC"), ("once more", "BC")):
        housekeeping.rekey_rows(store, {"car_details": key_changes_df}, label)
        assert_same_rows(store.car_details.select("plate"), list(zip(expected_plates)))


@pytest.mark.parametrize("seed", [1, 2])
def test_key_corrections_match_sequential_reference(spark, tmp_path, seed):
    rng = random.Random(seed)

    def sample_keys(fraction):
        return [key for key in range(300) if rng.random() < fraction]

    dataset = {
        "assigns": [{"bid": bid, "plate": "p"} for bid in sample_keys(0.8)],
        "handover": [{"bid": bid, "eid": bid} for bid in sample_keys(0.6)],
        "returned": [{"bid": bid, "eid": bid} for bid in sample_keys(0.4)],
        "hires": [make_hire(bid, rng.randrange(150), 1, 2) for bid in sample_keys(0.5)],
        "employees": [{"eid": eid} for eid in sample_keys(0.8)],
        "drivers": [{"eid": eid, "pdvl": str(eid)} for eid in sample_keys(0.6)],
    }
    corrections = [
        (name, old_key, old_key + rng.choice([-3, -1, -1, -1, 2]))
        for name in housekeeping.RECORD_TABLES
        for old_key in (row[TABLES[name].key[0]] for row in dataset[name])
    ]
    export_dir = write_export(tmp_path / "export", dataset)
    store_dir = tmp_path / "store"
    corrections_df = make_df(
        spark, "table_name string, old_key bigint, new_key bigint", corrections
    )
    expected = list(apply_key_corrections_sequentially(dataset, corrections))
    assert len({row[3] for row in expected}) == 4
    for _ in range(2):
        store = open_store(spark, export_dir, store_dir)
        assert_same_rows(housekeeping.refile_records(store, corrections_df), expected)
        for name in housekeeping.RECORD_TABLES:
            assert_same_rows(store[name], dataset[name], list(TABLES[name].columns))
    with pytest.raises(ValueError, match="assigns"):
        housekeeping.refile_records(store, corrections_df.replace("hires", "assigns"))


def test_withdraw_records_is_idempotent_and_deletes_only_reported_rows(
    spark, data_dir, tmp_path
):
    export_dir = data_dir / "sf0.001"
    report_df = housekeeping.withdraw_records(spark, export_dir, str(tmp_path))
    deleted_keys = set(
        map(tuple, report_df.where("deleted").select("table_name", "row_key").collect())
    )
    housekeeping.withdraw_records(spark, export_dir, str(tmp_path))
    store = Store(spark, str(tmp_path))
    dataset = read_export(export_dir)
    for name in (*housekeeping.RECORD_TABLES, "employees"):
        [key] = TABLES[name].key
        assert_same_rows(
            store[name],
            [row for row in dataset[name] if (name, row[key]) not in deleted_keys],
        )


def test_incremental_archiving_does_not_drop_or_duplicate_rows(
    spark, data_dir, tmp_path
):
    export_dir = str(data_dir / "sf0.001")
    job = housekeeping.archive_closed_rentals
    for cutoff in (date(2020, 1, 1), date(2024, 1, 15)):
        job(spark, export_dir, str(tmp_path), cutoff)
    assert_matches_sql(job(spark, str(tmp_path)), export_dir, load_reference_sql(job))
    store = Store(spark, str(tmp_path))
    dataset = read_export(export_dir)
    for name in housekeeping.RENTAL_TABLES:
        combined_df = store[name].unionByName(store[f"archived_{name}"].drop("place"))
        assert_same_rows(combined_df, dataset[name])
    january_partitions = tmp_path.glob("tables/archived_bookings/*/place=2024-01")
    end_dates = {
        get_end_date(row)
        for partition_dir in january_partitions
        for row in pq.read_table(partition_dir).to_pylist()
    }
    assert {(end.year, end.month) for end in end_dates} == {(2024, 1)} and len(
        end_dates
    ) > 15


def insert_sequentially(dataset):
    reference, rejections = ReferenceModel({}), []
    for name, table in TABLES.items():
        for row in sorted(
            dataset[name], key=lambda row: [row[column] for column in table.key]
        ):
            try:
                reference.insert(name, row)
            except RequestRejected:
                rejections.append(
                    (
                        name,
                        str(row[table.key[0]]),
                        get_rejection_cause(reference, table, row),
                    )
                )
    return reference.tables, rejections


def get_rejection_cause(reference, table, row):
    if not all(
        reference.all(parent.name, **{key: row[key] for key in parent.key})
        for parent in table.parents
    ):
        return "parent"
    booking = reference.one("bookings", bid=row["bid"])
    if table.name == "assigns":
        matches_booking = get_pool_key(
            reference.one("car_details", plate=row["plate"])
        ) == get_pool_key(booking)
    else:
        dates = (
            booking["sdate"],
            row.get("fromdate"),
            row.get("todate"),
            get_end_date(booking),
        )
        matches_booking = table.name == "hires" and list(dates) == sorted(dates)
    return "clash" if matches_booking else "mismatch"


@pytest.mark.parametrize("sample", [True, False], ids=["sample", "crowded"])
def test_load_under_rules_matches_sequential_inserts(spark, data_dir, tmp_path, sample):
    random_export_dir = write_export(
        tmp_path / "export", generate_random_dataset(41, 0)
    )
    export_dir = str(data_dir / "sf0.01") if sample else random_export_dir
    store_dir = str(tmp_path / "store")
    expected_tables, rejections = insert_sequentially(read_export(export_dir))
    for _ in range(2):
        assert_same_rows(load_under_rules(spark, export_dir, store_dir), rejections)
    store = Store(spark, store_dir)
    for name in TABLES:
        assert_same_rows(store[name], expected_tables[name])
    assert store.version == 1 and len({cause for *_, cause in rejections}) > 1


def test_running_total_carries_across_range_partitions(spark, tmp_path, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    dataset = generate_random_dataset(43, 0)
    dataset["bookings"] = [
        row | {"ccnum": row["ccnum"][1]} for row in dataset["bookings"]
    ]
    export_dir = write_export(tmp_path, dataset)
    assert_matches_sql(
        ledger.card_ledger(spark, export_dir),
        export_dir,
        load_reference_sql(ledger.card_ledger),
    )


def test_dry_run_validates_arbitrary_candidates_without_committing(spark, tmp_path):
    tables = branch(spark, bookings=[make_booking(1, 1, 3), make_booking(2, 2, 3)])
    store = open_store(spark, tables, str(tmp_path))
    candidates = [(1, "assigns", 1, "p"), (2, "assigns", 2, "p")]
    candidates.append((3, "hires", 1, None, august(9), august(9)))
    schema = (
        "seq bigint, kind string, bid bigint, plate string, fromdate date, todate date"
    )
    violations_df = broken_rules(make_df(spark, schema, candidates), store)
    expected_violations = ["no_card", "outside_booking", "unassigned", "unknown_driver"]
    assert_same_rows(
        violations_df,
        [(1, []), (2, []), (3, expected_violations)],
        ["seq", "broken_rules"],
    )
    assert not list(tmp_path.iterdir())
