"""Intake jobs produce the same verdicts and tables as applying requests sequentially."""

import pytest

from motorpool.admission.batch import Policy
from motorpool.admission.journal import apply_requests, verdicts
from motorpool.admission.upserts import decide_customer_upserts
from motorpool.plans import intake
from motorpool.schema import CUSTOMERS, TABLES
from motorpool.sources import Store, open_store
from tests.one_by_one import TODAY, ReferenceModel
from tests.support import (
    assert_same_rows,
    make_tables,
    make_requests,
    read_export,
    records,
    write_export,
)
from tests.worlds import generate_random_dataset

MASTER_DATA = ["locations", "car_models", "car_details", "employees", "drivers"]
STAFF = ["employees", "drivers", "add_employees", "delete_employee", "rekey_employee"]
SETTLED_COLUMNS = {"ccnum": "settled_ccnum", "cost": "settled_cost"}

# Job name -> (request kinds, mapping from result columns to reference model columns).
JOBS = {
    "admit_customers": (["customers"], {}),
    "admit_master_data": (MASTER_DATA, {}),
    "admit_bookings": (["bookings"], {}),
    "admit_assigns": (["assigns"], {}),
    "admit_hires": (["hires"], {}),
    "admit_handovers": (["handover"], {}),
    "admit_returned": (["returned"], {}),
    "return_car": (["return_car"], SETTLED_COLUMNS),
    "return_car_card_override": (["return_car"], SETTLED_COLUMNS),
    "cascade_delete": (["delete_employee"], {"driver_deleted": "driver_changed"}),
    "cascade_update": (["rekey_employee"], {"driver_updated": "driver_changed"}),
    "replay_rental_lifecycle": (
        ["bookings", "assigns", "handover", "return_car"],
        SETTLED_COLUMNS,
    ),
    "replay_request_log": (None, {}),
}


def assert_store_matches(store, reference, expected):
    for name in TABLES:
        if store.holds(name):
            assert_same_rows(
                store[name], reference.tables[name], list(TABLES[name].columns)
            )
    rejected = [request for request in expected if not request["accepted"]]
    assert_same_rows(
        store.quarantine.where("reason IS NOT NULL"), rejected, ["seq", "kind"]
    )


def check_job(spark, export_dir, store_dir, name):
    kinds, column_map = JOBS[name]
    reference = ReferenceModel(
        read_export(export_dir), card_override=name == "return_car_card_override"
    )
    expected = reference.replay(kinds)
    result = getattr(intake, name)(spark, export_dir, store_dir)
    columns = [column for column in result.columns if column != "reason"]
    rows = [
        [row.get(column_map.get(column, column)) for column in columns]
        for row in expected
    ]
    assert_same_rows(result, rows, columns)
    assert_store_matches(Store(spark, store_dir), reference, expected)
    assert {request["accepted"] for request in expected} == {True, False}


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_on_random_data(
    spark, tmp_path, side_by_side, request, name
):
    def check(name):
        kinds = JOBS[name][0]
        dataset = (
            generate_random_dataset(3, 400, [*kinds, "Handover"])
            if kinds
            else generate_random_dataset(3, 900)
        )
        export_dir = write_export(tmp_path / f"{name} export", dataset)
        check_job(spark, export_dir, str(tmp_path / name), name)

    side_by_side(request, check)


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_on_sample_data(
    spark, data_dir, tmp_path, side_by_side, request, name
):
    export_dir = str(data_dir / "sf0.01")
    side_by_side(
        request, lambda name: check_job(spark, export_dir, str(tmp_path / name), name)
    )


@pytest.mark.parametrize(
    ("kinds", "n_requests", "task_rows"),
    [(STAFF, 90, 60), (["car_models", "car_details", "add_car"], 200, 40)],
    ids=["staff", "fleet"],
)
def test_oversized_groups(
    spark, tmp_path, limit_task_rows, kinds, n_requests, task_rows
):
    limit_task_rows(task_rows)
    dataset = generate_random_dataset(5, n_requests, kinds)
    reference = ReferenceModel(dataset)
    expected = reference.replay()
    store = open_store(
        spark, write_export(tmp_path / "export", dataset), tmp_path / "store"
    )
    apply_requests(store, store.requests)
    assert_same_rows(verdicts(store), expected, ["seq", "accepted"])
    assert_store_matches(store, reference, expected)


def test_list_requests_report_one_row_per_element(spark, tmp_path):
    dataset = generate_random_dataset(7, 200, ["add_employees", "add_car"])
    export_dir = write_export(tmp_path / "export", dataset)
    store_dir = str(tmp_path / "store")
    reference = ReferenceModel(dataset)
    expected = reference.replay()
    inserted = {
        name: rows[len(dataset[name]) :] for name, rows in reference.tables.items()
    }

    counts = records(intake.atomic_requests(spark, export_dir, store_dir))
    assert_same_rows(counts, expected, ["seq", "kind", "accepted"])
    assert sum(row["n_parents"] for row in counts) == len(
        inserted["employees"] + inserted["car_models"]
    )
    assert sum(row["n_children"] for row in counts) == len(
        inserted["drivers"] + inserted["car_details"]
    )
    assert_store_matches(Store(spark, store_dir), reference, expected)

    employees_df = intake.add_employees(spark, export_dir, store_dir)
    assert_same_rows(
        employees_df.where("pos > 0"),
        inserted["employees"],
        ["eid", "ename", "ephone", "zip"],
    )
    assert_same_rows(
        employees_df.where("pdvl IS NOT NULL"), inserted["drivers"], ["eid", "pdvl"]
    )
    rejected = [
        row
        for row in expected
        if row["kind"] == "add_employees" and not row["accepted"]
    ]
    assert_same_rows(employees_df.where("pos = 0"), rejected, ["seq", "accepted"])

    cars_df = intake.add_car(spark, export_dir, store_dir)
    assert_same_rows(
        cars_df.where("pos > 0"),
        inserted["car_details"],
        list(TABLES["car_details"].columns),
    )
    car_requests = [row for row in expected if row["kind"] == "add_car"]
    assert_same_rows(
        cars_df.where("pos = 0"), car_requests, ["seq", "accepted", "brand", "model"]
    )


def test_extra_licences_do_not_create_drivers(spark):
    payload = {"eids": [1], "enames": ["n"], "zips": [1], "pdvls": ["kept", "surplus"]}
    requests = make_requests("add_employees", [payload])
    tables = make_tables(spark, locations=[(1, "l", "a")], requests=requests)
    assert_same_rows(
        intake.atomic_requests(spark, tables), [(1, 1)], ["n_parents", "n_children"]
    )


def test_upsert_keeps_latest_valid_signup(spark, tmp_path):
    dataset = generate_random_dataset(9, 30, ["customers"])
    expected = {
        row["email"]: row | {"merge_action": "unchanged"}
        for row in dataset["customers"]
    }
    existing_emails = set(expected)
    for request in sorted(dataset["requests"], key=lambda request: request["seq"]):
        [verdict] = ReferenceModel({"requests": [request]}).replay()
        if verdict["accepted"]:
            action = "updated" if verdict["email"] in existing_emails else "inserted"
            expected[verdict["email"]] = verdict | {"merge_action": action}
    export_dir = write_export(tmp_path / "export", dataset)
    columns = [*CUSTOMERS.columns, "merge_action"]
    for _ in range(2):
        merged_df = intake.upsert_customers(spark, export_dir, str(tmp_path / "store"))
        assert_same_rows(merged_df, list(expected.values()), columns)

    store = open_store(spark, export_dir, tmp_path / "reordered")
    for batch_filter in ("seq > 80", "seq <= 80"):
        requests_df = store.requests.where(batch_filter)
        apply_requests(
            store, requests_df, ["customers"], Policy(TODAY), decide_customer_upserts
        )
    assert_same_rows(store.customers, list(expected.values()), list(CUSTOMERS.columns))
