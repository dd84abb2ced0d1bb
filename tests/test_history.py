"""Test that job I/O scales with the requested data rather than the store's full history."""

import re
from datetime import date, timedelta

import pytest

from motorpool.admission.calendars import (
    CAR_CALENDAR,
    DRIVER_CALENDAR,
    get_up_to_date_calendars,
    refresh_calendars,
)
from motorpool.admission.journal import apply_requests, verdicts
from motorpool.catalog import discover_jobs
from motorpool.functions.dates import Period
from motorpool.functions.ranges import covering_ranges
from motorpool.plans import (
    allocation,
    exchange,
    housekeeping,
    intake,
    revenue,
    summaries,
)
from motorpool.schema import TABLES
from motorpool.sources import Store, open_store
from motorpool.sources.bulk import append_rows
from tests.branch import make_booking, branch, make_car, feed, make_hire
from tests.one_by_one import ReferenceModel
from tests.support import (
    assert_same_rows,
    make_df,
    make_tables,
    get_query_plan,
    write_export,
)
from tests.worlds import generate_random_dataset

PERIOD_REPORTS = (
    """top_n_location top_n_location_end_exclusive booking_revenue driver_revenue
    fleet_cost bookings_in_period bookings_inside_period pickups_in_period hires_in_period
    rentals_in_the_way cars_in_use""".split()
)


def corrupt_files(files):
    """Overwrite files with invalid data so that any job that opens one fails."""
    assert [file.write_bytes(b"junk") for file in files]


@pytest.fixture(scope="module")
def by_month(spark, data_dir, tmp_path_factory):
    store_dir = str(tmp_path_factory.mktemp("by_month"))
    exchange.file_by_month(spark, data_dir / "sf0.01", store_dir)
    return Store(spark, store_dir)


@pytest.mark.parametrize(
    "name", [*PERIOD_REPORTS, "compute_revenue", "rolling_revenue"]
)
def test_reports_prune_partitions_before_and_after_period(
    spark, data_dir, by_month, configure, side_by_side, request, name
):
    configure({"spark.sql.maxMetadataStringLength": 999})
    partition_filter_pattern = r"PartitionFilters: \[[^\]]*start_month#\d+ <= 202401\), \(end_month#\d+ >= 202401"

    def check_report(name):
        report_df = discover_jobs()[name](spark, by_month)
        assert name not in PERIOD_REPORTS or re.search(
            partition_filter_pattern, get_query_plan(report_df)
        )
        assert_same_rows(report_df, discover_jobs()[name](spark, data_dir / "sf0.01"))

    side_by_side(request, check_report)


def test_sql_queries_prune_partitions(spark, by_month, configure):
    configure({"spark.sql.maxMetadataStringLength": 999})
    query = "SELECT * FROM top_n_location(5, ?, ?)"
    period = ["2024-01-15", "2024-01-31"]
    result_df = exchange.sql(spark, by_month, query, period)
    assert (
        len(
            re.findall(
                r"PartitionFilters: \[[^\]]* >= 202401", get_query_plan(result_df)
            )
        )
        == 2
    )
    assert_same_rows(result_df, revenue.top_n_location(spark, by_month))


def test_partition_pruning_retains_long_bookings(spark, tmp_path):
    durations = [1, 31, 60, 61, 200, 395, 396, 2**31 - 1]
    bookings = [
        make_booking(n, 1, days, sdate=date(2020, 12, 1))
        for n, days in enumerate(durations)
    ]
    store = open_store(spark, branch(spark, bookings=bookings[:4]), tmp_path)
    exchange.file_by_month(spark, store)
    store.commit(
        append={"bookings": make_tables(spark, bookings=bookings[4:]).bookings}
    )
    bookings_in_period = discover_jobs()["bookings_in_period"]
    for offset_days in (0, 30, 60, 61, 62, 394, 395, 396):
        day = date(2020, 12, 1) + timedelta(offset_days)
        expected = [(n,) for n, days in enumerate(durations) if days > offset_days]
        assert_same_rows(
            bookings_in_period(spark, tmp_path, Period(day, day)).select("bid"),
            expected,
        )
    corrupt_files(tmp_path.glob("tables/bookings/*/*/end_month=202*/*.parquet"))
    assert_same_rows(
        bookings_in_period(spark, tmp_path, Period.parse("2999-01-01")).select("bid"),
        [(7,)],
    )


@pytest.mark.parametrize("n_requests", [4, 1200])
def test_batch_reads_only_requested_month_partitions(spark, tmp_path, n_requests):
    past_bookings = [
        make_booking(n, 1, 3, sdate=date(2022, 1, 1) + timedelta(9 * n))
        for n in range(60)
    ]
    new_bookings = [
        make_booking(bid, 1 + bid % 2 * 10, 2) for bid in range(1000, 1000 + n_requests)
    ]
    past_hires = [
        (row["bid"], 1, row["sdate"], row["sdate"], "01") for row in past_bookings
    ]
    tables = branch(
        spark,
        car_details=[make_car("p"), make_car("q")],
        bookings=[
            *past_bookings,
            make_booking(90, 1, 9999, sdate=date(2022, 1, 1)),
            make_booking(91, 1, 5),
            *new_bookings,
        ],
        assigns=[*((n, "p") for n in range(60)), (90, "q"), (91, "p")],
        hires=[*past_hires, make_hire(90, 1, 11, 11)],
    )
    store = open_store(spark, tables, tmp_path)
    refresh_calendars(store)
    corrupt_files(tmp_path.glob("tables/*_calendar/*/*/end_month=202[23]*/*.parquet"))
    requests = [("assigns", {"bid": 1001, "plate": "q"})]
    requests += [("assigns", {"bid": row["bid"], "plate": "p"}) for row in new_bookings]
    requests += [
        ("hires", make_hire(1001, 1, 11, 12)),
        ("hires", make_hire(1001, 1, 12, 12)),
    ]
    apply_requests(store, make_tables(spark, requests=feed(*requests)).requests)
    assert_same_rows(
        verdicts(store).where("accepted").select("seq"), [(3,), (len(requests),)]
    )


@pytest.mark.parametrize("seed", [31, 32])
def test_calendar_verdicts_match_sequential_replay(spark, tmp_path, seed):
    dataset = generate_random_dataset(seed, 900, ["bookings", "assigns", "hires"])
    store = open_store(spark, write_export(tmp_path, dataset))
    refresh_calendars(store)
    seqs = sorted(row["seq"] for row in dataset["requests"])
    for max_seq in (seqs[300], seqs[600], seqs[-1]):
        apply_requests(store, store.requests.where(f"seq <= {max_seq}"))
        assert len(get_up_to_date_calendars(store)) == 2
    assert_same_rows(
        verdicts(store), ReferenceModel(dataset).replay(), ["seq", "accepted"]
    )
    for calendar in (CAR_CALENDAR, DRIVER_CALENDAR):
        assert_same_rows(store[calendar.name], calendar.rows(store))


def test_new_booking_reserves_dates_for_orphaned_assignment(spark):
    tables = branch(
        spark,
        bookings=[make_booking(2, 1, 2), make_booking(3, 2, 2)],
        assigns=[(1, "p")],
    )
    store = open_store(spark, tables)
    refresh_calendars(store, ["assigns"])
    assign_requests = [("assigns", {"bid": bid, "plate": "p"}) for bid in (2, 3)]
    requests_df = make_tables(
        spark, requests=feed(("bookings", make_booking(1, 1, 9)), *assign_requests)
    ).requests
    for max_seq in (2, 3):
        apply_requests(store, requests_df.where(f"seq <= {max_seq}"))
    assert_same_rows(
        verdicts(store), [(1, True), (2, False), (3, False)], ["seq", "accepted"]
    )


def test_bulk_load_into_source_table_invalidates_calendar(spark):
    requests = feed(("assigns", {"bid": 2, "plate": "p"}))
    tables = branch(
        spark,
        bookings=[make_booking(1, 1, 5), make_booking(2, 2, 1)],
        requests=requests,
    )
    store = open_store(spark, tables)
    refresh_calendars(store)
    append_rows(
        store, "assigns", make_df(spark, "bid bigint, plate string", [(1, "p")])
    )
    assert_same_rows(allocation.auto_assign(spark, store), [(2, None)])
    assert get_up_to_date_calendars(store) == {DRIVER_CALENDAR.name}
    assert_same_rows(intake.admit_assigns(spark, store).select("accepted"), [(False,)])
    refresh_calendars(store)
    assert store[CAR_CALENDAR.name].count() == 1


def assert_calendars_in_sync(store, source):
    reopened_store = open_store(store.spark, source, store.address)
    assert get_up_to_date_calendars(reopened_store) == {
        CAR_CALENDAR.name,
        DRIVER_CALENDAR.name,
    }
    for calendar in (CAR_CALENDAR, DRIVER_CALENDAR):
        assert_same_rows(reopened_store[calendar.name], calendar.rows(reopened_store))


@pytest.mark.parametrize(
    "name",
    """auto_assign repair_double_bookings restricted_delete withdraw_records
    archive_closed_rentals quarantine_orphans""".split(),
)
def test_jobs_propagate_changes_to_calendars(
    spark, data_dir, side_by_side, request, name
):
    def check_job(name):
        export_dir = data_dir / "sf0.001"
        store = open_store(spark, export_dir)
        refresh_calendars(store)
        initial_counts = [
            store[calendar.name].count() for calendar in (CAR_CALENDAR, DRIVER_CALENDAR)
        ]
        assert_same_rows(
            discover_jobs()[name](spark, store),
            discover_jobs()[name](spark, export_dir),
        )
        assert_calendars_in_sync(store, export_dir)
        assert [
            store[calendar.name].count() for calendar in (CAR_CALENDAR, DRIVER_CALENDAR)
        ] != initial_counts

    side_by_side(request, check_job)


def test_rekey_updates_and_inserts_calendar_entries(spark):
    tables = branch(
        spark,
        bookings=[
            make_booking(1, 1, 2),
            make_booking(2, 11, 2),
            make_booking(3, 21, 2),
            make_booking(4, 5, 1),
        ],
        assigns=[(1, "p"), (4, "p"), (9, "p")],
        hires=[make_hire(4, 1, 5, 5)],
    )
    store = open_store(spark, tables)
    refresh_calendars(store)
    key_changes = {"assigns": (1, 2), "bookings": (3, 9), "hires": (4, 9)}
    key_change_dfs = {
        name: make_df(spark, "bid bigint, new_bid bigint", [key_changes[name]])
        for name in key_changes
    }
    assert_same_rows(
        housekeeping.rekey_rows(store, key_change_dfs).select("outcome"),
        [("updated",)] * 3,
    )
    assert_calendars_in_sync(store, tables)
    start_days_df = store[CAR_CALENDAR.name].selectExpr(
        "bid", "day(date_from_unix_date(int(first_day)))"
    )
    assert_same_rows(start_days_df, [(2, 11), (4, 5), (9, 21)])


def test_admission_reflects_dates_reserved_and_released_by_other_jobs(spark):
    tables = branch(spark, bookings=[make_booking(1, 1, 5), make_booking(2, 2, 1)])
    store = open_store(spark, tables)
    request_tables = make_tables(
        spark, requests=feed(*[("assigns", {"bid": 2, "plate": "p"})] * 2)
    )
    refresh_calendars(store)
    allocation.auto_assign(spark, store)
    apply_requests(store, request_tables.requests.where("seq = 1"))
    housekeeping.delete_rows(store, {"assigns": make_df(spark, "bid bigint", [(1,)])})
    apply_requests(store, request_tables.requests)
    assert_same_rows(verdicts(store), [(1, False), (2, True)], ["seq", "accepted"])
    assert_calendars_in_sync(store, tables)


def test_repair_skips_bookings_scan_and_rewrites_only_files_with_conflicts(
    spark, tmp_path
):
    bookings = [
        make_booking(n, 1, 3, sdate=date(2023, 1, 1) + timedelta(3 * n))
        for n in range(100)
    ]
    bookings[51]["sdate"] = bookings[50]["sdate"]
    tables = branch(spark, bookings=bookings, assigns=[(n, "p") for n in range(100)])
    store = open_store(spark, tables, tmp_path)
    store.commit(
        replace={
            name: store[name].repartitionByRange(10, "bid")
            for name in CAR_CALENDAR.sources
        }
    )
    refresh_calendars(store, ["assigns"])
    corrupt_files(tmp_path.glob("tables/bookings/*/*.parquet"))
    assert_same_rows(
        allocation.repair_double_bookings(spark, store).where("NOT kept"),
        [(51, "p", False, 50)],
    )
    for name in ("assigns", CAR_CALENDAR.name):
        assert_same_rows(
            store[name].select("bid"), [(n,) for n in range(100) if n != 51]
        )
        part_dirs = tmp_path.glob(f"tables/{name}/*")
        patch_count, base_count = sorted(
            spark.read.parquet(str(part_dir)).count() for part_dir in part_dirs
        )
        assert base_count == 100 and patch_count < 15


def test_covering_ranges_exclude_largest_gaps():
    assert covering_ranges([], []) == []
    extremes = [7, 2**63 - 1, 9, -(2**63)]
    assert covering_ranges(extremes, extremes) == [
        (-(2**63),) * 2,
        (7, 9),
        (2**63 - 1,) * 2,
    ]
    assert covering_ranges([0, 5, 200], [100, 6, 201]) == [(0, 100), (200, 201)]
    squares = [n * n for n in range(100)]
    assert covering_ranges(squares, squares) == [
        (0, 84**2),
        *zip(squares[85:], squares[85:]),
    ]


@pytest.fixture
def staff(spark, tmp_path):
    """Return a store with employees and drivers split into ten files each, and its input rows."""
    rows_by_table = {
        "employees": [(eid, f"name {eid}", None, 1) for eid in range(100)],
        "drivers": [(eid, f"licence {eid}") for eid in range(100)],
    }
    store = open_store(spark, branch(spark, **rows_by_table), tmp_path)
    store.commit(
        replace={
            name: store[name].repartitionByRange(10, "eid") for name in rows_by_table
        }
    )
    return store, rows_by_table


def test_key_changes_rewrite_only_affected_files(spark, staff, tmp_path):
    store, rows_by_table = staff
    drivers_snapshot_df = store.drivers
    requests = [
        ("delete_employee", {"eid": 5}),
        ("rekey_employee", {"eid": 55, "new_eid": 555}),
    ]
    apply_requests(store, make_tables(spark, requests=feed(*requests)).requests)
    housekeeping.delete_rows(
        store, {"drivers": make_df(spark, "eid bigint", [(6,), (777,)])}
    )
    key_changes_df = make_df(spark, "eid bigint, new_eid bigint", [(95, 6)])
    housekeeping.rekey_rows(store, {"drivers": key_changes_df})

    key_mappings = {
        "employees": {55: 555, 5: None},
        "drivers": {55: 555, 5: None, 6: None, 95: 6},
    }
    for name, key_mapping in key_mappings.items():
        expected = [
            (key_mapping.get(eid, eid), *values) for eid, *values in rows_by_table[name]
        ]
        reloaded_df = Store(spark, str(tmp_path))[name]
        assert_same_rows(reloaded_df, [row for row in expected if row[0] is not None])
        part_dirs = tmp_path.glob(f"tables/{name}/*")
        *patch_counts, base_count = sorted(
            spark.read.parquet(str(part_dir)).count() for part_dir in part_dirs
        )
        assert base_count == 100 and max(patch_counts) < 25
    assert_same_rows(drivers_snapshot_df, rows_by_table["drivers"])


def test_month_partitioned_table_rewrites_only_affected_partitions(
    spark, data_dir, tmp_path
):
    export_dir = data_dir / "sf0.001"
    exchange.file_by_month(spark, export_dir, str(tmp_path))
    stores = [Store(spark, str(tmp_path)), open_store(spark, export_dir)]
    for store in stores:
        housekeeping.archive_closed_rentals(spark, store, cutoff=date(2023, 8, 15))
    for name in housekeeping.RENTAL_TABLES:
        assert_same_rows(*(store[name] for store in stores), list(TABLES[name].columns))
    assert len(list(tmp_path.glob("tables/bookings/*/start_month=202401"))) == 1


def test_multi_month_car_counts_use_only_summary(spark, data_dir):
    export_dir = data_dir / "sf0.01"
    store = open_store(spark, export_dir)
    for cutoff in ("2023-09-01", "2024-03-01", "2999-01-01"):
        summaries.merge_bookings(store, store.bookings.where(f"bdate < '{cutoff}'"))
    store.commit(replace={"bookings": store.bookings.where("false")})
    report_df = summaries.rent_over_months(spark, store)
    assert_same_rows(report_df, summaries.rent_over_months(spark, export_dir))


def test_legacy_summary_plates_are_migrated_to_bitmaps(spark):
    rentals = {
        "bookings": [make_booking(1, 1, 1), make_booking(2, 5, 1)],
        "assigns": [(1, "p"), (2, "p")],
    }
    store = open_store(spark, branch(spark, **rentals))
    keys_sql = "1L zip, DATE '2024-08-01' month_start"
    metrics_sql = (
        "2L n_bookings, 30.00BD booking_revenue, 2L n_cars, 'unchanged' merge_action"
    )
    legacy_projections = {
        summaries.SUMMARY_TABLE: f"{keys_sql}, {metrics_sql}",
        summaries.COUNTED_BOOKINGS_TABLE: "explode(array(0L, 1L)) bid",
        "monthly_rent_cars": f"{keys_sql}, explode(array('p', 'sold')) plate",
    }
    store.commit(
        replace={
            name: spark.sql(f"SELECT {projection}")
            for name, projection in legacy_projections.items()
        }
    )
    summary_df = summaries.refresh_monthly_revenue(spark, store)
    assert_same_rows(summary_df.drop("zip", "month_start"), [(3, 40, 2, "updated")])


def test_distinct_car_count_is_exact_across_multiple_bitmaps(spark):
    base_tables = branch(spark, bookings=[make_booking(0, 1, 1)])
    ids_sql = "explode(sequence(1L, 70000L))"
    tables = base_tables.replacing(
        bookings=base_tables.bookings.selectExpr("* EXCEPT (bid)", f"{ids_sql} AS bid"),
        assigns=spark.range(1, 70_001).selectExpr(
            "id AS bid", "string(id % 40000 + 1) AS plate"
        ),
        car_details=base_tables.car_details.selectExpr(
            "*", f"{ids_sql} AS n"
        ).selectExpr("* EXCEPT (plate, n)", "string(n) AS plate"),
    )
    report_df = summaries.rent_over_months(
        spark, tables, periods=[Period.parse("2024-08-20")]
    )
    expected = [(1, 70_000, 40_000), (None, 70_000, 40_000)]
    assert_same_rows(report_df, expected, ["zip", "n_bookings", "n_cars"])
