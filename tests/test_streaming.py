"""Streaming results are unaffected by micro-batch boundaries, duplicate deliveries and restarts."""

import time
from collections import Counter, defaultdict
from datetime import UTC, datetime, timedelta
from functools import partial
from pathlib import Path

import pytest

from motorpool.functions.dates import Period
from motorpool.plans.revenue import revenue_per_location
from motorpool.sources import Store, open_store
from motorpool.streaming import jobs, monitors, revisions
from motorpool.streaming.admission import get_admitted_rows
from motorpool.streaming.feeds import read_feed
from tests.one_by_one import ReferenceModel
from tests.support import assert_same_rows, write_export, write_rows
from tests.worlds import generate_random_dataset


@pytest.fixture
def deliver(spark, tmp_path):
    """Run a job after writing each batch. A simulated crash forces a replay of the second one."""

    def run(job, dataset, batches, table="requests"):
        export = write_export(tmp_path / "export", dataset)
        feed = tmp_path / "feed"
        store_dir = tmp_path / "store"
        feed.mkdir()
        for batch_index, rows in enumerate(batches):
            write_rows(feed / f"{batch_index}.parquet", table, rows)
            result = job(spark, export, str(feed), str(store_dir))
            if batch_index == 1:
                uncommit_last_checkpoint_batch(store_dir)
        return result, Store(spark, str(store_dir))

    return run


def uncommit_last_checkpoint_batch(store_dir):
    """Delete the last checkpoint commit to simulate a crash right after the store commit."""
    [commits_dir] = Path(store_dir).glob("checkpoints/*/*/commits")
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def split_into_thirds(rows):
    size = len(rows) // 3
    return [rows[:size], rows[size : 2 * size], rows[2 * size :]]


def deduplicate_timed_requests(dataset):
    return list(
        {row["seq"]: row for row in dataset["requests"] if row["sent_at"]}.values()
    )


def test_admission_matches_reference_model(deliver):
    dataset = generate_random_dataset(
        17, 300, ["bookings", "assigns", "hires", "return_car"]
    )
    first, second, third = split_into_thirds(
        sorted(dataset["requests"], key=lambda r: r["seq"])
    )
    result, store = deliver(
        jobs.stream_admit, dataset, [first, second + first[:30], third + second]
    )
    reference = ReferenceModel(dataset)
    expected = reference.replay()
    assert_same_rows(result, expected, ["seq", "kind", "accepted"])
    assert_same_rows(
        store.quarantine, [row for row in expected if not row["accepted"]], ["seq"]
    )
    for name in ("bookings", "assigns", "hires", "returned"):
        assert_same_rows(store[name], reference.tables[name])
    assigned = [row for row in expected if row["accepted"] and row["kind"] == "assigns"]
    assert_same_rows(
        get_admitted_rows(store, "assigns"), assigned, ["bid", "seq", "plate"]
    )


def test_counts_requests_by_hour_and_kind(deliver):
    dataset = generate_random_dataset(19, 300)
    groups = defaultdict(list)
    for row in deduplicate_timed_requests(dataset):
        hour = row["sent_at"].replace(minute=0, second=0, microsecond=0)
        groups[hour, row["kind"]].append(row["seq"])
    result, _ = deliver(
        jobs.stream_request_counts, dataset, split_into_thirds(dataset["requests"])
    )
    assert_same_rows(
        result, [(*key, len(seqs), max(seqs)) for key, seqs in groups.items()]
    )


def test_counts_late_and_duplicate_requests_exactly_once(deliver):
    def make_request(seq, day):
        return {"seq": seq, "kind": "k", "sent_at": datetime(2024, 7, day, tzinfo=UTC)}

    first = make_request(1, 20)
    second = make_request(2, 20)
    batches = [[first], [second], [make_request(3, 19), make_request(4, 1), first]]
    result, _ = deliver(jobs.stream_request_counts, {}, batches)
    assert_same_rows(result, [(2, 2), (1, 3), (1, 4)], ["n_requests", "last_seq"])


def test_rental_times_join_handovers_to_earliest_return(deliver):
    dataset = generate_random_dataset(23, 400, ["handover", "return_car", "Handover"])
    requests = [
        row for row in deduplicate_timed_requests(dataset) if row["bid"] is not None
    ]
    expected = []
    for handover in (row for row in requests if row["kind"] == "handover"):
        start = handover["sent_at"]
        returns = [
            (row["sent_at"], row["seq"])
            for row in requests
            if (row["kind"], row["bid"]) == ("return_car", handover["bid"])
            and start <= row["sent_at"] <= start + timedelta(hours=720)
        ]
        end, seq = min(returns, default=(None, None))
        minutes = end and (end - start) // timedelta(minutes=1)
        expected.append((handover["seq"], handover["bid"], start, seq, end, minutes))
    latest_first = sorted(
        dataset["requests"], key=lambda row: str(row["sent_at"]), reverse=True
    )
    newest, middle, oldest = split_into_thirds(latest_first)
    result, _ = deliver(jobs.stream_rental_times, dataset, [[], middle, oldest, newest])
    assert_same_rows(result, expected)


def test_retry_bursts_are_sessionized_and_compacted(deliver, monkeypatch):
    monkeypatch.setattr(revisions, "_BATCHES_PER_COMPACTION", 2)
    dataset = generate_random_dataset(29, 600, ["assigns", "Handover"])
    requests = [
        row for row in deduplicate_timed_requests(dataset) if row["bid"] is not None
    ]
    events = [(row["kind"], row["bid"], row["sent_at"]) for row in requests]
    bursts = []
    for *key, sent_at in sorted(events):
        if (
            bursts
            and bursts[-1][:2] == key
            and sent_at - bursts[-1][3] < timedelta(minutes=30)
        ):
            bursts[-1][3:] = sent_at, bursts[-1][4] + 1
        else:
            bursts.append([*key, sent_at, sent_at, 1])
    result, store = deliver(
        jobs.stream_retry_bursts, dataset, split_into_thirds(dataset["requests"])
    )
    assert_same_rows(result, [burst for burst in bursts if burst[4] > 1])
    assert store["request_bursts"].where("revision = 0").isEmpty()


def test_location_revenue_matches_batch_query(spark, deliver):
    dataset = generate_random_dataset(31, 0)
    period = Period.parse("2024-01-20..2024-03-31")
    plate_counts = Counter(row["plate"] for row in dataset["assigns"])
    assigned_car_zips = {
        car["zip"] for car in dataset["car_details"] if plate_counts[car["plate"]]
    }
    dataset["locations"] = [(zip_, str(zip_), "") for zip_ in assigned_car_zips]
    job = partial(jobs.stream_location_revenue, period=period)
    result, store = deliver(
        job, dataset, split_into_thirds(dataset["assigns"]), "assigns"
    )
    assert_same_rows(result, revenue_per_location(spark, store, period).drop("lname"))


def test_running_query_picks_up_new_files(spark, tmp_path):
    dataset = generate_random_dataset(37, 60)
    store = open_store(spark, tmp_path, tmp_path / "store")
    feed = tmp_path / "feed"
    feed.mkdir()
    stream = read_feed(spark, str(feed), files_per_batch=1)
    query = monitors.count_requests(stream, store, every="200 milliseconds")
    try:
        for batch_index, rows in enumerate(split_into_thirds(dataset["requests"])):
            write_rows(tmp_path / "landing.parquet", "requests", rows)
            (tmp_path / "landing.parquet").rename(feed / f"{batch_index}.parquet")
            time.sleep(0.3)
        query.processAllAvailable()
    finally:
        query.stop()
    total_df = store[monitors.REQUEST_COUNTS].selectExpr("sum(n_requests)")
    assert store.version == 3 and total_df.first()[0] == len(
        deduplicate_timed_requests(dataset)
    )
