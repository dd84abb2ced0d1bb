"""Distributed operators match brute-force results, including on code paths for oversized groups."""

import random
import re
from datetime import UTC, datetime, timedelta
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from motorpool.operators import first_fit as first_fit_module
from motorpool.operators.availability import with_free_units
from motorpool.operators.claims import find_rejected_requests
from motorpool.operators.components import connected_components
from motorpool.operators.first_fit import first_fit
from motorpool.operators.groups import with_chunk
from motorpool.operators.joins import not_in
from motorpool.operators.overlaps import count_overlaps, find_overlapping_pairs
from motorpool.operators.ranking import top_ranked, with_position, with_global_rank
from motorpool.operators.reconcile import compare_ordered, compare_unordered
from motorpool.operators.timelines import merge_bursts, with_next_event
from tests.support import assert_same_rows, make_df, records

INTERVAL_SCHEMA = "id bigint, owner bigint, first_day bigint, last_day bigint"


@pytest.fixture
def many_partitions(configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


def random_intervals(dice, n, n_owners):
    """Generate intervals around epoch day 0 to cover page boundaries and dates before 1970."""
    starts = [dice.randrange(-70, 70) for _ in range(n)]
    return [
        (
            id_,
            dice.randrange(n_owners),
            start,
            start + dice.choice([0, 0, 1, 2, 5, 31, 32, 100]),
        )
        for id_, start in zip(dice.sample(range(-n, n), n), starts)
    ]


def intervals_overlap(left, right):
    return left[2] <= right[3] and right[2] <= left[3]


@pytest.mark.parametrize(
    ("n", "owners"), [(120, 40), (1500, 1)], ids=["sparse", "one hot owner"]
)
def test_overlaps(spark, n, owners):
    intervals = random_intervals(random.Random(n), n, owners)
    overlaps = {interval: [] for interval in intervals}
    for interval, other in permutations(intervals, 2):
        if interval[1] == other[1] and intervals_overlap(interval, other):
            overlaps[interval].append(other)
    df = make_df(spark, INTERVAL_SCHEMA, intervals)
    counts = [
        (*interval, len(others), min(others)[0])
        for interval, others in overlaps.items()
        if others
    ]
    assert_same_rows(count_overlaps(df, "owner", "id"), counts)
    pairs = [
        (
            interval[0],
            other[0],
            interval[1],
            max(interval[2], other[2]),
            min(interval[3], other[3]),
        )
        for interval, others in overlaps.items()
        for other in others
        if interval < other
    ]
    assert_same_rows(find_overlapping_pairs(df, "owner", "id"), pairs)


def test_free_units(spark):
    rng = random.Random(1)
    units = [(unit, unit % 2) for unit in range(30)]
    holds = random_intervals(rng, 90, 33)
    demands = random_intervals(rng, 300, 3)
    expected = []
    for demand in demands:
        busy_units = {hold[1] for hold in holds if intervals_overlap(demand, hold)}
        free_units = [
            unit for unit, pool in units if pool == demand[1] and unit not in busy_units
        ]
        expected.append((demand[0], len(free_units), min(free_units, default=None)))
    availability_df = with_free_units(
        make_df(spark, INTERVAL_SCHEMA.replace("owner", "pool"), demands),
        make_df(spark, "owner bigint, pool bigint", units),
        make_df(spark, INTERVAL_SCHEMA, holds),
        ["pool"],
        "owner",
    )
    assert_same_rows(availability_df, expected, ["id", "n_free", "first_free"])


@pytest.mark.parametrize(
    "task_rows", [1000, 35], ids=["one task per pool", "wavefront"]
)
def test_first_fit(spark, limit_task_rows, task_rows):
    limit_task_rows(task_rows)
    rng = random.Random(2)
    # Pool 0 has many units and demands, 1 has few units, 2 has no units, and 3 is small.
    units = [(unit, 0) for unit in range(50)] + [(50, 1), (51, 1), (52, 3), (53, 3)]
    initial_holds = random_intervals(rng, 70, 56)
    pools = [0] * 130 + [1] * 40 + [2] * 40 + [3] * 10
    demands = [
        (seq, pool, first, last, last + 1)
        for pool, (seq, _, first, last) in zip(
            pools, random_intervals(rng, len(pools), 1)
        )
    ]
    holds, expected = list(initial_holds), []
    for demand in sorted(demands):
        busy_units = {hold[1] for hold in holds if intervals_overlap(demand, hold)}
        unit = min(
            (u for u, pool in units if pool == demand[1] and u not in busy_units),
            default=None,
        )
        holds.append((None, unit, demand[2], demand[4]))
        expected.append((demand[0], unit))
    allocations_df = first_fit(
        make_df(
            spark,
            INTERVAL_SCHEMA.replace("owner", "pool") + ", hold_until bigint",
            demands,
        ),
        make_df(spark, "owner bigint, pool bigint", units),
        make_df(spark, INTERVAL_SCHEMA, initial_holds),
        ["pool"],
        "id",
        "owner",
    )
    assert_same_rows(allocations_df, expected, ["id", "owner"])


@pytest.mark.parametrize(
    "spanning", [[], [(1000, 0, 0, 9, 9)]], ids=["with gaps", "without"]
)
def test_first_fit_bounds_task_size_for_skewed_pool(
    spark, limit_task_rows, monkeypatch, spanning
):
    limit_task_rows(100)
    for_each_group = first_fit_module.for_each_group

    def for_each_group_with_limit(df, group_keys, func, schema):
        def run(group_table):
            if group_table.num_rows > 200:
                raise MemoryError(f"a task got {group_table.num_rows} rows")
            return func(group_table)

        return for_each_group(df, group_keys, run, schema)

    monkeypatch.setattr(first_fit_module, "for_each_group", for_each_group_with_limit)
    demands = [(seq, 0, seq % 10, seq % 10, seq % 10) for seq in range(1000)] + spanning
    allocations_df = first_fit(
        make_df(
            spark,
            INTERVAL_SCHEMA.replace("owner", "pool") + ", hold_until bigint",
            demands,
        ),
        make_df(spark, "owner bigint, pool bigint", [(unit, 0) for unit in range(90)]),
        make_df(spark, INTERVAL_SCHEMA, []),
        ["pool"],
        "id",
        "owner",
    )
    expected = [(seq, seq // 10 if seq < 900 else None) for seq in range(len(demands))]
    assert_same_rows(allocations_df, expected, ["id", "owner"])


def test_first_fit_splits_skewed_pool_at_demand_gaps(
    spark, limit_task_rows, monkeypatch
):
    rng = random.Random(6)
    starts = [10 * rng.randrange(30) + rng.randrange(6) for _ in range(900)]
    ends = [start + rng.randrange(4) for start in starts]
    demands = [
        (seq, 0, *interval, interval[1] + 1)
        for seq, interval in enumerate(zip(starts, ends))
    ]
    input_dfs = (
        make_df(
            spark,
            INTERVAL_SCHEMA.replace("owner", "pool") + ", hold_until bigint",
            demands,
        ),
        make_df(spark, "owner bigint, pool bigint", [(unit, 0) for unit in range(12)]),
        make_df(spark, INTERVAL_SCHEMA, random_intervals(rng, 25, 12)),
    )
    single_pass_rows = first_fit(*input_dfs, ["pool"], "id", "owner").collect()
    limit_task_rows(100)
    monkeypatch.delattr(first_fit_module, "_wavefront")
    assert_same_rows(first_fit(*input_dfs, ["pool"], "id", "owner"), single_pass_rows)


def tangled_claims(dice):
    return [
        (seq, f"r{resource}", dice.randrange(1, 8))
        for seq in range(200)
        for resource in dice.sample(range(80), dice.randint(1, 3))
    ]


def chained_claims(_):
    """Generate two chains of claims in which each verdict depends on the previous one."""
    return [
        (seq, f"r{seq % 2}-{seq // 2 + offset}", 1)
        for seq in range(80)
        for offset in (0, 1)
    ]


def waiting_claims(dice):
    """Generate claims where about a third (mask 0) require an earlier accepted claim."""
    return [
        (seq, f"r{resource}", dice.randrange(3))
        for seq in range(70)
        for resource in dice.sample(range(25), dice.randint(1, 2))
    ]


def hot_claims(dice):
    return [(seq, "hot", 3 << dice.randrange(30)) for seq in range(3000)]


@pytest.mark.parametrize("task_rows", [10_000, 30])
@pytest.mark.parametrize(
    "make", [tangled_claims, chained_claims, waiting_claims, hot_claims]
)
def test_find_rejected_requests(spark, limit_task_rows, make, task_rows):
    limit_task_rows(task_rows)
    claims = make(random.Random(3))
    granted, rejected = [], []
    for seq in sorted({claim[0] for claim in claims}):
        requested = [claim for claim in claims if claim[0] == seq]
        unmet_deps = {claim[1] for claim in requested if not claim[2]} - {
            claim[1] for claim in granted
        }
        if unmet_deps or any(
            a[1] == b[1] and a[2] & b[2] for a in requested for b in granted
        ):
            rejected.append((seq,))
        else:
            granted += requested
    assert_same_rows(
        find_rejected_requests(
            make_df(spark, "seq bigint, resource string, mask bigint", claims)
        ),
        rejected,
    )


@pytest.mark.parametrize("task_rows", [10_000, 40])
def test_connected_components(spark, limit_task_rows, task_rows):
    limit_task_rows(task_rows)
    chain = [
        (f"chain {n}", f"link {n + offset}") for n in range(200) for offset in (0, 1)
    ]
    star = [(f"star {n}", "hub") for n in range(100)]
    pairs = [(f"pair{n} {side}", f"card {n}") for n in range(20) for side in (0, 1)]
    edges_df = make_df(
        spark, "member string, value string", chain + star + pairs + [("alone 0", "x")]
    )
    components = {}
    for row in records(connected_components(edges_df, "member", "value")):
        components.setdefault(row["component"], set()).add(row["member"].split()[0])
    expected = ["alone", "chain", "star", *(f"pair{n}" for n in range(20))]
    assert sorted(map(sorted, components.values())) == sorted(
        [name] for name in expected
    )


def test_positions_are_global_across_partitions(spark, many_partitions):
    values = random.Random(4).sample(range(10_000), 3000)
    numbered_df = with_position(
        make_df(spark, "v int", [(v,) for v in values]), [F.desc("v")]
    )
    assert numbered_df.rdd.getNumPartitions() > 1
    expected = [
        {"v": v, "pos": pos} for pos, v in enumerate(sorted(values, reverse=True), 1)
    ]
    assert records(numbered_df) == expected


def test_tied_rows_share_max_rank(spark, many_partitions):
    df = make_df(
        spark, "name string, v int", [("b", 9), ("a", 9), ("c", 7), ("d", 1), ("e", 1)]
    )
    expected = [
        ("a", 2, 1, 1),
        ("b", 2, 1, 2),
        ("c", 3, 2, 3),
        ("d", 5, 3, 4),
        ("e", 5, 3, 5),
    ]
    assert_same_rows(
        with_global_rank(df, "v", ["name"]), expected, ["name", "rank", "tier", "pos"]
    )
    for n in (-1, 0, 1, 2, 4, 5, 9):
        expected_top = [row[:2] for row in expected if row[1] <= n]
        assert_same_rows(top_ranked(df, "v", n), expected_top, ["name", "rank"])


def test_chunks_keep_equal_rows_together(spark):
    rows = [("a", sort_key) for sort_key in (1, 2, 2, 2, 3, 4, 5)] + [("b", 9)]
    chunked_df = with_chunk(make_df(spark, "g string, o int", rows), ["g"], "o", 3)
    assert_same_rows(
        chunked_df,
        [(*row, chunk) for row, chunk in zip(rows, [0, 0, 0, 0, 1, 1, 2, 0])],
    )


@pytest.mark.parametrize(
    ("values", "passing"), [([1], [2]), ([1, None], []), ([], [1, 2, None])], ids=str
)
def test_not_in_follows_sql_null_semantics(spark, values, passing):
    df, values = (
        make_df(spark, "v int", [(v,) for v in side]) for side in ([1, 2, None], values)
    )
    assert_same_rows(not_in(df, values, "v"), [(v,) for v in passing])


@pytest.mark.parametrize(
    ("actual", "expected", "unordered", "ordered"),
    [
        ([1, 1, 2], [1, 2, 2], (3, 3, 0, 0, "Correct"), (3, 3, 1, 2, "Mismatch body")),
        ([None, 1], [1, None], (2, 2, 0, 0, "Correct"), (2, 2, 0, None, "Correct")),
        ([1, 2], [1, 3], (2, 2, 1, 1, "Mismatch body"), (2, 2, 1, 2, "Mismatch body")),
        ([], [None], (0, 1, 0, 1, "Mismatch length"), (0, 1, 1, 1, "Mismatch length")),
    ],
)
def test_reconciliation_ignores_column_names(
    spark, actual, expected, unordered, ordered
):
    actual = make_df(spark, "a int", [(v,) for v in actual])
    expected = make_df(spark, "b bigint", [(v,) for v in expected])
    assert_same_rows(compare_unordered(actual, expected), [unordered])
    assert_same_rows(compare_ordered(actual, expected, ["a"], ["b"]), [ordered])


@pytest.mark.parametrize("n_buckets", [1, 7, 1 << 14])
def test_bucket_digests_detect_all_differences(spark, n_buckets):
    shared = [(n % 50, None, [n]) for n in range(300)] * 2
    actual = [*shared, (1, None, None), (5, 5, [None, 1]), (6, 6, []), (6, 6, [])]
    expected = [*shared, (None, 1, None), (5, 5, [1, None]), *shared[:2]]
    input_dfs = (
        make_df(spark, "a int, b int, c array<int>", rows)
        for rows in (actual, expected)
    )
    assert_same_rows(
        compare_unordered(*input_dfs, n_buckets), [(604, 604, 3, 2, "Mismatch body")]
    )


def test_reconciliation_shuffles_only_mismatched_buckets(spark):
    df = spark.range(200_000, numPartitions=2)
    diff_df = compare_unordered(df, df.where("id != 77"), n_buckets=1000)
    assert_same_rows(diff_df.collect(), [(200_000, 199_999, 1, 0, "Mismatch length")])
    plan = spark._jvm.PythonSQLUtils.explainString(
        diff_df._jdf.queryExecution(), "formatted"
    )
    shuffle_row_counts = list(
        map(float, re.findall(r"ShuffleQueryStage.*rowCount=([\d.E+]+)", plan))
    )
    assert shuffle_row_counts and max(shuffle_row_counts) <= 1000


def random_timestamps(dice, n):
    start = datetime(2024, 7, 1, tzinfo=UTC)
    return [
        (
            dice.randrange(3),
            start + timedelta(minutes=5 * dice.randrange(250), microseconds=jitter),
        )
        for jitter in dice.choices([0, 0, 0, 1], k=n)
    ]


def test_next_event(spark):
    rng = random.Random(5)
    probes = random_timestamps(rng, 200)
    events = [
        (*event, n)
        for n, event in enumerate(random_timestamps(rng, 100))
        if event[0] < 2
    ]
    expected = [
        (
            key,
            ts,
            min((e[1:] for e in events if e[0] == key and e[1] >= ts), default=[None])[
                -1
            ],
        )
        for key, ts in probes
    ]
    matched_df = with_next_event(
        make_df(spark, "k int, at timestamp", probes),
        make_df(spark, "k int, at timestamp, n int", events),
        "k",
        "at",
        "n",
    )
    assert_same_rows(matched_df.select("k", "at", "next_event.n"), expected)


def test_incremental_burst_merge_matches_single_pass(spark):
    events = random_timestamps(random.Random(6), 150)
    gap = timedelta(minutes=30)
    expected = []
    for key, ts in sorted(events):
        if expected and expected[-1][0] == key and ts - expected[-1][2] < gap:
            expected[-1][2:] = ts, expected[-1][3] + 1
        else:
            expected.append([key, ts, ts, 1])
    schema = "k int, first_at timestamp, last_at timestamp, n_events bigint"
    first_df, second_df = (
        make_df(spark, schema, [(key, ts, ts, 1) for key, ts in batch])
        for batch in (events[:90], events[90:])
    )
    first_df = merge_bursts(first_df, ["k"], gap)
    assert_same_rows(merge_bursts(first_df.union(second_df), ["k"], gap), expected)
