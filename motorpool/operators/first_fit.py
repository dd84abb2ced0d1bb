"""First-fit allocation: assign each demand, in order, the lowest available unit in its pool."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from motorpool.operators.groups import for_each_group, find_oversized_groups, with_chunk
from motorpool.operators.joins import join_summary, union_by_name
from motorpool.scratch import materialize, measure
from motorpool.session import task_rows

# Number of days in a unit's bitmap that cost a task about as much as one row.
_DAYS_PER_ROW = 256


def first_fit(
    demands: DataFrame,
    units: DataFrame,
    reserved_spans: DataFrame,
    pool_cols: list[str],
    turn: str,
    unit: str,
) -> DataFrame:
    """Return each demand with its allocated ``unit``, or null if none is available.

    Pools share no units, so they are allocated in parallel, each in a single ordered pass. A pool
    with more than ``spark.motorpool.taskRows`` demands or reservations is split into independent
    time ranges at days that no demand spans. Any range that is still too large is distributed
    across tasks by :func:`_wavefront`. Neither optimization changes the result.

    Args:
        demands: Spans with ``pool_cols``, a unique ``turn`` that defines their order, and
            ``hold_until``: the last day on which the allocated unit stays reserved.
        units: One row per ``unit``, with ``pool_cols``.
        reserved_spans: The spans during which a ``unit`` is already reserved.
    """
    reservations = reserved_spans.selectExpr(
        unit, "first_day", "last_day AS hold_until"
    ).dropna()
    supply = units.select(*pool_cols, unit)
    supply = union_by_name([supply, supply.join(reservations.hint("merge"), unit)])
    demands = demands.select(*pool_cols, turn, "first_day", "last_day", "hold_until")
    rows = union_by_name([demands, supply]).withColumnsRenamed(
        {turn: "turn", unit: "unit"}
    )
    rows = materialize(rows.withColumn("is_demand", F.isnotnull("turn")))

    max_rows = task_rows(rows.sparkSession)
    regular, oversized = _split_by_group_size(rows, pool_cols, max_rows)
    allocations = [_allocate_groups(regular, pool_cols)]
    if oversized is not None:
        oversized = materialize(_deduplicate_holdings(oversized, pool_cols))
        range_cols = [*pool_cols, "stretch"]
        regular, oversized = _split_by_group_size(
            materialize(_partition_by_time_range(oversized, pool_cols, max_rows)),
            range_cols,
            max_rows,
        )
        allocations.append(_allocate_groups(regular, range_cols))
        if oversized is not None:
            allocations += _wavefront(oversized, range_cols, max_rows)
    renamed = union_by_name(allocations).withColumnsRenamed(
        {"turn": turn, "unit": unit}
    )
    return renamed.select(*demands.columns, unit)


def _split_by_group_size(
    rows: DataFrame, group_cols: list[str], max_rows: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into groups that fit in one task and oversized groups (``None`` if absent)."""
    oversized_keys = find_oversized_groups(
        rows, [*group_cols, "is_demand"], max_rows
    ).select(group_cols)
    if oversized_keys.isEmpty():
        return rows, None
    oversized_keys = materialize(oversized_keys)
    return rows.join(oversized_keys, group_cols, "left_anti"), rows.join(
        oversized_keys, group_cols, "left_semi"
    )


def _deduplicate_holdings(rows: DataFrame, pool_cols: list[str]) -> DataFrame:
    """Keep one reservation per unit and start day, so the number of days bounds a unit's rows."""
    by_start = rows.where("NOT is_demand").groupBy(
        *pool_cols, "unit", "first_day", "is_demand"
    )
    return union_by_name(
        [rows.where("is_demand"), by_start.agg(F.max("hold_until").alias("hold_until"))]
    )


def _partition_by_time_range(
    rows: DataFrame, pool_cols: list[str], max_rows: int
) -> DataFrame:
    """Assign demands to time ranges (``stretch``), each with all units and overlapping reservations.

    Demands on opposite sides of a gap are independent. Short ranges are merged until they fill
    half a task, which limits the overhead of replicating the units. The windows and collected
    lists process at most one row per pool and start day.
    """
    daily_stats = rows.where("is_demand").groupBy(*pool_cols, "first_day")
    max_end_day = F.max(F.greatest("first_day", "last_day", "hold_until"))
    daily_stats = daily_stats.agg(max_end_day.alias("reach"), F.count("*").alias("n"))
    day_window = Window.partitionBy(*pool_cols).orderBy("first_day")
    preceding_window = day_window.rowsBetween(Window.unboundedPreceding, -1)
    after_gap = F.col("first_day") > F.max("reach").over(preceding_window)
    time_ranges = (
        daily_stats.withColumn(
            "n_before",
            F.when(after_gap, F.sum("n").over(preceding_window)).otherwise(0),
        )
        .withColumn(
            "stretch", F.floor(F.max("n_before").over(day_window) * 2 / max_rows)
        )
        .groupBy(*pool_cols, "stretch")
        .agg(F.min("first_day").alias("first"), F.max("reach").alias("last"))
        .groupBy(*pool_cols)
        .agg(F.expr("collect_list(struct(stretch, first, last)) AS stretches"))
    )
    units = (
        rows.where("NOT is_demand").select(*pool_cols, "unit", "is_demand").distinct()
    )
    spans_and_units = union_by_name([rows.where("first_day IS NOT NULL"), units])
    overlap_sql = "first_day <= s.last AND greatest(first_day, hold_until) >= s.first"
    range_id = F.expr(
        f"explode(filter(stretches, s -> first_day IS NULL OR {overlap_sql}).stretch)"
    )
    return (
        join_summary(spans_and_units, time_ranges, pool_cols)
        .withColumn("stretch", range_id)
        .drop("stretches")
    )


def _wavefront(rows: DataFrame, pool_cols: list[str], max_rows: int) -> list[DataFrame]:
    """Allocate oversized pools by splitting demands into chunks and units into blocks.

    Allocation within a block depends only on the demands that no lower block could satisfy.
    Chunks are therefore pipelined through the blocks in order, advancing one block per step, with
    each block processing a different chunk. Each unit remains a single row with one bit per start
    day, regardless of how many demands it serves. A block is activated by its first demand.
    """
    block_cols = [*pool_cols, "block"]
    # Safe to collect: the size is bounded by the number of calendar days, not the row count.
    start_days = sorted(rows.agg(F.collect_set("first_day")).first()[0])
    units_per_block = max(
        1, max_rows * _DAYS_PER_ROW // max(len(start_days), _DAYS_PER_ROW)
    )
    units = materialize(
        _with_busy_days(rows.where("NOT is_demand"), pool_cols, start_days)
    )
    blocks = with_chunk(units, pool_cols, "unit", units_per_block).withColumnRenamed(
        "chunk", "block"
    )
    blocks = materialize(blocks.withColumn("is_demand", F.lit(False)))
    chunks = with_chunk(rows.where("is_demand"), pool_cols, "turn", max_rows)
    demands, last_chunk = measure(chunks, F.max("chunk"))

    results, step, n_pending = [], 0, 0
    pending = active_blocks = blocks.where("false")
    while step <= (last_chunk or 0) or n_pending:
        new_demands = (
            demands.where(f"chunk = {step}")
            .drop("chunk")
            .withColumn("block", F.expr("0L"))
        )
        active_demands = union_by_name([new_demands, pending])
        new_block_keys = active_demands.select(block_cols).subtract(
            active_blocks.select(block_cols)
        )
        step_input = union_by_name(
            [
                active_demands,
                active_blocks,
                blocks.join(new_block_keys, block_cols, "left_semi"),
            ]
        )
        step_input = step_input.withColumn("moves_on", F.lit(False))
        step_output = for_each_group(
            step_input,
            block_cols,
            lambda rows: _allocate_block(rows, start_days),
            step_input.schema,
        )
        step_output, n_pending = measure(step_output, F.count_if("moves_on"))
        results.append(step_output.where("is_demand AND NOT moves_on"))
        pending = step_output.where("moves_on").withColumn("block", F.expr("block + 1"))
        active_blocks = step_output.where(
            f"NOT is_demand AND block > {step - (last_chunk or 0)}"
        )
        step += 1
    return results


def _with_busy_days(
    supply: DataFrame, pool_cols: list[str], start_days: list[int]
) -> DataFrame:
    """Return one row per unit, with a ``busy`` bitmap marking its reserved ``start_days``."""

    def build_bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bitmaps = []
            for reservations in batch["holdings"].to_pylist():
                busy = np.zeros(len(start_days), bool)
                for first_day, hold_until in reservations:
                    busy[_day_slice(start_days, first_day, hold_until)] = True
                bitmaps.append(np.packbits(busy, bitorder="little").tobytes())
            yield batch.drop_columns("holdings").append_column(
                "busy", pa.array(bitmaps, "binary")
            )

    reservation_sql = "IF(first_day IS NULL, NULL, array(first_day, hold_until))"
    units = supply.groupBy(*pool_cols, "unit").agg(
        F.expr(f"collect_list({reservation_sql}) AS holdings")
    )
    return units.mapInArrow(
        build_bitmaps, f"{units.drop('holdings').schema.toDDL()}, busy binary"
    )


def _allocate_groups(rows: DataFrame, cell: list[str]) -> DataFrame:
    return for_each_group(rows, cell, _allocate_pool, rows.schema)


def _allocate_pool(cell: pa.Table) -> pa.Table:
    """Populate ``unit`` for the demands of an entire pool, given one row per reservation."""
    demands, supply = _split_demand_and_supply(cell)
    units = supply["unit"].unique().to_pylist()
    start_days = sorted(cell["first_day"].drop_null().unique().to_pylist())
    calendar = _OccupancyCalendar(units, start_days, [0] * len(start_days))
    unit_to_index = {unit: index for index, unit in enumerate(units)}
    if demands.num_rows:
        for unit, first_day, hold_until in _iter_rows(
            supply, "unit", "first_day", "hold_until"
        ):
            if first_day is not None:
                calendar.hold(unit_to_index[unit], first_day, hold_until)
    return calendar.serve(demands)


def _allocate_block(cell: pa.Table, start_days: list[int]) -> pa.Table:
    """Allocate a block to a chunk and return both. Demands past the last block stay unassigned."""
    demands, supply = _split_demand_and_supply(cell)
    if not demands.num_rows or not supply.num_rows:
        return cell
    day_bitmaps = _transpose_bitmaps(supply["busy"].to_pylist(), len(start_days))
    busy = [int.from_bytes(bitmap, "little") for bitmap in day_bitmaps]
    allocations = _OccupancyCalendar(
        supply["unit"].to_pylist(), start_days, busy
    ).serve(demands)
    unit_bitmaps = _transpose_bitmaps(
        [mask.to_bytes(len(day_bitmaps[0]), "little") for mask in busy], len(supply)
    )
    is_unassigned = allocations["unit"].is_null().to_pylist()
    return pa.concat_tables(
        [
            _replace_column(allocations, "moves_on", is_unassigned),
            _replace_column(supply, "busy", unit_bitmaps),
        ]
    )


class _OccupancyCalendar:
    """Track a bitset of ``busy`` units for each start day.

    Two spans overlap if and only if one contains the other's start day, so only start days need
    to be tracked.
    """

    def __init__(self, units: list, starts: list[int], busy: list[int]) -> None:
        self.units = units
        self.starts = starts
        self.busy = busy

    def hold(self, unit_index: int, first_day: int, last_day: int) -> None:
        unit_bit = 1 << unit_index
        span = _day_slice(self.starts, first_day, last_day)
        self.busy[span] = [mask | unit_bit for mask in self.busy[span]]

    def serve(self, demands: pa.Table) -> pa.Table:
        assigned_units = []
        for first_day, last_day, hold_until in _iter_rows(
            demands, "first_day", "last_day", "hold_until"
        ):
            busy_mask = reduce(
                or_, self.busy[_day_slice(self.starts, first_day, last_day)], 0
            )
            lowest_free = (busy_mask ^ (busy_mask + 1)).bit_length() - 1
            if found := lowest_free < len(self.units):
                self.hold(lowest_free, first_day, hold_until)
            assigned_units.append(self.units[lowest_free] if found else None)
        return _replace_column(demands, "unit", assigned_units)


def _day_slice(start_days: list[int], first_day: int, last_day: int) -> slice:
    return slice(bisect_left(start_days, first_day), bisect_right(start_days, last_day))


def _split_demand_and_supply(cell: pa.Table) -> tuple[pa.Table, pa.Table]:
    is_demand = cell["is_demand"].to_numpy()
    return cell.filter(is_demand).sort_by("turn"), cell.filter(~is_demand).sort_by(
        "unit"
    )


def _transpose_bitmaps(bitmaps: list[bytes], n_bits: int) -> list[bytes]:
    packed = np.frombuffer(b"".join(bitmaps), np.uint8).reshape(len(bitmaps), -1)
    bits = np.unpackbits(packed, axis=1, count=n_bits, bitorder="little")
    return [row.tobytes() for row in np.packbits(bits.T, axis=1, bitorder="little")]


def _replace_column(table: pa.Table, column: str, values: list) -> pa.Table:
    field = table.schema.field(column)
    return table.set_column(
        table.column_names.index(column), field, pa.array(values, field.type)
    )


def _iter_rows(table: pa.Table, *columns: str) -> zip:
    return zip(*(table[column].to_pylist() for column in columns))
