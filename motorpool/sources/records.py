"""Split text files into records in parallel, allowing separators inside quotes.

A task that starts mid-file cannot know whether it is inside a quote, so it scans its split from
every possible start state and tracks the resulting end states. Chaining these transitions in file
order resolves each split's actual start state, and therefore its record boundaries. Only records
that contain a quoted separator are then shuffled for reassembly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from motorpool.filesystem import escape_glob
from motorpool.operators.groups import for_each_group
from motorpool.operators.joins import union_by_name
from motorpool.scratch import materialize, measure

_SPLIT_KEY = ["file", "split"]
_TRACE_COLUMNS = {
    "line": ("bigint", pa.int64()),
    "next_line": ("bigint", pa.int64()),
    "before": ("array<tinyint>", pa.list_(pa.int8())),
    "after": ("array<tinyint>", pa.list_(pa.int8())),
    "n_begun": ("array<int>", pa.list_(pa.int32())),
}


class QuoteStateMachine(NamedTuple):
    """A state machine for a format's quoting rules. States count from 0, the record boundary.

    Attributes:
        separator: The character that ends a record.
        advance: The transition function. Consumes separator-free text followed by one separator.
        unclosed: The states that are invalid at end of file.
    """

    separator: str
    n_states: int
    advance: Callable[[int, str], int]
    unclosed: frozenset[int]


def read_records(
    spark: SparkSession, paths: Sequence[str], fsm: QuoteStateMachine
) -> DataFrame:
    """Read each record's ``text``, ``file`` and ``line`` from UTF-8 files or directories.

    ``place`` is the sort key within a file. A record whose quote is still open at end of file is
    truncated at its first separator and flagged ``unclosed``, and parsing resumes from there.
    """
    lines_df = spark.read.text(
        [escape_glob(path) for path in paths], lineSep=fsm.separator
    )
    fragments_df = lines_df.select(
        decode_uri(F.col("_metadata.file_path")).alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("at"),
        F.lit(1).cast("bigint").alias("first_line"),
        F.col("value").alias("text"),
    )
    record_dfs = []
    while True:
        fragments_df, has_unclosed = _with_record_boundaries(fragments_df, fsm)
        record_dfs.append(
            _assemble_records(fragments_df.where("opens OR NOT unclosed"), fsm)
        )
        if not has_unclosed:
            return union_by_name(record_dfs)
        remaining_df = fragments_df.where("unclosed AND NOT opens")
        first_lines_df = remaining_df.groupBy("file").agg(
            F.min("line").alias("first_line")
        )
        remaining_df = remaining_df.select(*_SPLIT_KEY, "at", "text").join(
            materialize(first_lines_df), "file"
        )
        fragments_df = remaining_df.repartition(*_SPLIT_KEY).sortWithinPartitions(
            *_SPLIT_KEY, "at"
        )


def decode_uri(encoded: Column) -> Column:
    """Decode a URI-encoded file name or path from Spark, preserving literal plus signs."""
    return F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))


def _with_record_boundaries(
    fragments_df: DataFrame, fsm: QuoteStateMachine
) -> tuple[DataFrame, bool]:
    """Add ``line`` and ``record`` numbers and ``opens`` and ``closes`` flags to each fragment."""
    trace_ddl = ", ".join(
        f"{name} {type_}" for name, (type_, _) in _TRACE_COLUMNS.items()
    )
    schema = f"{fragments_df.schema.toDDL()}, {trace_ddl}"
    traced_df = materialize(
        fragments_df.mapInArrow(
            lambda batches: _trace_split_states(batches, fsm), schema
        )
    )
    last_ids_df = traced_df.groupBy(*_SPLIT_KEY).agg(F.max("at").alias("at"))
    split_ends_df = traced_df.drop("text").join(
        materialize(last_ids_df), [*_SPLIT_KEY, "at"], "left_semi"
    )
    schema = """file string, split bigint, state int, records_before bigint, split_line bigint,
        unclosed_record bigint"""
    start_states_df = for_each_group(
        split_ends_df,
        ["file"],
        lambda group: _resolve_split_start_states(group, fsm),
        schema,
    )
    start_states_df, n_unclosed = measure(start_states_df, F.count("unclosed_record"))
    annotated_df = traced_df.join(start_states_df, _SPLIT_KEY).selectExpr(
        *_SPLIT_KEY,
        "at",
        "text",
        "split_line + line AS line",
        "records_before + n_begun[state] AS record",
        "before[state] = 0 AS opens",
        "after[state] = 0 AS closes",
        "record <=> unclosed_record AS unclosed",
    )
    return annotated_df, n_unclosed > 0


def _trace_split_states(
    batches: Iterator[pa.RecordBatch], fsm: QuoteStateMachine
) -> Iterator[pa.RecordBatch]:
    """Scan each split from every possible start state. Array columns are indexed by start state."""
    current_split = None
    for batch in batches:
        rows = []
        for *split, text in zip(
            *(batch[name].to_pylist() for name in (*_SPLIT_KEY, "text"))
        ):
            if split != current_split:
                current_split, next_line = split, 0
                states_after, record_counts = (
                    list(range(fsm.n_states)),
                    [0] * fsm.n_states,
                )
            states_before, line = states_after, next_line
            transitions = {
                state: fsm.advance(state, text) for state in set(states_before)
            }
            states_after = [transitions[state] for state in states_before]
            record_counts = [
                n + (state == 0) for n, state in zip(record_counts, states_before)
            ]
            next_line += text.count("\n") + (fsm.separator == "\n")
            rows.append((line, next_line, states_before, states_after, record_counts))
        for (name, (_, type_)), values in zip(_TRACE_COLUMNS.items(), zip(*rows)):
            batch = batch.append_column(name, pa.array(values, type_))
        yield batch


def _resolve_split_start_states(
    split_ends: pa.Table, fsm: QuoteStateMachine
) -> pa.Table:
    """Resolve the start state and offsets of a file's splits from each split's last fragment."""
    start_states = []
    state = 0
    n_records = 0
    line = split_ends["first_line"][0].as_py()
    split_ends = split_ends.sort_by("split")
    for split_end in split_ends.to_pylist():
        start_states.append((state, n_records, line))
        n_records = n_records + split_end["n_begun"][state]
        line = line + split_end["next_line"]
        state = split_end["after"][state]
    unclosed = [n_records if state in fsm.unclosed else None] * len(start_states)
    types = [pa.int32(), pa.int64(), pa.int64(), pa.int64()]
    return pa.table(
        [
            split_ends["file"],
            split_ends["split"],
            *map(pa.array, [*zip(*start_states), unclosed], types),
        ],
        [*_SPLIT_KEY, "state", "records_before", "split_line", "unclosed_record"],
    )


def _assemble_records(fragments_df: DataFrame, fsm: QuoteStateMachine) -> DataFrame:
    fragments_df = fragments_df.withColumn("place", F.struct("split", "at"))
    sorted_fragments = F.sort_array(F.collect_list(F.struct("place", "text")))["text"]
    reassembled_df = (
        fragments_df.where("NOT (opens AND closes)")
        .groupBy("file", "record", "unclosed")
        .agg(
            F.min("place").alias("place"),
            F.min("line").alias("line"),
            F.array_join(sorted_fragments, fsm.separator).alias("text"),
        )
    )
    complete_df = fragments_df.where("opens AND closes")
    return union_by_name([complete_df, reassembled_df]).select(
        "file", "place", "line", "text", "unclosed"
    )
