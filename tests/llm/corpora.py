"""Small synthetic text corpora for tests."""

import random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()})

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """anchor at bytes epoch fingerprint hashes identity key kept part row score shard size
    slot text_sha256 token tokens""".split()

_FUNCTION_WORDS = "the of and to a in is that it for on with".split()
_SYLLABLES = "ba ke mi lo tu ran ves dor ni gal é ßa".split()


def generate_prose(seed, n_words):
    """Generate sentences that mix random pseudowords with English function words."""
    rng = random.Random(seed)
    words = []
    for _ in range(n_words):
        pseudoword = "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        word = rng.choice(_FUNCTION_WORDS) if rng.random() < 0.35 else pseudoword
        if not words or words[-1].endswith("."):
            word = word.capitalize()
        words.append(word + "." * (rng.random() < 0.1))
    return " ".join(words)


def corpus(spark, rows, n_partitions=3):
    """Build a DataFrame from texts (assigned IDs from 0) or ``(doc_id, text[, source])`` tuples."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    table = pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    return spark.createDataFrame(table).coalesce(n_partitions)


def with_conflicting_columns(docs):
    return docs.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in [*CONFLICTING_COLUMNS, "odd.name"])
    )


def make_edge_case_rows():
    """Return rows with null, empty, blank and very long texts, unusual whitespace and null sources."""
    return [
        (-5, generate_prose("negative", 70), None),
        (1001, None, "a"),
        (1002, "", None),
        (1003, " \t\r\n\x0b\x0c ", "a"),
        (1004, "  One\x0bTWO\xa0three\x1cÉÈ \0 😀\n", "B"),
        (1005, generate_prose("long", 40_000), "a"),
        (2**62, generate_prose("huge id", 70), "é"),
    ]


def read_sample_rows(folder, table="documents"):
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def write_corpus(folder, rows, benchmark=()):
    records = [dict(zip(SCHEMA.names, row)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, SCHEMA), folder / "documents.parquet")
    items = {
        "item_id": pa.array(range(len(benchmark)), pa.int64()),
        "text": pa.array(benchmark, pa.string()),
    }
    pq.write_table(pa.table(items), folder / "benchmark.parquet")
    return str(folder)


def run_sql(folder, statement):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{folder}/documents.parquet").create_view("documents")
        return pa.table(connection.sql(statement))


def index_by_id(df):
    rows = df.toArrow().to_pylist()
    rows_by_id = {row["doc_id"]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id
