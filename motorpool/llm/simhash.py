"""Near-duplicate detection by SimHash fingerprints of word shingles."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from motorpool.llm.anchor_points import link_fingerprints
from motorpool.llm.batches import flat_map_rows
from motorpool.llm.text import identity, identity_type, pack_documents, text_as_utf8
from motorpool.llm.workspace import workspace
from motorpool.operators.components import label_nodes
from motorpool.operators.joins import join_summary
from motorpool.scratch import materialize
from motorpool.session import shuffle_partitions

_SEED = 42
_SHINGLE_BATCH_SIZE = (1 << 16) - 1


def find_near_duplicate_groups(
    docs: DataFrame, shingle: int = 4, max_distance: int = 4, tile_rows: int = 8192
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row of ``docs``.

    Fingerprints are linked if their Hamming distance is at most ``max_distance``, and each
    connected component is labelled with its smallest id. Null, empty and blank texts have
    fingerprint 0 and are linked like any other. Duplicate rows get the same result. Rows with a
    null id are linked too, but never supply a component id. Texts are never truncated, and other
    columns are ignored.
    """
    members = _assign_components(docs, shingle, max_distance, tile_rows)
    return members.selectExpr(
        "identity.doc_id", "fingerprint", "first.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle: int = 4, max_distance: int = 4, tile_rows: int = 8192
) -> DataFrame:
    """Keep exactly one row, with the smallest id, per :func:`find_near_duplicate_groups` group."""
    canonical = _assign_components(docs, shingle, max_distance, tile_rows).where(
        "identity = first"
    )
    distinct_docs = pack_documents(docs).dropDuplicates(["identity"])
    return distinct_docs.join(canonical, "identity", "left_semi").select("row.*")


def fingerprint(text: bytes, shingle: int) -> int:
    """Compute the SimHash of ``text`` as a signed 64-bit integer.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. ASCII letters are
    lowercased first. A text with fewer than ``shingle`` words is treated as a single shingle.
    """
    words = text.lower().split()
    shingle_size = min(shingle, len(words))
    shingles = map(b" ".join, zip(*(words[offset:] for offset in range(shingle_size))))
    hashes = map(xxh64_digest, shingles, repeat(_SEED))
    bit_counts = np.zeros(64, np.int64)
    while batch := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
        bit_counts += (
            np.unpackbits(np.frombuffer(batch, np.uint8))
            .reshape(-1, 64)
            .sum(0, np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(words) - shingle_size + 1), signed=True
    )


def _assign_components(
    docs: DataFrame, shingle: int, max_distance: int, tile_rows: int
) -> DataFrame:
    """Return each row's ``identity``, ``fingerprint`` and canonical identity (``first``)."""
    if shingle < 1 or max_distance < 0:
        raise ValueError("a shingle needs a word, and a distance cannot be negative")
    spark = docs.sparkSession

    def hash_document(identity: dict, text: bytes) -> Iterator[tuple]:
        yield identity, fingerprint(text, shingle)

    def min_identity(column: str) -> Column:
        return F.expr(
            f"min(struct({column}.doc_id IS NULL, {column})).{column} AS first"
        )

    with workspace(spark) as save_result:
        schema = f"identity {identity_type()}, fingerprint bigint"
        hashed = materialize(
            flat_map_rows(
                docs.select(identity(), text_as_utf8()), hash_document, schema
            )
        )
        # Deduplicate fingerprints before they are replicated for linking.
        distinct = materialize(
            hashed.groupBy("fingerprint").agg(min_identity("identity"))
        )
        repartitioned = distinct.drop("first").repartition(
            shuffle_partitions(spark), "fingerprint"
        )
        labels = label_nodes(link_fingerprints(repartitioned, max_distance, tile_rows))
        labelled = materialize(
            distinct.join(
                labels.toDF("fingerprint", "component"), "fingerprint", "left"
            ).withColumn("component", F.coalesce("component", "fingerprint"))
        )
        canonical = labelled.groupBy("component").agg(min_identity("first"))
        groups = join_summary(labelled.drop("first"), canonical, "component")
        return save_result(hashed.join(groups, "fingerprint").drop("component"))
