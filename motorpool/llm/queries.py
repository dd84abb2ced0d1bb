"""Full-table reports that run each corpus operator with its production parameters.

Document queries take a Spark session and the folder containing ``documents.parquet``. For operators
that return text, the report contains sizes and digests instead, so that two runs are cheap to
compare.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from motorpool.llm.batches import flat_map_groups
from motorpool.llm.conversation_trie import build_prefix_trie
from motorpool.llm.decontamination import find_contamination
from motorpool.llm.exact_dedup import mark_exact_duplicates
from motorpool.llm.mixing import plan_mix
from motorpool.llm.pii import BASE_KINDS, find_personal_data
from motorpool.llm.ppm import PpmModel
from motorpool.llm.quality import QualityModel
from motorpool.llm.secret_scan import PATTERN_KINDS, scan_secrets
from motorpool.llm.sharding import assign_shards, record_size
from motorpool.llm.simhash import find_near_duplicate_groups
from motorpool.llm.substring_dedup import remove_repeated_passages
from motorpool.llm.suffix_dedup import remove_repeated_bytes
from motorpool.llm.tables import read_benchmark, read_documents
from motorpool.llm.text import text_as_utf8, words
from motorpool.llm.unigrams import UnigramModel
from motorpool.scratch import materialize

N_SHARDS = 24

_ID_RANGE_BITS = 14
_HELD_OUT_SQL = "crc32(string(doc_id)) % 7 <=> 2"
_N_REMOVED_SQL = (
    "aggregate(spans, 0L, (n, span) -> n + span.end - span.start) AS n_removed"
)


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report secrets per document as ``kind:start:end``, with pattern-match counts and digest."""
    secrets = scan_secrets(read_documents(spark, folder))
    return _span_report(secrets, "secrets", PATTERN_KINDS, "n_confirmed")


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report PII per document, in the same format as :func:`secret_report`."""
    findings = find_personal_data(read_documents(spark, folder))
    return _span_report(findings, "findings", BASE_KINDS, "n_further")


def _span_report(
    rows: DataFrame, spans_col: str, kinds: Sequence[str], other_count_col: str
) -> DataFrame:
    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    def filter_spans(*selected_kinds: str) -> Column:
        return F.filter(spans_col, lambda span: span["kind"].isin(*selected_kinds))

    base_spans = filter_spans(*kinds)
    return rows.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(F.col(spans_col)).alias("spans"),
        (F.size(spans_col) - F.size(base_spans)).cast("bigint").alias(other_count_col),
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the canonical document with the same text, ignoring ASCII case."""
    return mark_exact_duplicates(read_documents(spark, folder))


def shard_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to 24 shards that are contiguous in ``doc_id`` and balanced by byte size.

    ``law`` names the balancing metric. ``grown_shard`` is null because adding a shard would move
    every shard boundary.
    """
    manifest = read_documents(spark, folder).select(
        "doc_id",
        record_size().alias("size"),
        F.crc32(text_as_utf8()).alias("text_crc32"),
    )
    return assign_shards(
        materialize(manifest), N_SHARDS, size=F.col("size")
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) grown_shard",
    )


def mix_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's sampled word count, source target and positions in the data mix.

    ``places`` lists the positions as ``shard:slot``. Duplicate rows are reported as one document.
    """
    plan = plan_mix(read_documents(spark, folder))
    # A document is sampled at most once per epoch, which bounds the collected list.
    positions = F.expr("sort_array(collect_list(struct(shard, slot))) AS places")
    return (
        plan.documents.join(
            plan.draws.groupBy("identity").agg(positions), "identity", "left"
        )
        .join(plan.sources, "source_no")
        .withColumn("places", F.coalesce("places", F.array()))
        .selectExpr(
            "identity.doc_id",
            "size",
            "source_size",
            "target",
            "size * array_size(places) AS taken",
            "source",
            "array_join(transform(places, at -> concat(at.shard, ':', at.slot)), ',') AS places",
        )
    )


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise each document after removing 200-byte substrings duplicated in the corpus."""
    return remove_repeated_bytes(read_documents(spark, folder)).selectExpr(
        "doc_id",
        "n_bytes",
        _N_REMOVED_SQL,
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise each document after removing 50-word passages that occur in earlier documents."""
    digest = F.sha2(F.array_join(words(), " "), 256).alias("kept_sha256")
    deduplicated = remove_repeated_passages(read_documents(spark, folder))
    return deduplicated.select("doc_id", "n_words", F.expr(_N_REMOVED_SQL), digest)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's hex SimHash and the minimum id among its transitive near-duplicates."""
    groups = find_near_duplicate_groups(read_documents(spark, folder))
    return groups.withColumn(
        "fingerprint", F.expr("lpad(lower(hex(fingerprint)), 16, '0')")
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each document holds an item of ``benchmark.parquet``, and which one above all."""
    return find_contamination(
        read_documents(spark, folder), read_benchmark(spark, folder)
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Train a quality classifier on the corpus and report each document's score and keep flag."""
    docs = read_documents(spark, folder)
    return QualityModel.train(docs).classify(docs)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's log10 probability under byte-level PPM and word unigram models.

    Training excludes the one seventh of documents that are ``held_out`` by the CRC-32 of their id.
    ``score`` and ``bits_per_byte`` come from the PPM model, and other metrics from the unigram model.
    Duplicate rows are each trained on and reported. Rows with a null id are never held out.
    """
    docs = read_documents(spark, folder)
    train_docs = docs.where(f"NOT {_HELD_OUT_SQL}")
    unigram_model = UnigramModel.train(train_docs)
    unigram_scores = unigram_model.score(docs).withColumnRenamed("score", "base_score")
    ppm_scores = PpmModel.train(train_docs).score(docs).dropDuplicates(["identity"])
    ppm_scores = ppm_scores.selectExpr(
        "identity", "score", "-score * log2(10) / n_tokens AS bits_per_byte"
    )
    return (
        unigram_scores.join(ppm_scores, "identity")
        .withColumn("doc_id", F.col("identity.doc_id"))
        .selectExpr(
            "doc_id",
            f"{_HELD_OUT_SQL} AS held_out",
            "n_tokens",
            "n_known",
            f"{unigram_model.n_tokens}L AS train_tokens",
            "base_score",
            "score",
            "bits_per_byte",
        )
    )


def trie_report(conversations: DataFrame) -> DataFrame:
    """Report each prefix trie node with a digest of the ids of conversations that end there.

    ``ends_sha256`` hashes the comma-separated ids in ascending order. Ids are collected in
    parallel, one chunk per id range, and each node's chunks are hashed incrementally.
    """

    def hash_ids(node_key: tuple, chunks: Iterator[tuple]) -> Iterator[tuple]:
        hasher = hashlib.sha256()
        for index, (_, ids) in enumerate(chunks):
            hasher.update(f",{ids}".encode() if index else ids.encode())
        yield *node_key, hasher.hexdigest()

    trie = build_prefix_trie(conversations)
    chunks = trie.ends.groupBy(
        "node", F.shiftright("conv_id", _ID_RANGE_BITS).alias("range")
    ).agg(F.expr("array_join(sort_array(collect_list(conv_id)), ',') AS ids"))
    digests = flat_map_groups(
        chunks, ["node"], F.col("range"), hash_ids, "node binary, ends string"
    )
    return trie.nodes.join(digests, "node", "left").selectExpr(
        "* EXCEPT (node, parent, ends)", "coalesce(ends, sha2('', 256)) AS ends_sha256"
    )
