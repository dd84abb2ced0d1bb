"""From raw documents to training shards: filter, deduplicate, decontaminate, mix and shard.

    python corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER

Each stage takes a Spark session, the previous stage's output and the corpus directory. All stages
except the last preserve the input columns, regardless of their names. Empty input produces empty
output, and texts are never truncated.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from motorpool.llm.decontamination import drop_contaminated
from motorpool.llm.mixing import MixConfig, mix_sources
from motorpool.llm.quality import QualityModel
from motorpool.llm.sharding import shard_in_storage_order, write_shards
from motorpool.llm.simhash import drop_near_duplicates
from motorpool.llm.tables import read_benchmark, read_documents
from motorpool.llm.workspace import workspace
from motorpool.session import build_session

N_SHARDS = 24
RECIPE = MixConfig()


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the documents and drop low-quality, null and blank texts.

    The filter depends only on the text, so duplicate rows get the same result, even without an id.
    """
    return QualityModel.train(docs).filter(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each group.

    Null, empty and blank texts are treated as duplicates of each other.
    """
    return drop_near_duplicates(docs, shingle=4, max_distance=4)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept.

    The filter depends only on the text, so duplicate rows get the same result, even without an id.
    """
    return drop_contaminated(docs, read_benchmark(spark, sf_dir))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to twice, keeping its id, to reach each source's target weight.

    Rows are returned in shuffled order. Null is a valid source and a valid id, texts without words
    are never sampled, and duplicate rows count as one document.
    """
    return mix_sources(docs, RECIPE).select("document.*")


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``size``, ``shard`` and ``slot`` columns, following the row order from the mixing stage.

    Every row gets its own slot, including duplicates and rows with nulls. Existing columns with
    these three names are overwritten.
    """
    return shard_in_storage_order(docs, N_SHARDS)


STAGES = [
    ("quality_classifier", keep_quality),
    ("simhash_near_dedup", drop_near_copies),
    ("decontamination", decontaminate),
    ("source_mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus. Each stage's output is written to Parquet and read back."""

    def run_stages(stages: list) -> DataFrame:
        if not stages:
            return read_documents(spark, sf_dir)
        *upstream_stages, (_, stage) = stages
        # A stage's input is stored in its workspace, so it is released once the output is written.
        with workspace(spark) as checkpoint:
            return checkpoint(stage(spark, run_stages(upstream_stages), sf_dir))

    return run_stages(STAGES)


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the shards")
    args = parser.parse_args()
    write_shards(run(build_session(), args.corpus), args.output)


if __name__ == "__main__":
    main()
