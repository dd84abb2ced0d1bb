"""Query plan and executor-loss tests for operators that must run on a large cluster."""

import re

import pytest
from pyspark.sql import functions as F

from motorpool.llm import queries
from motorpool.llm.conversation_trie import digest_conversations
from motorpool.llm.hard_negatives import mine_hard_negatives
from motorpool.llm.mixing import mix_sources
from motorpool.llm.sharding import shard_in_storage_order
from motorpool.llm.simhash import drop_near_duplicates
from motorpool.llm.substring_dedup import remove_repeated_passages
from motorpool.llm.tables import read_documents, read_embeddings, read_turns
from tests.support import assert_same_rows, get_query_plan, records


@pytest.mark.parametrize(
    "name", ["exact_copies", "shard_manifest", "benchmark_leaks", "mix_report"]
)
def test_no_python_runs_on_executors(spark, data_dir, written_plans, name):
    final_plan = get_query_plan(getattr(queries, name)(spark, data_dir / "sf0.001"))
    plans = final_plan + "".join(written_plans)
    assert not re.search("Python|Pandas|Arrow|RDD|Cartesian|NestedLoop", plans)


def test_passage_dedup_join_does_not_shuffle_texts(spark, data_dir, nothing_is_small):
    plan = get_query_plan(
        remove_repeated_passages(read_documents(spark, data_dir / "sf0.001"))
    )
    assert (
        "Bucketed: true" in plan
        and "Broadcast" not in plan
        and plan.count("Exchange") == 1
    )


@pytest.mark.parametrize(
    "name", ["repeated_bytes", "language_model_scores", "mix_report"]
)
def test_executor_loss_does_not_change_reports(spark, data_dir, request, name):
    def collect_report():
        result = getattr(queries, name)(spark, data_dir / "sf0.001")
        double_columns = [
            column for column, dtype in result.dtypes if dtype == "double"
        ]
        return records(
            result.withColumns(
                {column: result[column].cast("float") for column in double_columns}
            )
        )

    baseline = collect_report()
    request.getfixturevalue("losing_executors")
    assert_same_rows(collect_report(), baseline)


@pytest.mark.parametrize(
    "operator, n_shuffles", [(drop_near_duplicates, 1), (mix_sources, 2)]
)
def test_texts_are_not_shuffled_unnecessarily(
    spark, data_dir, nothing_is_small, operator, n_shuffles
):
    plan = get_query_plan(operator(read_documents(spark, data_dir / "sf0.001")))
    assert (
        plan.count("Exchange") == n_shuffles + 1
    )  # The extra exchange shuffles the per-document decisions.


def test_sharding_in_storage_order_shuffles_texts_once(spark, data_dir):
    plan = get_query_plan(
        shard_in_storage_order(read_documents(spark, data_dir / "sf0.001"), 5)
    )
    assert plan.count("Exchange") - plan.count("BroadcastExchange") == 1


def test_executor_loss_does_not_change_hard_negatives_or_trie(spark, data_dir, request):
    def collect_results():
        folder = data_dir / "sf0.1"
        negatives_df = mine_hard_negatives(
            read_embeddings(spark, folder), F.expr("vec_id % 100 = 0")
        )
        nodes_df = queries.trie_report(digest_conversations(read_turns(spark, folder)))
        return records(negatives_df), records(nodes_df)

    baseline = collect_results()
    request.getfixturevalue("losing_executors")
    for actual, expected in zip(collect_results(), baseline):
        assert_same_rows(actual, expected)
