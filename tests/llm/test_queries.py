"""Check that every report keeps its schema and returns one row per document on minimal corpora."""

import pytest
from pyspark.sql.types import StructType

from motorpool.llm import queries
from tests.llm.corpora import write_corpus
from tests.support import assert_same_rows

LEADING_COLUMNS = {
    "secret_report": "n_assign long, n_access long, n_hex long, base_sha256 string, spans string",
    "repeated_bytes": "n_bytes long, n_removed long, n_spans long, kept_sha256 string",
    "exact_copies": "keep_id long, group_size long, kept boolean, text_sha256 string",
    "language_model_scores": """held_out boolean, n_tokens long, n_known long, train_tokens long,
        base_score double, score double""",
    "shard_manifest": "size long, text_crc32 long, law string, shard int, slot long",
    "benchmark_leaks": "contaminated boolean, n_items long, item_id long",
    "quality_scores": "score double, keep boolean",
    "repeated_passages": "n_words long, n_removed long, kept_sha256 string",
    "mix_report": "size long, source_size long, target double, taken long",
    "personal_data_report": """n_email long, n_ip long, n_card long, n_phone long,
        base_sha256 string, spans string""",
    "near_duplicates": "fingerprint string, component_id long",
}


@pytest.fixture(scope="module")
def corpora(tmp_path_factory):
    """Write an empty corpus and a corpus with a single document that has only an ID."""
    datasets = ([], [(2,)])
    return [
        (write_corpus(tmp_path_factory.mktemp("corpus"), rows), rows)
        for rows in datasets
    ]


@pytest.mark.parametrize("name", LEADING_COLUMNS)
def test_report_has_expected_schema_and_one_row_per_document(
    spark, corpora, side_by_side, request, name
):
    def check_report(name):
        expected_schema = StructType.fromDDL(f"doc_id long, {LEADING_COLUMNS[name]}")
        for folder, rows in corpora:
            report = getattr(queries, name)(spark, folder)
            assert (
                report.schema[: len(expected_schema)].simpleString()
                == expected_schema.simpleString()
            )
            assert_same_rows(report, rows, ["doc_id"])

    side_by_side(request, check_report)
