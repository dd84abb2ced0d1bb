"""Test that every job with a reference SQL query returns exactly the same result as the query."""

import pytest

from motorpool.catalog import discover_jobs, load_reference_sql
from tests.support import assert_matches_sql, write_export
from tests.worlds import generate_random_dataset

JOBS_WITH_SQL = {
    name: job for name, job in discover_jobs().items() if load_reference_sql(job)
}


@pytest.fixture(scope="module")
def exports(data_dir, tmp_path_factory):
    return [
        str(data_dir / "sf0.01"),
        write_export(
            tmp_path_factory.mktemp("crowded"), generate_random_dataset(seed=1)
        ),
        write_export(tmp_path_factory.mktemp("empty"), {}),
    ]


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(spark, exports, side_by_side, request, name):
    def check_job(name):
        for export_dir in exports:
            assert_matches_sql(
                JOBS_WITH_SQL[name](spark, export_dir),
                export_dir,
                load_reference_sql(JOBS_WITH_SQL[name]),
            )

    side_by_side(request, check_job)
