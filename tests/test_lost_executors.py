"""Results are unaffected by executor loss during a job."""

import pytest

from motorpool.catalog import load_reference_sql
from motorpool.plans import allocation, customers, desk, intake
from tests.one_by_one import ReferenceModel
from tests.support import assert_matches_sql, assert_same_rows, read_export

pytestmark = pytest.mark.usefixtures("losing_executors")


@pytest.mark.parametrize(
    "job", [desk.pickup_schedule, customers.linked_customer_accounts]
)
def test_row_numbering_and_connected_components_match_sql(spark, data_dir, job):
    export_dir = str(data_dir / "sf0.01")
    assert_matches_sql(job(spark, export_dir), export_dir, load_reference_sql(job))


def test_admission_and_allocation_match_reference(spark, data_dir, tmp_path):
    export_dir = str(data_dir / "sf0.01")
    reference = ReferenceModel(read_export(export_dir))
    verdicts_df = intake.admit_assigns(spark, export_dir, str(tmp_path))
    assert_same_rows(verdicts_df, reference.replay(["assigns"]), ["seq", "accepted"])
    assert_same_rows(
        allocation.auto_assign(spark, tmp_path), reference.allocate(), ["bid", "plate"]
    )
