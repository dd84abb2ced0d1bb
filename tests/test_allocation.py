"""Test allocation and repair against a reference model that processes bookings sequentially."""

from collections import defaultdict

import pytest

from motorpool.plans import allocation, audits
from motorpool.sources import Store
from tests.one_by_one import ReferenceModel
from tests.support import assert_same_rows, read_export, write_export
from tests.worlds import generate_random_dataset


@pytest.fixture(scope="module", params=["sample", "crowded", "empty"])
def export(request, data_dir, tmp_path_factory):
    if request.param == "sample":
        return str(data_dir / "sf0.01")
    dataset = generate_random_dataset(13, 0) if request.param == "crowded" else {}
    return write_export(tmp_path_factory.mktemp(request.param), dataset)


@pytest.mark.parametrize("closed", [False, True])
def test_auto_assign(spark, export, tmp_path, closed):
    reference = ReferenceModel(read_export(export))
    expected = reference.allocate(closed)
    job = allocation.auto_assign_closed if closed else allocation.auto_assign
    assert_same_rows(job(spark, export, str(tmp_path)), expected, ["bid", "plate"])
    assert_same_rows(Store(spark, str(tmp_path)).assigns, reference.tables["assigns"])


def test_revenue_gain(spark, export):
    reference = ReferenceModel(read_export(export))
    rates = {
        (row["brand"], row["model"]): row["daily"]
        for row in reference.tables["car_models"]
    }
    allocations_by_zip = defaultdict(list)
    for row in reference.allocate():
        rent = rates.get((row["brand"], row["model"]), 0) * row["days"]
        allocations_by_zip[row["zip"]].append((row["plate"], rent))
    expected = []
    for zip_, rows in allocations_by_zip.items():
        assigned_rents = [rent for plate, rent in rows if plate is not None]
        unassigned_rents = [rent for plate, rent in rows if plate is None]
        plates = {plate for plate, _ in rows} - {None}
        expected.append(
            (
                zip_,
                len(assigned_rents),
                sum(assigned_rents),
                len(unassigned_rents),
                sum(unassigned_rents),
                len(plates),
            )
        )
    assert_same_rows(allocation.auto_assign_revenue_gain(spark, export), expected)


def test_repair_double_bookings(spark, export, tmp_path):
    reference = ReferenceModel(read_export(export))
    expected = reference.repair()
    assert_same_rows(
        allocation.repair_double_bookings(spark, export, str(tmp_path)), expected
    )
    released_bids = {bid for bid, _, is_kept, _ in expected if not is_kept}
    remaining_assigns = [
        row for row in reference.tables["assigns"] if row["bid"] not in released_bids
    ]
    assert_same_rows(Store(spark, str(tmp_path)).assigns, remaining_assigns)
    assert audits.rule_car_double_booking(spark, tmp_path).isEmpty()
