"""Chains of dependent key updates are resolved with minimal graph traversal."""

from motorpool.operators.components import label_nodes
from motorpool.plans import housekeeping
from motorpool.sources import open_store
from tests.support import assert_same_rows, make_df, make_tables


def test_rekey_traverses_only_chain_tails(spark, monkeypatch):
    traversed_edges = []

    def label_nodes_spy(edges_df):
        traversed_edges.extend(map(tuple, edges_df.collect()))
        return label_nodes(edges_df)

    monkeypatch.setattr(housekeeping, "label_nodes", label_nodes_spy)
    updatable = [1, 2, 3, 4, 11, 12]
    blocked = [21, 22, 23, 31]
    handover = [(bid, 1) for bid in (*updatable, *blocked, 20, 30)]
    tables = make_tables(
        spark, assigns=[(bid, "p") for bid in range(40)], handover=handover
    )
    changes_df = make_df(
        spark,
        "bid bigint, new_bid bigint",
        [(bid, bid - 1) for bid in updatable + blocked],
    )
    report = housekeeping.rekey_rows(
        open_store(spark, tables), {"handover": changes_df}
    )
    expected = [
        (str(bid), "updated" if bid in updatable else "taken")
        for bid in updatable + blocked
    ]
    assert_same_rows(report, expected, ["key1", "outcome"])
    assert sorted(traversed_edges) == [(3, 2), (4, 3), (22, 21), (23, 22)]


def test_rekey_resolves_composite_key_chains(spark):
    models = [{"brand": "b", "model": model} for model in "2345"]
    store = open_store(spark, make_tables(spark, car_models=models))
    changes = [("b", old, "b", new) for old, new in zip("2345", "1234")]
    changes_df = make_df(
        spark, "brand string, model string, new_brand string, new_model string", changes
    )
    housekeeping.rekey_rows(store, {"car_models": changes_df})
    assert_same_rows(store.car_models.select("model"), list(zip("1234")))


def test_rekey_picks_lowest_new_key_with_nulls_first(spark):
    store = open_store(
        spark, make_tables(spark, locations=[(1, "a", ""), (2, "b", "")])
    )
    changes_df = make_df(
        spark, "zip bigint, new_zip bigint", [(1, 5), (1, None), (2, 8), (2, 7)]
    )
    report = housekeeping.rekey_rows(store, {"locations": changes_df})
    assert_same_rows(
        report, [(None, "incomplete"), ("7", "updated")], ["new_key1", "outcome"]
    )
