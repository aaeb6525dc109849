"""Loading raw order exports: the checked lines and the two tables that the load writes."""

from __future__ import annotations

from menucast.plans import demand_jobs as DJ
from menucast.sources.schemas import TABLES
from menucast.sources.store import latest_run, read_run, store_root

DAY = 1_700_000_000

# Made-up exports, one fault each: (id, created, place_id, status) and (id, created, title, item_id, order_id, status).
PLACES = [(1, "Corner", 1.0, 2.0), (1, "Corner", 1.0, 2.0)]
ORDERS = [
    (10, DAY, 1, "Completed"), (10, DAY, 1, "Refunded"),  # sent again with another status
    (11, DAY, 1, "Completed"), (11, DAY + 9, 1, "Completed"),  # two times for one order
    (12, 0, 1, "Completed"), (13, None, 1, "Completed"), (14, DAY, 99, "Completed"), (15, DAY, None, "Completed"),
]
LINES = [
    (100, DAY, "Soup", 5, 10, "Pending"), (100, DAY, "Soup", 5, 10, "Fulfilled"),
    (101, DAY, "Soup", 5, 10, None), (102, DAY, "Soup", 5, 10, "Open"), (102, DAY, "Soup", 6, 10, "Open"),
    (103, DAY, "Soup", None, 10, "Open"), (104, DAY, "Soup", 5, 77, "Open"), (105, DAY, "Soup", 5, None, "Open"),
    (106, DAY, "Soup", 5, 11, "Open"), (107, DAY, "Soup", 5, 12, "Open"), (108, DAY, "Soup", 5, 13, "Open"),
    (109, DAY, "Soup", 5, 14, "Open"), (110, DAY, "Soup", 5, 15, "Open"),
]
REASONS = {
    100: None, 101: None, 102: "line_conflict", 103: "no_item", 104: "no_order", 105: "no_order", 106: "order_conflict",
    107: "no_time", 108: "no_time", 109: "no_place", 110: "no_place",
}


def test_each_fault_has_its_reason_and_its_table(spark, tmp_path):
    for name, rows in (("places", PLACES), ("shop_orders", ORDERS), ("order_items", LINES)):
        spark.createDataFrame(rows, TABLES[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    lines = {r["line_id"]: r for r in DJ.load_order_lines_job(spark, str(tmp_path)).collect()}
    assert {i: r["reason"] for i, r in lines.items()} == REASONS
    assert [lines[i]["fulfilled"] for i in (100, 101)] == [True, False]

    def written(name: str) -> list:
        path = f"tables/{name}"
        return read_run(spark, store_root(spark), path, latest_run(spark, store_root(spark), path)).collect()

    assert sorted((r["line_id"], r["order_id"], r["item_id"], r["place_id"]) for r in written("clean_order_lines")) == [(100, 10, 5, 1), (101, 10, 5, 1)]
    rejected = written("rejected_order_lines")
    source = [line for line in LINES if REASONS[line[0]]]
    assert sorted((r["id"], r["item_id"] or 0, r["order_id"] or 0, r["reason"]) for r in rejected) == sorted(
        (line[0], line[3] or 0, line[4] or 0, REASONS[line[0]]) for line in source)
