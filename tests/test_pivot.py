"""The wide shopper-by-item matrix."""

from __future__ import annotations

from menucast.operators import customers as C


def test_wide_rows_are_made_a_few_at_a_time(spark, monkeypatch, capsys):
    monkeypatch.setattr(C, "WIDE_CELLS", 7)
    cells = {(f"u{u}", i): u + i for u in range(20) for i in range(5) if (u + i) % 3}
    matrix = spark.createDataFrame([(u, i, n) for (u, i), n in cells.items()] + [("other", 99, 1)], "user_id string, item_id long, total_purchases long")
    wide = C.user_item_pivot(matrix, [0, 1, 2, 3])
    assert wide.columns == ["user_id", "0", "1", "2", "3"]
    assert {tuple(r) for r in wide.collect()} == {(u, *[cells.get((u, i), 0) for i in range(4)]) for u in [*(f"u{u}" for u in range(20)), "other"]}
    # An aggregate over wide rows would hold one for every shopper.
    wide.explain()
    assert "pivotfirst" not in capsys.readouterr().out.lower()
