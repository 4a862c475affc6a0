"""Stock history from snapshots, item classes, open tasks and disturbed counts, on hand-made rows."""

from datetime import datetime, timezone

import pytest
from stocktake.operators.items import with_abc_class
from stocktake.sinks import stock_history as sh
from stocktake.sinks.stock_history import add_snapshots, stock_history

UTC = timezone.utc
DAYS = [datetime(2026, 1, d, tzinfo=UTC) for d in range(1, 6)]
SITE = "S"


@pytest.mark.parametrize("steps", [[[0, 1, 2, 3, 4]], [[4], [1], [1, 0], [3], [2], [4, 2]]], ids=["together", "singly"])
def test_history_of_snapshots(spark, tmp_path, steps):
    # The third snapshot is empty, so all stock is gone then and returns afterwards.
    lines = [(0, "b", 1.0), (1, "b", 1.0), (3, "b", 1.0), (4, "b", 0.5), (4, "b", 0.5), (0, "c", None), (4, "c", 2.0004)]
    stock = spark.createDataFrame([(DAYS[d], f"{SITE} ", b, "i", "o", q) for d, b, q in lines] + [(DAYS[0], SITE, None, "i", "o", 1.0), (DAYS[0], "T", "b", "i", "o", 1.0)],
                                  "taken_at timestamp, mhe string, bin string, item_code string, owner_code string, quantity double")
    for step in steps:
        add_snapshots(stock, [DAYS[d] for d in step], SITE, str(tmp_path / "history"))
    rows = stock_history(spark, str(tmp_path / "history")).collect()
    found = sorted((r["bin"], r["seen_from"].astimezone(UTC).day, r["gone_at"] and r["gone_at"].astimezone(UTC).day, r["lines"], r["pieces"]) for r in rows)
    assert found == [("b", 1, 3, 1, 1.0), ("b", 4, 5, 1, 1.0), ("b", 5, None, 2, 1.0), ("c", 1, 2, 1, 0.0), ("c", 5, None, 1, 2.0)]


def test_more_stock_is_dealt_out_to_more_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sh, "ROWS_PER_TASK", 20)
    stock = spark.createDataFrame([(DAYS[0], SITE, f"b{i % 100}", "i", "o", 1.0) for i in range(200)],
                                  "taken_at timestamp, mhe string, bin string, item_code string, owner_code string, quantity double")
    add_snapshots(stock, DAYS[:1], SITE, str(tmp_path / "history"))
    assert len(list((tmp_path / "history" / "entries").glob("taken_us=*/*.parquet"))) > 5
    rows = stock_history(spark, str(tmp_path / "history"))
    assert rows.rdd.getNumPartitions() > 5 and [tuple(r) for r in rows.groupBy("lines", "pieces").count().collect()] == [(2, 2.0, 100)]


def test_history_of_an_empty_site(spark, tmp_path):
    stock = spark.createDataFrame([], "taken_at timestamp, mhe string, bin string, item_code string, owner_code string, quantity double")
    add_snapshots(stock, DAYS, SITE, str(tmp_path / "history"))
    assert stock_history(spark, str(tmp_path / "history")).isEmpty()


@pytest.mark.parametrize("moves,classes", [
    # Before the third item stand exactly 80 of 100 moves, before the fifth exactly 95.
    ([50, 30, 10, 5, 5, 0], "AABBCC"), ([1] * 20, "A" * 16 + "BBB" + "C"), ([0, 0], "CC"), ([7], "A"), ([], "")])
def test_abc_classes(spark, moves, classes):
    items = spark.createDataFrame([(f"i{n:02}", m) for n, m in enumerate(moves)], "item_code string, moves long")
    assert "".join(r["item_class"] for r in with_abc_class(items).orderBy("item_code").collect()) == classes
