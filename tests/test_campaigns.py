"""Campaigns over several runs: baselines found again, rollover, saved stages and past stock."""

import json
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from stocktake import jobs
from stocktake.config import AuditSettings, PlanSettings
from stocktake.operators.followup_sql import STOCK_AT_AUDIT_SQL
from stocktake.operators.stock import stock_at
from stocktake.plans import report as rp
from stocktake.plans.rollover import campaign_rollover
from stocktake.plans.upsert import save_report, upsert_report
from stocktake.sources.tables import WarehouseTables
from tests.compare import assert_same_rows, duck, normalise
from tests.golden import SITE

SETTINGS = AuditSettings(site=SITE)
UTC = timezone.utc


def plan_at(day, group="東配"):
    return PlanSettings(group=group, n_bins=10, n_tasks=2, run_at=datetime(2024, *day, tzinfo=UTC))


def test_merge_drops_the_cycles_of_an_old_campaign(spark, sf001, tmp_path):
    t = WarehouseTables(spark, sf001)
    cutoff = datetime(2026, 4, 1, tzinfo=UTC)
    save_report(spark, t, AuditSettings(), cutoff, str(tmp_path / "s"))
    for start in ("20260515_090000", "20260320_090000"):  # after and before the cut-off
        listing = t.baseline_snapshots.limit(1).withColumn("file_name", F.lit(f"asrs_initial_inventory_{start}.csv"))
        renewed = t.replace(baseline_snapshots=listing)
        merged = upsert_report(spark, renewed, AuditSettings(), str(tmp_path / "s"), cutoff)
        assert normalise(merged.collect()) == normalise(rp.per_bin_report(renewed, AuditSettings()).collect())


def test_staged_run_equals_the_direct_one(spark, sf001):
    assert normalise(jobs.staged_planning_run(spark, sf001).collect()) == normalise(jobs.task_payloads(spark, sf001).collect())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stock_at_audit(spark, data_dir, scale):
    assert_same_rows(jobs.stock_at_audit(spark, f"{data_dir}/{scale}"), duck(f"{data_dir}/{scale}"), STOCK_AT_AUDIT_SQL)


def test_stock_at_the_edges_of_its_time(spark):
    day = datetime(2026, 1, 1, tzinfo=UTC)
    history = spark.createDataFrame(
        [("b", "i", 1.5, day - timedelta(days=400), day), ("b", "i", 2.25, day, None), ("b", "j", None, day - timedelta(days=1), day + timedelta(days=90)),
         (None, "k", 1.0, day, None), ("b", "k", 9.0, day + timedelta(microseconds=1), None)],
        "bin string, item_code string, quantity double, valid_from timestamp, valid_to timestamp")
    asked = spark.createDataFrame([("b", day), ("b", day - timedelta(microseconds=1)), ("b", day + timedelta(days=90)), ("c", day), (None, day)],
                                  "bin string, at timestamp")
    found = {(r["bin"], r["at"].astimezone(UTC)): tuple(r)[2:5] for r in stock_at(asked, history).collect()}
    assert found == {("b", day): (2, 2, 2.25), ("b", day - timedelta(microseconds=1)): (2, 2, 1.5), ("b", day + timedelta(days=90)): (2, 2, 11.25),
                     ("c", day): (0, 0, 0.0), (None, day): (0, 0, 0.0)}
    assert stock_at(asked.limit(0), history).count() == 0


def test_a_small_file_of_long_lasting_stock_is_never_broadcast(spark, tmp_path):
    # Made-up stock that compresses well: the file says little about the rows that it holds.
    day = datetime(2026, 1, 1, tzinfo=UTC)
    spark.range(1000).selectExpr("'b' || id % 10 bin", "'i' item_code", "1D quantity", "timestamp'2020-01-01' valid_from",
                                 "timestamp'2030-01-01' valid_to").write.parquet(str(tmp_path / "history"))
    asked = spark.createDataFrame([(f"b{i}", day + timedelta(days=400 * j)) for i in range(10) for j in range(3)], "bin string, at timestamp")
    stock = stock_at(asked, spark.read.parquet(str(tmp_path / "history")))
    assert "Broadcast" not in stock._jdf.queryExecution().executedPlan().toString()
    assert {r["stock_lines"] for r in stock.collect()} == {100}


def test_campaign_start_of_the_rolled_over_job(spark, sf001):
    rows = jobs.campaign_rollover(spark, sf001)
    groups = WarehouseTables(spark, sf001).audit_groups
    best = rows.where("next_rank = 1")
    assert best.count() == rows.select("group_name").distinct().count() <= groups.count()
    assert rows.where("missed_cycles not between 0 and 2").isEmpty()
