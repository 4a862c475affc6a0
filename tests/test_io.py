"""Round trips of the file sources and sinks, and the incremental report merge."""

import json
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from stocktake import jobs
from stocktake.config import AuditSettings
from stocktake.functions import local_date, parse_instant
from stocktake.operators.ordinal import with_ordinal
from stocktake.plans import report as rp
from stocktake.plans.upsert import SavedReport, save_report, upsert_report
from stocktake.sinks.snapshots import inventory_snapshot
from stocktake.sources.paged_json import PageError, descriptors_from_pages
from stocktake.sources.tables import WarehouseTables
from tests.compare import normalise


def test_parse_instant_forms(spark):
    texts = {"2024-03-02T00:00:00Z": 1709337600, "2024-03-02 09:00:00+09:00": 1709337600,
             "2024/03/02 00:00:00": 1709337600, " 2024-03-02T00:00:00.5 ": 1709337600.5,
             "2024-02-30 00:00:00": None, "N/A": None, "": None, "2024-03-02": None}
    df = spark.createDataFrame([(k,) for k in texts], "t string")
    got = {r["t"]: r["s"] for r in df.select("t", F.unix_micros(parse_instant("t")).alias("us"))
           .select("t", (F.col("us") / 1e6).alias("s")).collect()}
    assert got == texts


# Made-up endpoint pages for the tests.
def pages(spark, bodies, pages_total=2):
    return spark.createDataFrame(
        [("descriptors", no, pages_total, datetime(2026, 1, 1, tzinfo=timezone.utc), body) for no, body in bodies],
        "endpoint string, page_no int, pages int, fetched_time timestamp, body string")


def test_descriptor_pages_defaults_and_errors(spark):
    p1 = json.dumps({"items": [{"id": 1, "name": "A", "isUsableForOrders": None},
                               {"id": 2, "name": "B", "subDivisionLength": 3}], "pages": 2})
    p2 = json.dumps({"items": [{"id": 3, "name": "C", "isUsableForOrders": True, "extra": 1}], "pages": 2})
    rows = {r["descriptor_id"]: tuple(r)[1:] for r in descriptors_from_pages(pages(spark, [(1, p1), (2, p2), (2, p2)])).collect()}
    assert rows == {1: ("A", False, False, 1, 1), 2: ("B", True, False, 3, 1), 3: ("C", True, False, 1, 1)}
    with pytest.raises(PageError):
        descriptors_from_pages(pages(spark, [(1, p1)]))
    with pytest.raises(PageError):
        descriptors_from_pages(pages(spark, [(1, p1), (2, p2), (2, p1)]))
    with pytest.raises(PageError):
        descriptors_from_pages(pages(spark, [(1, p1), (2, "not json")]))


def test_local_date_ignores_the_session_zone(spark):
    # In New York, the session's zone, summer time ended half an hour before this instant.
    row = spark.range(1).select(local_date(F.timestamp_micros(F.lit(1762065000000000)), "-06:00").alias("d")).first()
    assert str(row["d"]) == "2025-11-02"


def test_bin_listed_after_the_cutoff_keeps_its_history(spark, sf001, tmp_path):
    t = WarehouseTables(spark, sf001)
    settings = AuditSettings()
    cutoff = datetime(2026, 4, 1, tzinfo=timezone.utc)
    full = rp.per_bin_report(t, settings)
    counted = full.where("cycle1_date is not null and last_movement_date is not null").orderBy("bin").first()
    save_report(spark, t.replace(containers=t.containers.where(F.col("name") != counted["bin"])), settings, cutoff, str(tmp_path / "s"))
    merged = upsert_report(spark, t, settings, str(tmp_path / "s"), cutoff)
    assert merged.where(F.col("bin") == counted["bin"]).first() == counted


def test_ordinal_keeps_rows_without_a_group(spark):
    rows = spark.createDataFrame([(None, 1), (None, 2), ("a", 3)], "g string, v int")
    got = with_ordinal(rows, [F.col("v")], "n", group=["g"]).collect()
    assert sorted((r["v"], r["n"]) for r in got) == [(1, 1), (2, 2), (3, 1)]


def test_upsert_equals_full_rebuild_and_is_idempotent(spark, sf001, tmp_path):
    t = WarehouseTables(spark, sf001)
    settings = AuditSettings()
    path = str(tmp_path / "saved")
    save_report(spark, t, settings, datetime(2026, 4, 1, tzinfo=timezone.utc), path)
    merged = upsert_report(spark, t, settings, path, datetime(2026, 4, 1, tzinfo=timezone.utc))
    full = normalise(tuple(r) for r in rp.per_bin_report(t, settings).collect())
    assert normalise(tuple(r) for r in merged.collect()) == full
    again = upsert_report(spark, t, settings, path, datetime(2026, 4, 1, tzinfo=timezone.utc))
    assert normalise(tuple(r) for r in again.collect()) == full
    assert SavedReport(spark, path).latest_version() == 3


def test_resumed_plan_equals_direct_plan(spark, sf001):
    direct = normalise(tuple(r) for r in jobs.next_audit_tasks(spark, sf001).collect())
    resumed = normalise(tuple(r) for r in jobs.resume_from_saved_report(spark, sf001).collect())
    assert direct == resumed
