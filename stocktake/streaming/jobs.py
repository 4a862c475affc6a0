"""Streaming jobs over landed arrival files.

Each stream reads a folder of Parquet files, oldest first, a bounded number
of bytes per micro-batch. No watermark is set: a row that arrives days late
still updates its key.
State holds one row per container or visit, not per transaction.
Every job runs until the folder is drained (``availableNow``) and can be
started again later with the same checkpoint to continue where it stopped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stocktake.config import AuditSettings
from stocktake.operators import audits as au
from stocktake.operators import movements as mv
from stocktake.plans import report as rp
from stocktake.sources.tables import WarehouseTables
from stocktake.streaming.tables import BucketedTable

OnBatch = Callable[[DataFrame], None]


def read_arrivals(spark: SparkSession, folder: str, schema: StructType, batch_bytes: int = 64 << 30) -> DataFrame:
    """The landed files of ``folder`` as a stream of micro-batches of about ``batch_bytes``."""
    return spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes).parquet(folder)


def _maintain(stream: DataFrame, table: BucketedTable, checkpoint: str, *on_batch: OnBatch | None) -> None:
    """Applies every micro-batch to ``table``, then calls ``on_batch`` with its rows."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        # The batch is used several times; its stateful step should run once.
        batch.persist()
        try:
            table.upsert(batch, batch_id + 1)
            for react in filter(None, on_batch):
                react(batch)
        finally:
            batch.unpersist()

    query = (stream.writeStream.outputMode("update").foreachBatch(apply)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def stream_last_movement(spark: SparkSession, arrivals: str, schema: StructType,
                         table_path: str, checkpoint: str, on_batch: OnBatch | None = None) -> DataFrame:
    """Keeps ``(bin, movement_time)`` current from arriving stock movements."""
    moves = read_arrivals(spark, arrivals, schema)
    latest = mv.latest_movement(mv.bin_touches(mv.stock_movements(moves)))
    table = BucketedTable(spark, table_path, ["bin"])
    _maintain(latest, table, checkpoint, on_batch)
    return table.latest()


def stream_stow_times(spark: SparkSession, arrivals: str, schema: StructType, site: str,
                      table_path: str, checkpoint: str, on_batch: OnBatch | None = None) -> DataFrame:
    """Keeps ``(bin, stow_time)`` current from arriving bin moves."""
    moves = read_arrivals(spark, arrivals, schema)
    latest = mv.latest_stow(moves, site).select("bin", "stow_time")
    table = BucketedTable(spark, table_path, ["bin"])
    _maintain(latest, table, checkpoint, on_batch)
    return table.latest()


def stream_audit_cycles(spark: SparkSession, arrivals: str, schema: StructType,
                        counted: DataFrame, settings: AuditSettings,
                        table_path: str, checkpoint: str, on_batch: OnBatch | None = None) -> DataFrame:
    """Keeps the cycle 1 and 2 columns current from arriving audit export lines.

    The stream maintains one row per visit (earliest line time). After each
    batch the cycles of the bins it touched are ranked again from all their
    visits, so a late line can move a visit to another cycle.
    """
    lines = read_arrivals(spark, arrivals, schema)
    visits = au.audit_visits(au.counted_audit_lines(lines, counted))
    visit_table = BucketedTable(spark, f"{table_path}/visits", ["audit_name", "bin"], bucket_by=["bin"])
    cycle_table = BucketedTable(spark, f"{table_path}/cycles", ["bin"])

    def rerank(batch: DataFrame) -> None:
        all_visits = visit_table.matching(batch)
        if all_visits is not None:
            cycle_table.upsert(au.cycle_columns(all_visits, settings.zone), cycle_table.version() + 1)

    _maintain(visits, visit_table, checkpoint, rerank, on_batch)
    return cycle_table.latest()


def stream_per_bin_report(spark: SparkSession, tables: WarehouseTables, settings: AuditSettings,
                          arrivals: str, state: str) -> DataFrame:
    """Keeps the per-bin report current from arriving bin moves, stock movements and audit lines.

    ``arrivals`` holds a folder of landed files for each of
    ``container_transactions``, ``inventory_transactions`` and ``audit_lines``;
    ``tables`` gives their schemas and all other inputs, which are taken as they
    are. After every micro-batch the rows of the bins it touched are computed
    again from the latest times and cycles, and replace the old ones. ``state``
    holds these tables, the report and how far each stream has come, so a later
    call goes on from there.
    """
    bins = rp.stock_report(tables, settings.site).checkpoint()
    report = BucketedTable(spark, f"{state}/report", ["bin"])
    facts = {"stows": ("stow_time timestamp", BucketedTable(spark, f"{state}/stows/table", ["bin"])),
             "moves": ("movement_time timestamp", BucketedTable(spark, f"{state}/moves/table", ["bin"])),
             "cycles": ("cycle1_date date, cycle1_audit string, cycle2_date date, cycle2_audit string",
                        BucketedTable(spark, f"{state}/cycles/table/cycles", ["bin"]))}

    def refresh(touched: DataFrame) -> None:
        rows = bins.join(touched.select("bin").distinct(), "bin", "left_semi")
        known = {}
        for name, (columns, table) in facts.items():
            found = table.matching(rows)
            known[name] = spark.createDataFrame([], f"bin string, {columns}") if found is None else found
        moved = mv.with_last_activity(rows.join(known["stows"], "bin", "left"), known["moves"], settings.zone)
        report.upsert(moved.join(known["cycles"], "bin", "left").select(*rp.REPORT_COLUMNS).checkpoint(), report.version() + 1)

    if not report.version():
        refresh(bins)
    counted = au.counted_audits(au.campaign_audits(tables.audits, rp.start_of_campaign(tables, settings)), settings.ignored_statuses)
    stream_stow_times(spark, f"{arrivals}/container_transactions", tables.container_transactions.schema, settings.site,
                      f"{state}/stows/table", f"{state}/stows/checkpoint", refresh)
    stream_last_movement(spark, f"{arrivals}/inventory_transactions", tables.inventory_transactions.schema,
                         f"{state}/moves/table", f"{state}/moves/checkpoint", refresh)
    stream_audit_cycles(spark, f"{arrivals}/audit_lines", tables.audit_lines.schema, counted, settings,
                        f"{state}/cycles/table", f"{state}/cycles/checkpoint", refresh)
    return report.latest()
