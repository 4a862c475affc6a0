"""Keep a saved per-bin report current from what arrived since its cut-off.

The saved table keeps, next to the ten report columns, the instants they
were derived from (latest stow and movement, time of cycle 1 and 2), so a
merge can combine old and new facts exactly: latest times by ``greatest``
and cycles by re-ranking the saved two visits together with the new ones.
It keeps them for every container, also those that are no SKU bins of the site
yet, so that a bin listed later has its whole history.
Each merge writes a new version of the table and then the cut-off and the
campaign it covers. When a new campaign has begun since, the saved cycles are void
and all audits of the new campaign are read.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stocktake.config import AuditSettings
from stocktake.functions import local_date
from stocktake.operators import movements as mv
from stocktake.plans import report as rp
from stocktake.sources.tables import WarehouseTables

CUTOFFS = "version int, cutoff timestamp, campaign_start timestamp"
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
STATE_COLUMNS = ["bin", "bin_type", "slot_count", "line_count", "total_pieces", "stow_time",
                 "movement_time", "cycle1_audit", "cycle1_time", "cycle2_audit", "cycle2_time", "listed"]


def _visible(state: DataFrame, zone: str) -> DataFrame:
    return state.where("listed").select(
        "bin", "bin_type", "slot_count", "line_count", "total_pieces",
        local_date(F.greatest("stow_time", "movement_time"), zone).alias("last_movement_date"),
        local_date("cycle1_time", zone).alias("cycle1_date"), "cycle1_audit",
        local_date("cycle2_time", zone).alias("cycle2_date"), "cycle2_audit")


def _top_two(visits: DataFrame) -> DataFrame:
    order = Window.partitionBy("bin").orderBy(F.asc_nulls_last("audit_time"), F.asc("audit_name"))
    top = visits.withColumn("_k", F.row_number().over(order)).where(F.col("_k") <= 2)

    def pick(k, c):
        return F.max(F.when(F.col("_k") == k, F.col(c)))

    return top.groupBy("bin").agg(
        pick(1, "audit_name").alias("cycle1_audit"), pick(1, "audit_time").alias("cycle1_time"),
        pick(2, "audit_name").alias("cycle2_audit"), pick(2, "audit_time").alias("cycle2_time"))


def merge_report(current: WarehouseTables, saved: DataFrame | None, delta: WarehouseTables,
                 settings: AuditSettings, start: datetime | None, same_campaign: bool = True) -> DataFrame:
    """The new saved state: current bins and stock, old facts merged with ``delta``'s.

    ``listed`` marks the current SKU bins; the other rows only keep facts.
    Merging the same delta twice gives the same state. Saved cycles count only
    if they are of the ``same_campaign``.
    """
    bins = rp.stock_report(current, settings.site).select(
        "bin", "bin_type", "slot_count", "line_count", "total_pieces")
    stows = mv.latest_stow(delta.container_transactions, settings.site).select("bin", "stow_time")
    moves = rp.latest_movements(delta)
    visits = rp.campaign_visits(delta if same_campaign else current, settings, start)
    if saved is not None:
        old = saved.select("bin", "stow_time", "movement_time")
        stows = stows.unionByName(old.select("bin", "stow_time"))
        moves = moves.unionByName(old.select(F.col("bin"), "movement_time"))
        kept = saved.where(F.lit(same_campaign)).select("bin", F.inline(F.array(
            F.struct(F.col("cycle1_audit").alias("audit_name"), F.col("cycle1_time").alias("audit_time")),
            F.struct(F.col("cycle2_audit").alias("audit_name"), F.col("cycle2_time").alias("audit_time")))))
        visits = visits.unionByName(kept.where(F.col("audit_name").isNotNull()))
    stows = stows.groupBy("bin").agg(F.max("stow_time").alias("stow_time"))
    moves = moves.groupBy("bin").agg(F.max("movement_time").alias("movement_time"))
    visits = visits.groupBy("audit_name", "bin").agg(F.min("audit_time").alias("audit_time"))
    facts = stows.join(moves, "bin", "full").join(_top_two(visits), "bin", "full")
    return (bins.withColumn("listed", F.lit(True)).join(facts, "bin", "full")
            .withColumn("listed", F.coalesce("listed", F.lit(False))).select(*STATE_COLUMNS))


def split_at(tables: WarehouseTables, cutoff: datetime, after: bool) -> WarehouseTables:
    """The facts recorded up to ``cutoff`` (or after it, with ``after``)."""
    def side(col):
        return col > F.lit(cutoff) if after else col <= F.lit(cutoff)

    audits = tables.audits.where(side(F.col("create_time")))
    lines = tables.audit_lines.join(audits.select(F.col("name").alias("audit_name")), "audit_name", "left_semi")
    return tables.replace(
        container_transactions=tables.container_transactions.where(side(F.col("record_time"))),
        inventory_transactions=tables.inventory_transactions.where(side(F.col("record_time"))),
        audits=audits, audit_lines=lines)


class SavedReport:
    """A versioned report table in ``path``: ``state/version=N`` plus ``cutoffs``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def latest_version(self) -> int:
        try:
            row = self.spark.read.parquet(f"{self.path}/cutoffs").agg(F.max("version")).first()
        except Exception as exc:  # no table yet
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return 0
            raise
        return row[0] or 0

    def covered(self) -> tuple[datetime | None, datetime | None]:
        """The cut-off of the saved facts and the start of the campaign they belong to."""
        v = self.latest_version()
        if not v:
            return None, None
        row = (self.spark.read.schema(CUTOFFS).parquet(f"{self.path}/cutoffs").where(F.col("version") == v)
               .select(F.unix_micros("cutoff"), F.unix_micros("campaign_start")).first())
        cutoff, start = (None if us is None else EPOCH + timedelta(microseconds=us) for us in row)
        return cutoff, start

    def state(self) -> DataFrame | None:
        v = self.latest_version()
        if not v:
            return None
        return self.spark.read.parquet(f"{self.path}/state/version={v}")

    def commit(self, state: DataFrame, cutoff: datetime, start: datetime | None) -> int:
        """Writes ``state`` as the next version, then records what it covers.

        A retry after a stop between the two replaces the unrecorded version.
        """
        v = self.latest_version() + 1
        state.write.mode("overwrite").parquet(f"{self.path}/state/version={v}")
        self.spark.createDataFrame([(v, cutoff, start)], CUTOFFS).write.mode("append").parquet(f"{self.path}/cutoffs")
        return v


def save_report(spark: SparkSession, tables: WarehouseTables, settings: AuditSettings,
                cutoff: datetime, path: str) -> None:
    """Builds the saved report from the facts recorded up to ``cutoff``."""
    start = rp.start_of_campaign(tables, settings)
    state = merge_report(tables, None, split_at(tables, cutoff, after=False), settings, start)
    SavedReport(spark, path).commit(state, cutoff, start)


def upsert_report(spark: SparkSession, tables: WarehouseTables, settings: AuditSettings,
                  path: str, new_cutoff: datetime) -> DataFrame:
    """Merges the facts recorded after the saved cut-off; returns the ten report columns."""
    saved = SavedReport(spark, path)
    cutoff, saved_start = saved.covered()
    if cutoff is None:
        raise ValueError(f"no saved report in {path}")
    start = rp.start_of_campaign(tables, settings)
    state = merge_report(tables, saved.state(), split_at(tables, cutoff, after=True), settings, start, start == saved_start)
    saved.commit(state, new_cutoff, start)
    return _visible(saved.state(), settings.zone)
