"""Audits of the campaign: counted audits, visits, cycle ranks and accuracy."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stocktake.config import ONGOING_STATUSES
from stocktake.functions import local_date, parse_instant, parse_number
from stocktake.operators.stock import stock_at


def campaign_audits(audits: DataFrame, campaign_start: datetime | None) -> DataFrame:
    """``CONTAINER`` audits created strictly after the campaign start.

    With no campaign start (no baseline yet) every container audit counts.
    """
    kept = audits.where(F.col("type") == "CONTAINER")
    if campaign_start is not None:
        kept = kept.where(F.col("create_time") > F.lit(campaign_start))
    return kept.select("id", "name", "type", "status", "create_time")


def counted_audits(campaign: DataFrame, ignored_statuses: tuple[str, ...]) -> DataFrame:
    """Campaign audits whose status is not ignored; null and unfinished stay."""
    ignored = F.coalesce(F.col("status").isin(*ignored_statuses), F.lit(False))
    return campaign.where(~ignored).select("id", "name", "status")


def ongoing_audits(audits: DataFrame) -> DataFrame:
    """Audits still in progress, of any type and age."""
    return audits.where(F.col("status").isin(*ONGOING_STATUSES)).select("id", "name", "status")


def parsed_audit_times(audit_lines: DataFrame) -> DataFrame:
    """The instant of each distinct export time text, null when unreadable."""
    texts = audit_lines.select(F.col("audit_insert_time").alias("audit_time_text")).distinct()
    return texts.withColumn("audit_time", parse_instant("audit_time_text"))


def counted_lines(audit_lines: DataFrame, counted: DataFrame) -> DataFrame:
    """Export lines of counted audits, all columns; repeated lines stay."""
    names = counted.select(F.col("name").alias("audit_name"))
    return audit_lines.join(names, "audit_name", "left_semi")


def counted_audit_lines(audit_lines: DataFrame, counted: DataFrame) -> DataFrame:
    """``(audit_name, bin, audit_time)`` of the lines of counted audits."""
    return counted_lines(audit_lines, counted).select(
        "audit_name", F.col("audit_container_name").alias("bin"),
        parse_instant("audit_insert_time").alias("audit_time"))


def audit_visits(lines: DataFrame) -> DataFrame:
    """One visit per audit and bin at its earliest parsed line time."""
    return lines.groupBy("audit_name", "bin").agg(F.min("audit_time").alias("audit_time"))


def _visit_order():
    return (F.asc_nulls_last("audit_time"), F.asc("audit_name"))


def ranked_audit_visits(visits: DataFrame) -> DataFrame:
    """Numbers each bin's visits 1, 2, ... by time (nulls last), then audit name.

    A bin has at most one visit per audit, so its window stays small.
    """
    return visits.withColumn("cycle", F.row_number().over(Window.partitionBy("bin").orderBy(*_visit_order())))


def cycle_columns(visits: DataFrame, zone: str) -> DataFrame:
    """Local date and audit name of each bin's first and second visit.

    Only ranks 1 and 2 are kept, so Spark limits each bin's window group
    before the shuffle and a heavily audited bin costs no more than two rows
    per partition.
    """
    order = Window.partitionBy("bin").orderBy(*_visit_order())
    top = visits.withColumn("cycle", F.row_number().over(order)).where(F.col("cycle") <= 2)

    def pick(k: int, value):
        return F.max(F.when(F.col("cycle") == k, value))

    return top.groupBy("bin").agg(
        pick(1, local_date("audit_time", zone)).alias("cycle1_date"),
        pick(1, F.col("audit_name")).alias("cycle1_audit"),
        pick(2, local_date("audit_time", zone)).alias("cycle2_date"),
        pick(2, F.col("audit_name")).alias("cycle2_audit"),
    )


def cycle_gaps(cycles: DataFrame) -> DataFrame:
    """Days between the first and second audit of bins counted twice."""
    return (cycles.where(F.col("cycle1_date").isNotNull() & F.col("cycle2_date").isNotNull())
            .select("bin", "cycle1_date", "cycle2_date",
                    F.datediff("cycle2_date", "cycle1_date").alias("gap_days")))


def audit_coverage_daily(visits: DataFrame, zone: str) -> DataFrame:
    """Visits, distinct bins and distinct audits per local day."""
    return (visits.where(F.col("audit_time").isNotNull())
            .groupBy(local_date("audit_time", zone).alias("visit_date"))
            .agg(F.count(F.lit(1)).alias("visits"),
                 F.count_distinct("bin").alias("bins"),
                 F.count_distinct("audit_name").alias("audits")))


def stock_at_audits(audit_lines: DataFrame, audits: DataFrame, history: DataFrame) -> DataFrame:
    """The stock of each audited bin when its audit was created, whatever the audit's type, status and campaign.

    Of several audits with one name, the newest counts. Nothing that happened
    after the audit was created changes a row.
    """
    created = audits.groupBy(F.col("name").alias("audit_name")).agg(F.max("create_time").alias("at"))
    visits = audit_lines.select("audit_name", F.col("audit_container_name").alias("bin")).distinct()
    return stock_at(visits.join(created, "audit_name"), history).withColumnRenamed("at", "create_time")


def compared_lines(audit_lines: DataFrame, counted: DataFrame) -> DataFrame:
    """Distinct counted lines where system and first observed quantity are numbers."""
    lines = counted_lines(audit_lines, counted).distinct()
    return (lines.select(
        "audit_name", F.col("audit_container_name").alias("bin"),
        F.col("audit_item_code").alias("item_code"),
        parse_number("audit_quantity").alias("expected"),
        parse_number("audit_observed_quantity_1").alias("observed"),
        parse_number("audit_adjusted_quantity").alias("adjusted"))
        .where(F.col("expected").isNotNull() & F.col("observed").isNotNull()))


def audit_discrepancies(audit_lines: DataFrame, counted: DataFrame) -> DataFrame:
    """Counted lines whose first count differs from the system quantity."""
    return (compared_lines(audit_lines, counted)
            .where(F.col("expected") != F.col("observed"))
            .withColumn("difference", F.col("observed") - F.col("expected")))


def bin_accuracy(audit_lines: DataFrame, counted: DataFrame) -> DataFrame:
    """Lines counted, lines missed and count accuracy per bin."""
    return (compared_lines(audit_lines, counted).groupBy("bin")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count_if(F.col("expected") != F.col("observed")).alias("missed"))
            .withColumn("accuracy", 1 - F.col("missed") / F.col("lines")))
