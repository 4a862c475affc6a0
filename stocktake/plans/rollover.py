"""The end of one counting campaign and the start of the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocktake.config import AuditSettings, PlanSettings
from stocktake.operators import planning as pl
from stocktake.operators.ordinal import with_ordinal
from stocktake.operators.stock import site_inventory
from stocktake.plans import report as rp
from stocktake.sinks.files import write_report_csv
from stocktake.sinks.snapshots import baseline_name, write_baseline
from stocktake.sources.snapshots import recorded_snapshots
from stocktake.sources.tables import WarehouseTables


def campaign_rollover(spark: SparkSession, tables: WarehouseTables, settings: AuditSettings,
                      plan: PlanSettings, out_dir: str) -> DataFrame:
    """What every group bin missed in the campaign that ends at ``plan.run_at``, and its rank in the next.

    Saves the closing report of the old campaign, which began at the newest
    earlier baseline, and the site's stock as the new baseline. The next
    planning run in ``out_dir`` starts from that one. Repeating the rollover
    changes nothing.

    Returns ``(group_name, bin, missed_cycles, next_rank, in_first_plan)``. The
    new campaign has no audits yet, so bins rank by idle time alone.
    """
    pl.check_cycle_numbers(tables.audit_groups)
    name = baseline_name(spark, plan.run_at, plan.zone)
    earlier = tables.baseline_snapshots.unionByName(recorded_snapshots(spark, out_dir)).where(F.col("file_name") < name)
    old = tables.replace(baseline_snapshots=earlier, audits=tables.audits.where(F.col("create_time") <= F.lit(plan.run_at)))
    closing = rp.per_bin_report(old, settings).checkpoint()
    write_report_csv(closing, f"{out_dir}/closing_report_{name.split('_', 3)[-1]}")
    write_baseline(spark, site_inventory(tables.inventory, settings.site), plan.run_at, plan.zone, out_dir)
    done = F.col("cycle1_date").isNotNull().cast("int") + F.when(
        F.col("cycle_number") == 2, F.col("cycle2_date").isNotNull().cast("int")).otherwise(0)
    bins = pl.bins_in_group(closing, tables.audit_groups, None).withColumn("missed_cycles", F.col("cycle_number") - done)
    ranked = with_ordinal(bins, [F.asc_nulls_last("last_movement_date"), F.asc("bin")], "next_rank", ["group_name"])
    return ranked.select("group_name", "bin", "missed_cycles", "next_rank",
                         (F.col("next_rank") <= plan.n_bins).alias("in_first_plan"))
