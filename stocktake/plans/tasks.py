"""Next audit tasks of one group, the minimal idle-bin plan and campaign schedules."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktake.config import PlanSettings
from stocktake.functions import local_date
from stocktake.operators import movements as mv
from stocktake.operators import planning as pl
from stocktake.operators.ordinal import with_ordinal
from stocktake.session import bounded_broadcast

log = logging.getLogger(__name__)

TASK_COLUMNS = ["task_name", "task_no", "bin"]


def group_eligible(report: DataFrame, groups: DataFrame, group: str) -> DataFrame:
    """Eligible bins of ``group`` after checking that the group is valid."""
    pl.check_group(groups, group)
    return pl.eligible_bins(pl.bins_in_group(report, groups, group))


def next_audit_tasks(report: DataFrame, groups: DataFrame, plan: PlanSettings) -> DataFrame:
    """``(task_name, task_no, bin, position, tier, priority_rank)`` of the next plan.

    The ``n_bins`` longest-idle eligible bins of the group, in a seeded
    random order, cut into ``n_tasks`` contiguous tasks whose sizes differ by
    at most one.
    """
    return pl.plan_tasks(group_eligible(report, groups, plan.group), plan)


def warn_on_shortfall(eligible: DataFrame, n_bins: int) -> DataFrame:
    """Logs a warning when fewer bins are eligible than requested; returns the row."""
    shortfall = pl.selection_shortfall(eligible, n_bins)
    row = shortfall.first()
    if row is not None and row["shortfall"]:
        log.warning("only %s of %s requested bins are eligible", row["available"], n_bins)
    return shortfall


def idle_bin_tasks(containers: DataFrame, inventory_txns: DataFrame, groups: DataFrame,
                   site: str, plan: PlanSettings) -> DataFrame:
    """Smallest useful plan: group bins idle longest by stock movement, audits ignored."""
    types = bounded_broadcast(
        pl.group_types(groups, plan.group).select(F.col("bin_type").alias("type_name")))
    candidates = (containers.where(F.col("parent_name") == site)
                  .select(F.col("name").alias("bin"), F.col("descriptor.name").alias("bin_type")))
    candidates = candidates.join(types, candidates["bin_type"] == types["type_name"], "left_semi")
    moves = mv.latest_movement(mv.bin_touches(mv.stock_movements(inventory_txns)))
    idle = (candidates.join(moves, "bin", "left")
            .select("bin", local_date("movement_time", plan.zone).alias("last_movement_date"),
                    F.lit(0).alias("tier")))
    return pl.plan_tasks(idle, plan).select(*TASK_COLUMNS)


def campaign_schedule(eligible: DataFrame, cycle_number: int, n_bins: int) -> DataFrame:
    """``(bin, cycle, round)`` for every audit still due in the campaign.

    Repeating the plan until no bin is due has a closed form, because tier 0
    always precedes tier 1 and the idle dates never change:

    * tier-0 bins in priority order fill rounds of ``n_bins``; the last of
      those rounds, ``R0``, has ``rest`` of them;
    * in round ``R0`` the free places go to the first tier-1 bins among the
      bins due a second audit that are not counted in that same round;
    * every later round takes the next ``n_bins`` of the remaining tier-1
      bins in priority order.

    Only global ordinals and two counts are needed, so the schedule of any
    number of rounds costs a few distributed sorts, not one job per round.
    """
    order = [F.asc_nulls_last("last_movement_date"), F.asc("bin")]
    if cycle_number == 2:
        # Both tiers are read from it, and the report behind it is costly.
        eligible = eligible.select("bin", "tier", "last_movement_date").checkpoint()
    first = with_ordinal(eligible.where(F.col("tier") == 0), order, "_i")
    a = first.count()
    rounds0 = -(-a // n_bins)
    rest = a - (rounds0 - 1) * n_bins if a else 0
    cycle1 = first.select("bin", F.lit(1).alias("cycle"),
                          (F.floor((F.col("_i") - 1) / n_bins) + 1).cast("int").alias("round"))
    if cycle_number != 2:
        return cycle1
    due_twice = (eligible.where(F.col("tier") == 1).select("bin", "last_movement_date")
                 .unionByName(first.select("bin", "last_movement_date", "_i")
                              .withColumn("_early", F.col("_i") <= (rounds0 - 1) * n_bins)
                              .drop("_i"), allowMissingColumns=True))
    free = n_bins - rest if a else 0
    pool0 = with_ordinal(due_twice.where(F.coalesce("_early", F.lit(True))), order, "_j")
    in_r0 = pool0.where(F.col("_j") <= free).select("bin")
    later = with_ordinal(due_twice.join(in_r0, "bin", "left_anti"), order, "_k")
    cycle2 = (in_r0.select("bin", F.lit(2).alias("cycle"), F.lit(rounds0).cast("int").alias("round"))
              .unionByName(later.select(
                  "bin", F.lit(2).alias("cycle"),
                  (F.lit(rounds0 + 1) + F.floor((F.col("_k") - 1) / n_bins)).cast("int").alias("round"))))
    return cycle1.unionByName(cycle2)
