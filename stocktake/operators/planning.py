"""Planning: group membership, eligibility, priority, selection and task split."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stocktake.config import PlanSettings
from stocktake.functions import task_name
from stocktake.operators.ordinal import with_ordinal
from stocktake.session import bounded_broadcast

def priority() -> list[Column]:
    """Earlier tier first, then longest idle (bins never moved last), then name."""
    return [F.asc("tier"), F.asc_nulls_last("last_movement_date"), F.asc("bin")]


def group_types(groups: DataFrame, group: str | None = None) -> DataFrame:
    """``(group_name, bin_type, cycle_number)`` for one group or all of them."""
    chosen = groups if group is None else groups.where(F.col("group_name") == group)
    return (chosen.select("group_name", "cycle_number",
                          F.explode("descriptor_names").alias("bin_type"))
            .distinct())


def check_group(groups: DataFrame, group: str) -> int:
    """The cycle count of ``group``; unknown groups and counts other than 1 or 2 fail."""
    rows = groups.where(F.col("group_name") == group).select("cycle_number").limit(2).collect()
    if not rows:
        raise ValueError(f"unknown audit group: {group!r}")
    cycles = rows[0]["cycle_number"]
    if cycles not in (1, 2):
        raise ValueError(f"audit group {group!r} has cycle_number {cycles}; expected 1 or 2")
    return cycles


def check_cycle_numbers(groups: DataFrame) -> None:
    """Fails if any group has a cycle count other than 1 or 2."""
    wrong = groups.where(~F.coalesce(F.col("cycle_number").isin(1, 2), F.lit(False))).select("group_name").limit(1).collect()
    if wrong:
        raise ValueError(f"audit group {wrong[0][0]!r} needs a cycle_number of 1 or 2")


def bins_in_group(report: DataFrame, groups: DataFrame, group: str | None) -> DataFrame:
    """Report rows whose type is exactly one of the group's types, with its cycle count."""
    types = bounded_broadcast(group_types(groups, group))
    return report.join(types, "bin_type")


def tier(cycle_number: Column | str = "cycle_number") -> Column:
    """0 when the first audit is missing; 1 when a second one is due; else null."""
    cycles = F.col(cycle_number) if isinstance(cycle_number, str) else cycle_number
    return (F.when(F.col("cycle1_date").isNull(), F.lit(0))
            .when((cycles == 2) & F.col("cycle2_date").isNull(), F.lit(1)))


def eligible_bins(in_group: DataFrame) -> DataFrame:
    """Group bins that still need an audit this campaign, with their tier."""
    return in_group.withColumn("tier", tier()).where(F.col("tier").isNotNull())


def bin_priority_order(eligible: DataFrame) -> DataFrame:
    """All eligible bins numbered by priority, without a single-partition sort."""
    return with_ordinal(eligible, priority(), "priority_rank")


def shuffle_key(seed: int) -> Column:
    """A reproducible pseudo-random key of a bin that depends only on the seed."""
    return F.md5(F.concat_ws(":", F.lit(str(seed)), F.col("bin")))


def random_tie_priority(eligible: DataFrame, seed: int) -> DataFrame:
    """Priority in which bins with the same tier and date are in seeded random order."""
    order = [F.asc("tier"), F.asc_nulls_last("last_movement_date"),
             shuffle_key(seed).asc(), F.asc("bin")]
    return with_ordinal(eligible, order, "priority_rank")


def select_bins(eligible: DataFrame, n_bins: int) -> DataFrame:
    """The ``n_bins`` highest-priority bins with their ``priority_rank``.

    Spark plans the sort plus limit as a top-k (``TakeOrderedAndProject``):
    each partition keeps at most ``n_bins`` rows, so the numbering that
    follows works on the bounded selection only.
    """
    top = eligible.orderBy(*priority()).limit(n_bins)
    return top.withColumn("priority_rank", F.row_number().over(Window.orderBy(*priority())).cast("long"))


def shuffled_selection(selected: DataFrame, seed: int, by: list[str] | None = None) -> DataFrame:
    """Adds ``position``: a seeded permutation of the selection (per ``by`` group)."""
    order = Window.partitionBy(*(by or [])).orderBy(shuffle_key(seed), F.col("bin"))
    return selected.withColumn("position", F.row_number().over(order).cast("long"))


def task_number(position: Column, size: Column, n_tasks: int) -> Column:
    """Task of a 1-based position when ``size`` rows are cut into ``n_tasks`` runs.

    The first ``size mod n_tasks`` tasks hold one row more; with fewer rows
    than tasks only the first ``size`` tasks have rows.
    """
    small = F.floor(size / n_tasks)
    extra = size % n_tasks
    big_rows = extra * (small + 1)
    in_big = F.floor((position - 1) / (small + 1)) + 1
    in_small = extra + F.floor((position - big_rows - 1) / F.greatest(small, F.lit(1))) + 1
    return F.when(position <= big_rows, in_big).otherwise(in_small).cast("int")


def deal_into_tasks(ordered: DataFrame, n_tasks: int, by: list[str] | None = None) -> DataFrame:
    """Adds ``task_no`` to rows numbered by ``position`` (per ``by`` group)."""
    size = F.count(F.lit(1)).over(Window.partitionBy(*(by or [])))
    return ordered.withColumn("task_no", task_number(F.col("position"), size, n_tasks))


def name_tasks(tasks: DataFrame, run_at: datetime, zone: str) -> DataFrame:
    """Adds ``task_name`` from the run instant and ``task_no``."""
    return tasks.withColumn("task_name", task_name(F.lit(run_at), F.col("task_no"), zone))


def plan_tasks(eligible: DataFrame, plan: PlanSettings) -> DataFrame:
    """``(task_name, task_no, bin, position, tier)`` for the next tasks of one group."""
    selected = select_bins(eligible, plan.n_bins)
    dealt = deal_into_tasks(shuffled_selection(selected, plan.seed), plan.n_tasks)
    return name_tasks(dealt, plan.run_at, plan.zone).select(
        "task_name", "task_no", "bin", "position", "tier", "priority_rank")


def selection_shortfall(eligible: DataFrame, n_bins: int) -> DataFrame:
    """One row: bins requested, eligible, selected, and whether there are too few."""
    available = F.count(F.lit(1))
    return eligible.agg(
        F.lit(n_bins).cast("long").alias("requested"),
        available.alias("available"),
        F.least(available, F.lit(n_bins).cast("long")).alias("selected"),
        (available < n_bins).alias("shortfall"))


def all_groups_plan(report: DataFrame, groups: DataFrame, plan: PlanSettings) -> DataFrame:
    """The next tasks of every group at once, task numbers continuing by group name.

    Bins are numbered over range partitions, so a group that holds most of
    them is spread over many tasks, whatever ``n_bins`` is.
    """
    check_cycle_numbers(groups)
    eligible = eligible_bins(bins_in_group(report, groups, None))
    selected = with_ordinal(eligible, priority(), "priority_rank", ["group_name"]).where(F.col("priority_rank") <= plan.n_bins)
    dealt = deal_into_tasks(shuffled_selection(selected, plan.seed, ["group_name"]),
                            plan.n_tasks, ["group_name"])
    per_group = dealt.groupBy("group_name").agg(
        F.least(F.count(F.lit(1)), F.lit(plan.n_tasks)).alias("_tasks"))
    earlier = Window.orderBy("group_name").rowsBetween(Window.unboundedPreceding, -1)
    # One row per audit group.
    offsets = F.broadcast(per_group.select(
        "group_name", F.coalesce(F.sum("_tasks").over(earlier), F.lit(0)).alias("_offset")))
    numbered = (dealt.join(offsets, "group_name")
                .withColumn("task_no", (F.col("task_no") + F.col("_offset")).cast("int")))
    return name_tasks(numbered, plan.run_at, plan.zone).select(
        "group_name", "task_name", "task_no", "bin")


def task_balance(tasks: DataFrame, report: DataFrame) -> DataFrame:
    """Bins, slots and pieces of each planned task."""
    return (tasks.join(report.select("bin", "slot_count", "total_pieces"), "bin", "left")
            .groupBy("task_no", "task_name")
            .agg(F.count(F.lit(1)).alias("bins"),
                 F.sum("slot_count").cast("long").alias("slots"),
                 F.sum("total_pieces").cast("long").alias("pieces")))


def group_progress(report: DataFrame, groups: DataFrame) -> DataFrame:
    """Bins, bins counted once and twice, and bins due, per audit group."""
    per_group = (bins_in_group(report, groups, None).withColumn("tier", tier())
                 .groupBy("group_name").agg(
                     F.count(F.lit(1)).alias("bins"),
                     F.count_if(F.col("cycle1_date").isNotNull()).alias("with_cycle1"),
                     F.count_if(F.col("cycle2_date").isNotNull()).alias("with_cycle2"),
                     F.count_if(F.col("tier").isNotNull()).alias("due")))
    out = groups.select("group_name", "cycle_number").join(per_group, "group_name", "left")
    counts = ["bins", "with_cycle1", "with_cycle2", "due"]
    out = out.select("group_name", "cycle_number",
                     *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts])
    share = F.when(F.col("bins") > 0, (F.col("bins") - F.col("due")) / F.col("bins"))
    return out.withColumn("done_share", share.cast("double"))


def idle_days_quantiles(report: DataFrame, groups: DataFrame, as_of: date) -> DataFrame:
    """Approximate p50, p90 and p99 of idle days per group (rank error well under 1%)."""
    idle = F.datediff(F.lit(as_of), F.col("last_movement_date"))
    values = (bins_in_group(report, groups, None)
              .where(F.col("last_movement_date").isNotNull())
              .withColumn("idle_days", idle))
    qs = F.percentile_approx("idle_days", [0.5, 0.9, 0.99], 10_000)
    per_group = values.groupBy("group_name").agg(F.count(F.lit(1)).alias("bins"), qs.alias("q"))
    out = groups.select("group_name").join(per_group, "group_name", "left")
    return out.select("group_name", F.coalesce("bins", F.lit(0)).cast("long").alias("bins"),
                      F.col("q")[0].cast("int").alias("p50"),
                      F.col("q")[1].cast("int").alias("p90"),
                      F.col("q")[2].cast("int").alias("p99"))
