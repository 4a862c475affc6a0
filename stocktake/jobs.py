"""Ready-to-run jobs: each reads the warehouse tables under one folder.

Every job takes ``(spark, tables_dir)`` and returns a lazy DataFrame with
the job's default parameters (site ``WH ASRS 001``, zone ``+09:00``, group
``AX``, 700 bins in 13 tasks, seed 42, run instant 2026-07-01 00:00 UTC).
Jobs that write files put them below the session's checkpoint folder.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocktake.config import AuditSettings, PlanSettings
from stocktake.operators import audits as au
from stocktake.operators import bins as bn
from stocktake.operators import descriptors as ds
from stocktake.operators import followup as fu
from stocktake.operators import items as it
from stocktake.operators import movements as mv
from stocktake.operators import planning as pl
from stocktake.operators import stock as st
from stocktake.plans import report as rp
from stocktake.plans import tasks as tk
from stocktake.sources import snapshots
from stocktake.session import job_dir, output_dir
from stocktake.sources.tables import WarehouseTables

SETTINGS = AuditSettings()
PLAN = PlanSettings()
AS_OF = date(2026, 7, 1)


def _tables(spark: SparkSession, tables_dir: str) -> WarehouseTables:
    return WarehouseTables(spark, tables_dir)


def _counted(t: WarehouseTables) -> DataFrame:
    start = rp.start_of_campaign(t, SETTINGS)
    return au.counted_audits(au.campaign_audits(t.audits, start), SETTINGS.ignored_statuses)


def _visits(t: WarehouseTables) -> DataFrame:
    return rp.campaign_visits(t, SETTINGS, rp.start_of_campaign(t, SETTINGS))


def _report(t: WarehouseTables) -> DataFrame:
    return rp.per_bin_report(t, SETTINGS)


def _eligible(t: WarehouseTables, group: str = PLAN.group) -> DataFrame:
    return tk.group_eligible(_report(t), t.audit_groups, group)


# --- bin types and bins -------------------------------------------------------

def site_containers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Containers stored in the site, as bin and type name."""
    return bn.site_containers(_tables(spark, tables_dir).containers, SETTINGS.site).select("bin", "bin_type")


def order_descriptor_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised names of bin types usable for orders."""
    return ds.order_descriptor_names(_tables(spark, tables_dir).descriptors)


def sku_descriptors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current bin types that hold stock and are not for orders, with slots."""
    return ds.sku_descriptors(_tables(spark, tables_dir).descriptors)


def descriptor_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current definition per bin type name."""
    return ds.resolve_descriptors(_tables(spark, tables_dir).descriptors)


def sku_bin_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The auditable bins of the site with type and slot count."""
    t = _tables(spark, tables_dir)
    return bn.sku_bin_list(t.containers, t.descriptors, SETTINGS.site).select("bin", "bin_type", "slot_count")


def container_quality_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Site containers whose type data would silently change the report."""
    t = _tables(spark, tables_dir)
    checks = bn.container_quality_checks(t.containers, t.descriptors, SETTINGS.site)
    return _written(spark, checks, f"{output_dir(spark, 'report', tables_dir)}/quarantine")


# --- stock ----------------------------------------------------------------------

def site_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock lines booked in the site."""
    return st.site_inventory(_tables(spark, tables_dir).inventory, SETTINGS.site)


def stock_per_bin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line count and whole pieces per bin of the site."""
    return st.stock_per_bin(_tables(spark, tables_dir).inventory, SETTINGS.site)


def stock_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first five report columns."""
    return rp.stock_report(_tables(spark, tables_dir), SETTINGS.site).select(*rp.STOCK_COLUMNS)


def sku_count_per_bin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct items next to the line count per bin."""
    return st.sku_count_per_bin(_tables(spark, tables_dir).inventory, SETTINGS.site)


def site_capacity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bins, slots, empty bins, lines and pieces per bin type."""
    return st.site_capacity_summary(rp.stock_report(_tables(spark, tables_dir), SETTINGS.site))


def orphan_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock at the site in bins the report drops, with the reason."""
    t = _tables(spark, tables_dir)
    bins = bn.sku_bin_list(t.containers, t.descriptors, SETTINGS.site)
    return st.orphan_stock(st.stock_per_bin(t.inventory, SETTINGS.site), bins, t.containers, SETTINGS.site)


def empty_bins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SKU bins without a stock line, with their last movement date."""
    moved = rp.movement_report(_tables(spark, tables_dir), SETTINGS.site, SETTINGS.zone)
    return moved.where(F.col("line_count") == 0).select("bin", "bin_type", "slot_count", "last_movement_date")


def stale_stocked_bins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stocked bins idle for 90 days or more."""
    moved = rp.movement_report(_tables(spark, tables_dir), SETTINGS.site, SETTINGS.zone)
    return st.stale_stocked_bins(moved, AS_OF, 90)


def distinct_items_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct items per booked location."""
    from stocktake.operators.sketches import distinct_items_estimate as estimate
    return estimate(_tables(spark, tables_dir).inventory)


# --- movements ------------------------------------------------------------------

def stow_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bin moves that stow a bin into the site."""
    return mv.stow_moves(_tables(spark, tables_dir).container_transactions, SETTINGS.site).select(
        "txn_id", "bin", "insert_time")


def latest_stow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest stow time of each bin into the site."""
    return mv.latest_stow(_tables(spark, tables_dir).container_transactions, SETTINGS.site).select(
        "bin", "stow_time")


def stock_movements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movements of the 18 types that touch a bin."""
    return mv.stock_movements(_tables(spark, tables_dir).inventory_transactions)


def bin_touches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each source or destination of a counted movement."""
    return mv.bin_touches(mv.stock_movements(_tables(spark, tables_dir).inventory_transactions))


def latest_movement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest counted movement time of every container."""
    t = _tables(spark, tables_dir)
    return mv.latest_movement(mv.bin_touches(mv.stock_movements(t.inventory_transactions)))


def last_movement_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest stow, latest movement, the later of both and its local date."""
    t = _tables(spark, tables_dir)
    bins = bn.sku_bin_list(t.containers, t.descriptors, SETTINGS.site)
    moved = rp.movement_report(t, SETTINGS.site, SETTINGS.zone, stock=bins)
    return moved.select("bin", "stow_time", "movement_time", "last_activity", "last_movement_date")


def movement_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stock report with the last movement date."""
    return rp.movement_report(_tables(spark, tables_dir), SETTINGS.site, SETTINGS.zone).select(
        *rp.MOVEMENT_COLUMNS)


def movement_hot_bins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 containers touched most often."""
    return mv.movement_hot_bins(_tables(spark, tables_dir).inventory_transactions, 20)


def daily_movement_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movement volume per local day and type."""
    return mv.daily_movement_volume(_tables(spark, tables_dir).inventory_transactions, SETTINGS.zone)


def movement_heavy_hitters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Containers in at least 1% of all touches."""
    return mv.movement_heavy_hitters(_tables(spark, tables_dir).inventory_transactions, 0.01)


def late_transaction_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late arrivals per table and local arrival date."""
    t = _tables(spark, tables_dir)
    day = 24 * 3600
    return (mv.late_transactions(t.inventory_transactions, "inventory_transactions", SETTINGS.zone, day)
            .unionByName(mv.late_transactions(t.container_transactions, "container_transactions",
                                              SETTINGS.zone, day)))


# --- audits ---------------------------------------------------------------------

def campaign_start(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest baseline and the campaign start it encodes."""
    return snapshots.campaign_start(_tables(spark, tables_dir).baseline_snapshots, SETTINGS.zone)


def campaign_audits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Container audits created after the campaign start."""
    t = _tables(spark, tables_dir)
    return au.campaign_audits(t.audits, rp.start_of_campaign(t, SETTINGS))


def counted_audits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Campaign audits that count toward cycles."""
    return _counted(_tables(spark, tables_dir))


def ongoing_audit_guard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audits still in progress."""
    return au.ongoing_audits(_tables(spark, tables_dir).audits)


def parsed_audit_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Instant of each distinct export time text."""
    return au.parsed_audit_times(_tables(spark, tables_dir).audit_lines)


def counted_audit_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export lines of counted campaign audits."""
    t = _tables(spark, tables_dir)
    return au.counted_audit_lines(t.audit_lines, _counted(t))


def audit_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One visit per audit and bin."""
    return _visits(_tables(spark, tables_dir))


def ranked_audit_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Campaign visits numbered per bin in time order."""
    return au.ranked_audit_visits(_visits(_tables(spark, tables_dir)))


def cycle_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cycle 1 and 2 date and audit per audited bin."""
    return au.cycle_columns(_visits(_tables(spark, tables_dir)), SETTINGS.zone)


def audit_cycle_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cycle columns for every SKU bin of the site."""
    t = _tables(spark, tables_dir)
    bins = bn.sku_bin_list(t.containers, t.descriptors, SETTINGS.site).select("bin")
    cycles = rp.audit_cycle_columns(t, SETTINGS, rp.start_of_campaign(t, SETTINGS))
    return bins.join(cycles, "bin", "left").select("bin", *rp.CYCLE_COLUMNS)


def cycle_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days between first and second audit."""
    return au.cycle_gaps(au.cycle_columns(_visits(_tables(spark, tables_dir)), SETTINGS.zone))


def audit_coverage_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits, bins and audits per local day."""
    return au.audit_coverage_daily(_visits(_tables(spark, tables_dir)), SETTINGS.zone)


def audit_discrepancies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counted lines whose first count missed."""
    t = _tables(spark, tables_dir)
    return au.audit_discrepancies(t.audit_lines, _counted(t))


def bin_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count accuracy per bin."""
    t = _tables(spark, tables_dir)
    return au.bin_accuracy(t.audit_lines, _counted(t))


def recount_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recounts per audit and bin, and which figure they confirmed."""
    return fu.recount_outcomes(_tables(spark, tables_dir).audit_lines)


def stock_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pieces the campaign's counts found and lost, per owner and item."""
    t = _tables(spark, tables_dir)
    return fu.stock_corrections(t.audit_lines, _counted(t))


def campaign_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Progress and accuracy of every campaign so far."""
    t = _tables(spark, tables_dir)
    starts = snapshots.campaign_starts(t.baseline_snapshots, SETTINGS.zone)
    return fu.campaign_comparison(starts, t.audits, t.audit_lines)


def miscounts_by_idle_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether bins that sat idle longer were miscounted more often."""
    t = _tables(spark, tables_dir)
    return fu.miscounts_by_idle_days(t.audits, t.audit_lines, t.container_transactions, t.inventory_transactions,
                                     SETTINGS.site, SETTINGS.zone)


def stock_at_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stock each bin held when its past audits were created."""
    t = _tables(spark, tables_dir)
    return au.stock_at_audits(t.audit_lines, t.audits, t.stock_history)


def baseline_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock at the campaign start against current stock, per bin."""
    t = _tables(spark, tables_dir)
    touches = mv.bin_touches(mv.stock_movements(t.inventory_transactions))
    return st.baseline_drift(t.stock_history, t.inventory, touches, SETTINGS.site, rp.start_of_campaign(t, SETTINGS))


def audit_task_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each task of the published plan has come."""
    t = _tables(spark, tables_dir)
    return fu.task_progress(t.planned_bins, t.audits, t.audit_lines)


def disturbed_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of the campaign made while the bin's stock was moving."""
    t = _tables(spark, tables_dir)
    campaign = au.campaign_audits(t.audits, rp.start_of_campaign(t, SETTINGS))
    return fu.disturbed_counts(campaign, t.audit_lines, mv.stock_movements(t.inventory_transactions))


def abc_count_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the campaign's counts reach the busiest items."""
    t = _tables(spark, tables_dir)
    start = rp.start_of_campaign(t, SETTINGS)
    return it.abc_count_coverage(t.inventory, t.inventory_transactions, rp.audit_cycle_columns(t, SETTINGS, start),
                                 SETTINGS.site, start)


# --- report and planning --------------------------------------------------------

def per_bin_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-bin report of the site, written with the bin list beside it."""
    return _publish_report(spark, _tables(spark, tables_dir), output_dir(spark, "report", tables_dir))


def multi_site_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-bin report of every site, written as one folder per site."""
    out = job_dir(spark, "site_reports")
    report = rp.multi_site_report(_tables(spark, tables_dir), SETTINGS)
    # Folder names cannot hold every site name, so the site stays a column too.
    report.withColumn("site_folder", F.col("site")).write.mode("overwrite").partitionBy("site_folder").parquet(out)
    return spark.read.schema(report.schema).parquet(out).select(*report.columns)


def input_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Preconditions of a planning run."""
    t = _tables(spark, tables_dir)
    return rp.input_checks(t, SETTINGS, _report(t))


def bins_in_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report rows of the group's bin types."""
    t = _tables(spark, tables_dir)
    return pl.bins_in_group(_report(t), t.audit_groups, PLAN.group).select(
        "bin", "last_movement_date", "cycle1_date", "cycle2_date", "cycle_number")


def eligible_bins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group bins still due, with tier."""
    return _eligible(_tables(spark, tables_dir)).select("bin", "tier", "last_movement_date")


def bin_priority_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All eligible bins in priority order."""
    ranked = pl.bin_priority_order(_eligible(_tables(spark, tables_dir)))
    return ranked.select("bin", "tier", "last_movement_date", "priority_rank")


def random_tie_priority(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Priority with seeded random order among equal dates."""
    ranked = pl.random_tie_priority(_eligible(_tables(spark, tables_dir)), PLAN.seed)
    return ranked.select("bin", "tier", "last_movement_date", "priority_rank")


def selected_bins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 700 highest-priority eligible bins."""
    return pl.select_bins(_eligible(_tables(spark, tables_dir)), PLAN.n_bins).select(
        "bin", "tier", "priority_rank")


def shuffled_selection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seeded random positions of the selected bins."""
    selected = pl.select_bins(_eligible(_tables(spark, tables_dir)), PLAN.n_bins)
    return pl.shuffled_selection(selected, PLAN.seed).select("bin", "position")


def task_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The selection in bin order cut into 13 even tasks."""
    selected = pl.select_bins(_eligible(_tables(spark, tables_dir)), PLAN.n_bins)
    from pyspark.sql import Window
    ordered = selected.withColumn("position", F.row_number().over(Window.orderBy("bin")).cast("long"))
    return pl.deal_into_tasks(ordered, PLAN.n_tasks).select("bin", "position", "task_no")


def selection_shortfall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether fewer bins are eligible than requested."""
    return pl.selection_shortfall(_eligible(_tables(spark, tables_dir)), PLAN.n_bins)


def next_audit_tasks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The next audit tasks of the group, written as the task list."""
    t = _tables(spark, tables_dir)
    return _plan_and_publish(spark, _report(t), t, output_dir(spark, "tasks", tables_dir)).select(*tk.TASK_COLUMNS)


def plan_beside_open_tasks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The next audit tasks without the bins of tasks that are still open."""
    t = _tables(spark, tables_dir)
    free = _report(t).join(fu.held_bins(t.planned_bins, t.audits), "bin", "left_anti")
    return _plan_and_publish(spark, free, t, output_dir(spark, "tasks_beside_open", tables_dir)).select(*tk.TASK_COLUMNS)


def idle_bin_tasks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tasks of the longest-idle group bins, audits ignored."""
    t = _tables(spark, tables_dir)
    return tk.idle_bin_tasks(t.containers, t.inventory_transactions, t.audit_groups, SETTINGS.site, PLAN)


def all_groups_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The next tasks of every audit group."""
    t = _tables(spark, tables_dir)
    return pl.all_groups_plan(_report(t), t.audit_groups, PLAN)


def task_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bins, slots and pieces per planned task."""
    t = _tables(spark, tables_dir)
    report = _report(t)
    tasks = tk.next_audit_tasks(report, t.audit_groups, PLAN)
    return pl.task_balance(tasks, report)


def group_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Campaign progress per audit group."""
    t = _tables(spark, tables_dir)
    return pl.group_progress(_report(t), t.audit_groups)


def idle_days_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate idle-day percentiles per group."""
    t = _tables(spark, tables_dir)
    return pl.idle_days_quantiles(_report(t), t.audit_groups, AS_OF)


def campaign_schedule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rounds that count every due bin of the group."""
    t = _tables(spark, tables_dir)
    cycles = pl.check_group(t.audit_groups, PLAN.group)
    return tk.campaign_schedule(_eligible(t), cycles, PLAN.n_bins)


# --- sources, sinks and whole runs ----------------------------------------------

def _written(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Writes ``df`` as Parquet and returns the table read back (lineage cut)."""
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select(*df.columns)


def descriptor_pages_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed descriptors from the landed pages of the descriptor endpoint."""
    from stocktake.sources.paged_json import descriptors_from_pages
    return descriptors_from_pages(_tables(spark, tables_dir).descriptor_pages)


def inventory_export_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stock export landed as a typed table."""
    from stocktake.sources.exports import typed_inventory
    out = job_dir(spark, "inventory_export")
    return _written(spark, typed_inventory(_tables(spark, tables_dir).inventory), out)


def audit_export_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The audit export landed with typed time and quantities."""
    import logging

    from stocktake.sources.exports import typed_audit_lines
    out = job_dir(spark, "audit_export")
    typed = _written(spark, typed_audit_lines(_tables(spark, tables_dir).audit_lines), f"{out}/lines")
    unparsed = typed.where(F.col("audit_time").isNull()).count()
    spark.range(1).select(F.lit(unparsed).alias("unparsed_times")).write.mode("overwrite").json(f"{out}/metrics")
    logging.getLogger(__name__).warning("%d audit lines have a time that does not parse", unparsed)
    return typed


def _publish_report(spark: SparkSession, t: WarehouseTables, folder: str) -> DataFrame:
    from stocktake.plans.run import bin_list_with_stows
    from stocktake.sinks.files import write_csv, write_report_csv
    from stocktake.sources.report_csv import read_report_csv
    write_report_csv(_report(t), f"{folder}/per_bin_report.csv")
    write_csv(bin_list_with_stows(t, SETTINGS.site), f"{folder}/bin_list.csv")
    return read_report_csv(spark, f"{folder}/per_bin_report.csv")


def report_csv_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-bin report written as CSV with operator headers, read back."""
    from stocktake.sinks.files import write_report_csv
    from stocktake.sources.report_csv import read_report_csv
    out = f"{output_dir(spark, 'report_csv', tables_dir)}/per_bin_report.csv"
    write_report_csv(_report(_tables(spark, tables_dir)), out)
    return read_report_csv(spark, out)


def _plan_and_publish(spark: SparkSession, report: DataFrame, t: WarehouseTables, folder: str) -> DataFrame:
    from stocktake.sinks.files import write_task_list
    # The report feeds both the shortfall check and the plan: compute it once.
    report = report.checkpoint()
    tk.warn_on_shortfall(_eligible_from(report, t), PLAN.n_bins)
    tasks = _written(spark, tk.next_audit_tasks(report, t.audit_groups, PLAN), f"{folder}/tasks")
    write_task_list(tasks, f"{folder}/next_tasks.csv")
    return tasks


def _eligible_from(report: DataFrame, t: WarehouseTables) -> DataFrame:
    return tk.group_eligible(report, t.audit_groups, PLAN.group)


def resume_from_saved_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tasks planned from a saved report file alone."""
    from stocktake.sinks.files import write_report_csv
    from stocktake.sources.report_csv import read_report_csv
    t = _tables(spark, tables_dir)
    folder = job_dir(spark, "resume")
    write_report_csv(_report(t), f"{folder}/per_bin_report.csv")
    saved = read_report_csv(spark, f"{folder}/per_bin_report.csv")
    return _plan_and_publish(spark, saved, t, folder).select(*tk.TASK_COLUMNS)


def task_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One audit-creation document per planned task, written to an outbox."""
    from stocktake.sinks.files import task_payloads as payloads_of
    from stocktake.sinks.files import write_payloads
    t = _tables(spark, tables_dir)
    folder = output_dir(spark, "payloads", tables_dir)
    tasks = _written(spark, tk.next_audit_tasks(_report(t), t.audit_groups, PLAN), f"{folder}/tasks")
    payloads = payloads_of(tasks)
    write_payloads(payloads, f"{folder}/outbox")
    return payloads


def resume_payload_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payloads only of tasks that do not exist as audits yet."""
    from stocktake.sinks.files import task_payloads as payloads_of
    from stocktake.sinks.files import publish_payloads
    t = _tables(spark, tables_dir)
    folder = output_dir(spark, "payload_resume", tables_dir)
    tasks = _written(spark, tk.next_audit_tasks(_report(t), t.audit_groups, PLAN), f"{folder}/tasks")
    created = t.audits.select(F.col("name").alias("task_name"))
    pending = payloads_of(tasks).join(created, "task_name", "left_anti").select("task_name", "payload")
    pending = _written(spark, pending, f"{folder}/pending")
    publish_payloads(pending, f"{folder}/outbox")
    return pending


def staged_planning_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit documents planned in four stages that only share saved files."""
    from stocktake.plans import staged
    t = _tables(spark, tables_dir)
    folder = output_dir(spark, "staged_run", tables_dir)
    staged.save_bin_list(t, SETTINGS, f"{folder}/bin_list.csv")
    staged.save_report(t, SETTINGS, f"{folder}/bin_list.csv", f"{folder}/per_bin_report.csv")
    staged.save_tasks(spark, t.audit_groups, PLAN, f"{folder}/per_bin_report.csv", f"{folder}/next_tasks.csv")
    return staged.save_payloads(spark, f"{folder}/next_tasks.csv", f"{folder}/outbox")


def campaign_rollover(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The running campaign closed and the next one begun: missed cycles and first ranks."""
    from stocktake.plans.rollover import campaign_rollover as rollover
    folder = output_dir(spark, "rollover", tables_dir)
    return _written(spark, rollover(spark, _tables(spark, tables_dir), SETTINGS, PLAN, folder), f"{folder}/bins")


def publish_saved_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents of the saved, corrected tasks that do not exist as audits yet."""
    from stocktake.sinks.files import publish_payloads
    from stocktake.sinks.files import task_payloads as payloads_of
    t = _tables(spark, tables_dir)
    folder = output_dir(spark, "saved_plan", tables_dir)
    pending = _written(spark, payloads_of(fu.saved_tasks(t.planned_bins, t.audits)), f"{folder}/pending")
    publish_payloads(pending, f"{folder}/outbox")
    return pending


def bulk_import_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stock table as size-capped CSV files for bulk import."""
    from stocktake.sinks.files import write_bulk_import
    out = f"{job_dir(spark, 'bulk_import')}/Inventory"
    return write_bulk_import(spark, _tables(spark, tables_dir).inventory, "Inventory", out)


def inventory_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The site's stock saved as baseline (first run only) and current copy."""
    from stocktake.sinks.snapshots import inventory_snapshot as snapshot
    t = _tables(spark, tables_dir)
    folder = output_dir(spark, "snapshots", tables_dir)
    saved = snapshot(spark, t.inventory, t.baseline_snapshots, SETTINGS.site, PLAN.run_at, SETTINGS.zone, folder)
    return _written(spark, saved, f"{folder}/saved")


def run_audit_cycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole planning run with the default settings."""
    from stocktake.plans.run import run_audit_cycle as run
    folder = output_dir(spark, "run", tables_dir)
    tasks = run(spark, _tables(spark, tables_dir), SETTINGS, PLAN, folder)
    return _written(spark, tasks, f"{folder}/tasks")


def bin_list_with_stows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The saved bin list with latest stow times."""
    from stocktake.plans.run import bin_list_with_stows as bin_list
    return bin_list(_tables(spark, tables_dir), SETTINGS.site)


def inventory_transaction_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock movements with repeated deliveries removed, written out."""
    deduped = mv.dedup_transactions(_tables(spark, tables_dir).inventory_transactions)
    return _written(spark, deduped, job_dir(spark, "inventory_transactions_dedup"))


def container_transaction_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bin moves with repeated deliveries removed, written out."""
    deduped = mv.dedup_transactions(_tables(spark, tables_dir).container_transactions)
    return _written(spark, deduped, job_dir(spark, "container_transactions_dedup"))


def report_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A report saved at 2026-04-01 00:00 UTC, merged with everything recorded since."""
    from datetime import datetime, timezone

    from stocktake.plans.upsert import save_report, upsert_report
    t = _tables(spark, tables_dir)
    path = job_dir(spark, "saved_report")
    save_report(spark, t, SETTINGS, datetime(2026, 4, 1, tzinfo=timezone.utc), path)
    latest = (t.inventory_transactions.select("record_time")
              .unionByName(t.container_transactions.select("record_time"))
              .agg(F.max("record_time")).first()[0])
    return upsert_report(spark, t, SETTINGS, path, latest)


# --- learned miscount risk ------------------------------------------------------

def _risk_settings():
    from datetime import datetime, timezone

    from stocktake.plans.risk import RiskSettings
    return RiskSettings(site=SETTINGS.site, zone=SETTINGS.zone,
                        train_before=datetime(2026, 4, 1, tzinfo=timezone.utc), score_at=AS_OF)


def discrepancy_risk_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Miscount risk of every SKU bin from a model trained on past audits."""
    from stocktake.plans.risk import score_bins, train_risk_model
    t = _tables(spark, tables_dir)
    folder = job_dir(spark, "risk_model")
    model, evaluation = train_risk_model(t, _risk_settings(), f"{folder}/model")
    (spark.createDataFrame([evaluation], "area_under_roc double, miscounted_visits long")
     .write.mode("overwrite").json(f"{folder}/evaluation"))
    return _written(spark, score_bins(model, t, _risk_settings()), f"{folder}/scores")


def risk_ranked_selection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next bins of the group by a blend of miscount risk and idle time."""
    from stocktake.plans.risk import risk_ranked_selection as select, score_bins, train_risk_model
    t = _tables(spark, tables_dir)
    folder = job_dir(spark, "risk_selection")
    model, _ = train_risk_model(t, _risk_settings(), f"{folder}/model")
    scores = _written(spark, score_bins(model, t, _risk_settings()), f"{folder}/scores")
    return select(scores, _eligible(t), AS_OF, 0.5, PLAN.n_bins)
