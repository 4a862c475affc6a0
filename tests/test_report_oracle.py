"""The report queries agree with independent DuckDB statements of them."""

import pytest

from stocktake import jobs
from stocktake.plans import report_sql as sql
from tests.compare import assert_same_rows, duck

CASES = [
    (jobs.sku_bin_list, sql.SKU_BIN_LIST_SQL),
    (jobs.stock_per_bin, sql.STOCK_PER_BIN_SQL),
    (jobs.stock_report, sql.STOCK_REPORT_SQL),
    (jobs.latest_stow, sql.LATEST_STOW_SQL),
    (jobs.latest_movement, sql.LATEST_MOVEMENT_SQL),
    (jobs.movement_report, sql.MOVEMENT_REPORT_SQL),
    (jobs.parsed_audit_times, sql.PARSED_AUDIT_TIMES_SQL),
    (jobs.audit_visits, sql.AUDIT_VISITS_SQL),
    (jobs.ranked_audit_visits, sql.RANKED_AUDIT_VISITS_SQL),
    (jobs.cycle_columns, sql.CYCLE_COLUMNS_SQL),
    (jobs.per_bin_report, sql.PER_BIN_REPORT_SQL),
    (jobs.empty_bins, sql.EMPTY_BINS_SQL),
    (jobs.site_capacity_summary, sql.SITE_CAPACITY_SUMMARY_SQL),
    (jobs.cycle_gaps, sql.CYCLE_GAPS_SQL),
    (jobs.audit_coverage_daily, sql.AUDIT_COVERAGE_DAILY_SQL),
    (jobs.counted_audits, sql.COUNTED_AUDITS_SQL),
    (jobs.ongoing_audit_guard, sql.ONGOING_AUDIT_GUARD_SQL),
    (jobs.movement_hot_bins, sql.MOVEMENT_HOT_BINS_SQL),
    (jobs.late_transaction_report, sql.LATE_TRANSACTION_REPORT_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_dir, scale, job, statement):
    tables_dir = f"{data_dir}/{scale}"
    assert_same_rows(job(spark, tables_dir), duck(tables_dir), statement)
