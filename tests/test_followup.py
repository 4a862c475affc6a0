"""What became of audits: agreement with reference SQL, and saved plans."""

import json

import pytest

from stocktake import jobs
from stocktake.operators import followup_sql as sql
from tests.compare import assert_same_rows, duck

CASES = [
    (jobs.recount_outcomes, sql.RECOUNT_OUTCOMES_SQL),
    (jobs.stock_corrections, sql.STOCK_CORRECTIONS_SQL),
    (jobs.audit_task_progress, sql.AUDIT_TASK_PROGRESS_SQL),
    (jobs.baseline_drift, sql.BASELINE_DRIFT_SQL),
    (jobs.campaign_comparison, sql.CAMPAIGN_COMPARISON_SQL),
    (jobs.miscounts_by_idle_days, sql.MISCOUNTS_BY_IDLE_DAYS_SQL),
    (jobs.disturbed_counts, sql.DISTURBED_COUNTS_SQL),
    (jobs.abc_count_coverage, sql.ABC_COUNT_COVERAGE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_dir, scale, job, statement):
    tables_dir = f"{data_dir}/{scale}"
    assert_same_rows(job(spark, tables_dir), duck(tables_dir), statement)
