"""The planning queries agree with independent DuckDB statements of them."""

import pytest

from stocktake import jobs
from stocktake.operators import planning_sql as sql
from tests.compare import assert_same_rows, duck

CASES = [
    (jobs.bins_in_group, sql.BINS_IN_GROUP_SQL),
    (jobs.eligible_bins, sql.ELIGIBLE_BINS_SQL),
    (jobs.bin_priority_order, sql.BIN_PRIORITY_ORDER_SQL),
    (jobs.selected_bins, sql.SELECTED_BINS_SQL),
    (jobs.shuffled_selection, sql.SHUFFLED_SELECTION_SQL),
    (jobs.selection_shortfall, sql.SELECTION_SHORTFALL_SQL),
    (jobs.next_audit_tasks, sql.NEXT_AUDIT_TASKS_SQL),
    (jobs.plan_beside_open_tasks, sql.PLAN_BESIDE_OPEN_TASKS_SQL),
    (jobs.task_balance, sql.TASK_BALANCE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_dir, scale, job, statement):
    tables_dir = f"{data_dir}/{scale}"
    assert_same_rows(job(spark, tables_dir), duck(tables_dir), statement)
