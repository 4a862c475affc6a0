"""Reference SQL (DuckDB dialect) for the planning queries, used as test oracles.

Defaults: group ``AX``, 700 bins, 13 tasks, seed 42, run instant
2026-07-01 00:00 UTC (``20260701_090000`` at +09:00), over the report of
``stocktake.plans.report_sql``.
"""

from stocktake.config import ONGOING_STATUSES
from stocktake.plans.report_sql import ALL_CTES

GROUP = "'AX'"
N_BINS = 700
N_TASKS = 13
SEED = 42
STAMP = "20260701_090000"


def eligible_cte(condition: str = "TRUE") -> str:
    """The plan of the group's bins in the report that meet ``condition``, as table expressions."""
    return f"""{ALL_CTES},
group_types AS (
  SELECT DISTINCT unnest(descriptor_names) AS bin_type, cycle_number FROM audit_groups WHERE group_name = {GROUP}),
in_group AS (SELECT r.*, g.cycle_number FROM report r JOIN group_types g USING (bin_type) WHERE {condition}),
eligible AS (
  SELECT bin, last_movement_date,
         CAST(CASE WHEN cycle1_date IS NULL THEN 0 WHEN cycle_number = 2 AND cycle2_date IS NULL THEN 1 END AS INTEGER) AS tier
  FROM in_group WHERE cycle1_date IS NULL OR (cycle_number = 2 AND cycle2_date IS NULL)),
prioritised AS (
  SELECT *, row_number() OVER (ORDER BY tier, last_movement_date ASC NULLS LAST, bin) AS priority_rank FROM eligible),
selected AS (SELECT * FROM prioritised WHERE priority_rank <= {N_BINS}),
shuffled AS (
  SELECT *, row_number() OVER (ORDER BY md5('{SEED}:' || bin), bin) AS position,
         count(*) OVER () AS s FROM selected),
dealt AS (
  SELECT *, CAST(CASE
      WHEN position <= (s % {N_TASKS}) * (s // {N_TASKS} + 1) THEN (position - 1) // (s // {N_TASKS} + 1) + 1
      ELSE (s % {N_TASKS}) + (position - (s % {N_TASKS}) * (s // {N_TASKS} + 1) - 1) // greatest(s // {N_TASKS}, 1) + 1
    END AS INTEGER) AS task_no FROM shuffled)"""


ELIGIBLE_CTE = eligible_cte()

BINS_IN_GROUP_SQL = (f"WITH {ELIGIBLE_CTE} SELECT bin, last_movement_date, cycle1_date, cycle2_date, "
                     "cycle_number FROM in_group")

ELIGIBLE_BINS_SQL = f"WITH {ELIGIBLE_CTE} SELECT bin, tier, last_movement_date FROM eligible"

BIN_PRIORITY_ORDER_SQL = (f"WITH {ELIGIBLE_CTE} SELECT bin, tier, last_movement_date, priority_rank "
                          "FROM prioritised")

SELECTED_BINS_SQL = f"WITH {ELIGIBLE_CTE} SELECT bin, tier, priority_rank FROM selected"

SHUFFLED_SELECTION_SQL = f"WITH {ELIGIBLE_CTE} SELECT bin, position FROM shuffled"

SELECTION_SHORTFALL_SQL = f"""WITH {ELIGIBLE_CTE}
SELECT CAST({N_BINS} AS BIGINT) AS requested, count(*) AS available,
       least(count(*), {N_BINS}) AS selected, count(*) < {N_BINS} AS shortfall FROM eligible"""

NEXT_AUDIT_TASKS_SQL = (f"WITH {ELIGIBLE_CTE} SELECT printf('Audit_{STAMP}_%02d', task_no) AS task_name, "
                        "task_no, bin FROM dealt")

ONGOING = ", ".join(f"'{status}'" for status in ONGOING_STATUSES)

# Bins of saved tasks that have no audit yet or one in progress.
NOT_HELD = f"""r.bin NOT IN (
  SELECT p.bin FROM planned_bins p WHERE p.bin <> ''
  AND (NOT EXISTS (FROM audits a WHERE a.name = p.task_name)
       OR EXISTS (FROM audits a WHERE a.name = p.task_name AND a.status IN ({ONGOING}))))"""

PLAN_BESIDE_OPEN_TASKS_SQL = (f"WITH {eligible_cte(NOT_HELD)} "
                              f"SELECT printf('Audit_{STAMP}_%02d', task_no) AS task_name, task_no, bin FROM dealt")

TASK_BALANCE_SQL = f"""WITH {ELIGIBLE_CTE}
SELECT d.task_no, printf('Audit_{STAMP}_%02d', d.task_no) AS task_name, count(*) AS bins,
       CAST(sum(r.slot_count) AS BIGINT) AS slots, CAST(sum(r.total_pieces) AS BIGINT) AS pieces
FROM dealt d JOIN report r USING (bin) GROUP BY d.task_no"""
