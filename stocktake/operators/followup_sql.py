"""Reference SQL (DuckDB dialect) for what became of audits, with the default parameters."""

from stocktake.plans.report_sql import CAMPAIGN_CTE, MOVE_TYPES, MOVES_CTE, SITE, STOCK_CTE, local_date, parse_instant, strip


def number(expr: str) -> str:
    """A plain decimal number written as text, else null."""
    return f"CASE WHEN regexp_full_match({strip(expr)}, '[+-]?[0-9]+(\\.[0-9]+)?') THEN CAST({strip(expr)} AS DOUBLE) END"


EFFECTIVE_CTE = """
effective AS (
  SELECT name AS audit_name, max(create_time) AS create_time FROM audits
  WHERE type = 'CONTAINER' AND status IS DISTINCT FROM 'CANCELLED' GROUP BY name)"""

COMPARED_CTE = f"""
compared AS (
  SELECT audit_name, audit_container_name AS bin, {number('audit_quantity')} AS expected,
         {number('audit_observed_quantity_1')} AS observed
  FROM (SELECT DISTINCT * FROM audit_lines))"""

RECOUNT_OUTCOMES_SQL = f"""
WITH l AS (
  SELECT audit_name, audit_container_name AS bin, {number('audit_quantity')} AS q, {number('audit_observed_quantity_1')} AS c1,
         {number('audit_observed_quantity_2')} AS c2, {number('audit_observed_quantity_3')} AS c3
  FROM (SELECT DISTINCT * FROM audit_lines))
SELECT audit_name, bin, count(*), count(c2), count(c3),
       count(*) FILTER (coalesce(c3, c2) = c1), count(*) FILTER (coalesce(c3, c2) = q),
       count(*) FILTER (coalesce(c3, c2) IS DISTINCT FROM c1 AND coalesce(c3, c2) IS DISTINCT FROM q AND coalesce(c3, c2) IS NOT NULL)
FROM l GROUP BY audit_name, bin"""

STOCK_CORRECTIONS_SQL = f"""
WITH {CAMPAIGN_CTE},
c AS (
  SELECT audit_owner_code AS owner_code, audit_item_code AS item_code,
         {number('audit_adjusted_quantity')} - {number('audit_quantity')} AS d
  FROM (SELECT DISTINCT * FROM audit_lines WHERE audit_name IN (SELECT name FROM counted) AND audit_item_code <> ''))
SELECT owner_code, item_code, count(*), count(*) FILTER (d <> 0),
       coalesce(sum(d) FILTER (d > 0), 0), coalesce(-sum(d) FILTER (d < 0), 0)
FROM c WHERE d IS NOT NULL GROUP BY owner_code, item_code"""

AUDIT_TASK_PROGRESS_SQL = f"""
WITH p AS (SELECT DISTINCT task_name, bin FROM planned_bins WHERE bin <> ''),
v AS (
  SELECT p.task_name, count(DISTINCT p.bin) AS finished, max({parse_instant('audit_insert_time')}) AS last_visit_time
  FROM p JOIN audit_lines l ON l.audit_name = p.task_name AND l.audit_container_name = p.bin GROUP BY p.task_name)
SELECT t.task_name, (SELECT arg_max(struct_pack(s := status), (create_time, id)).s FROM audits a WHERE a.name = t.task_name),
       (SELECT count(*) FROM p WHERE p.task_name = t.task_name) AS bins, coalesce(finished, 0),
       (SELECT count(*) FROM p WHERE p.task_name = t.task_name) - coalesce(finished, 0), last_visit_time
FROM (SELECT DISTINCT task_name FROM planned_bins) t LEFT JOIN v USING (task_name)"""

BASELINE_DRIFT_SQL = f"""
WITH {CAMPAIGN_CTE}, {MOVES_CTE}, {STOCK_CTE},
history AS (
  SELECT bin, count(*) AS n, CAST(trunc(coalesce(sum(CAST(quantity AS DECIMAL(38, 6))), 0)) AS BIGINT) AS pieces
  FROM stock_history, start
  WHERE {strip('mhe')} = {SITE} AND bin IS NOT NULL AND epoch_us(valid_from) <= start_us
    AND (valid_to IS NULL OR epoch_us(valid_to) > start_us) GROUP BY bin),
sides AS (
  SELECT bin, coalesce(n, 0) AS n0, coalesce(pieces, 0) AS p0, coalesce(line_count, 0) AS n1, coalesce(total_pieces, 0) AS p1,
         bin IN (SELECT bin FROM touches, start WHERE epoch_us(insert_time) > start_us) AS moved
  FROM history FULL JOIN stock USING (bin))
SELECT *, (n0 <> n1 OR p0 <> p1) AND NOT moved FROM sides WHERE (SELECT start_us FROM start) IS NOT NULL"""

CAMPAIGN_COMPARISON_SQL = f"""
WITH {EFFECTIVE_CTE}, {COMPARED_CTE},
s AS (
  SELECT to_timestamp(epoch(strptime(file_name[24:38], '%Y%m%d_%H%M%S')) - 9 * 3600) AS campaign_start FROM baseline_snapshots
  WHERE regexp_full_match(file_name, 'asrs_initial_inventory_[0-9]{{8}}_[0-9]{{6}}\\.csv')),
r AS (SELECT campaign_start, coalesce(lead(campaign_start) OVER (ORDER BY campaign_start), 'infinity') AS until FROM s),
l AS (SELECT * FROM r JOIN effective e ON e.create_time > campaign_start AND e.create_time <= until JOIN compared USING (audit_name)),
b AS (SELECT campaign_start, bin, count(DISTINCT audit_name) AS n FROM l WHERE bin IS NOT NULL GROUP BY ALL),
t AS (
  SELECT campaign_start, count(DISTINCT audit_name) AS audits, count(*) FILTER (expected IS NOT NULL AND observed IS NOT NULL) AS n,
         count(*) FILTER (expected <> observed) AS missed FROM l GROUP BY campaign_start)
SELECT campaign_start, coalesce(audits, 0), (SELECT count(*) FROM b WHERE b.campaign_start = r.campaign_start),
       (SELECT count(*) FROM b WHERE b.campaign_start = r.campaign_start AND b.n > 1),
       coalesce(n, 0), coalesce(missed, 0), CASE WHEN n > 0 THEN 1 - missed / n END
FROM r LEFT JOIN t USING (campaign_start)"""

MISCOUNTS_BY_IDLE_DAYS_SQL = f"""
WITH {EFFECTIVE_CTE}, {COMPARED_CTE}, {MOVES_CTE},
v AS (
  SELECT audit_name, bin, create_time, bool_or(expected <> observed) AS missed FROM compared JOIN effective USING (audit_name)
  GROUP BY ALL HAVING bool_or(expected <> observed) IS NOT NULL),
m AS (
  SELECT bin, insert_time FROM touches UNION ALL
  SELECT bin, insert_time FROM container_transactions WHERE type = 'MOVE' AND parent = {SITE}),
i AS (
  SELECT v.audit_name, v.bin, v.missed, v.create_time, max(m.insert_time) AS moved
  FROM v LEFT JOIN m ON m.bin = v.bin AND m.insert_time < v.create_time GROUP BY ALL)
SELECT {local_date('create_time')} - {local_date('moved')} AS idle_days, count(*), count(*) FILTER (missed),
       count(*) FILTER (missed) / count(*)
FROM i GROUP BY idle_days"""

STOCK_AT_AUDIT_SQL = """
WITH created AS (SELECT name, max(create_time) AS create_time FROM audits GROUP BY name),
visits AS (SELECT DISTINCT audit_name, audit_container_name AS bin FROM audit_lines)
SELECT v.audit_name, v.bin, c.create_time, count(h.line_id), count(DISTINCT h.item_code),
       coalesce(sum(h.quantity), 0)::DOUBLE, max(h.valid_from)
FROM visits v JOIN created c ON v.audit_name = c.name
LEFT JOIN stock_history h ON h.bin = v.bin AND h.valid_from <= c.create_time
     AND (h.valid_to IS NULL OR h.valid_to > c.create_time)
GROUP BY ALL"""

DISTURBED_COUNTS_SQL = f"""
WITH {CAMPAIGN_CTE},
c AS (
  SELECT name AS audit_name, max(create_time) AS create_time FROM audits, start
  WHERE type = 'CONTAINER' AND status IS DISTINCT FROM 'CANCELLED' AND (start_us IS NULL OR epoch_us(create_time) > start_us)
  GROUP BY name),
v AS (
  SELECT audit_name, audit_container_name AS bin, create_time, max({parse_instant('audit_insert_time')}) AS last_line_time,
         count(*) FILTER ({number('audit_quantity')} <> {number('audit_observed_quantity_1')}) AS missed
  FROM (SELECT DISTINCT * FROM audit_lines) JOIN c USING (audit_name) GROUP BY ALL),
m AS (SELECT txn_id, source, destination, insert_time FROM inventory_transactions WHERE type IN ({MOVE_TYPES})),
n AS (
  SELECT v.*, (SELECT count(DISTINCT txn_id) FROM m WHERE (m.source = v.bin OR m.destination = v.bin)
               AND m.insert_time > v.create_time AND m.insert_time <= v.last_line_time) AS moves FROM v)
SELECT audit_name, bin, create_time, last_line_time, CASE WHEN last_line_time IS NOT NULL THEN moves END, missed,
       missed > 0 AND last_line_time IS NOT NULL AND moves > 0 FROM n"""

ABC_COUNT_COVERAGE_SQL = f"""
WITH {CAMPAIGN_CTE},
s AS (SELECT DISTINCT item_code, bin FROM inventory WHERE {strip('mhe')} = {SITE} AND bin IS NOT NULL),
m AS (
  SELECT item_code, count(DISTINCT txn_id) AS moves FROM inventory_transactions, start
  WHERE type IN ({MOVE_TYPES}) AND (start_us IS NULL OR epoch_us(insert_time) > start_us) GROUP BY item_code),
i AS (
  SELECT item_code, coalesce(max(moves), 0) AS moves, count(*) AS bins, count(cycle1_date) AS bins_counted
  FROM s LEFT JOIN m USING (item_code) LEFT JOIN cycles USING (bin) GROUP BY item_code),
r AS (
  SELECT *, sum(moves) OVER (ORDER BY moves DESC, item_code ROWS UNBOUNDED PRECEDING) - moves AS before,
         sum(moves) OVER () AS total FROM i)
SELECT item_code, CASE WHEN moves = 0 THEN 'C' WHEN before * 100 < total * 80 THEN 'A' WHEN before * 100 < total * 95 THEN 'B'
                  ELSE 'C' END, moves, bins, bins_counted FROM r"""
