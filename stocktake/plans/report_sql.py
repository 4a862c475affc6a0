"""Reference SQL (DuckDB dialect) for the report queries, used as test oracles.

Each constant states what one query returns for the default parameters
(site ``WH ASRS 001``, zone ``+09:00``, campaign start from the newest
baseline) over views named like the warehouse tables. The statements are
written independently of the DataFrame code so that the two can be
compared row by row.
"""

from stocktake.config import STOCK_MOVEMENT_TYPES

SITE = "'WH ASRS 001'"
ZONE_OFFSET_US = 9 * 3600 * 1_000_000

# Python's str.isspace set in RE2 syntax: ASCII white space, \v, separators, FS..US, NEL.
_WS = r"[\s\x{0b}\pZ\x{1c}-\x{1f}\x{85}]"


def strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WS}+|{_WS}+$', '', 'g')"


def norm(expr: str) -> str:
    return f"lower(upper({strip(f'coalesce({expr}, {chr(39)}{chr(39)})')}))"


def local_date(expr: str) -> str:
    return f"CAST(make_timestamp(epoch_us({expr}) + {ZONE_OFFSET_US}) AS DATE)"


def parse_instant(expr: str) -> str:
    t = strip(expr)
    iso = r"[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?"
    slash = r"[0-9]{4}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"
    with_offset = r".*(Z|[+-][0-9]{2}:[0-9]{2})"
    return (f"CASE WHEN regexp_full_match({t}, '{iso}') THEN "
            f"try_cast(CASE WHEN regexp_full_match({t}, '{with_offset}') THEN {t} "
            f"ELSE {t} || '+00:00' END AS TIMESTAMPTZ) "
            f"WHEN regexp_full_match({t}, '{slash}') THEN "
            f"try_cast(replace({t}, '/', '-') || '+00:00' AS TIMESTAMPTZ) END")


MOVE_TYPES = ", ".join(f"'{t}'" for t in STOCK_MOVEMENT_TYPES)

SKU_BIN_LIST_CTE = f"""
cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY name ORDER BY updated_time DESC, descriptor_id DESC) AS rn
    FROM descriptors) WHERE rn = 1),
order_keys AS (
  SELECT DISTINCT {norm('name')} AS k FROM cur WHERE coalesce(usable_for_orders, true)),
sku AS (
  SELECT name, CAST(coalesce(length, 1) * coalesce(width, 1) AS INTEGER) AS slot_count
  FROM cur WHERE coalesce(item_containable, false) AND NOT coalesce(usable_for_orders, true)),
site_bins AS (
  SELECT name AS bin, descriptor.name AS bin_type FROM containers WHERE parent_name = {SITE}),
sku_bins AS (
  SELECT b.bin, b.bin_type, coalesce(s.slot_count, 1) AS slot_count
  FROM site_bins b LEFT JOIN sku s ON s.name = b.bin_type
  WHERE {norm('b.bin_type')} NOT IN (SELECT k FROM order_keys WHERE k <> ''))"""

STOCK_CTE = f"""
stock AS (
  SELECT bin, count(*) AS line_count,
         CAST(trunc(coalesce(sum(CAST(quantity AS DECIMAL(38, 6))), 0)) AS BIGINT) AS total_pieces
  FROM inventory WHERE {strip('mhe')} = {SITE} AND bin IS NOT NULL GROUP BY bin)"""

MOVES_CTE = f"""
stow AS (
  SELECT bin, max(insert_time) AS stow_time FROM container_transactions
  WHERE type = 'MOVE' AND parent = {SITE} GROUP BY bin),
touches AS (
  SELECT source AS bin, insert_time FROM inventory_transactions WHERE type IN ({MOVE_TYPES}) AND source IS NOT NULL
  UNION ALL
  SELECT destination AS bin, insert_time FROM inventory_transactions WHERE type IN ({MOVE_TYPES}) AND destination IS NOT NULL),
moves AS (SELECT bin, max(insert_time) AS movement_time FROM touches GROUP BY bin)"""

CAMPAIGN_CTE = f"""
newest AS (
  SELECT max(file_name) AS f FROM baseline_snapshots
  WHERE regexp_full_match(file_name, 'asrs_initial_inventory_.*\\.csv')),
start AS (
  SELECT epoch_us(strptime(regexp_extract(f, 'asrs_initial_inventory_([0-9]{{8}}_[0-9]{{6}})\\.csv', 1),
                           '%Y%m%d_%H%M%S')) - {ZONE_OFFSET_US} AS start_us FROM newest),
counted AS (
  SELECT id, name, status FROM audits
  WHERE type = 'CONTAINER' AND epoch_us(create_time) > (SELECT coalesce(start_us, -9223372036854775807) FROM start)
    AND (status IS NULL OR status NOT IN ('CANCELLED'))),
lines AS (
  SELECT audit_name, audit_container_name AS bin, {parse_instant('audit_insert_time')} AS audit_time
  FROM audit_lines WHERE audit_name IN (SELECT name FROM counted)),
visits AS (SELECT audit_name, bin, min(audit_time) AS audit_time FROM lines GROUP BY audit_name, bin),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY bin ORDER BY audit_time ASC NULLS LAST, audit_name) AS INTEGER) AS cycle
  FROM visits),
cycles AS (
  SELECT bin,
         max(CASE WHEN cycle = 1 THEN {local_date('audit_time')} END) AS cycle1_date,
         max(CASE WHEN cycle = 1 THEN audit_name END) AS cycle1_audit,
         max(CASE WHEN cycle = 2 THEN {local_date('audit_time')} END) AS cycle2_date,
         max(CASE WHEN cycle = 2 THEN audit_name END) AS cycle2_audit
  FROM ranked WHERE cycle <= 2 GROUP BY bin)"""

LAST_ACTIVITY = ("CASE WHEN w.stow_time IS NULL THEN m.movement_time WHEN m.movement_time IS NULL "
                 "THEN w.stow_time ELSE greatest(w.stow_time, m.movement_time) END")

REPORT_CTE = f"""
report AS (
  SELECT b.bin, b.bin_type, b.slot_count,
         CAST(coalesce(s.line_count, 0) AS BIGINT) AS line_count,
         CAST(coalesce(s.total_pieces, 0) AS BIGINT) AS total_pieces,
         {local_date(LAST_ACTIVITY)} AS last_movement_date,
         c.cycle1_date, c.cycle1_audit, c.cycle2_date, c.cycle2_audit
  FROM sku_bins b LEFT JOIN stock s USING (bin) LEFT JOIN stow w USING (bin)
  LEFT JOIN moves m USING (bin) LEFT JOIN cycles c USING (bin))"""

ALL_CTES = ",".join([SKU_BIN_LIST_CTE, STOCK_CTE, MOVES_CTE, CAMPAIGN_CTE, REPORT_CTE])

SKU_BIN_LIST_SQL = f"WITH {SKU_BIN_LIST_CTE} SELECT bin, bin_type, slot_count FROM sku_bins"

STOCK_PER_BIN_SQL = f"WITH {STOCK_CTE} SELECT bin, line_count, total_pieces FROM stock"

STOCK_REPORT_SQL = f"WITH {ALL_CTES} SELECT bin, bin_type, slot_count, line_count, total_pieces FROM report"

LATEST_STOW_SQL = f"WITH {MOVES_CTE} SELECT bin, stow_time FROM stow"

LATEST_MOVEMENT_SQL = f"WITH {MOVES_CTE} SELECT bin, movement_time FROM moves"

MOVEMENT_REPORT_SQL = (f"WITH {ALL_CTES} SELECT bin, bin_type, slot_count, line_count, total_pieces, "
                       "last_movement_date FROM report")

PARSED_AUDIT_TIMES_SQL = (f"SELECT audit_time_text, {parse_instant('audit_time_text')} AS audit_time "
                          "FROM (SELECT DISTINCT audit_insert_time AS audit_time_text FROM audit_lines)")

AUDIT_VISITS_SQL = f"WITH {CAMPAIGN_CTE} SELECT audit_name, bin, audit_time FROM visits"

RANKED_AUDIT_VISITS_SQL = f"WITH {CAMPAIGN_CTE} SELECT audit_name, bin, audit_time, cycle FROM ranked"

CYCLE_COLUMNS_SQL = f"WITH {CAMPAIGN_CTE} SELECT * FROM cycles"

PER_BIN_REPORT_SQL = f"WITH {ALL_CTES} SELECT * FROM report"

EMPTY_BINS_SQL = (f"WITH {ALL_CTES} SELECT bin, bin_type, slot_count, last_movement_date FROM report "
                  "WHERE line_count = 0")

SITE_CAPACITY_SUMMARY_SQL = f"""WITH {ALL_CTES}
SELECT bin_type, count(*) AS bins, CAST(sum(slot_count) AS BIGINT) AS slots,
       count(*) FILTER (WHERE line_count = 0) AS empty_bins, CAST(sum(line_count) AS BIGINT) AS lines,
       CAST(sum(total_pieces) AS BIGINT) AS pieces
FROM report GROUP BY bin_type"""

CYCLE_GAPS_SQL = f"""WITH {CAMPAIGN_CTE}
SELECT bin, cycle1_date, cycle2_date, CAST(cycle2_date - cycle1_date AS INTEGER) AS gap_days
FROM cycles WHERE cycle1_date IS NOT NULL AND cycle2_date IS NOT NULL"""

AUDIT_COVERAGE_DAILY_SQL = f"""WITH {CAMPAIGN_CTE}
SELECT {local_date('audit_time')} AS visit_date, count(*) AS visits, count(DISTINCT bin) AS bins,
       count(DISTINCT audit_name) AS audits
FROM visits WHERE audit_time IS NOT NULL GROUP BY 1"""

COUNTED_AUDITS_SQL = f"WITH {CAMPAIGN_CTE} SELECT id, name, status FROM counted"

ONGOING_AUDIT_GUARD_SQL = """SELECT id, name, status FROM audits WHERE status IN ('RECEIVED', 'AUDITING1',
  'ALLOCATED1', 'EXCEPTION1', 'AUDITING2', 'ALLOCATED2', 'EXCEPTION2', 'COMPLETED2', 'AUDITING3',
  'ALLOCATED3', 'EXCEPTION3', 'COMPLETED3')"""

MOVEMENT_HOT_BINS_SQL = f"""WITH moves AS (
  SELECT DISTINCT ON (txn_id) * FROM inventory_transactions WHERE type IN ({MOVE_TYPES})),
touches AS (
  SELECT source AS bin FROM moves WHERE source IS NOT NULL
  UNION ALL SELECT destination FROM moves WHERE destination IS NOT NULL),
counted AS (SELECT bin, count(*) AS touches FROM touches GROUP BY bin)
SELECT bin, touches, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (ORDER BY touches DESC, bin) AS rank FROM counted) WHERE rank <= 20"""

LATE_TRANSACTION_REPORT_SQL = f"""WITH t AS (
  SELECT 'inventory_transactions' AS table_name, record_time, insert_time
  FROM (SELECT DISTINCT ON (txn_id) * FROM inventory_transactions)
  UNION ALL
  SELECT 'container_transactions', record_time, insert_time
  FROM (SELECT DISTINCT ON (txn_id) * FROM container_transactions))
SELECT table_name, {local_date('record_time')} AS record_date, count(*) AS rows,
       count(*) FILTER (WHERE epoch_us(record_time) - epoch_us(insert_time) > 86400000000) AS late_rows,
       CAST(floor(max(epoch_us(record_time) - epoch_us(insert_time)) / 1000000) AS BIGINT) AS max_delay_seconds
FROM t GROUP BY 1, 2"""
