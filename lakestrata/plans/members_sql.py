"""Reference SQL (DuckDB dialect) stating what the member jobs return."""

from lakestrata.plans.redemptions_sql import DAY, MEMBER

HOUSEHOLD_DOUBLE_ENROLMENT_SQL = """
WITH state AS (
  SELECT customer_id, snapshot_date, upper(trim(status)) AS status, program_id, trim(householdid) AS household
  FROM account_snapshots
  QUALIFY row_number() OVER (PARTITION BY customer_id, snapshot_date ORDER BY updated_at DESC NULLS LAST,
    upper(trim(status)) DESC NULLS LAST, program_id DESC NULLS LAST, trim(householdid) DESC NULLS LAST) = 1
), period AS (
  SELECT *, lead(snapshot_date) OVER (PARTITION BY customer_id ORDER BY snapshot_date) AS until FROM state
), open AS (
  SELECT * FROM period WHERE status IS DISTINCT FROM 'CLOSED' AND program_id IS NOT NULL AND household != ''
)
SELECT a.household, a.program_id, a.customer_id, b.customer_id, greatest(a.snapshot_date, b.snapshot_date),
       least(a.until, b.until)
FROM open a JOIN open b ON a.household = b.household AND a.program_id = b.program_id AND a.customer_id < b.customer_id
 AND a.snapshot_date < coalesce(b.until, DATE '9999-01-01') AND b.snapshot_date < coalesce(a.until, DATE '9999-01-01')
"""

MEMBER_REACH_RANGES_SQL = f"""
WITH own AS (
  SELECT DISTINCT TRY_CAST(trim(programid) AS INTEGER) AS program_id, {MEMBER} AS member,
    strftime({DAY.format(c='redeemeddate')}, '%Y%m') AS month
  FROM redemption_feed
  WHERE TRY_CAST(trim(programid) AS INTEGER) IS NOT NULL AND {MEMBER} IS NOT NULL AND {DAY.format(c='redeemeddate')} IS NOT NULL
), month AS (SELECT DISTINCT program_id, month FROM own)
SELECT a.program_id, a.month, b.month, count(DISTINCT member)
FROM month a JOIN month b ON a.program_id = b.program_id AND a.month <= b.month
JOIN own ON own.program_id = a.program_id AND own.month BETWEEN a.month AND b.month
GROUP BY a.program_id, a.month, b.month
"""
