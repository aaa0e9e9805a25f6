"""Reference SQL (DuckDB dialect) stating what the merges on conditions return."""

from lakestrata.plans.redemptions_sql import CURRENT_CTE

_CONTACT = "householdid, bankcustomernumber, email, updated_at"
_LATEST = """QUALIFY row_number() OVER (PARTITION BY customer_id, program_id ORDER BY updated_at DESC NULLS LAST,
    householdid DESC NULLS LAST, bankcustomernumber DESC NULLS LAST, email DESC NULLS LAST) = 1"""

MEMBER_CONTACT_MERGE_SQL = f"""
WITH t AS (SELECT customer_id, program_id, {_CONTACT} FROM account_snapshots {_LATEST}),
f AS (SELECT TRY_CAST(trim(customerid) AS BIGINT) AS customer_id, TRY_CAST(trim(programid) AS INTEGER) AS program_id,
             householdid, bankcustomernumber, emailaddress AS email, landed_at AS updated_at FROM redemption_feed),
s AS (SELECT * FROM f WHERE customer_id IS NOT NULL {_LATEST}),
newer AS (SELECT s.* FROM s LEFT JOIN t ON s.customer_id = t.customer_id AND s.program_id IS NOT DISTINCT FROM t.program_id
          WHERE t.customer_id IS NULL OR s.updated_at > t.updated_at)
SELECT * FROM newer
UNION ALL
SELECT * FROM t WHERE NOT EXISTS (
  SELECT 1 FROM newer n WHERE n.customer_id = t.customer_id AND n.program_id IS NOT DISTINCT FROM t.program_id)
"""

CLOSED_ACCOUNT_PURGE_SQL = CURRENT_CTE + """
, state AS (
  SELECT customer_id, snapshot_date, upper(trim(status)) AS status FROM account_snapshots WHERE snapshot_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY customer_id, snapshot_date
                             ORDER BY updated_at DESC NULLS LAST, upper(trim(status)) DESC NULLS LAST) = 1
), period AS (
  SELECT *, lead(snapshot_date) OVER (PARTITION BY customer_id ORDER BY snapshot_date) AS until FROM state
)
SELECT key, member, day, totalpointsredeemed FROM cur WHERE NOT EXISTS (
  SELECT 1 FROM period WHERE status = 'CLOSED' AND customer_id = member AND day >= snapshot_date
                         AND (until IS NULL OR day < until))
"""
