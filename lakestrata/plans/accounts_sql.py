"""Reference SQL (DuckDB dialect) stating what the account jobs return."""

GOLD_ACCOUNTS_MERGE_SQL = """
WITH latest AS (
  SELECT customer_id, snapshot_date, upper(trim(status)) AS status, program_id, points_balance
  FROM account_snapshots WHERE customer_id IS NOT NULL AND snapshot_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY snapshot_date DESC, updated_at DESC NULLS LAST,
    upper(trim(status)) DESC NULLS LAST, program_id DESC NULLS LAST, points_balance DESC NULLS LAST) = 1
)
SELECT customer_id, snapshot_date, status, l.program_id, program_name, sponsor, points_balance,
       CAST(round(points_balance * CAST(cents_per_point AS DECIMAL(18,4)) / 100, 2) AS DECIMAL(38,2)) AS value
FROM latest l LEFT JOIN programs p ON p.program_id = l.program_id
WHERE status IS DISTINCT FROM 'CLOSED'
"""

_PERSONAL = ["customerid", "householdid", "emailaddress", "externalemailaddress", "personalization", "bankcustomernumber",
             "redeemedhouseholdid1", "redeemedhouseholdid2", "redeemedhouseholdid3"]

MEMBER_ERASURE_SQL = f"""
WITH ranked AS (
  SELECT *, rank() OVER (PARTITION BY customer_id ORDER BY snapshot_date DESC NULLS LAST, updated_at DESC NULLS LAST) AS r
  FROM account_snapshots
), gone AS (SELECT DISTINCT customer_id FROM ranked WHERE r = 1 AND upper(trim(status)) = 'CLOSED'),
banks AS (SELECT DISTINCT trim(bankcustomernumber) AS b FROM account_snapshots JOIN gone USING (customer_id)
          WHERE trim(bankcustomernumber) <> ''),
lines AS (
  SELECT *, TRY_CAST(trim(customerid) AS BIGINT) AS m FROM redemption_feed
), flagged AS (
  SELECT *, CASE WHEN m IS NOT NULL THEN m IN (SELECT customer_id FROM gone WHERE customer_id IS NOT NULL)
                 ELSE coalesce(trim(bankcustomernumber) IN (SELECT b FROM banks), false) END AS erased FROM lines
)
SELECT redemptionid, {", ".join(f"CASE WHEN NOT erased THEN {c} END AS {c}" for c in _PERSONAL)},
       totalpointsredeemed, redeemeddate, source_file, erased FROM flagged
"""
