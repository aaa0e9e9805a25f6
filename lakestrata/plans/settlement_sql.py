"""Reference SQL (DuckDB dialect) stating what the settlement and liability jobs return."""

from lakestrata.plans.redemptions_sql import CONTENT_ORDER, CURRENT_CTE, DAY, POINTS

SPONSOR_SETTLEMENT_SQL = CURRENT_CTE + f"""
, change AS (
  SELECT trim(redemptionid) AS key, upper(trim(op)) AS op, changed_at, {POINTS.format(c='totalpointsredeemed')} AS new_points
  FROM redemption_changes
  QUALIFY row_number() OVER (PARTITION BY trim(redemptionid) ORDER BY change_seq DESC, changed_at DESC, change_id DESC,
    redemptionid DESC NULLS LAST, op DESC NULLS LAST, totalpointsredeemed DESC NULLS LAST) = 1
), line AS (
  SELECT TRY_CAST(trim(programid) AS INTEGER) AS program_id, strftime(day, '%Y%m') AS month, coalesce(op = 'D', false) AS gone,
         coalesce(CASE WHEN changed_at > landed_at THEN new_points END, points) AS owed
  FROM cur LEFT JOIN change USING (key) WHERE day IS NOT NULL
)
SELECT sponsor, currency, month, count(*) FILTER (NOT gone), count(*) FILTER (gone),
       coalesce(sum(owed) FILTER (NOT gone), 0),
       CAST(round(coalesce(sum(CAST(owed AS DECIMAL(20,2)) * cents_per_point) FILTER (NOT gone), 0), 0) AS DECIMAL(36,0)) * 0.01
FROM line JOIN programs USING (program_id) GROUP BY sponsor, currency, month
"""

POINTS_LIABILITY_SQL = """
WITH month AS (
  SELECT unnest(generate_series(date_trunc('month', min(snapshot_date)), date_trunc('month', max(snapshot_date)),
                                INTERVAL 1 MONTH)) AS m FROM account_snapshots
), state AS (
  SELECT m, customer_id, program_id, points_balance FROM month JOIN account_snapshots ON snapshot_date <= last_day(m)
  QUALIFY row_number() OVER (PARTITION BY m, customer_id ORDER BY snapshot_date DESC, updated_at DESC,
                             points_balance DESC NULLS LAST, program_id DESC NULLS LAST) = 1
)
SELECT program_id, strftime(m, '%Y%m'), currency, count(*), coalesce(sum(points_balance), 0),
       CAST(round(coalesce(sum(points_balance), 0)::DECIMAL(28,0) * cents_per_point, 0) AS DECIMAL(36,0)) * 0.01
FROM state JOIN programs USING (program_id) GROUP BY program_id, m, currency, cents_per_point
"""

# The whole statement as known at each month's start, compared with the one a month later.
SETTLEMENT_CORRECTIONS_SQL = f"""
WITH cut AS (
  SELECT unnest(generate_series(date_trunc('month', least(min(landed_at), (SELECT min(changed_at) FROM redemption_changes))),
    date_trunc('month', greatest(max(landed_at), (SELECT max(changed_at) FROM redemption_changes))) + INTERVAL 1 MONTH,
    INTERVAL 1 MONTH)) AS t FROM redemption_feed
), line AS (
  SELECT t, trim(redemptionid) AS key, landed_at, TRY_CAST(trim(programid) AS INTEGER) AS program_id,
         {DAY.format(c='redeemeddate')} AS day, {POINTS.format(c='totalpointsredeemed')} AS points
  FROM cut JOIN redemption_feed ON landed_at < t WHERE redemptionid IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY t, trim(redemptionid) ORDER BY landed_at DESC, source_file DESC, {CONTENT_ORDER}) = 1
), change AS (
  SELECT t, trim(redemptionid) AS key, upper(trim(op)) AS op, changed_at, {POINTS.format(c='totalpointsredeemed')} AS new_points
  FROM cut JOIN redemption_changes ON changed_at < t
  QUALIFY row_number() OVER (PARTITION BY t, trim(redemptionid) ORDER BY change_seq DESC, changed_at DESC, change_id DESC,
    redemptionid DESC NULLS LAST, op DESC NULLS LAST, totalpointsredeemed DESC NULLS LAST) = 1
), billed AS (
  SELECT t, program_id, strftime(day, '%Y%m') AS month, coalesce(op = 'D', false) AS gone,
         coalesce(CASE WHEN changed_at > landed_at THEN new_points END, points) AS owed
  FROM line LEFT JOIN change USING (t, key) WHERE day IS NOT NULL
), known AS (
  SELECT t, sponsor, currency, month, count(*) FILTER (NOT gone) AS r, count(*) FILTER (gone) AS c,
         coalesce(sum(owed) FILTER (NOT gone), 0) AS p,
         CAST(round(coalesce(sum(CAST(owed AS DECIMAL(20,2)) * cents_per_point) FILTER (NOT gone), 0), 0) AS DECIMAL(36,0)) * 0.01 AS a
  FROM billed JOIN programs USING (program_id) GROUP BY ALL
), move AS (
  SELECT t - INTERVAL 1 MONTH AS booked, sponsor, currency, month, r, c, p, a FROM known
  UNION ALL SELECT t, sponsor, currency, month, -r, -c, -p, -a FROM known WHERE t < (SELECT max(t) FROM cut)
)
SELECT sponsor, currency, month, strftime(booked, '%Y%m') AS booked_month, strftime(booked, '%Y%m') > month,
       sum(r), sum(c), sum(p), sum(a)
FROM move GROUP BY ALL HAVING sum(r) <> 0 OR sum(c) <> 0 OR sum(p) <> 0 OR sum(a) <> 0
"""

MEMBER_STATEMENTS_SQL = CURRENT_CTE + """
, month AS (
  SELECT unnest(generate_series(date_trunc('month', min(snapshot_date)) - INTERVAL 1 MONTH, date_trunc('month', max(snapshot_date)),
                                INTERVAL 1 MONTH)) AS m FROM account_snapshots
), balance AS (
  SELECT m, customer_id, points_balance FROM month JOIN account_snapshots ON snapshot_date <= last_day(m)
  WHERE customer_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY m, customer_id ORDER BY snapshot_date DESC, updated_at DESC NULLS LAST,
                             points_balance DESC NULLS LAST) = 1
), spent AS (
  SELECT member, date_trunc('month', day) AS m,
         sum(points) FILTER (key NOT IN (SELECT trim(redemptionid) FROM redemption_changes
                                         WHERE upper(trim(op)) = 'D' AND redemptionid IS NOT NULL)) AS kept, sum(points) AS whole
  FROM cur WHERE member IS NOT NULL AND day IS NOT NULL AND points IS NOT NULL GROUP BY ALL
)
SELECT b.customer_id, strftime(b.m, '%Y%m'), o.points_balance, coalesce(kept, 0), coalesce(whole, 0) - coalesce(kept, 0),
       b.points_balance - o.points_balance + coalesce(kept, 0), b.points_balance
FROM balance b LEFT JOIN balance o ON o.customer_id = b.customer_id AND o.m + INTERVAL 1 MONTH = b.m
LEFT JOIN spent ON spent.member = b.customer_id AND spent.m = b.m
"""
