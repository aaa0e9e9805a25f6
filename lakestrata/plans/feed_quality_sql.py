"""Reference SQL (DuckDB dialect) stating what the feed-quality jobs return.

Each constant reads the landing tables registered as views under their own
names; the tests run them in DuckDB and compare with the Spark jobs.
"""

from lakestrata.plans.redemptions_sql import DAY, POINTS
from lakestrata.sources.tables import FEED_COLUMNS

MONTHLY_CATEGORY_CASHBACK_SQL = f"""
SELECT substr(redeemeddate, 1, 6) AS month, categoryname AS category, count(*) AS lines,
       count(DISTINCT customerid) AS customers, CAST(sum({POINTS.format(c='cashbackamount')}) AS DECIMAL(38,2)) AS cashback
FROM redemption_feed GROUP BY 1, 2
"""

LATE_ARRIVAL_REPORT_SQL = f"""
SELECT landing_month, count(*) AS lines, count(*) FILTER (WHERE lag > 7) AS late, CAST(max(lag) AS INTEGER) AS max_lag,
       CAST(count(*) FILTER (WHERE lag > 7) AS DOUBLE) / count(*) AS late_share
FROM (SELECT strftime(landed_at, '%Y%m') AS landing_month,
             date_diff('day', {DAY.format(c='redeemeddate')}, CAST(landed_at AS DATE)) AS lag FROM redemption_feed)
WHERE lag IS NOT NULL GROUP BY landing_month
"""

EXACT_DUPLICATE_LINES_SQL = f"""
SELECT redemptionid, source_file, landed_at, count(*) AS copies FROM redemption_feed
GROUP BY {", ".join(FEED_COLUMNS)} HAVING count(*) > 1
"""

DATE_QUALITY_QUARANTINE_SQL = """
SELECT redemptionid, source_file, redeemeddate, reason FROM (
  SELECT *, CASE WHEN trim(redeemeddate) IS NULL OR trim(redeemeddate) = '' THEN 'missing'
                 WHEN NOT regexp_full_match(trim(redeemeddate), '[0-9]{8}') THEN 'format'
                 WHEN try_strptime(trim(redeemeddate), '%Y%m%d') IS NULL THEN 'invalid' END AS reason
  FROM redemption_feed)
WHERE reason IS NOT NULL
"""

EMAIL_MASK_SQL = """
SELECT redemptionid,
       CASE WHEN len(string_split(e, '@')) = 2
            THEN substr(string_split(e, '@')[1], 1, 1) || '***@' || string_split(e, '@')[2] END AS masked,
       CASE WHEN e IS NOT NULL THEN sha256(e) END AS email_hash
FROM (SELECT redemptionid, nullif(lower(trim(emailaddress)), '') AS e FROM redemption_feed)
"""

HOUSEHOLD_SPLIT_CHECK_SQL = f"""
SELECT redemptionid, source_file, points, split_total FROM (
  SELECT redemptionid, source_file, {POINTS.format(c='totalpointsredeemed')} AS points,
         CAST(coalesce({POINTS.format(c='pointsredeemedhh1')}, 0) + coalesce({POINTS.format(c='pointsredeemedhh2')}, 0)
              + coalesce({POINTS.format(c='pointsredeemedhh3')}, 0) AS DECIMAL(38,2)) AS split_total
  FROM redemption_feed)
WHERE points IS NOT NULL AND points <> split_total
"""

CHANGES_WITHOUT_REDEMPTION_SQL = """
SELECT change_id, redemptionid, op, changed_at FROM (SELECT DISTINCT * FROM redemption_changes) c
WHERE trim(redemptionid) IS NOT NULL
  AND trim(redemptionid) NOT IN (SELECT trim(redemptionid) FROM redemption_feed WHERE redemptionid IS NOT NULL)
"""

CHANGES_APPLY_ORDER_AUDIT_SQL = """
WITH c AS (SELECT DISTINCT change_id, trim(redemptionid) AS redemptionid, op, change_seq, totalpointsredeemed,
                  cashbackamount, postingdate, reason_code, changed_at
           FROM redemption_changes WHERE trim(redemptionid) IS NOT NULL),
o AS (SELECT *, CASE WHEN change_seq < lag(change_seq) OVER (PARTITION BY redemptionid ORDER BY changed_at, change_id)
                     THEN 1 ELSE 0 END AS down FROM c)
SELECT redemptionid, count(*) AS changes, CAST(max(change_seq) AS INTEGER) AS max_seq,
       max(change_seq) - count(DISTINCT change_seq) AS gaps, count(*) - count(DISTINCT change_seq) AS ties,
       sum(down) AS out_of_order
FROM o GROUP BY redemptionid
"""

FILE_LINEAGE_COUNTS_SQL = """
SELECT source_file AS filename, count(*) AS lines, count(DISTINCT redemptionid) AS distinct_keys, max(landed_at) AS landed_at
FROM redemption_feed GROUP BY source_file
"""

FEED_CONTROL_CHECK_SQL = """
WITH delivered AS (
  SELECT source_file AS file_name, 'redemption' AS feed, count(*) AS actual_rows FROM redemption_feed GROUP BY 1
  UNION ALL
  SELECT file_name, 'events', count(*) FROM event_lines WHERE line_no >= 1 GROUP BY 1),
ctl AS (SELECT file_name, feed, declared_rows FROM (
  SELECT *, row_number() OVER (PARTITION BY file_name, feed ORDER BY landed_at DESC, declared_rows DESC NULLS LAST) AS r
  FROM (SELECT DISTINCT file_name, feed, landed_at, declared_rows FROM feed_files)) WHERE r = 1)
SELECT coalesce(c.file_name, d.file_name) AS file_name, coalesce(c.feed, d.feed) AS feed, c.declared_rows,
       coalesce(d.actual_rows, 0) AS actual_rows,
       CASE WHEN c.file_name IS NOT NULL AND coalesce(d.actual_rows, 0) = 0 THEN 'missing'
            WHEN c.file_name IS NULL THEN 'unannounced'
            WHEN c.declared_rows IS NULL THEN 'undeclared'
            WHEN c.declared_rows <> coalesce(d.actual_rows, 0) THEN 'mismatch' ELSE 'ok' END AS status
FROM ctl c FULL JOIN delivered d ON c.file_name = d.file_name AND c.feed = d.feed
"""

ACCOUNTS_WITHOUT_REDEMPTIONS_SQL = """
SELECT customer_id, max(snapshot_date) AS last_snapshot FROM account_snapshots
WHERE customer_id NOT IN (SELECT TRY_CAST(trim(customerid) AS BIGINT) FROM redemption_feed
                          WHERE TRY_CAST(trim(customerid) AS BIGINT) IS NOT NULL)
GROUP BY customer_id
"""

ACCOUNT_TIER_TRANSITIONS_SQL = """
WITH s AS (SELECT customer_id, snapshot_date, updated_at, trim(tier) AS tier FROM (SELECT DISTINCT * FROM account_snapshots)
           WHERE trim(tier) IS NOT NULL),
p AS (SELECT customer_id, lag(tier) OVER (PARTITION BY customer_id ORDER BY snapshot_date, updated_at, tier) AS from_tier,
             tier AS to_tier FROM s)
SELECT from_tier, to_tier, count(*) AS transitions, count(DISTINCT customer_id) AS customers
FROM p WHERE from_tier IS NOT NULL AND from_tier <> to_tier GROUP BY 1, 2
"""

