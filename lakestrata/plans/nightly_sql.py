"""Reference SQL (DuckDB dialect) stating what the nightly run logs: each night's whole table against the one before."""

from lakestrata.plans.feed_quality_sql import FEED_CONTROL_CHECK_SQL
from lakestrata.plans.redemptions_sql import CONTENT_ORDER, POINTS
from lakestrata.sources.tables import REDEMPTION_COLUMNS

NIGHTLY_LAKE_REFRESH_SQL = f"""
WITH control AS ({FEED_CONTROL_CHECK_SQL}),
line AS (
  SELECT *, CAST(landed_at AS DATE) AS landed_on,
         source_file IN (SELECT file_name FROM control WHERE feed = 'redemption' AND status = 'ok') AS ok FROM redemption_feed
), night AS (
  SELECT d, lag(d) OVER (ORDER BY d) AS prev
  FROM (SELECT landed_on AS d FROM line UNION SELECT CAST(changed_at AS DATE) FROM redemption_changes)
), version AS (
  SELECT trim(redemptionid) AS key, landed_on, md5(CAST(row({', '.join(REDEMPTION_COLUMNS)}) AS VARCHAR)) AS content,
         coalesce({POINTS.format(c='totalpointsredeemed')}, 0) AS points,
         row_number() OVER (PARTITION BY trim(redemptionid) ORDER BY landed_at DESC, source_file DESC, {CONTENT_ORDER}) AS r
  FROM line WHERE ok AND redemptionid IS NOT NULL
), gone AS (
  SELECT trim(redemptionid) AS key, min(CAST(changed_at AS DATE)) AS gone_on FROM redemption_changes
  WHERE upper(trim(op)) = 'D' GROUP BY 1
), state AS (
  SELECT d, key, arg_min(content, r) AS content, arg_min(points, r) AS points
  FROM night JOIN version ON landed_on <= d LEFT JOIN gone USING (key) WHERE gone_on IS NULL OR gone_on > d GROUP BY d, key
), diff AS (
  SELECT coalesce(s.d, b.d) AS d, count(*) FILTER (b.key IS NULL) AS added, count(*) FILTER (s.key IS NULL) AS removed,
         count(*) FILTER (s.content <> b.content) AS changed, count(s.key) AS redemptions, sum(s.points) AS points
  FROM state s FULL JOIN (SELECT n.d, key, content FROM state JOIN night n ON n.prev = state.d) b ON s.d = b.d AND s.key = b.key
  GROUP BY 1
), arrived AS (
  SELECT landed_on AS d, count(DISTINCT source_file) FILTER (ok) AS loaded, count(DISTINCT source_file) FILTER (NOT ok) AS held,
         count(*) FILTER (ok) AS lines FROM line GROUP BY 1
)
SELECT d, coalesce(loaded, 0), coalesce(held, 0), coalesce(lines, 0), coalesce(added, 0), coalesce(removed, 0), coalesce(changed, 0),
       coalesce(redemptions, 0), coalesce(points, 0)
FROM night LEFT JOIN arrived USING (d) LEFT JOIN diff USING (d)
"""
