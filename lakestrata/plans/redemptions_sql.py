"""Reference SQL (DuckDB dialect) stating what the redemption analytics return.

Each constant is an independent statement of one job's result over the landing
tables registered as views under their own names.  The tests run them in
DuckDB and compare with the Spark jobs.
"""

from lakestrata.sources.tables import REDEMPTION_COLUMNS

CONTENT_ORDER = ", ".join(f"{c} DESC NULLS LAST" for c in REDEMPTION_COLUMNS)

# Shared pieces: the parsers and the current line per redemption.
POINTS = "CASE WHEN regexp_full_match(trim({c}), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN TRY_CAST(trim({c}) AS DECIMAL(38,2)) END"
DAY = (
    "CASE WHEN regexp_full_match({c}, '[0-9]{{8}}') THEN CAST(try_strptime({c}, '%Y%m%d') AS DATE) "
    "WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN CAST(try_strptime({c}, '%Y-%m-%d') AS DATE) END"
)
MEMBER = "TRY_CAST(trim(customerid) AS BIGINT)"

CURRENT_CTE = f"""
WITH ranked AS (
  SELECT *, trim(redemptionid) AS key,
         row_number() OVER (PARTITION BY trim(redemptionid)
                            ORDER BY landed_at DESC, source_file DESC, {CONTENT_ORDER}) AS rn
  FROM redemption_feed WHERE trim(redemptionid) IS NOT NULL
),
cur AS (
  SELECT *, {POINTS.format(c='totalpointsredeemed')} AS points,
         {DAY.format(c='redeemeddate')} AS day,
         {MEMBER} AS member
  FROM ranked WHERE rn = 1
)
"""

TOP_CUSTOMERS_POINTS_SQL = CURRENT_CTE + """
SELECT CAST(row_number() OVER (ORDER BY points DESC NULLS LAST, member) AS INTEGER) AS rank, member, points, redemptions
FROM (SELECT member, CAST(sum(points) AS DECIMAL(38,2)) AS points, count(*) AS redemptions
      FROM cur WHERE member IS NOT NULL GROUP BY member)
ORDER BY points DESC NULLS LAST, member LIMIT 10
"""

CUSTOMER_LIFETIME_SUMMARY_SQL = CURRENT_CTE + """
SELECT member, count(*) AS redemptions, CAST(coalesce(sum(points), 0) AS DECIMAL(38,2)) AS points,
       min(day) AS first_day, max(day) AS last_day, count(DISTINCT trim(programid)) AS programs
FROM cur WHERE member IS NOT NULL GROUP BY member
"""

HOUSEHOLD_POINTS_UNPIVOT_SQL = CURRENT_CTE + f"""
, pairs AS (
  SELECT key, trim(redeemedhouseholdid1) AS household, {POINTS.format(c='pointsredeemedhh1')} AS p FROM cur
  UNION ALL SELECT key, trim(redeemedhouseholdid2), {POINTS.format(c='pointsredeemedhh2')} FROM cur
  UNION ALL SELECT key, trim(redeemedhouseholdid3), {POINTS.format(c='pointsredeemedhh3')} FROM cur
)
SELECT household, count(DISTINCT key) AS redemptions, CAST(sum(p) AS DECIMAL(38,2)) AS points
FROM pairs WHERE household IS NOT NULL AND household <> '' GROUP BY household
"""

POINTS_GROUPING_SETS_SQL = CURRENT_CTE + """
SELECT CAST(3 - (grouping(program) + grouping(year) + grouping(category)) AS INTEGER) AS level,
       program, year, category, count(*) AS redemptions, CAST(sum(points) AS DECIMAL(38,2)) AS points
FROM (SELECT trim(programid) AS program, CAST(year(day) AS INTEGER) AS year, lower(trim(categoryname)) AS category, points
      FROM cur WHERE day IS NOT NULL)
GROUP BY CUBE (program, year, category)
"""

CATEGORY_SHARE_OF_MONTH_SQL = CURRENT_CTE + """
, per AS (
  SELECT strftime(day, '%Y%m') AS month, lower(trim(categoryname)) AS category, CAST(sum(points) AS DECIMAL(38,2)) AS points
  FROM cur WHERE day IS NOT NULL AND categoryname IS NOT NULL AND points IS NOT NULL GROUP BY 1, 2
)
SELECT month, category, points,
       CASE WHEN sum(points) OVER (PARTITION BY month) <> 0
            THEN CAST(points AS DOUBLE) / CAST(sum(points) OVER (PARTITION BY month) AS DOUBLE) END AS share,
       CAST(dense_rank() OVER (PARTITION BY month ORDER BY points DESC) AS INTEGER) AS rank
FROM per
"""

CUSTOMER_RUNNING_POINTS_SQL = CURRENT_CTE + """
SELECT member, key, day, CAST(coalesce(points, 0) AS DECIMAL(38,2)) AS points,
       CAST(sum(coalesce(points, 0)) OVER (PARTITION BY member ORDER BY day, key ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS running
FROM cur WHERE member IS NOT NULL AND day IS NOT NULL
"""

COHORT_RETENTION_SQL = CURRENT_CTE + """
, act AS (SELECT DISTINCT member, date_trunc('month', day) AS m FROM cur WHERE member IS NOT NULL AND day IS NOT NULL),
first AS (SELECT member, min(m) AS c FROM act GROUP BY member),
sizes AS (SELECT c, count(*) AS cohort_size FROM first GROUP BY c)
SELECT strftime(f.c, '%Y%m') AS cohort, CAST(date_diff('month', f.c, a.m) AS INTEGER) AS months_after,
       count(*) AS active, any_value(s.cohort_size) AS cohort_size
FROM act a JOIN first f USING (member) JOIN sizes s ON s.c = f.c
GROUP BY f.c, a.m
"""

VENDOR_FULFILLMENT_LAG_SQL = CURRENT_CTE + f"""
SELECT vendor, count(*) AS lines, avg(lag) AS avg_lag, CAST(max(lag) AS INTEGER) AS max_lag, count(*) FILTER (WHERE lag < 0) AS negative
FROM (SELECT trim(fulfillmentvendorid) AS vendor, date_diff('day', day, {DAY.format(c='cashbacksentdate')}) AS lag FROM cur)
WHERE vendor IS NOT NULL AND lag IS NOT NULL GROUP BY vendor
"""

CASHBACK_VALUE_RECONCILIATION_SQL = CURRENT_CTE + f"""
SELECT key, program_id, points, cash, expected, CAST(cash - expected AS DECIMAL(38,2)) AS diff FROM (
  SELECT key, p.program_id, points, {POINTS.format(c='cashbackamount')} AS cash,
         CAST(CAST(round(points * p.cents_per_point, 0) AS DECIMAL(38,2)) * 0.01 AS DECIMAL(38,2)) AS expected
  FROM cur JOIN programs p ON TRY_CAST(trim(cur.programid) AS INTEGER) = p.program_id
  WHERE points IS NOT NULL)
WHERE cash IS NOT NULL AND abs(cash - expected) > 1.00
"""

PROGRAM_ACTIVE_WINDOW_CHECK_SQL = CURRENT_CTE + """
SELECT key, p.program_id, day, p.active_from, p.active_to
FROM cur JOIN programs p ON TRY_CAST(trim(cur.programid) AS INTEGER) = p.program_id
WHERE day IS NOT NULL AND (day < p.active_from OR (p.active_to IS NOT NULL AND day > p.active_to))
"""

PROGRAM_MONTH_GRID_SQL = CURRENT_CTE + """
, months AS (SELECT strftime(m, '%Y%m') AS month FROM range(DATE '2023-01-01', DATE '2025-01-01', INTERVAL 1 MONTH) t(m)),
counts AS (SELECT TRY_CAST(trim(programid) AS INTEGER) AS program_id, strftime(day, '%Y%m') AS month, count(*) AS n
           FROM cur WHERE day IS NOT NULL GROUP BY 1, 2)
SELECT p.program_id, m.month, coalesce(c.n, 0) AS redemptions
FROM programs p, months m LEFT JOIN counts c ON c.program_id = p.program_id AND c.month = m.month
"""

CATALOG_POINTS_DEVIATION_SQL = CURRENT_CTE + """
SELECT item_id, count(*) AS lines, count(*) FILTER (WHERE points <> points_cost * qty) AS off,
       avg(CASE WHEN points_cost * qty <> 0 THEN CAST(points AS DOUBLE) / (points_cost * qty) END) AS avg_ratio
FROM (SELECT points, TRY_CAST(trim(quantity) AS INTEGER) AS qty, TRY_CAST(trim(rewardmatrixitemid) AS BIGINT) AS iid FROM cur) c
JOIN reward_catalog r ON r.item_id = c.iid
WHERE points IS NOT NULL AND qty IS NOT NULL GROUP BY item_id
"""

REDEMPTIONS_WITHOUT_ACCOUNT_SQL = CURRENT_CTE + """
SELECT key, member, source_file FROM cur
WHERE member IS NOT NULL AND member NOT IN (SELECT customer_id FROM account_snapshots WHERE customer_id IS NOT NULL)
"""

REDEMPTIONS_ASOF_ACCOUNT_SQL = CURRENT_CTE + """
SELECT key, member, day, snapshot_date, tier, status FROM (
  SELECT c.key, c.member, c.day, a.snapshot_date, a.tier, a.status,
         row_number() OVER (PARTITION BY c.key ORDER BY a.snapshot_date DESC NULLS LAST, a.updated_at DESC NULLS LAST,
                            a.tier DESC NULLS LAST, a.status DESC NULLS LAST) AS r
  FROM cur c LEFT JOIN account_snapshots a ON a.customer_id = c.member AND a.snapshot_date <= c.day
  WHERE c.member IS NOT NULL AND c.day IS NOT NULL)
WHERE r = 1
"""

GOLD_PROGRAM_MONTH_SQL = CURRENT_CTE + """
SELECT p.program_id, month, p.program_name, count(*) AS redemptions, count(DISTINCT trim(customerid)) AS members,
       CAST(coalesce(sum(points), 0) AS DECIMAL(38,2)) AS points,
       CAST(CAST(round(coalesce(sum(points), 0) * any_value(p.cents_per_point), 0) AS DECIMAL(38,2)) * 0.01 AS DECIMAL(38,2)) AS point_value
FROM (SELECT *, strftime(day, '%Y%m') AS month FROM cur WHERE day IS NOT NULL) c
JOIN programs p ON TRY_CAST(trim(c.programid) AS INTEGER) = p.program_id
GROUP BY p.program_id, month, p.program_name
"""

REDEMPTION_LATEST_PER_KEY_SQL = CURRENT_CTE + """
, versions AS (SELECT key, count(*) AS versions FROM (SELECT DISTINCT * EXCLUDE (rn) FROM ranked) GROUP BY key)
SELECT """ + ", ".join(f"cur.{c}" for c in REDEMPTION_COLUMNS) + """, cur.key, cur.landed_at, v.versions
FROM cur JOIN versions v USING (key)
"""

RAW_VS_TRUSTED_DIFF_SQL = CURRENT_CTE + """
SELECT redemptionid, 'raw_only' AS side FROM (
  SELECT """ + ", ".join(REDEMPTION_COLUMNS) + """ FROM redemption_feed
  EXCEPT ALL
  SELECT """ + ", ".join(REDEMPTION_COLUMNS) + """ FROM cur)
"""

CATEGORY_NAME_NORMALIZE_SQL = CURRENT_CTE + """
, norm AS (SELECT categoryname, CASE WHEN lower(regexp_replace(trim(categoryname), ' +', ' ', 'g')) <> ''
                                     THEN lower(regexp_replace(trim(categoryname), ' +', ' ', 'g')) END AS category
           FROM redemption_feed),
counts AS (SELECT n.category, count(*) AS redemptions FROM (
             SELECT CASE WHEN lower(regexp_replace(trim(categoryname), ' +', ' ', 'g')) <> ''
                         THEN lower(regexp_replace(trim(categoryname), ' +', ' ', 'g')) END AS category FROM cur) n
           GROUP BY n.category),
variants AS (SELECT category, count(DISTINCT categoryname) AS variants FROM norm GROUP BY category)
SELECT c.category, c.redemptions, coalesce(v.variants, 0) AS variants
FROM counts c LEFT JOIN variants v ON c.category IS NOT DISTINCT FROM v.category
"""

POINTS_ANOMALY_FLAGS_SQL = CURRENT_CTE + """
, base AS (SELECT key, trim(rewardmatrixitemid) AS item, points FROM cur WHERE trim(rewardmatrixitemid) IS NOT NULL AND points IS NOT NULL),
stats AS (SELECT item, count(*) AS n, avg(CAST(points AS DOUBLE)) AS mean, stddev_pop(CAST(points AS DOUBLE)) AS sd FROM base GROUP BY item)
SELECT key, b.item, points, (CAST(points AS DOUBLE) - mean) / sd AS z
FROM base b JOIN stats s USING (item)
WHERE s.n >= 20 AND s.sd > 0 AND abs(CAST(points AS DOUBLE) - mean) > 4 * sd
"""

# The category tree walked with a recursive query: each node's root, depth and name path.
CATEGORY_PATHS_SQL = """
WITH RECURSIVE walk(node_id, cur, parent, depth, path) AS (
  SELECT node_id, node_id, parent_id, 0, node_name FROM category_tree
  UNION ALL
  SELECT w.node_id, p.node_id, p.parent_id, w.depth + 1, p.node_name || ' > ' || w.path
  FROM walk w JOIN category_tree p ON p.node_id = w.parent
),
ends AS (SELECT * FROM walk WHERE parent IS NULL)
SELECT t.node_id, e.cur AS top_id, CAST(e.depth AS INTEGER) AS depth, e.path
FROM category_tree t LEFT JOIN ends e ON e.node_id = t.node_id
"""

TOP_ITEMS_PER_CATEGORY_SQL = CURRENT_CTE.replace("WITH ranked AS", "WITH RECURSIVE walk(node_id, cur, parent) AS (\n"
  "  SELECT node_id, node_id, parent_id FROM category_tree\n"
  "  UNION ALL SELECT w.node_id, p.node_id, p.parent_id FROM walk w JOIN category_tree p ON p.node_id = w.parent),\n"
  "ranked AS") + """
, tops AS (SELECT w.node_id, t.node_name AS category FROM walk w JOIN category_tree t ON t.node_id = w.cur WHERE w.parent IS NULL),
counts AS (SELECT TRY_CAST(trim(rewardmatrixitemid) AS BIGINT) AS item_id, count(*) AS redemptions FROM cur GROUP BY 1),
per AS (SELECT tops.category, c.item_id, c.redemptions FROM counts c JOIN reward_catalog r ON r.item_id = c.item_id
        JOIN tops ON tops.node_id = r.category_node_id)
SELECT category, CAST(rank AS INTEGER) AS rank, item_id, redemptions FROM (
  SELECT *, row_number() OVER (PARTITION BY category ORDER BY redemptions DESC, item_id) AS rank FROM per)
WHERE rank <= 3
"""

CATEGORY_POINTS_ROLLUP_SQL = CURRENT_CTE + """
, anc AS (
  WITH RECURSIVE up(node_id, ancestor) AS (
    SELECT node_id, node_id FROM category_tree
    UNION ALL
    SELECT up.node_id, t.parent_id FROM up JOIN category_tree t ON t.node_id = up.ancestor
    WHERE t.parent_id IN (SELECT node_id FROM category_tree))
  SELECT * FROM up),
per AS (SELECT TRY_CAST(trim(categoryhierarchyid) AS INTEGER) AS node, count(*) AS lines, sum(points) AS points
        FROM cur GROUP BY 1)
SELECT t.node_id, coalesce(sum(per.lines), 0) AS lines, CAST(coalesce(sum(per.points), 0) AS DECIMAL(38,2)) AS points
FROM category_tree t LEFT JOIN anc ON anc.ancestor = t.node_id LEFT JOIN per ON per.node = anc.node_id
GROUP BY t.node_id
"""

RELATED_ITEMS_SQL = CURRENT_CTE + """
, mi AS (SELECT DISTINCT member, TRY_CAST(trim(rewardmatrixitemid) AS BIGINT) AS item FROM cur
         WHERE member IS NOT NULL AND TRY_CAST(trim(rewardmatrixitemid) AS BIGINT) IS NOT NULL),
n AS (SELECT item, count(*) AS members FROM mi GROUP BY item),
p AS (SELECT x.item AS a, y.item AS b, count(*) AS shared FROM mi x JOIN mi y ON x.member = y.member AND x.item <> y.item
      GROUP BY ALL HAVING count(*) >= 2),
s AS (SELECT a, b, shared, shared / (na.members + nb.members - shared) AS similarity
      FROM p JOIN n na ON na.item = a JOIN n nb ON nb.item = b)
SELECT a, row_number() OVER (PARTITION BY a ORDER BY similarity DESC, b) AS rank, b, shared, similarity FROM s
QUALIFY rank <= 10
"""

REWARD_SKYLINE_SQL = CURRENT_CTE + f"""
, item AS (
  SELECT item_id, points_cost, count(*) AS redemptions, avg({DAY.format(c='postingdate')} - day) AS delivery_days
  FROM cur JOIN reward_catalog ON item_id = TRY_CAST(trim(rewardmatrixitemid) AS BIGINT)
  GROUP BY item_id, points_cost HAVING delivery_days IS NOT NULL
)
SELECT * FROM item a WHERE NOT EXISTS (
  FROM item b WHERE b.points_cost <= a.points_cost AND b.delivery_days <= a.delivery_days AND b.redemptions >= a.redemptions
   AND (b.points_cost < a.points_cost OR b.delivery_days < a.delivery_days OR b.redemptions > a.redemptions))
"""
