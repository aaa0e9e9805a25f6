"""Reference SQL (DuckDB dialect) stating what the load, merge and history jobs return.

The constants read the landing tables registered as views under their own
names; the tests run them in DuckDB and compare with the written tables.
"""

from lakestrata.plans.redemptions_sql import DAY, MEMBER, POINTS
from lakestrata.sources.tables import ACCOUNT_COLUMNS, CHANGE_COLUMNS, FEED_COLUMNS, REDEMPTION_COLUMNS

_R = ", ".join(REDEMPTION_COLUMNS)

ACCOUNT_LOAD_SQL = f"SELECT {', '.join(ACCOUNT_COLUMNS)} FROM account_snapshots"

CHANGES_APPEND_SQL = f"SELECT {', '.join(CHANGE_COLUMNS)} FROM redemption_changes"

REDEMPTION_INCREMENTAL_LOAD_SQL = f"SELECT {', '.join(FEED_COLUMNS)} FROM redemption_feed"

BATCH_SINGLE_FILE_SQL = f"""
SELECT {_R}, source_file FROM redemption_feed WHERE landed_at = (SELECT max(landed_at) FROM redemption_feed)
"""

# Versions of the redemption history: each line opens at its landing time and closes at the
# next later landing time holding the same redemption id.
_HISTORY = f"""
WITH b AS (SELECT DISTINCT redemptionid, landed_at FROM redemption_feed WHERE redemptionid IS NOT NULL),
n AS (SELECT redemptionid, landed_at, lead(landed_at) OVER (PARTITION BY redemptionid ORDER BY landed_at) AS nxt FROM b),
h AS (
  SELECT {', '.join('f.' + c for c in REDEMPTION_COLUMNS)}, f.landed_at AS created_at, f.landed_at AS valid_from,
         n.nxt AS valid_to, n.nxt IS NULL AS is_current, substr(f.redeemeddate, 1, 6) AS redeemed_year_month,
         f.source_file AS filename
  FROM redemption_feed f JOIN n ON n.redemptionid = f.redemptionid AND n.landed_at = f.landed_at)
"""

REDEMPTION_HISTORY_LOAD_SQL = _HISTORY + "SELECT * FROM h"

REDEMPTION_CURRENT_VERSIONS_SQL = _HISTORY + """
SELECT redemptionid, customerid, totalpointsredeemed, valid_from, filename FROM h WHERE is_current
"""

HISTORY_AS_OF_SQL = _HISTORY + """
SELECT redemptionid, totalpointsredeemed, valid_from, valid_to FROM h
WHERE valid_from <= TIMESTAMPTZ '2024-07-01 00:00:00+00'
  AND (valid_to IS NULL OR valid_to > TIMESTAMPTZ '2024-07-01 00:00:00+00')
"""

ACCOUNT_HISTORY_SQL = """
WITH r AS (SELECT DISTINCT * FROM account_snapshots),
d AS (SELECT DISTINCT customer_id, snapshot_date FROM r),
n AS (SELECT customer_id, snapshot_date, lead(snapshot_date) OVER (PARTITION BY customer_id ORDER BY snapshot_date) AS nxt FROM d)
SELECT r.customer_id, tier, status, email, householdid, program_id, points_balance,
       r.snapshot_date AS valid_from, n.nxt AS valid_to, n.nxt IS NULL AS is_current
FROM r JOIN n USING (customer_id, snapshot_date)
"""

# Target and source of the change-set merges.
_MERGE_INPUTS = """
WITH t AS (SELECT redemptionid, totalpointsredeemed, cashbackamount, postingdate, landed_at AS updated_at
           FROM redemption_feed WHERE redemptionid IS NOT NULL),
s AS (SELECT redemptionid, totalpointsredeemed, cashbackamount, postingdate, changed_at AS updated_at, upper(trim(op)) AS op
      FROM (SELECT *, row_number() OVER (PARTITION BY redemptionid ORDER BY change_seq DESC, changed_at DESC, change_id DESC,
              op DESC NULLS LAST, totalpointsredeemed DESC NULLS LAST, cashbackamount DESC NULLS LAST, postingdate DESC NULLS LAST,
              reason_code DESC NULLS LAST) AS r
            FROM redemption_changes WHERE redemptionid IS NOT NULL) WHERE r = 1)
"""


def _merge_sql(update_if: str = "TRUE", insert_if: str = "TRUE", delete_if: str = "FALSE") -> str:
    return _MERGE_INPUTS + f"""
SELECT CASE WHEN upd THEN s_redemptionid ELSE redemptionid END AS redemptionid,
       CASE WHEN upd THEN s_points ELSE totalpointsredeemed END AS totalpointsredeemed,
       CASE WHEN upd THEN s_cash ELSE cashbackamount END AS cashbackamount,
       CASE WHEN upd THEN s_posting ELSE postingdate END AS postingdate,
       CASE WHEN upd THEN s_updated ELSE updated_at END AS updated_at
FROM (SELECT t.*, s.redemptionid AS s_redemptionid, s.totalpointsredeemed AS s_points, s.cashbackamount AS s_cash,
             s.postingdate AS s_posting, s.updated_at AS s_updated,
             s.redemptionid IS NOT NULL AND coalesce({delete_if}, FALSE) AS del,
             s.redemptionid IS NOT NULL AND coalesce({update_if}, FALSE) AS upd
      FROM t LEFT JOIN s ON s.redemptionid = t.redemptionid)
WHERE NOT del
UNION ALL
SELECT s.redemptionid, s.totalpointsredeemed, s.cashbackamount, s.postingdate, s.updated_at FROM s
WHERE NOT EXISTS (SELECT 1 FROM t WHERE t.redemptionid = s.redemptionid) AND coalesce({insert_if}, FALSE)
"""


MERGE_UPSERT_PLAIN_SQL = _merge_sql()
MERGE_UPDATE_IF_NEWER_SQL = _merge_sql(update_if="s.updated_at > t.updated_at")
MERGE_INSERT_UNLESS_CANCELLED_SQL = _merge_sql(insert_if="s.op <> 'D'")
MERGE_DELETE_CANCELLED_SQL = _merge_sql(delete_if="s.op = 'D'")
REDEMPTION_CHANGE_MERGE_SQL = _merge_sql(
    update_if="s.updated_at > t.updated_at", insert_if="s.op <> 'D'", delete_if="s.op = 'D'"
)


TRUSTED_CURRENT_REDEMPTIONS_SQL = """
WITH ranked AS (
  SELECT *, trim(redemptionid) AS key,
         row_number() OVER (PARTITION BY trim(redemptionid) ORDER BY landed_at DESC, source_file DESC, """ + ", ".join(
    f"{c} DESC NULLS LAST" for c in REDEMPTION_COLUMNS) + """) AS rn
  FROM redemption_feed WHERE trim(redemptionid) IS NOT NULL)
SELECT key, """ + MEMBER + """ AS member, TRY_CAST(trim(programid) AS INTEGER) AS program_id,
       TRY_CAST(trim(rewardmatrixitemid) AS BIGINT) AS item_id, TRY_CAST(trim(categoryhierarchyid) AS INTEGER) AS category_node_id,
       lower(trim(categoryname)) AS category, TRY_CAST(trim(quantity) AS INTEGER) AS quantity,
       """ + POINTS.format(c="totalpointsredeemed") + """ AS points, """ + POINTS.format(c="cashbackamount") + """ AS cashback,
       """ + DAY.format(c="redeemeddate") + """ AS redeemed_day, """ + DAY.format(c="cashbacksentdate") + """ AS cashback_sent_day,
       upper(trim(redemptionsourcecode)) AS channel, source_file, landed_at,
       coalesce(strftime(""" + DAY.format(c="redeemeddate") + """, '%Y%m'), 'unknown') AS redeemed_month
FROM ranked WHERE rn = 1
"""
