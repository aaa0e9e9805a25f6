"""Jobs that keep account tables: the gold table of open accounts, and the erasure of members who left."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakestrata.functions.events import split_lines, typed_events
from lakestrata.functions.parse import as_bigint
from lakestrata.layers import Lake, MergeSpec
from lakestrata.plans.loads import new_lake
from lakestrata.sources import tables as T

# ---- open accounts ------------------------------------------------------------------------------

#: Each customer's latest state in the offered snapshots, with program and value of the balance.
ACCOUNT_STATE_QUERY = """
WITH latest AS (
  SELECT customer_id, max(struct(snapshot_date, updated_at, upper(trim(status)) AS status, program_id, points_balance)) AS s
  FROM account WHERE customer_id IS NOT NULL GROUP BY customer_id
)
SELECT customer_id, s.snapshot_date, s.status, s.program_id, program_name, sponsor, s.points_balance,
       CAST(round(s.points_balance * cents_per_point / 100, 2) AS DECIMAL(38,2)) AS value
FROM latest LEFT JOIN program ON program.program_id = s.program_id
"""


def open_accounts_only() -> MergeSpec:
    """Closed accounts leave the table or never enter it; all others take their new state."""
    closed = F.coalesce(F.col("s.status") == "CLOSED", F.lit(False))
    return MergeSpec(["customer_id"], insert_if=~closed, delete_if=closed)


def merge_accounts(lake: Lake, snapshots: DataFrame, sql: str = ACCOUNT_STATE_QUERY, spec: MergeSpec | None = None) -> None:
    """Offer ``snapshots`` as ``account``, beside ``program``, to the caller's SQL and merge its result into the gold table.

    The first run creates the table.  Running the last snapshots again changes nothing.
    """
    lake.write(snapshots, "trusted", "account")
    if not lake.exists("gold", "open_account"):
        lake.combine(["account", "program"], "open_account", f"SELECT * FROM ({sql}) LIMIT 0")
    lake.combine(["account", "program"], "open_account", sql, merge_spec=spec or open_accounts_only())


def gold_accounts_merge(spark: SparkSession, root: str, lake: Lake | None = None) -> DataFrame:
    """The gold table of open accounts after merging the account feed month by month."""
    lake = lake or new_lake(spark, "gold_accounts_merge")
    lake.write(T.programs(spark, root), "trusted", "program")
    accounts = T.account_snapshots(spark, root)
    month = F.trunc("snapshot_date", "month")
    for (first_day,) in accounts.select(month).where(month.isNotNull()).distinct().orderBy(month).collect():
        merge_accounts(lake, accounts.where(month == F.lit(first_day)))
    return lake.read("gold", "open_account")


# ---- erasure ------------------------------------------------------------------------------------

PERSONAL_COLUMNS = [
    "customerid", "householdid", "emailaddress", "externalemailaddress", "personalization", "bankcustomernumber",
    "redeemedhouseholdid1", "redeemedhouseholdid2", "redeemedhouseholdid3",
]


def members_to_erase(accounts: DataFrame) -> DataFrame:
    """Customers whose latest account state is closed; one closed row is enough where several are the latest."""
    closed = F.coalesce(F.upper(F.trim("status")) == "CLOSED", F.lit(False))
    latest = accounts.groupBy("customer_id").agg(F.max(F.struct("snapshot_date", "updated_at", closed.alias("closed"))).alias("s"))
    return latest.where("s.closed AND customer_id IS NOT NULL").select("customer_id")


def _owner(member: Column, bank_number: Column) -> Column:
    """Who a row belongs to: the member, or the bank customer where no member is named."""
    bank = F.nullif(F.trim(bank_number), F.lit(""))
    return F.coalesce(F.concat(F.lit("member "), member.cast("string")), F.concat(F.lit("bank "), bank))


def erase_members(lake: Lake, members: DataFrame) -> None:
    """Remove the ``members`` from the trusted tables ``redemption``, ``account`` and ``event``.

    Redemption lines stay, without personal data and marked ``erased``, so that figures do not change.  Account rows
    go, events lose their customer.  All live files are new ones; those of earlier versions hold the old values until the
    folder's owner removes them.  A run that stops halfway can be repeated, as accounts go last.
    """
    accounts = lake.read("trusted", "account")
    gone = accounts.join(members, "customer_id", "left_semi")
    bank = F.trim("bankcustomernumber").alias("bank")
    owners = members.select("customer_id", F.lit(None).cast("string").alias("bank")).unionByName(
        gone.select(F.lit(None).cast("bigint").alias("customer_id"), bank)
    )
    # named only after the distinct, so that Spark shuffles owners for the join itself and can split a member with very many lines
    owners = owners.distinct().select(_owner(F.col("customer_id"), F.col("bank")).alias("_owner")).dropna()
    owners = owners.withColumn("_gone", F.lit(True))

    lines = lake.read("trusted", "redemption")
    owned = lines.withColumn("_owner", _owner(as_bigint("customerid"), F.col("bankcustomernumber"))).join(owners, "_owner", "left")
    erased = F.col("erased") | F.col("_gone").isNotNull()
    cleared = {c: F.when(~erased, F.col(c)) for c in PERSONAL_COLUMNS}
    lake.write(owned.withColumns(cleared | {"erased": erased}).select(*lines.columns), "trusted", "redemption")

    events = lake.read("trusted", "event")
    known = events.join(members.withColumn("_gone", F.lit(True)), "customer_id", "left")
    left = F.when(F.col("_gone").isNull(), F.col("customer_id"))
    lake.write(known.withColumn("customer_id", left).select(*events.columns), "trusted", "event")
    lake.write(accounts.join(members, "customer_id", "left_anti").select(*accounts.columns), "trusted", "account")


def member_erasure(spark: SparkSession, root: str, lake: Lake | None = None) -> DataFrame:
    """Stored redemption lines after the personal data of members who closed their account is erased everywhere."""
    lake = lake or new_lake(spark, "member_erasure")
    if not lake.exists("trusted", "redemption"):
        lake.write(T.account_snapshots(spark, root), "trusted", "account")
        lake.write(typed_events(split_lines(T.event_lines(spark, root))), "trusted", "event")
        lake.write(T.redemption_feed(spark, root).withColumn("erased", F.lit(False)), "trusted", "redemption")
    erase_members(lake, members_to_erase(lake.read("trusted", "account")))
    return lake.read("trusted", "redemption").select(
        "redemptionid", *PERSONAL_COLUMNS, "totalpointsredeemed", "redeemeddate", "source_file", "erased"
    )
