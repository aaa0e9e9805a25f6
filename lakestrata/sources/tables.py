"""Names and readers of the loyalty data lake's input tables.

The redemption feed's landing files are pipe-delimited with a header; the 38
business columns below are the feed's fixed layout, in file order.  Every
landing table also carries its lineage: the file a line came from and when that
file landed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The redemption feed's 38 business columns, in file order.
REDEMPTION_COLUMNS = [
    "customerid", "redemptionid", "referencenumber", "rewardmatrixitemid", "rewardcategoryid",
    "categoryhierarchyid", "redemptiondescription", "creditcode", "creditredemptionid", "quantity",
    "totalpointsredeemed", "redeemeddate", "postingdate", "pointspurchased", "fulfillmentvendorid",
    "groupid", "personalization", "programid", "householdid", "emailaddress",
    "redemptionsourcecode", "travelcomponentquantity", "cashbackamount", "cashbacksentdate",
    "redemptionitemdescription", "externalitemskucode", "externalitemdescription", "redemptionquantity",
    "externalitemid", "categoryname", "externalemailaddress", "redeemedhouseholdid1", "pointsredeemedhh1",
    "redeemedhouseholdid2", "pointsredeemedhh2", "redeemedhouseholdid3", "pointsredeemedhh3",
    "bankcustomernumber",
]

# Lineage columns of every landed redemption line.
LINEAGE_COLUMNS = ["source_file", "landed_at"]

FEED_COLUMNS = REDEMPTION_COLUMNS + LINEAGE_COLUMNS

ACCOUNT_COLUMNS = [
    "customer_id", "snapshot_date", "account_number", "bankcustomernumber", "householdid", "program_id",
    "display_name", "email", "tier", "status", "points_balance", "enrolled_on", "updated_at",
]

CHANGE_COLUMNS = [
    "change_id", "redemptionid", "op", "change_seq", "totalpointsredeemed", "cashbackamount",
    "postingdate", "reason_code", "changed_at",
]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One Parquet table of the lake's landing area, e.g. ``redemption_feed``."""
    return spark.read.parquet(table_path(root, name))


def redemption_feed(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "redemption_feed")


def redemption_changes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "redemption_changes")


def account_snapshots(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "account_snapshots")


def event_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "event_lines")


def feed_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "feed_files")


def programs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "programs")


def reward_catalog(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "reward_catalog")


def category_tree(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "category_tree")
