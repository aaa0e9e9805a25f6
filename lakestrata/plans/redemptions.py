"""Analytics over current redemptions.

Most reports read the trusted view of the feed: the current line of each
redemption (see ``lakestrata.operators.current``).  Each function takes the
session and the folder holding the landing tables and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakestrata.functions.parse import MONEY, as_bigint, as_day, as_decimal, as_int, clean_lower
from lakestrata.operators.current import KEY, current_lines, redemption_key
from lakestrata.operators.hierarchy import ancestor_pairs, resolve_roots
from lakestrata.operators.joins import asof_join
from lakestrata.operators.running import running_total
from lakestrata.operators.skyline import skyline
from lakestrata.session import new_work_dir
from lakestrata.sinks import clustered, store
from lakestrata.sources import tables as T


def with_typed_fields(lines: DataFrame) -> DataFrame:
    """Lines with ``points``, ``day`` (redeemed day) and ``member`` parsed from their text."""
    return lines.select(
        "*",
        as_decimal("totalpointsredeemed").alias("points"),
        as_day("redeemeddate").alias("day"),
        as_bigint("customerid").alias("member"),
    )


def current_redemptions(spark: SparkSession, root: str) -> DataFrame:
    """Current line per redemption with the commonly used typed fields added."""
    return with_typed_fields(current_lines(T.redemption_feed(spark, root)))


def top_customers_points(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The ``n`` members with the most redeemed points over current redemptions, ranked 1..n."""
    cur = current_redemptions(spark, root).where(F.col("member").isNotNull())
    per = cur.groupBy("member").agg(
        F.sum("points").cast(MONEY).alias("points"), F.count(F.lit(1)).alias("redemptions")
    )
    order = [F.col("points").desc_nulls_last(), F.col("member").asc()]
    top = per.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "member", "points", "redemptions"
    )


def customer_lifetime_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per member: current redemptions, points, first and last redemption day, distinct programs."""
    cur = current_redemptions(spark, root).where(F.col("member").isNotNull())
    return cur.groupBy("member").agg(
        F.count(F.lit(1)).alias("redemptions"),
        F.coalesce(F.sum("points"), F.lit(0)).cast(MONEY).alias("points"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.countDistinct(F.trim("programid")).alias("programs"),
    )


def household_points_unpivot(spark: SparkSession, root: str) -> DataFrame:
    """Household totals from the three (household, points) slots of each current line."""
    cur = current_lines(T.redemption_feed(spark, root))
    slots = F.array(
        *[
            F.struct(
                F.trim(F.col(f"redeemedhouseholdid{i}")).alias("household"),
                as_decimal(f"pointsredeemedhh{i}").alias("points"),
            )
            for i in (1, 2, 3)
        ]
    )
    pairs = cur.select("key", F.inline(slots)).where(F.col("household").isNotNull() & (F.col("household") != ""))
    per_line = pairs.groupBy("household", "key").agg(F.sum("points").alias("points"))
    return per_line.groupBy("household").agg(
        F.count(F.lit(1)).alias("redemptions"), F.sum("points").cast(MONEY).alias("points")
    )


def points_grouping_sets(spark: SparkSession, root: str) -> DataFrame:
    """Points and redemptions by program, year and category with every subtotal and the grand total."""
    cur = current_redemptions(spark, root).where(F.col("day").isNotNull())
    dims = cur.select(
        F.trim("programid").alias("program"),
        F.year("day").cast("int").alias("year"),
        F.lower(F.trim("categoryname")).alias("category"),
        "points",
    )
    cube = dims.cube("program", "year", "category").agg(
        F.grouping_id().alias("_gid"), F.count(F.lit(1)).alias("redemptions"), F.sum("points").cast(MONEY).alias("points")
    )
    return cube.select(
        (F.lit(3) - F.bit_count("_gid")).cast("int").alias("level"),
        "program",
        "year",
        "category",
        "redemptions",
        "points",
    )


def category_share_of_month(spark: SparkSession, root: str) -> DataFrame:
    """Each category's share of its month's points, with a dense rank by points in the month."""
    cur = current_redemptions(spark, root)
    rows = cur.select(
        F.date_format("day", "yyyyMM").alias("month"), F.lower(F.trim("categoryname")).alias("category"), "points"
    ).where(F.col("month").isNotNull() & F.col("category").isNotNull() & F.col("points").isNotNull())
    per = rows.groupBy("month", "category").agg(F.sum("points").cast(MONEY).alias("points"))
    month = Window.partitionBy("month")
    total = F.sum("points").over(month)
    return per.select(
        "month",
        "category",
        "points",
        F.when(total != 0, F.col("points").cast("double") / total.cast("double")).alias("share"),
        F.dense_rank().over(month.orderBy(F.col("points").desc())).cast("int").alias("rank"),
    )


def customer_running_points(spark: SparkSession, root: str) -> DataFrame:
    """Running total of each member's points over their current redemptions, by day then key."""
    cur = current_redemptions(spark, root).where(F.col("member").isNotNull() & F.col("day").isNotNull())
    rows = cur.select("member", "key", "day", F.coalesce("points", F.lit(0).cast(MONEY)).cast(MONEY).alias("points"))
    return running_total(rows, "member", ["day", "key"], "points", "running").select(
        "member", "key", "day", "points", "running"
    )


def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Members by first-redemption month and how many of them redeem in each later month."""
    cur = current_redemptions(spark, root).where(F.col("member").isNotNull() & F.col("day").isNotNull())
    active = cur.select("member", F.trunc("day", "month").alias("m")).distinct()
    first = active.groupBy("member").agg(F.min("m").alias("c"))
    joined = active.join(first, "member")
    counts = joined.groupBy("c", F.months_between("m", "c").cast("int").alias("months_after")).agg(
        F.count(F.lit(1)).alias("active")
    )
    sizes = first.groupBy("c").agg(F.count(F.lit(1)).alias("cohort_size"))
    return counts.join(sizes, "c").select(
        F.date_format("c", "yyyyMM").alias("cohort"), "months_after", "active", "cohort_size"
    )


def vendor_fulfillment_lag(spark: SparkSession, root: str) -> DataFrame:
    """Days from redemption to cashback sending, per fulfilment vendor."""
    cur = current_redemptions(spark, root)
    rows = cur.select(
        F.trim("fulfillmentvendorid").alias("vendor"),
        F.datediff(as_day("cashbacksentdate"), F.col("day")).alias("lag"),
    ).where(F.col("vendor").isNotNull() & F.col("lag").isNotNull())
    return rows.groupBy("vendor").agg(
        F.count(F.lit(1)).alias("lines"),
        F.avg("lag").cast("double").alias("avg_lag"),
        F.max("lag").cast("int").alias("max_lag"),
        F.count_if(F.col("lag") < 0).alias("negative"),
    )


def _cents_value(points, cents_per_point):
    """points x cents_per_point / 100, rounded half-up to cents without double rounding."""
    product = points.cast("decimal(38,2)") * cents_per_point
    return (F.round(product, 0).cast("decimal(38,0)") / F.lit(100)).cast(MONEY)


def _programs(spark: SparkSession, root: str) -> DataFrame:
    return T.programs(spark, root)


def cashback_value_reconciliation(spark: SparkSession, root: str, tolerance: str = "1.00") -> DataFrame:
    """Current lines whose paid cashback differs from the points' value at the program rate by more than the tolerance."""
    cur = current_redemptions(spark, root).select(
        "key", "points", as_decimal("cashbackamount").alias("cash"), as_int("programid").alias("pid")
    )
    cur = cur.where(F.col("points").isNotNull() & F.col("cash").isNotNull())
    j = cur.join(_programs(spark, root), F.col("pid") == F.col("program_id"))
    expected = _cents_value(F.col("points"), F.col("cents_per_point"))
    out = j.select(
        "key", "program_id", "points", F.col("cash").cast(MONEY).alias("cash"), expected.alias("expected")
    ).withColumn("diff", (F.col("cash") - F.col("expected")).cast(MONEY))
    return out.where(F.abs("diff") > F.lit(tolerance).cast(MONEY))


def program_active_window_check(spark: SparkSession, root: str) -> DataFrame:
    """Current redemptions dated outside their program's active period (bounds inclusive)."""
    cur = current_redemptions(spark, root).select("key", "day", as_int("programid").alias("pid"))
    j = cur.where(F.col("day").isNotNull()).join(_programs(spark, root), F.col("pid") == F.col("program_id"))
    outside = (F.col("day") < F.col("active_from")) | (
        F.col("active_to").isNotNull() & (F.col("day") > F.col("active_to"))
    )
    return j.where(outside).select("key", "program_id", "day", "active_from", "active_to")


def program_month_grid(
    spark: SparkSession, root: str, first_month: str = "2023-01-01", last_month: str = "2024-12-01"
) -> DataFrame:
    """Redemption counts for every program and calendar month of the range, zero where none."""
    cur = current_redemptions(spark, root)
    counts = (
        cur.select(as_int("programid").alias("program_id"), F.date_format("day", "yyyyMM").alias("month"))
        .where(F.col("program_id").isNotNull() & F.col("month").isNotNull())
        .groupBy("program_id", "month")
        .agg(F.count(F.lit(1)).alias("redemptions"))
    )
    months = F.sequence(F.to_date(F.lit(first_month)), F.to_date(F.lit(last_month)), F.expr("interval 1 month"))
    grid = T.programs(spark, root).select(
        "program_id", F.explode(months).alias("m")
    ).select("program_id", F.date_format("m", "yyyyMM").alias("month"))
    return grid.join(counts, ["program_id", "month"], "left").select(
        "program_id", "month", F.coalesce("redemptions", F.lit(0)).cast("bigint").alias("redemptions")
    )


def catalog_points_deviation(spark: SparkSession, root: str) -> DataFrame:
    """Per catalog item: joined current lines, lines off catalog price x quantity, mean charged/expected ratio."""
    cur = current_redemptions(spark, root).select(
        "points", as_int("quantity").alias("qty"), as_bigint("rewardmatrixitemid").alias("iid")
    ).where(F.col("points").isNotNull() & F.col("qty").isNotNull())
    cat = T.reward_catalog(spark, root).select("item_id", "points_cost")
    j = cur.join(cat, F.col("iid") == F.col("item_id"))
    expected = F.col("points_cost") * F.col("qty")
    return j.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("points") != expected.cast(MONEY)).alias("off"),
        F.avg(F.try_divide(F.col("points").cast("double"), expected.cast("double"))).alias("avg_ratio"),
    )


def category_paths(spark: SparkSession, root: str) -> DataFrame:
    """Each category node's top-level ancestor, depth and root-to-node name path."""
    return resolve_roots(T.category_tree(spark, root))


def top_items_per_category(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    """The ``n`` most redeemed catalog items of each top-level category."""
    tree = T.category_tree(spark, root)
    roots = resolve_roots(tree).where(F.col("top_id").isNotNull())
    names = tree.select(F.col("node_id").alias("top_id"), F.col("node_name").alias("category"))
    node_cat = roots.join(names, "top_id").select(F.col("node_id").alias("category_node_id"), "category")
    items = T.reward_catalog(spark, root).select("item_id", "category_node_id").join(
        node_cat, "category_node_id"
    )
    cur = current_redemptions(spark, root).select(as_bigint("rewardmatrixitemid").alias("item_id"))
    counts = cur.where(F.col("item_id").isNotNull()).groupBy("item_id").agg(F.count(F.lit(1)).alias("redemptions"))
    per = counts.join(items, "item_id").select("category", "item_id", "redemptions")
    w = Window.partitionBy("category").orderBy(F.col("redemptions").desc(), F.col("item_id").asc())
    ranked = per.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n)
    return ranked.select("category", "rank", "item_id", "redemptions")


def category_points_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Lines and points of current redemptions rolled up the category tree: each node totals its subtree."""
    tree = T.category_tree(spark, root)
    cur = current_redemptions(spark, root).select(as_int("categoryhierarchyid").alias("node"), "points")
    per_node = cur.where(F.col("node").isNotNull()).groupBy("node").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("points").alias("points")
    )
    pairs = ancestor_pairs(tree).withColumnRenamed("node_id", "node")
    rolled = per_node.join(pairs, "node").groupBy("ancestor").agg(
        F.sum("lines").alias("lines"), F.sum("points").alias("points")
    )
    return tree.select("node_id").join(rolled, F.col("node_id") == F.col("ancestor"), "left").select(
        "node_id",
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce("points", F.lit(0)).cast(MONEY).alias("points"),
    )


def normalized_category(c) -> Column:
    """Category label with surrounding spaces removed, inner space runs collapsed, lower-cased; empty -> NULL."""
    t = F.lower(F.regexp_replace(F.trim(F.col(c)), " +", " "))
    return F.when(t != "", t)


def category_name_normalize(spark: SparkSession, root: str) -> DataFrame:
    """Current redemptions per cleaned category, with how many raw spellings map to each."""
    feed = T.redemption_feed(spark, root)
    cur = current_lines(feed).select(normalized_category("categoryname").alias("category"))
    counts = cur.groupBy("category").agg(F.count(F.lit(1)).alias("redemptions"))
    variants = (
        feed.select("categoryname")
        .distinct()
        .where(F.col("categoryname").isNotNull())
        .groupBy(normalized_category("categoryname").alias("category"))
        .agg(F.count(F.lit(1)).alias("variants"))
    )
    return counts.join(variants, counts["category"].eqNullSafe(variants["category"]), "left").select(
        counts["category"], "redemptions", F.coalesce("variants", F.lit(0)).cast("bigint").alias("variants")
    )


def redemptions_without_account(spark: SparkSession, root: str) -> DataFrame:
    """Current redemptions whose member has no account record."""
    cur = current_redemptions(spark, root).where(F.col("member").isNotNull())
    accounts = T.account_snapshots(spark, root).select(F.col("customer_id").alias("member"))
    return cur.join(accounts, "member", "left_anti").select("key", "member", "source_file")


def redemptions_asof_account(spark: SparkSession, root: str) -> DataFrame:
    """Each current redemption with the account state in force on its redemption day."""
    cur = current_redemptions(spark, root).where(F.col("member").isNotNull() & F.col("day").isNotNull())
    left = cur.select("key", "member", "day")
    snaps = T.account_snapshots(spark, root).select("customer_id", "snapshot_date", "updated_at", "tier", "status")
    j = asof_join(left, snaps, "member", "customer_id", "day", "snapshot_date", ["updated_at", "tier", "status"])
    return j.select("key", "member", "day", "snapshot_date", "tier", "status")


def program_month_fields() -> list[Column]:
    """What program-month totals need of a redemption line; ``month`` is NULL without a real redeemed day."""
    return [
        as_int("programid").alias("pid"),
        F.date_format(as_day("redeemeddate"), "yyyyMM").alias("month"),
        F.trim("customerid").alias("member_text"),
        as_decimal("totalpointsredeemed").alias("points"),
    ]


def program_month_totals(feed: DataFrame, programs: DataFrame) -> DataFrame:
    """Redemptions, members, points and point value per program and month over the feed's current lines."""
    return totals_of_current(current_lines(feed).select(*program_month_fields()), programs)


def totals_of_current(rows: DataFrame, programs: DataFrame) -> DataFrame:
    """Program-month totals of current lines that are reduced to their ``program_month_fields``."""
    rows = rows.where(F.col("month").isNotNull())
    per = rows.groupBy("pid", "month").agg(
        F.count(F.lit(1)).alias("redemptions"),
        F.countDistinct("member_text").alias("members"),
        F.coalesce(F.sum("points"), F.lit(0)).cast(MONEY).alias("points"),
    )
    j = per.join(programs, F.col("pid") == F.col("program_id"))
    return j.select(
        "program_id",
        "month",
        "program_name",
        "redemptions",
        "members",
        "points",
        _cents_value(F.col("points"), F.col("cents_per_point")).alias("point_value"),
    )


def gold_program_month_frame(spark: SparkSession, root: str) -> DataFrame:
    """Redemptions, members, points and point value per program and month, over current redemptions."""
    return program_month_totals(T.redemption_feed(spark, root), T.programs(spark, root))


def line_digest(columns: list[str]) -> Column:
    """SHA-256 of a line's values as ``digest``, to compare lines without moving them; NULL differs from any text."""
    exact = [F.unix_micros(c).alias(c) if c == "landed_at" else F.col(c) for c in columns]
    return F.unhex(F.sha2(F.to_json(F.struct(*exact), {"ignoreNullFields": "false"}), 256)).alias("digest")


def redemption_latest_per_key(spark: SparkSession, root: str) -> DataFrame:
    """The current line of every redemption with its landing time and number of distinct versions.

    Versions are counted by de-duplicating the lines' digests and counting per key,
    both aggregations with map-side combining, so that only the current
    lines are shuffled whole; the current line comes from the
    current-line operator.  Both sides have one row per key and are joined on it,
    so no step needs all lines of one key in one task.
    """
    feed = T.redemption_feed(spark, root)
    keyed = feed.withColumn(KEY, redemption_key()).where(F.col(KEY).isNotNull())
    versions = keyed.select(KEY, line_digest(T.FEED_COLUMNS)).distinct().groupBy(KEY).agg(F.count(F.lit(1)).alias("versions"))
    cur = current_lines(feed).select(*T.REDEMPTION_COLUMNS, KEY, "landed_at")
    return cur.join(versions, KEY).select(*T.REDEMPTION_COLUMNS, KEY, "landed_at", "versions")


def raw_vs_trusted_diff(spark: SparkSession, root: str) -> DataFrame:
    """Multiset difference of the raw feed and its trusted (current-line) table over the 38 columns.

    Both sides are counted in one aggregation on the whole line (combined on
    the map side, so many copies of one line cost little), and each surplus
    occurrence is emitted once with the side that holds it.  The trusted side
    comes from the current-line operator, whose partial per-key limit keeps a
    key with very many lines from landing in one task.
    """
    feed = T.redemption_feed(spark, root)
    cols = T.REDEMPTION_COLUMNS
    raw = feed.select(*cols, F.lit(1).alias("_raw"), F.lit(0).alias("_trusted"))
    trusted = current_lines(feed).select(*cols, F.lit(0).alias("_raw"), F.lit(1).alias("_trusted"))
    counts = raw.unionByName(trusted).groupBy(*cols).agg(F.sum("_raw").alias("r"), F.sum("_trusted").alias("t"))
    surplus = counts.where(F.col("r") != F.col("t")).select(
        "redemptionid",
        F.when(F.col("r") > F.col("t"), "raw_only").otherwise("trusted_only").alias("side"),
        F.abs(F.col("r") - F.col("t")).alias("n"),
    )
    return surplus.select("redemptionid", "side", F.explode(F.array_repeat(F.lit(1), F.col("n").cast("int")))).drop(
        "col"
    )


def points_anomaly_flags(spark: SparkSession, root: str, min_lines: int = 20, threshold: float = 4.0) -> DataFrame:
    """Current redemptions whose points lie more than ``threshold`` standard deviations from their item's mean."""
    cur = current_redemptions(spark, root).select(
        "key", F.trim("rewardmatrixitemid").alias("item"), "points"
    ).where(F.col("item").isNotNull() & F.col("points").isNotNull())
    stats = (
        cur.groupBy("item")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.avg(F.col("points").cast("double")).alias("mean"),
            F.stddev_pop(F.col("points").cast("double")).alias("sd"),
        )
        .where((F.col("n") >= min_lines) & (F.col("sd") > 0))
    )
    j = cur.join(stats, "item")
    z = (F.col("points").cast("double") - F.col("mean")) / F.col("sd")
    return j.where(F.abs(F.col("points").cast("double") - F.col("mean")) > threshold * F.col("sd")).select(
        "key", "item", "points", z.alias("z")
    )


def approx_points_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile of points per category (rank error about 1/accuracy)."""
    cur = current_redemptions(spark, root).select(
        F.lower(F.trim("categoryname")).alias("category"), F.col("points").cast("double").alias("p")
    ).where(F.col("p").isNotNull())
    q = F.percentile_approx("p", [0.5, 0.95], accuracy)
    return cur.groupBy("category").agg(F.count(F.lit(1)).alias("lines"), q.alias("q")).select(
        "category", "lines", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95")
    )


def heavy_hitter_items(spark: SparkSession, root: str, share: float = 0.01) -> DataFrame:
    """Items redeemed on more than ``share`` of current redemptions that name an item, with their counts.

    Counting is an exact grouped count with map-side combining, which is as
    cheap as a sketch here and never under-counts.
    """
    cur = current_lines(T.redemption_feed(spark, root)).select(F.trim("rewardmatrixitemid").alias("item"))
    counts = cur.where(F.col("item").isNotNull()).groupBy("item").agg(F.count(F.lit(1)).alias("count"))
    n = counts.agg(F.sum("count")).first()[0] or 0
    return counts.where(F.col("count") > F.lit(n * share)).select("item", "count")


def stratified_sample_program(
    spark: SparkSession, root: str, fraction: float = 0.01, seed: int = 17
) -> DataFrame:
    """A ``fraction`` Bernoulli sample of current redemptions drawn independently within each program.

    Each line is kept when a hash of its key and the seed falls below the
    fraction, so the sample is reproducible, needs no per-program state and is
    the same on a re-run after a lost executor.  A program too small for the fraction is represented by
    its line with the smallest hash.  ``weight`` is the inverse of
    the realised sampling rate of the line's program.
    """
    cur = current_redemptions(spark, root).select(
        F.trim("programid").alias("program"), "key", "member", "day", "points"
    )
    u = (F.xxhash64("key", F.lit(seed)).bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF)).cast("double")) / F.lit(float(2**63))
    drawn = cur.withColumn("_u", u)
    sizes = drawn.groupBy(F.col("program").alias("_program")).agg(
        F.count(F.lit(1)).alias("stratum_size"),
        F.greatest(F.count_if(F.col("_u") < fraction), F.lit(1)).alias("sampled"),
        F.min("_u").alias("_least"),
    )
    chosen = F.col("program").eqNullSafe(F.col("_program")) & ((F.col("_u") < fraction) | (F.col("_u") == F.col("_least")))
    return drawn.join(sizes, chosen).select(
        "program", "key", "member", "day", "points", "stratum_size",
        (F.col("stratum_size") / F.col("sampled")).alias("weight"),
    )


def related_items(spark: SparkSession, root: str, top: int = 10, min_shared: int = 2) -> DataFrame:
    """For each reward item the ``top`` items most alike by the members who redeemed them, for recommendations.

    Similarity is the share of members of either item who redeemed both.  A member's distinct
    items are bounded by the catalog, and so are the pairs; these are summed before the shuffle.
    """
    lines = current_lines(T.redemption_feed(spark, root)).select(
        as_bigint("customerid").alias("member"), as_bigint("rewardmatrixitemid").alias("item")
    ).dropna()
    baskets = lines.groupBy("member").agg(F.collect_set("item").alias("items"))
    # each item is also paired with itself, which counts its members
    one = baskets.select("items", F.explode("items").alias("a"))
    pairs = one.select("a", F.explode(F.filter("items", lambda b: b >= F.col("a"))).alias("b"))
    counts = pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("shared")).checkpoint()
    members = counts.where("a = b")
    shared = counts.where((F.col("a") != F.col("b")) & (F.col("shared") >= min_shared))
    both = shared.unionByName(shared.select(F.col("b").alias("a"), F.col("a").alias("b"), "shared"))
    either = (
        both.join(members.select("a", F.col("shared").alias("of_a")), "a")
        .join(members.select("b", F.col("shared").alias("of_b")), "b")
        .withColumn("similarity", F.col("shared") / (F.col("of_a") + F.col("of_b") - F.col("shared")))
    )
    rank = F.row_number().over(Window.partitionBy("a").orderBy(F.col("similarity").desc(), "b"))
    return either.withColumn("rank", rank).where(F.col("rank") <= top).select(
        F.col("a").alias("item_id"), "rank", F.col("b").alias("related_item_id"), "shared", "similarity"
    )


def reward_skyline(spark: SparkSession, root: str) -> DataFrame:
    """Rewards that no other beats on price, popularity and delivery time together, as a short list for promotion.

    Items equal in all three stay together.  Delivery is the average time from redemption to posting.
    """
    items = T.reward_catalog(spark, root).select("item_id", "points_cost")
    lines = current_redemptions(spark, root).select(
        as_bigint("rewardmatrixitemid").alias("item_id"), F.date_diff(as_day("postingdate"), F.col("day")).alias("days")
    )
    used = lines.groupBy("item_id").agg(F.count(F.lit(1)).alias("redemptions"), F.avg("days").alias("delivery_days"))
    rated = items.join(used, "item_id").where("delivery_days IS NOT NULL")
    return skyline(rated, low=["points_cost", "delivery_days"], high=["redemptions"])


def redemption_clustered_layout(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Current redemptions stored so that a member's, and a day's, are each in a small part of the files.

    Returns the stored rows with the file that holds them.
    """
    table = table or f"{new_work_dir(spark, 'clustered-redemptions')}/redemption"
    rows = current_redemptions(spark, root).select("key", "member", "day", "totalpointsredeemed")
    clustered.overwrite(rows, table, ["member", "day"])
    return store.read(spark, table).select("*", F.col("_metadata.file_name").alias("data_file"))
