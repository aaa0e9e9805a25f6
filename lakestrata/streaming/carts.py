"""Alerts for carts that were filled and then forgotten, kept over the event stream.

Whether an add to the cart opens one, and whether the cart lapses after it, depends only on the member's events
within a day of it.  So each micro-batch stores its new events, looks up those of the same members around
the same days, and marks the adds near them anew.  Nothing else is read or kept open, and an event that
arrives months late corrects the carts around it like any other.  Members and carts are matched by sorting both sides,
so that they don't pass through the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakestrata.operators.running import running_total
from lakestrata.sinks import store
from lakestrata.streaming.common import add_batch, run_available
from lakestrata.streaming.events import add_new_events, event_stream

ADD, REDEEM = "add_to_cart", "redeem"
#: How long after its last add a cart stays open.
PATIENCE = "INTERVAL 24 HOURS"


def _days(around: int) -> Column:
    return F.explode(F.sequence(F.date_sub(F.to_date("ts"), around), F.date_add(F.to_date("ts"), around)))


def _cart_events(events: DataFrame) -> DataFrame:
    return events.where(F.col("event_type").isin(ADD, REDEEM) & F.col("customer_id").isNotNull() & F.col("ts").isNotNull())


def mark_adds(events: DataFrame) -> DataFrame:
    """The adds among a member's cart events, with whether each ``opens`` a cart and whether the cart ``lapses`` after it."""
    w = Window.partitionBy("customer_id").orderBy("ts", "event_id")
    patience = F.expr(PATIENCE)
    goes_on = (F.lag("event_type").over(w) == ADD) & (F.col("ts") <= F.lag("ts").over(w) + patience)
    followed = F.lead("ts").over(w) <= F.col("ts") + patience
    marked = events.select(
        "customer_id", "event_id", "ts", "event_type",
        (~F.coalesce(goes_on, F.lit(False))).cast("long").alias("opens"), (~F.coalesce(followed, F.lit(False))).alias("lapses"),
    )
    return marked.where(F.col("event_type") == ADD).drop("event_type")


def abandoned_carts(marks: DataFrame) -> DataFrame:
    """One row per abandoned cart, from the latest mark of every add."""
    latest = marks.groupBy("customer_id", "event_id", "ts").agg(F.max_by(F.struct("opens", "lapses"), "_batch").alias("m"))
    adds = running_total(latest.select("customer_id", "event_id", "ts", "m.*"), "customer_id", ["ts", "event_id"], "opens", "cart")
    carts = adds.groupBy("customer_id", "cart").agg(
        F.min("ts").alias("cart_start"), F.max("ts").alias("last_add"), F.count(F.lit(1)).alias("adds"),
        F.max_by("lapses", F.struct("ts", "event_id")).alias("lapsed"),
    )
    return carts.where("lapsed").select(
        "customer_id", "cart_start", "last_add", "adds", (F.col("last_add") + F.expr(PATIENCE)).alias("alert_at")
    )


def watch_carts(spark: SparkSession, landing: str, work: str, checkpoint: str, files_per_trigger: int = 200) -> DataFrame:
    """Watch the event stream for abandoned carts; returns them as they are known now.

    While the stream runs, the table ``alerts`` under ``work`` gets a row (member, last add, time of the alert) for each cart as
    soon as the stream's clock, the latest event so far, is a day past its last add.  A stopped run goes on where it was.
    """
    events, marks, alerts = f"{work}/events", f"{work}/marks", f"{work}/alerts"

    def watch(batch: DataFrame, batch_id: int) -> None:
        new = _cart_events(add_new_events(batch, batch_id, events))
        days = [str(r[0]) for r in new.select(_days(2)).distinct().collect()]
        near = _cart_events(store.read(spark, events).where(F.col("day").isin(days)))
        near = near.join(new.select("customer_id").distinct().hint("merge"), "customer_id", "left_semi")
        # marks hold where all of the day before and after is read
        sure = new.select("customer_id", _days(1).alias("_day")).distinct().hint("merge")
        marked = mark_adds(near).withColumn("_day", F.to_date("ts")).join(sure, ["customer_id", "_day"], "left_semi")
        add_batch(marked.withColumnRenamed("_day", "day"), marks, batch_id, "day")

        clock = F.max("ts")
        seen = store.read(spark, events).agg(clock.alias("now"), F.max(F.when(F.col("_batch") < batch_id, F.col("ts"))).alias("before"))
        alert_at = F.col("ts") + F.expr(PATIENCE)
        due = store.read(spark, marks).crossJoin(F.broadcast(seen)).where(  # one row
            F.col("lapses") & (alert_at < F.col("now")) & ((F.col("_batch") == batch_id) | (alert_at >= F.col("before")))
        )
        due = due.select("customer_id", F.col("ts").alias("last_add"), alert_at.alias("alert_at")).distinct()
        if store.table_exists(spark, alerts):  # a cart that a late event marks anew may have been reported
            known = store.read(spark, alerts).select("customer_id", "last_add").hint("merge")
            due = due.join(known, ["customer_id", "last_add"], "left_anti")
        add_batch(due, alerts, batch_id)

    stream = event_stream(spark, landing, files_per_trigger)
    run_available(stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(watch))
    return abandoned_carts(store.read(spark, marks))
