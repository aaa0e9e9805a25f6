"""Settlement months booked one after another."""

from __future__ import annotations

from pyspark.sql import functions as F

from lakestrata.plans import settlement as st
from lakestrata.session import new_work_dir
from lakestrata.sinks import store
from lakestrata.sources import tables as T
from tests.conftest import data_root, normalised


def test_closed_months_stay_as_booked(spark):
    root = data_root("odd")
    feed, changes, programs = T.redemption_feed(spark, root), T.redemption_changes(spark, root), T.programs(spark, root)
    table = f"{new_work_dir(spark, 'settlement-test')}/corrections"
    cut = F.lit("2024-03-01").cast("timestamp")
    known_then = st.settlement_moves(feed.where(F.col("landed_at") < cut), changes.where(F.col("changed_at") < cut), programs)
    st.book_settlement_months(known_then, table, until="202401")
    files = set(store.live_files(spark, table))
    st.book_settlement_months(known_then, table, until="202402")
    everything = st.settlement_moves(feed, changes, programs)
    st.book_settlement_months(everything, table)
    st.book_settlement_months(everything, table)
    assert files and files < set(store.live_files(spark, table))
    assert normalised(store.read(spark, table).collect()) == normalised(everything.collect())


def test_corrections_add_up_to_the_statement(spark):
    root = data_root("odd")
    figures = ["redemptions", "cancelled", "points", "amount"]
    statement = ["sponsor", "currency", "month"]
    summed = st.settlement_corrections(spark, root).groupBy(*statement).agg(*[F.sum(c).alias(c) for c in figures])
    some = F.greatest(*[F.abs(c) for c in figures]) > 0  # a statement that is empty again has no row of its own
    want = st.sponsor_settlement(spark, root).select(*statement, *figures)
    assert normalised(summed.where(some).collect()) == normalised(want.where(some).collect())
