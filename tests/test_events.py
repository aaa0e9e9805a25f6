"""Event-line parsing, quarantine, props, sessions and funnel against plain-Python versions."""

from __future__ import annotations

import csv
import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from lakestrata.functions.events import split_lines
from lakestrata.plans import events as E
from lakestrata.plans import loads as L
from lakestrata.session import new_work_dir
from lakestrata.sources import tables as T
from lakestrata.streaming import events as SE
from lakestrata.streaming.events import add_new_events
from tests.conftest import data_root


def py_fields(line: str) -> list:
    row = next(csv.reader([line], delimiter=",", quotechar='"', escapechar="\\", doublequote=False))
    return [f if f != "" else None for f in row]


# Lines made up for the test: quoted commas, escaped quotes, short, long, header and empty props.
ODD_LINES = [
    '1,2023-01-01 00:00:00.000001,5,login,0.0,"{\\"q\\":\\"a, b\\"}"',
    "2,2023-01-01 00:00:01.5, 7 , REDEEM ,12.5,",
    "event_id,ts,customer_id,event_type,value,props",
    "3,2023-01-01 00:00:02,x,view_item",
    "4,2023-01-01 00:00:03,8,search,0.0,{},extra,fields",
    'x1,2023-01-01 00:00:04,9,login,0.0,""',
]


def test_split_matches_python_csv_on_odd_lines(spark):
    df = spark.createDataFrame([(i, line) for i, line in enumerate(ODD_LINES)], "line_no bigint, line string")
    got = {r.line_no: [r[f"_c{i}"] for i in range(6)] for r in split_lines(df, keep=["line_no"]).collect()}
    for i, line in enumerate(ODD_LINES):
        want = (py_fields(line) + [None] * 6)[:6]
        assert got[i] == want, line


def test_typed_events_on_odd_lines(spark):
    df = spark.createDataFrame([("f", i, line) for i, line in enumerate(ODD_LINES)], "file_name string, line_no bigint, line string")
    got = {r.event_id: r for r in E.parse_event_lines(df).collect()}
    assert sorted(got) == [1, 2, 3, 4]
    assert got[2].customer_id == 7 and got[2].event_type == "redeem" and got[2].value == 12.5 and got[2].props is None
    assert got[1].props == '{"q":"a, b"}'
    assert got[1].ts == dt.datetime(2023, 1, 1, 0, 0, 0, 1)
    assert got[3].customer_id is None and got[3].value is None


@pytest.fixture(scope="module")
def lines(spark):
    return T.event_lines(spark, data_root()).collect()


def test_events_load_matches_python_csv(spark, lines):
    got = sorted(tuple(r) for r in L.events_load(spark, data_root()).collect())
    want = sorted(tuple((py_fields(r.line) + [None] * 6)[:6]) for r in lines)
    key = lambda t: tuple((x is None, x or "") for x in t)
    assert sorted(got, key=key) == sorted(want, key=key)


def test_event_line_quarantine_matches_python(spark, lines):
    got = {(r.file_name, r.line_no): (r.fields, r.reason) for r in L.event_line_quarantine(spark, data_root()).collect()}
    want = {}
    for r in lines:
        f = py_fields(r.line)
        reason = "header" if f and f[0] == "event_id" else "short" if len(f) < 6 else "long" if len(f) > 6 else None
        if reason:
            want[(r.file_name, r.line_no)] = (len(f), reason)
    assert got == want


def test_props_extract_matches_json(spark, lines):
    got = {(r.file_name, r.line_no): (r.channel, r.item_id, r.query) for r in E.events_props_extract(spark, data_root()).collect()}
    for r in lines:
        f = (py_fields(r.line) + [None] * 6)[:6]
        try:
            int(f[0])
        except (TypeError, ValueError):
            continue
        try:
            p = json.loads(f[5]) if f[5] else None
        except ValueError:
            p = None
        p = p if isinstance(p, dict) else {}
        item = p.get("item_id")
        want = (p.get("channel"), int(item) if item is not None else None, p.get("q"))
        assert got[(r.file_name, r.line_no)] == want


def _distinct_events(lines):
    first = {}
    for r in sorted(lines, key=lambda r: (r.file_name, r.line_no)):
        f = (py_fields(r.line) + [None] * 6)[:6]
        try:
            eid = int(f[0])
        except (TypeError, ValueError):
            continue
        if eid in first:
            continue
        ts = dt.datetime.fromisoformat(f[1]) if f[1] else None
        try:
            cid = int(f[2].strip()) if f[2] else None
        except ValueError:
            cid = None
        first[eid] = (ts, cid, (f[3] or "").strip().lower())
    return first


def test_sessions_match_python(spark, lines):
    events = sorted((cid, ts, et) for ts, cid, et in _distinct_events(lines).values() if cid is not None and ts is not None)
    want = []
    for cid, ts, et in events:
        if want and want[-1][0] == cid and ts - want[-1][2] <= dt.timedelta(minutes=30):
            s = want[-1]
            want[-1] = (cid, s[1], ts, s[3] + 1, s[4] + (et == "redeem"))
        else:
            want.append((cid, ts, ts, 1, int(et == "redeem")))
    got = sorted(tuple(r) for r in E.events_sessions(spark, data_root()).collect())
    assert got == sorted(want)


def test_funnel_matches_python(spark, lines):
    per = {}
    for ts, cid, et in _distinct_events(lines).values():
        if cid is None or ts is None:
            continue
        per.setdefault((ts.date(), cid), set()).add(et)
    days = {}
    for (day, _), types in per.items():
        d = days.setdefault(day, [0, 0, 0])
        v, c, r = "view_item" in types, "add_to_cart" in types, "redeem" in types
        d[0] += v
        d[1] += v and c
        d[2] += v and c and r
    got = {r.day: [r.viewers, r.adders, r.redeemers] for r in E.events_daily_funnel(spark, data_root()).collect()}
    assert got == days


def test_a_micro_batch_is_parsed_once(spark):
    parsed = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def parse(text):
        parsed.add(1)
        return text

    table = f"{new_work_dir(spark, 'parse-test')}/events"
    for batch_id in range(2):  # the second one is compared with the first
        rows = [(f"f{batch_id}", i, i + batch_id, f"2024-01-0{1 + i}", 1, "view", 0.0) for i in range(5)]
        batch = spark.createDataFrame(rows, "file_name string, line_no long, event_id long, t string, customer_id long, event_type string, value double")
        new = add_new_events(batch.withColumn("ts", parse("t").cast("timestamp")), batch_id, table)
        assert sorted(r.event_id for r in new.collect()) == ([0, 1, 2, 3, 4] if batch_id == 0 else [5])
    assert parsed.value == 10


def test_stored_events_do_not_pass_through_the_driver(spark, monkeypatch, capsys):
    write = SE.add_batch
    monkeypatch.setattr(SE, "add_batch", lambda rows, *args: (rows.explain(), write(rows, *args)))
    table = f"{new_work_dir(spark, 'join-test')}/events"
    schema = "file_name string, line_no long, event_id long, ts timestamp, customer_id long, event_type string, value double"
    for batch_id in range(2):
        batch = spark.createDataFrame([("f", 1, 1, dt.datetime(2024, 1, 1), 1, "view", 0.0)], schema)
        add_new_events(batch, batch_id, table)
    plans = capsys.readouterr().out
    assert "SortMergeJoin" in plans and "BroadcastHashJoin" not in plans
