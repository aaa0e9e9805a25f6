"""Tables in parts, bucket rewrites, compaction, text landings and merges that are run again."""

from __future__ import annotations

import datetime as dt

import pytest

from lakestrata.plans import upkeep as U
from lakestrata.plans.loads import new_lake
from lakestrata.sources import tables as T
from tests.conftest import data_root, normalised

DAY = dt.datetime(2024, 5, 1)


def write_text(folder, name, lines):
    (folder / name).write_text("\n".join("|".join(line) for line in lines) + "\n", newline="")


def test_text_landing_reads_odd_values_whole(spark, tmp_path):
    # made-up values with separators, quotes, backslashes and line breaks
    values = ["7", " r1 ", '"a|b"', '"say ""x"""', "c:\\d\\", '"two\nlines"', '""', ""] + ["é"] * 3 + ["20240115"] + ["x"] * 26
    write_text(tmp_path, "day 1+2.psv", [["any"] * 38, values])
    row = U.redemption_text_load(spark, str(tmp_path)).first()
    assert list(row)[:8] == ["7", " r1 ", "a|b", 'say "x"', "c:\\d\\", "two\nlines", None, None]
    assert (row.redeemed_year_month, row.filename) == ("202401", "day 1+2.psv")


@pytest.mark.parametrize("columns", [37, 39])
def test_text_landing_refuses_another_column_count(spark, tmp_path, columns):
    lake = new_lake(spark, "refused")
    write_text(tmp_path, "a.psv", [["h"] * 38, ["1"] * 38])
    U.redemption_text_load(spark, str(tmp_path), lake=lake)
    write_text(tmp_path, "b.psv", [["h"] * columns, ["2"] * columns])
    with pytest.raises(Exception):
        U.redemption_text_load(spark, str(tmp_path), lake=lake)
    assert [r.customerid for r in lake.read("raw", "redemption_text").collect()] == ["1"]


@pytest.mark.parametrize("job", [U.member_contact_merge, U.closed_account_purge])
def test_merging_again_changes_nothing(spark, job):
    lake = new_lake(spark, "again")
    first = normalised(job(spark, data_root("sf0.001"), lake).collect())
    assert normalised(job(spark, data_root("sf0.001"), lake).collect()) == first


def test_event_files_keep_their_folders_name(spark):
    """Made-up lines: a first line with few fields, quotes, empty and surplus fields, and a name with spaces."""
    import os
    import tempfile

    folder = tempfile.mkdtemp(prefix="dated-")
    os.makedirs(f"{folder}/20240105")
    with open(f"{folder}/20240105/day 1+.csv", "w") as file:
        file.write('1,x\n\nid,ts,who,kind,value,props,more\n2, a ,,"","b, c","{\\"k\\":1}",9\n')
    got = [tuple(r) for r in U.events_text_load(spark, folder).collect()]
    tag = ("day 1+.csv", "20240105")
    assert sorted(got) == [
        ("1", "x", None, None, None, None, *tag), ("2", " a ", None, None, "b, c", '{"k":1}', *tag),
        ("id", "ts", "who", "kind", "value", "props", *tag),
    ]
