"""Session settings that jobs rely on."""

from __future__ import annotations

from lakestrata.session import READ_BYTES, configure

READ = "spark.sql.files.maxPartitionBytes"


def test_tasks_read_little_unless_the_caller_chose(spark):
    own = spark.newSession()
    own.conf.unset(READ)
    configure(own)
    assert int(own.conf.get(READ).rstrip("b")) == READ_BYTES
    assert int(own.conf.get("spark.sql.files.openCostInBytes").rstrip("b")) * 32 == READ_BYTES
    own.conf.set(READ, "1m")
    configure(own)
    assert own.conf.get(READ) == "1m"


def test_more_rows_get_more_writing_tasks(spark):
    from lakestrata.session import TASK_ROWS, file_tasks

    assert file_tasks(spark.range(10)) == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert file_tasks(spark.range(20 * TASK_ROWS + 1)) == 21


def test_file_names_of_long_paths_are_found_at_once(spark):
    import time

    from lakestrata.functions.parse import file_name_of

    path = "file:/" + "a" * 300_000
    start = time.monotonic()
    names = spark.createDataFrame([(f"{path}/day%201+2.csv",), ("x.csv",), (f"{path}/",), (None,)], "p string").select(file_name_of("p"))
    assert [r[0] for r in names.collect()] == ["day 1+2.csv", "x.csv", "", None]
    assert time.monotonic() - start < 10
