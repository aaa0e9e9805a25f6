"""Helpers shared by the corpus operations: words, appended columns and written intermediate tables."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from lakestrata.session import new_work_dir

#: Everything that is neither a letter, a digit nor outside ASCII separates words (texts are lower-cased first).
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Folders of the tables that ``stored`` wrote in this process.
_WRITTEN: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_FOLD = bytes.maketrans(UPPER.encode(), LOWER.encode())
_WORDS = bytes(
    b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in _FOLD
)


def words(text: bytes | None) -> list[bytes]:
    """The text's words by ``WORD_PATTERN``, A-Z lower-cased; none for null."""
    return text.translate(_WORDS).split() if text else []


def tokens(text: bytes | None) -> list[bytes]:
    """The text's runs of anything but ASCII white space, A-Z lower-cased; none for null."""
    return text.translate(_FOLD).split() if text else []


def unused(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front until ``df`` has no such column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def append_columns(
    df: DataFrame,
    make: Callable[[pa.RecordBatch], list[pa.Array]],
    fields: list[StructField],
    drop: Iterable[str] = (),
) -> DataFrame:
    """``df`` with columns that ``make`` computes for each Arrow batch, in one pass and without a shuffle.

    The columns in ``drop`` are not sent back.  A new column replaces one of the same name.
    """
    gone = {c.lower() for c in drop} | {f.name.lower() for f in fields}
    kept = [f for f in df.schema.fields if f.name.lower() not in gone]
    names = [f.name for f in kept]
    added = [f.name for f in fields]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays(
                    [batch.column(n) for n in names] + make(batch), names=names + added
                )

    return df.mapInArrow(run, StructType([*kept, *fields]))


def text_bytes(batch: pa.RecordBatch, name: str) -> list[bytes | None]:
    """A string column's values as UTF-8 bytes."""
    column = batch.column(name)
    return column.cast(pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()).to_pylist()


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet under the cluster's shared folder and read back.

    This fixes the rows for every later use: a lost executor costs a re-read, not a recomputation
    that might number or sample rows differently.  Shuffle files of the write are removed with it.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    table = spark.read.schema(df.schema).parquet(path)
    _WRITTEN[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete the files of tables that ``stored`` returned, once nothing reads them any more."""
    for table in tables:
        path = table.sparkSession._jvm.org.apache.hadoop.fs.Path(_WRITTEN.pop(table))
        path.getFileSystem(table.sparkSession._jsc.hadoopConfiguration()).delete(path, True)


def with_row_ids(df: DataFrame, row: str, name: str) -> DataFrame:
    """``df`` with a ``row`` that is unique and the same each time it is read: its file and its place there.

    A plain Parquet table is used where it lies.  Anything else is written first, under ``name``.
    """
    plan = df._jdf.queryExecution().analyzed().toString()
    table = df if re.fullmatch(r"Relation \[.*\] parquet\s*", plan) else stored(df, name)
    place = F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("at"))
    return table.withColumn(row, place)


def lowered(text) -> F.Column:
    """A-Z to lower case, all other letters as they are; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)
