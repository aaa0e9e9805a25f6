"""Versioned Parquet tables that can be overwritten while being read.

Without a table-format jar a Parquet directory cannot be replaced by a plan
that reads it: Spark would delete the input before reading it.  A table here
is a folder whose data lives in numbered version folders under ``_v/``::

    <table>/_v/00000001-overwrite-<id>/part-*.parquet
    <table>/_v/00000002-append-<id>/part-*.parquet
    <table>/_symlink_format_manifest/manifest

A version counts once Spark's job commit has written its ``_SUCCESS`` marker,
so a failed or interrupted write is never visible and the previous state stays
readable.  The live data is the newest committed overwrite plus every
committed append after it.  Nothing is deleted: superseded versions stay until
an operator removes them, which also makes the previous state recoverable.

The manifest lists the live data files, one full path per line, for readers
that cannot interpret the version folders.  Table scans skip it because its
folder name starts with an underscore.  The store assumes one writer per table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

VERSIONS = "_v"
MANIFEST = "_symlink_format_manifest"


class SchemaMismatch(ValueError):
    """A batch's columns or types differ from the table's."""


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def make_folder(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.mkdirs(p)


def _exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def list_folder(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().toString()) for s in fs.listStatus(p))


def committed_versions(spark: SparkSession, table: str) -> list[tuple[int, str, str]]:
    """Committed versions as (number, kind, folder), oldest first."""
    out = []
    for folder in list_folder(spark, f"{table.rstrip('/')}/{VERSIONS}"):
        name = folder.rstrip("/").rsplit("/", 1)[-1]
        parts = name.split("-")
        if len(parts) < 3 or not parts[0].isdigit():
            continue
        if _exists(spark, f"{folder}/_SUCCESS"):
            out.append((int(parts[0]), parts[1], folder))
    return sorted(out)


def _next_number(spark: SparkSession, table: str) -> int:
    numbers = []
    for folder in list_folder(spark, f"{table.rstrip('/')}/{VERSIONS}"):
        head = folder.rstrip("/").rsplit("/", 1)[-1].split("-")[0]
        if head.isdigit():
            numbers.append(int(head))
    return max(numbers, default=0) + 1


def live_folders(spark: SparkSession, table: str) -> list[str]:
    """Version folders that make up the table now."""
    versions = committed_versions(spark, table)
    base = max((i for i, (_, kind, _) in enumerate(versions) if kind == "overwrite"), default=None)
    if base is None:
        return [f for _, kind, f in versions if kind == "append"]
    return [f for _, _, f in versions[base:]]


def table_exists(spark: SparkSession, table: str) -> bool:
    return bool(live_folders(spark, table))


def read(spark: SparkSession, table: str) -> DataFrame:
    """The table's live rows."""
    folders = live_folders(spark, table)
    if not folders:
        raise FileNotFoundError(f"no committed version in {table}")
    return spark.read.parquet(*folders)


def data_files(spark: SparkSession, folders: list[str]) -> dict[str, int]:
    """Full path and size in bytes of every data file under ``folders``, listed by Spark without reading the files."""
    if not folders:
        return {}
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folders)
    return {f.path: f.length for f in files.select("path", "length").collect()}


def live_files(spark: SparkSession, table: str) -> list[str]:
    """Full paths of the data files that make up the table now."""
    return sorted(data_files(spark, live_folders(spark, table)))


def _same_schema(a: StructType, b: StructType) -> bool:
    return [(f.name.lower(), f.dataType) for f in a.fields] == [(f.name.lower(), f.dataType) for f in b.fields]


def check_schema(spark: SparkSession, table: str, df: DataFrame) -> None:
    """Raise ``SchemaMismatch`` unless ``df`` has exactly the table's columns and types, in order."""
    if table_exists(spark, table):
        have = read(spark, table).schema
        if not _same_schema(have, df.schema):
            raise SchemaMismatch(f"batch schema {df.schema.simpleString()} differs from table {have.simpleString()}")


def new_version(spark: SparkSession, table: str, kind: str, tag: str = "") -> str:
    """The folder to write the table's next version to; it counts once Spark has committed the write."""
    name = f"{_next_number(spark, table):08d}-{kind}-{tag and tag + '-'}{uuid.uuid4().hex[:12]}"
    return f"{table.rstrip('/')}/{VERSIONS}/{name}"


def _write(
    df: DataFrame, table: str, kind: str, files: int | None, partition_by: list[str] | None = None, tag: str = ""
) -> str:
    folder = new_version(df.sparkSession, table, kind, tag)
    out = df.repartition(files) if files else df
    writer = out.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(folder)
    return folder


def publish_manifest(spark: SparkSession, table: str) -> str:
    """Write the list of live data files to ``<table>/_symlink_format_manifest/manifest``."""
    return write_manifest(spark, table, live_files(spark, table))


def write_manifest(spark: SparkSession, table: str, files: list[str]) -> str:
    fs, p = _fs(spark, f"{table.rstrip('/')}/{MANIFEST}/manifest")
    stream = fs.create(p, True)
    try:
        stream.write(bytearray("".join(f + "\n" for f in files), "utf-8"))
    finally:
        stream.close()
    return str(p.toString())


def read_manifest(spark: SparkSession, table: str) -> DataFrame:
    """The published manifest as a DataFrame of ``path``."""
    return spark.read.text(f"{table.rstrip('/')}/{MANIFEST}/manifest").select(F.col("value").alias("path"))


def overwrite(
    df: DataFrame, table: str, files: int | None = None, manifest: bool = True, partition_by: list[str] | None = None
) -> str:
    """Replace the table's rows with ``df``; ``df`` may read the table itself.

    ``files`` fixes the number of data files (one writing task per file);
    ``partition_by`` lays the data out in folders per value, so filters on
    those columns skip whole folders when the table is read.
    """
    folder = _write(df, table, "overwrite", files, partition_by)
    if manifest:
        publish_manifest(df.sparkSession, table)
    return folder


def append(df: DataFrame, table: str, manifest: bool = True) -> str:
    """Add ``df``'s rows, keeping duplicates, after checking its schema against the table's."""
    check_schema(df.sparkSession, table, df)
    folder = _write(df, table, "append", None)
    if manifest:
        publish_manifest(df.sparkSession, table)
    return folder


def append_once(df: DataFrame, table: str, tag: str, cluster_by: str | None = None) -> None:
    """Add ``df``'s rows unless an append with this ``tag`` (letters and digits) has been committed before.

    A job that is stopped and runs again can so repeat its appends without adding anything twice.
    Rows are stored in ranges of ``cluster_by``, so reads that filter on it skip most of the data.
    """
    if cluster_by:
        df = df.repartitionByRange(cluster_by).sortWithinPartitions(cluster_by)
    if not any(f"-append-{tag}-" in folder for folder in live_folders(df.sparkSession, table)):
        _write(df, table, "append", None, tag=tag)


def append_batches(df: DataFrame, table: str, batch_col: str, manifest: bool = True) -> list[str]:
    """Append each value of ``batch_col`` as its own batch, in ascending order, in one Spark job.

    The rows are written once, split by batch into a staging folder; each
    batch's folder then becomes its own committed append version, oldest
    batch first, so the table grows exactly as with one append per batch.
    ``batch_col`` must be a date or a text whose letters and digits tell batches apart and sort them; it is not stored.
    The batches share the schema of ``df``, which must be the table's.  Rows that an earlier run has
    appended for the same batch are not added again, each as often as it stands there.  So a run after a stop adds what is
    missing, and a batch that is given again with further rows adds only those.
    """
    spark = df.sparkSession
    data = df.drop(batch_col)
    check_schema(spark, table, data)
    tag = F.coalesce(F.regexp_replace(F.col(batch_col).cast("string"), "[^A-Za-z0-9]", ""), F.lit("none"))
    rows = df.withColumn("_tag", tag).drop(batch_col)
    earlier = [f for f in live_folders(spark, table) if "-append-" in f]
    if earlier:
        of_folder = F.regexp_extract("_metadata.file_path", "-append-([A-Za-z0-9]*)-", 1)
        known = spark.read.schema(data.schema).parquet(*earlier).withColumn("_tag", of_folder)
        rows = rows.exceptAll(known)
    staging = f"{table.rstrip('/')}/{VERSIONS}/staging-{uuid.uuid4().hex[:12]}"
    rows.repartitionByRange("_tag", F.xxhash64(*data.columns)).write.partitionBy("_tag").parquet(staging)
    fs, _ = _fs(spark, staging)
    Path = spark._jvm.org.apache.hadoop.fs.Path
    folders = []
    number = _next_number(spark, table)
    for written in list_folder(spark, staging):  # in order of the batches
        name = written.rstrip("/").rsplit("/", 1)[-1]
        if name.startswith("_tag="):
            folder = f"{table.rstrip('/')}/{VERSIONS}/{number:08d}-append-{name.removeprefix('_tag=')}-{uuid.uuid4().hex[:12]}"
            fs.rename(Path(written), Path(folder))
            fs.create(Path(f"{folder}/_SUCCESS"), False).close()
            folders.append(folder)
            number += 1
    if manifest:
        publish_manifest(spark, table)
    return folders
