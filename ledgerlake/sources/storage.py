"""Layered table storage: ``<root>/<layer>/<name>``, with all its versions.

``write_table`` replaces a table as a whole.  The new version is written to a
folder of its own inside the table's folder; only then does a small file in
``_log`` name it as the current one.  A write that stops at any point leaves
the last version current, readers never change anything, and nothing is
deleted, so every earlier version can still be read.  A table has one writer
at a time.

Delta tables keep such a log themselves and are overwritten in place.

Paths go through Hadoop's ``FileSystem`` of the session, so the same code
works on local disk, HDFS or an object store.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_FORMAT = "parquet"
LAYERS = ("bronze", "silver", "gold")
#: Stored tables are far larger than their inputs, and every version is kept.
COMPRESSION = "zstd"


def table_path(root: str, layer: str, name: str) -> str:
    return f"{root.rstrip('/')}/{layer}/{name}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def last_version(spark: SparkSession, table: str) -> int:
    """The number of the current version; 0 if there is none."""
    fs, log = _fs(spark, f"{table}/_log")
    if not fs.exists(log):
        return 0
    names = (status.getPath().getName() for status in fs.listStatus(log))
    return max((int(name[:-5]) for name in names if name.endswith(".json") and name[:-5].isdigit()), default=0)


def version_entry(spark: SparkSession, table: str, version: int | None = None) -> dict | None:
    """What the log says of a version, by default the current one."""
    number = last_version(spark, table) if version is None else version
    return json.loads(_read_text(spark, f"{table}/_log/{number:08d}.json")) if number else None


def add_version(spark: SparkSession, table: str, entry: dict) -> int:
    """Makes ``entry`` the current version in one step: its file is complete
    before it gets the name that readers look for."""
    number = last_version(spark, table) + 1
    fs, unfinished = _fs(spark, f"{table}/_log/{uuid.uuid4().hex}.unfinished")
    out = fs.create(unfinished, False)
    try:
        out.write(bytearray(json.dumps(entry, sort_keys=True).encode()))
    finally:
        out.close()
    _, final = _fs(spark, f"{table}/_log/{number:08d}.json")
    if fs.exists(final) or not fs.rename(unfinished, final):
        raise OSError(f"version {number} of {table} could not be recorded; does another job write it?")
    return number


def write_table(
    df: DataFrame,
    root: str,
    layer: str,
    name: str,
    format: str = DEFAULT_FORMAT,
    partition_by: list[str] | None = None,
    note: dict | None = None,
) -> int:
    """Replaces the table at ``root/layer/name`` with ``df``; returns its rows.

    ``note`` is kept with the version.  ``df`` may read the table it replaces.
    """
    spark, table = df.sparkSession, table_path(root, layer, name)
    folder = f"version-{uuid.uuid4().hex}"
    target = table if format == "delta" else f"{table}/{folder}"
    writer = df.write.format(format).option("compression", COMPRESSION)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    (writer.mode("overwrite") if format == "delta" else writer).save(target)
    rows = spark.read.format(format).load(target).count()
    entry = {"folder": None if format == "delta" else folder, "rows": rows, **(note or {})}
    add_version(spark, table, entry)
    return rows


def read_table(
    spark: SparkSession, root: str, layer: str, name: str, format: str = DEFAULT_FORMAT, version: int | None = None
) -> DataFrame:
    """Scans a stored table: its current version, or an earlier one by number."""
    table = table_path(root, layer, name)
    if format == "delta":
        reader = spark.read.format(format)
        return (reader if version is None else reader.option("versionAsOf", version - 1)).load(table)
    entry = version_entry(spark, table, version)
    if entry is None:
        raise FileNotFoundError(f"there is no table at {table}")
    return spark.read.format(format).load(f"{table}/{entry['folder']}")
