"""Parquet sinks: full replace, partition replace, catalog tables and write stats.

Partitioned writes use dynamic partition overwrite: Spark stages the files of
a run and moves each written partition into place at commit, so a stopped
write leaves no partial partition visible and partitions the run does not
touch stay as they were.  Whole tables are replaced by writing a new version and
switching to it.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from lakesmith.sources.tables import read_saved

#: Table of the versions of a replaced table, newest with the highest number.
SWITCHES = "_switches"


def replace_parquet(df: DataFrame, path: str) -> str:
    """Replace the Parquet table at ``path``, which ``read_current`` reads, and return the new rows' folder.

    The rows go to a folder of their own below ``path``.  Only when all are there
    does one small file make that folder the current one, so a write that stops at
    any point leaves the old table as it was.  Earlier versions stay for readers
    that still use them."""
    spark = df.sparkSession
    folder = f"version-{uuid.uuid4().hex}"
    df.write.parquet(f"{path}/{folder}")
    _switch(spark, path, folder)
    return f"{path}/{folder}"


def _switch(spark: SparkSession, path: str, folder: str) -> None:
    """Make ``folder`` the current version of the table at ``path``."""
    latest = _latest(spark, path)
    number = latest["number"] + 1 if latest else 1
    switch = spark.range(1).select(F.lit(number).cast("long").alias("number"), F.lit(folder).alias("folder"))
    switch.coalesce(1).write.mode("append").parquet(f"{path}/{SWITCHES}")


def _latest(spark: SparkSession, path: str) -> Row | None:
    switches = read_saved(spark, f"{path}/{SWITCHES}")
    return switches and switches.agg(F.max(F.struct("number", "folder")).alias("s")).first()["s"]


def read_current(spark: SparkSession, path: str) -> DataFrame | None:
    """The current rows of a table that ``replace_parquet`` writes; None before the first."""
    latest = _latest(spark, path)
    return latest and spark.read.parquet(f"{path}/{latest['folder']}")


def write_partitions(
    df: DataFrame,
    path: str,
    partition_cols: Sequence[str],
    compression: str = "zstd",
) -> str:
    """Write zstd Parquet partitioned by ``partition_cols``, replacing only the
    partitions present in ``df``.

    A rebalance on the partition columns clusters each partition's rows into
    few tasks, and adaptive execution splits a large partition into several
    tasks of the advisory size and merges small ones, so a month holding a
    large share of the data is written in parallel and small months do not
    become many tiny files.  The shuffle is a hash of the partition values,
    so a retried task sees exactly the same rows.
    """
    (
        df.hint("rebalance", *partition_cols)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", compression)
        .partitionBy(*partition_cols)
        .parquet(path)
    )
    return path


def replace_table(df: DataFrame, name: str, path: str) -> str:
    """Create or replace catalog table ``name``, stored as Parquet below ``path``; returns its folder.

    The new rows are saved beside the old ones first.  Then the table is pointed to
    them in one step; only a table whose columns change is dropped and made again."""
    spark = df.sparkSession
    folder = replace_parquet(df, path)
    columns = spark.read.parquet(folder).schema
    if spark.catalog.tableExists(name):
        if spark.table(name).schema.simpleString() == columns.simpleString():
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{folder}'")
            spark.catalog.refreshTable(name)
            return folder
        spark.sql(f"DROP TABLE {name}")
    spark.catalog.createTable(name, path=folder, source="parquet", schema=columns)
    return folder


def write_stats(spark: SparkSession, path: str, partitions: DataFrame | None = None) -> DataFrame:
    """One row: files, mib (total size in MiB) and rows of the Parquet data at
    ``path``, or only of the ``partitions`` given as rows of partition values."""
    data = spark.read.parquet(path)
    if partitions is not None:
        wanted = partitions.distinct().alias("wanted")
        same = [data[c].eqNullSafe(F.col(f"wanted.{c}")) for c in partitions.columns]
        data = data.join(wanted, same, "left_semi")
    per_file = data.select(
        F.col("_metadata.file_path").alias("f"), F.col("_metadata.file_size").alias("s")
    ).groupBy("f").agg(F.first("s").alias("s"), F.count(F.lit(1)).alias("n"))
    return per_file.agg(
        F.count(F.lit(1)).cast("long").alias("files"),
        (F.coalesce(F.sum("s"), F.lit(0)) / F.lit(1048576.0)).alias("mib"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("rows"),
    )
