"""Recover records from landed files that are broken or cut off.

The scans skip or reject such a file as a whole, though most of its records are
complete.  These are landed again as a snapshot of their own, in the form of the
landed files, so that every scan can take them; the broken file stays as it is.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakesmith.sources.json_arrays import recovered_objects
from lakesmith.workspace import shared_root

#: Marks the snapshots that hold recovered records.
PREFIX = "recovered_"


def broken_files(files: DataFrame) -> DataFrame:
    """Files that are not one complete JSON array, with their complete objects.

    ``records`` holds each object's place in the array and its exact text, up to
    the place where the array breaks; it is empty where nothing can be saved.
    """
    found = files.select("file_name", "dataset", "landed_at", recovered_objects("body").alias("records"))
    return found.where("records is not null")


def land_recovered(files: DataFrame, snapshots: str) -> DataFrame:
    """Append the records of broken ``files`` to the landed files at ``snapshots``;
    returns one row per record: file_name, dataset, position and record.

    A recovered snapshot keeps the landing time of its broken file, since its
    records are as old and must not displace newer ones.  Files recovered there
    before are not landed again, and files without a complete record land nothing.
    """
    spark = files.sparkSession
    shared_root(spark)
    # the snapshots and the returned rows share one parse of the bodies
    broken = broken_files(files).where(F.size("records") > 0).checkpoint()
    new = broken.select(
        F.concat(F.lit(PREFIX), "file_name").alias("file_name"),
        "dataset",
        "landed_at",
        F.concat(F.lit("["), F.array_join("records.record", ",\n"), F.lit("]")).alias("body"),
    ).dropDuplicates(["file_name"])
    try:
        new = new.join(spark.read.parquet(snapshots).select("file_name"), "file_name", "left_anti")
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
    new.write.mode("append").parquet(snapshots)
    return broken.select("file_name", "dataset", F.inline("records"))
