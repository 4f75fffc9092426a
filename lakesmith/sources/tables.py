"""Landed tables of the lake, read from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

READING_LOG = "reading_log"
ORDER_FEED = "order_feed"
RAW_FILES = "raw_files"
API_CALLS = "api_calls"
ORDER_EXPORTS = "order_exports"

# Arrival order of a landed record: snapshot landing time, snapshot name, place.
ARRIVAL = ("landed_at", "file_name", "position")
# A delivered record; rows equal in these columns are repeated deliveries.
RECORD = ("file_name", "position")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``{root}/{name}.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_saved(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table that earlier runs saved at ``path``; None before the first."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
