"""Streams of landed files and API calls.

``start_raw_file_stream`` ingests newly landed JSON snapshot files: the text
source reads each file whole, the file source checkpoint tracks which files
were taken, and every micro-batch runs the tolerant scan on its files.
``start_api_landing_stream`` lands recorded API calls as they arrive: each
batch lands its successful calls as snapshots (skipping calls already
landed) and appends their records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakesmith.sources.api import checkpointed_calls, land_calls, landed_records
from lakesmith.sources.raw_files import BASIC, scan_tolerant
from lakesmith.streaming.batches import read_batches, run_to_end, write_batch

API_CALL_SCHEMA = T.StructType(
    [
        T.StructField("call_id", T.LongType()),
        T.StructField("endpoint", T.StringType()),
        T.StructField("params", T.StringType()),
        T.StructField("requested_at", T.TimestampNTZType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("elapsed_ms", T.LongType()),
        T.StructField("body", T.StringType()),
    ]
)
RAW_FILE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("dataset", T.StringType()),
        T.StructField("landed_at", T.TimestampNTZType()),
        T.StructField("body", T.StringType()),
    ]
)
RECORD_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("position", T.LongType()),
        T.StructField("id", T.LongType()),
        T.StructField("valor", T.DoubleType()),
        T.StructField("data", T.StringType()),
    ]
)
SKIPPED_SCHEMA = T.StructType(
    [T.StructField("skipped_files", T.LongType()), T.StructField("skipped_elements", T.LongType())]
)
LANDED_SCHEMA = T.StructType(
    [
        T.StructField("call_id", T.LongType()),
        T.StructField("endpoint", T.StringType()),
        T.StructField("dataset", T.StringType()),
        T.StructField("position", T.LongType()),
        T.StructField("record", T.StringType()),
    ]
)


def raw_file_stream(spark: SparkSession, landing: str, pattern: str = "*.json", files_per_batch: int = 16) -> DataFrame:
    """Newly landed JSON files, oldest first: file_name, dataset, landed_at
    (the file's modification time) and body (the whole text)."""
    text = (
        spark.readStream.format("text")
        .option("wholetext", True)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", False)
        .load(f"{landing.rstrip('/')}/{pattern}")
    )
    return text.select(
        F.col("_metadata.file_name").alias("file_name"),
        F.regexp_extract(F.col("_metadata.file_name"), r"^([^_]+)_", 1).alias("dataset"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("landed_at"),
        F.col("value").alias("body"),
    )


def raw_row_stream(spark: SparkSession, landing: str, files_per_batch: int = 16) -> DataFrame:
    """Raw files landed as rows of Parquet files, their dataset named in a column."""
    return (
        spark.readStream.schema(RAW_FILE_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", False)
        .parquet(landing)
    )


def _ingest_batch(batch: DataFrame, batch_id: int, records: str, skipped: str, dataset: str) -> None:
    rows, counts = scan_tolerant(batch, dataset)
    write_batch(rows.select("file_name", "position", "id", "valor", "data"), records, batch_id)
    write_batch(counts, skipped, batch_id)


def start_raw_file_stream(stream: DataFrame, records: str, skipped: str, checkpoint: str, dataset: str = BASIC, available_now: bool = True):
    """Tolerant scan of each batch of landed files, records and skip counts
    appended per batch."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, batch_id: _ingest_batch(batch, batch_id, records, skipped, dataset)
    )
    return run_to_end(stream.sparkSession, writer, available_now)


def read_stream_records(spark: SparkSession, records: str) -> DataFrame:
    return read_batches(spark, records, RECORD_SCHEMA)


def read_stream_skipped(spark: SparkSession, skipped: str) -> DataFrame:
    return read_batches(spark, skipped, SKIPPED_SCHEMA).agg(
        F.coalesce(F.sum("skipped_files"), F.lit(0)).cast("long").alias("skipped_files"),
        F.coalesce(F.sum("skipped_elements"), F.lit(0)).cast("long").alias("skipped_elements"),
    )


def api_call_stream(spark: SparkSession, landing: str, files_per_batch: int = 8) -> DataFrame:
    """Recorded API calls landed as Parquet files, oldest first."""
    return (
        spark.readStream.schema(API_CALL_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", False)
        .parquet(landing)
    )


def _land_batch(batch: DataFrame, batch_id: int, snapshots: str, records: str) -> None:
    parsed = checkpointed_calls(batch)
    land_calls(batch, snapshots, parsed)
    write_batch(landed_records(batch, parsed).drop("requested_at"), records, batch_id)


def start_api_landing_stream(stream: DataFrame, snapshots: str, records: str, checkpoint: str, available_now: bool = True):
    """Land each batch of calls as snapshots and append their records."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, batch_id: _land_batch(batch, batch_id, snapshots, records)
    )
    return run_to_end(stream.sparkSession, writer, available_now)


def read_landed_records(spark: SparkSession, records: str) -> DataFrame:
    return read_batches(spark, records, LANDED_SCHEMA)
