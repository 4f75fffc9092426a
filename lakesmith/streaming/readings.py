"""The reading feed as a stream: trusted table upserts and daily totals.

Snapshots land as files; the file source reads them oldest first, a bounded
number per micro-batch, and remembers which files it has taken in its
checkpoint.

The trusted table keeps, per entity, the record with the greatest date text
(NULL last), ties to the latest arrival.  That choice is a ``max_by``, so the
stream keeps it as a streaming aggregation in Spark's state store, and each
micro-batch's changed entities are merged into a Parquet table bucketed by
entity hash: only the buckets a batch touches are rewritten.  Stored rows
keep an entity whose newest record has an invalid amount, flagged, so the
trusted view drops it and an older record never comes back.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakesmith.functions.dates import iso_date
from lakesmith.functions.numeric import nan_to_null, valid_amount
from lakesmith.operators.dedup import newest_first_order
from lakesmith.sources.tables import ARRIVAL, RECORD
from lakesmith.streaming.batches import read_batches, run_to_end, write_batch
from lakesmith.workspace import shared_root

log = logging.getLogger(__name__)

READING_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("position", T.LongType()),
        T.StructField("landed_at", T.TimestampNTZType()),
        T.StructField("id", T.LongType()),
        T.StructField("valor", T.DoubleType()),
        T.StructField("data", T.StringType()),
        T.StructField("fonte", T.StringType()),
        T.StructField("obs", T.StringType()),
    ]
)
STORE_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("valor", T.DoubleType()),
        T.StructField("data", T.StringType()),
        T.StructField("valid", T.BooleanType()),
        T.StructField("bucket", T.LongType()),
    ]
)
MIN_BUCKETS = 16
DEFAULT_FILES_PER_BATCH = 64


def reading_stream(spark: SparkSession, landing: str, files_per_batch: int = DEFAULT_FILES_PER_BATCH) -> DataFrame:
    """Landed reading snapshots (Parquet files) as a stream, oldest first."""
    return (
        spark.readStream.schema(READING_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", False)
        .parquet(landing)
    )


def merge_trusted(changes: DataFrame, table: str, buckets: int) -> None:
    """Upsert changed entities (id, valor, data) into the bucketed table.

    Only buckets holding a changed id are read and rewritten.  The new bucket
    contents are checkpointed first, so the write never reads the files it
    replaces.
    """
    spark = changes.sparkSession
    shared_root(spark)
    changes = changes.select(
        "id", "valor", "data", valid_amount(F.col("valor")).alias("valid"),
        F.pmod(F.xxhash64("id"), F.lit(buckets)).cast("long").alias("bucket"),
    )
    try:
        current = spark.read.schema(STORE_SCHEMA).parquet(table)
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
        current = None
    if current is not None:
        touched = changes.select("bucket").distinct()
        kept = current.join(F.broadcast(touched), "bucket").join(changes.select("id"), "id", "left_anti")
        changes = kept.select(*changes.columns).unionByName(changes).checkpoint()
    changes.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(table)


def table_buckets(spark: SparkSession, table: str, requested: int | None = None) -> int:
    """The bucket count of ``table``: the one stored with an existing table
    (under ``_layout``, which Parquet readers skip), else ``requested`` or the
    cluster's parallelism (at least 16), stored for later runs."""
    layout = f"{table.rstrip('/')}/_layout"
    try:
        return int(spark.read.schema("buckets long").json(layout).first()["buckets"])
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc) and "NoneType" not in str(exc):
            raise
    buckets = requested or max(MIN_BUCKETS, spark.sparkContext.defaultParallelism)
    spark.createDataFrame([(buckets,)], "buckets long").coalesce(1).write.mode("overwrite").json(layout)
    return buckets


def read_trusted(spark: SparkSession, table: str) -> DataFrame:
    """The trusted view of a bucketed table: valid entities only."""
    return spark.read.schema(STORE_SCHEMA).parquet(table).where(F.col("valid")).select("id", "valor", "data")


def start_trusted_stream(stream: DataFrame, table: str, checkpoint: str, buckets: int | None = None, available_now: bool = True):
    """Keep the trusted table current from a stream of reading records.

    ``buckets`` (default: the cluster's parallelism, at least 16) fixes the
    table's layout, so it must stay the same across restarts of one table."""
    buckets = table_buckets(stream.sparkSession, table, buckets)
    newest = (
        stream.where(F.col("id").isNotNull())
        .withColumn("valor", nan_to_null(F.col("valor")))
        .groupBy("id")
        .agg(F.max_by(F.struct("valor", "data"), F.struct(*newest_first_order("data", ARRIVAL))).alias("best"))
        .select("id", "best.valor", "best.data")
    )
    writer = (
        newest.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, batch_id: merge_trusted(batch, table, buckets))
    )
    return run_to_end(stream.sparkSession, writer, available_now)


DAILY_SCHEMA = T.StructType(
    [
        T.StructField("data", T.DateType()),
        T.StructField("registros", T.LongType()),
        T.StructField("total", T.DoubleType()),
    ]
)


def _daily_batch(batch: DataFrame, batch_id: int, parts: str) -> None:
    usable = batch.where(F.col("id").isNotNull() & F.col("data").isNotNull() & valid_amount(F.col("valor")))
    records = usable.dropDuplicates(list(RECORD))
    daily = records.groupBy(iso_date(F.col("data")).alias("data")).agg(
        F.count(F.lit(1)).cast("long").alias("registros"), F.sum("valor").alias("total")
    )
    write_batch(daily, parts, batch_id)


def start_daily_totals_stream(stream: DataFrame, parts: str, checkpoint: str, available_now: bool = True):
    """Per micro-batch daily counts and sums of usable records.

    Repeated deliveries share a snapshot file, and a file is read whole in one
    batch, so they are collapsed inside the batch.  Late records simply add to
    their own old date."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, batch_id: _daily_batch(batch, batch_id, parts)
    )
    return run_to_end(stream.sparkSession, writer, available_now)


def read_daily_totals(spark: SparkSession, parts: str) -> DataFrame:
    """Current daily totals: the per-batch parts summed per date."""
    return read_batches(spark, parts, DAILY_SCHEMA).groupBy("data").agg(
        F.sum("registros").cast("long").alias("registros"), F.sum("total").alias("total")
    )


def start_watermarked_daily_totals(
    stream: DataFrame, output: str, checkpoint: str, lateness: str = "3 days", available_now: bool = True
):
    """Daily totals finalised once the watermark passes a day.

    Event time is the reading date.  A day is emitted (append mode) when the
    greatest date seen, minus ``lateness``, moves past it; records for days
    already finalised are dropped.  Repeated deliveries are dropped within
    the watermark."""
    usable = stream.where(F.col("id").isNotNull() & F.col("data").isNotNull() & valid_amount(F.col("valor")))
    timed = usable.withColumn("event_time", F.to_timestamp(F.col("data"), "yyyy-MM-dd")).withWatermark("event_time", lateness)
    daily = (
        timed.dropDuplicatesWithinWatermark(list(RECORD))
        .groupBy(F.window("event_time", "1 day"))
        .agg(F.count(F.lit(1)).cast("long").alias("registros"), F.sum("valor").alias("total"))
        .select(F.to_date(F.col("window.start")).alias("data"), "registros", "total")
    )
    writer = daily.writeStream.outputMode("append").format("parquet").option("path", output).option("checkpointLocation", checkpoint)
    return run_to_end(stream.sparkSession, writer, available_now)
