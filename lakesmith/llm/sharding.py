"""Deal documents to shards of equal size by way of virtual slots.

Documents hash to a fixed number of slots, many times the number of shards, and
never change their slot.  A map says which shard each slot belongs to.  It is
made from the bytes per slot, so that shards get nearly the same size, and saved
under a version number.  When sizes or the number of shards change, the map is
edited: slots stay where they are unless their shard is over its share or gone,
so that little data moves.  The map has one short row per slot, whatever the size
of the corpus.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakesmith.sources.tables import read_table
from lakesmith.workspace import run_folder, shared_root

SLOTS = 4096
#: A shard may hold this much more than its equal share before slots leave it.
SLACK = 0.01


def text_bytes(text: Column) -> Column:
    """UTF-8 bytes of ``text``, none for null."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long")


def with_slots(docs: DataFrame, slots: int = SLOTS) -> DataFrame:
    """Add ``virtual_slot``: the hash of doc_id, or of the text where there is no doc_id."""
    key = F.when(F.col("doc_id").isNotNull(), F.xxhash64("doc_id")).otherwise(F.xxhash64("text"))
    return docs.withColumn("virtual_slot", F.pmod(key, F.lit(slots)).cast("int"))


def _dealt(loose: Column, loads: Column) -> Column:
    """The shard of each entry of ``loose``, largest first, always the one with the least bytes so far.

    ``loads`` has a (bytes, shard) for every shard and stays sorted."""

    def give(state: Column, slot: Column) -> Column:
        least = state["loads"][0]
        fuller = F.struct((least["bytes"] + slot["bytes"]).alias("bytes"), least["shard"].alias("shard"))
        rest = F.slice(state["loads"], F.lit(2), F.size(state["loads"]))
        return F.struct(
            F.array_sort(F.concat(rest, F.array(fuller))).alias("loads"),
            F.concat(state["dealt"], F.array(F.struct(slot["virtual_slot"].alias("virtual_slot"), least["shard"].alias("shard")))).alias("dealt"),
        )

    nothing = F.array().cast("array<struct<virtual_slot:int,shard:int>>")
    start = F.struct(F.array_sort(loads).alias("loads"), nothing.alias("dealt"))
    return F.aggregate(loose, start, give, lambda state: state["dealt"])


def slot_map(sizes: DataFrame, shards: int, before: DataFrame | None = None) -> DataFrame:
    """One row (virtual_slot, shard) per row of ``sizes`` (virtual_slot, bytes).

    Slots keep the shard that ``before`` gives them, the largest first, while it
    holds at most its equal share; the others go to the emptiest shards.
    """
    share = F.sum("bytes").over(Window.partitionBy()) / shards * (1 + SLACK)
    placed = sizes.withColumn("old", F.lit(None).cast("int"))
    if before is not None:
        placed = sizes.join(before.select("virtual_slot", F.col("shard").alias("old")), "virtual_slot", "left")
    filled = F.sum("bytes").over(
        Window.partitionBy("old").orderBy(F.desc("bytes"), "virtual_slot").rowsBetween(Window.unboundedPreceding, 0)
    )
    stays = F.coalesce((F.col("old") < shards) & (filled <= share), F.lit(False))
    placed = placed.withColumn("stays", stays)
    kept = placed.where("stays").groupBy(F.col("old").alias("shard")).agg(F.sum("bytes").alias("bytes"))
    every = placed.sparkSession.range(shards).select(F.col("id").cast("int").alias("shard")).join(kept, "shard", "left")
    loads = every.agg(F.collect_list(F.struct(F.coalesce("bytes", F.lit(0)).alias("bytes"), "shard")).alias("loads"))
    largest_first = F.sort_array(F.collect_list(F.struct("bytes", "virtual_slot")), asc=False)
    loose = placed.where("not stays").agg(largest_first.alias("loose"))
    # two tables of one row each
    dealt = loose.join(loads, F.lit(True)).select(F.inline(_dealt(F.col("loose"), F.col("loads"))))
    return placed.where("stays").select("virtual_slot", F.col("old").alias("shard")).unionByName(dealt)


def latest_map(spark: SparkSession, path: str) -> tuple[int, DataFrame | None]:
    """The newest version of the map saved at ``path`` and its rows; (-1, None) before the first."""
    try:
        maps = spark.read.parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return -1, None
        raise
    version = maps.agg(F.max("version").alias("v")).first()["v"]
    return version, maps.where(F.col("version") == version).drop("version")


def rebalance(sizes: DataFrame, shards: int, path: str) -> int:
    """Edit the newest map at ``path`` for these sizes and save it as the next version, which is returned."""
    version, before = latest_map(sizes.sparkSession, path)
    slot_map(sizes, shards, before).coalesce(1).write.parquet(f"{path}/version={version + 1}")
    return version + 1


def assign(docs: DataFrame, shards: int, path: str, slots: int = SLOTS) -> DataFrame:
    """Per document: doc_id, size, text_crc32, virtual_slot, shard and place.

    ``size`` is the text's bytes plus one; null counts as no bytes.  ``place``
    numbers the documents of a shard from 0 without gaps.  The map at ``path`` is
    made or edited first.  Rows that repeat an id share a slot, in any order; rows
    without doc_id go by their text.  Other columns are left out; an empty table
    gives no rows.
    """
    shared_root(docs.sparkSession)
    records = with_slots(docs.select("doc_id", "text"), slots).select(
        "doc_id",
        (text_bytes(F.col("text")) + 1).alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        "virtual_slot",
    ).checkpoint()
    held = records.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows"))
    every = docs.sparkSession.range(slots).select(F.col("id").cast("int").alias("virtual_slot"))
    sizes = every.join(held, "virtual_slot", "left").fillna(0).checkpoint()
    # a byte for each slot also spreads those that are still empty
    rebalance(sizes.select("virtual_slot", (F.col("bytes") + 1).alias("bytes")), shards, path)
    _, current = latest_map(docs.sparkSession, path)
    in_shard = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.join(current, "virtual_slot").select(
        "virtual_slot", "shard", F.coalesce(F.sum("rows").over(in_shard), F.lit(0)).alias("start")
    )
    in_slot = F.row_number().over(Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size"))
    return (
        records.withColumn("nth", in_slot)
        .join(F.broadcast(starts), "virtual_slot")  # one row per slot
        .select("doc_id", "size", "text_crc32", "virtual_slot", "shard", (F.col("start") + F.col("nth") - 1).alias("place"))
    )


def write_shards(docs: DataFrame, path: str, slots_to_shards: DataFrame, slots: int = SLOTS) -> None:
    """Write whole documents below ``path``, one folder per shard of the map."""
    placed = with_slots(docs, slots).join(F.broadcast(slots_to_shards), "virtual_slot")
    placed.repartition("virtual_slot").drop("virtual_slot").write.partitionBy("shard").parquet(path)


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in eight shards of nearly equal bytes."""
    placed = assign(read_table(spark, root, "documents"), 8, run_folder(spark, "shard-map"))
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("place").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )
