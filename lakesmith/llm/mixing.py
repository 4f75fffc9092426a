"""Mix documents of several sources to target weights.

Every source gets a target: its share, by weight, of ``share`` times all
words of the corpus.  No source may repeat its words more than ``max_repeat``
times; what a capped source cannot take goes to the others by weight.  The
repetition rate of a source is its target over its size.  Each document is
taken ``floor(rate)`` times, plus one copy drawn with probability equal to the
fraction of the rate.  Draws are hashes of the document and a seed, so a rerun
takes the same documents.  Among ``seeds`` seeds each source uses the one that
brings its words closest to the target, which matters for sources of few
documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakesmith.sources.tables import read_table
from lakesmith.workspace import shared_root

WORD = r"[^\x20\x09-\x0D]+"
#: Source tables of up to this many rows (some 100 bytes each) are broadcast.
BROADCAST_SOURCES = 50_000


def word_count(text: Column) -> Column:
    """Words of ``text``, which spaces and ASCII controls 9 to 13 separate; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cycled_weights(sources: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """Give the sources, by code point and null last, ``weights`` in turn."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    return sources.withColumn("weight", F.element_at(cycle, (place - 1) % len(weights) + 1))


def with_targets(sources: DataFrame, share: float, max_repeat: float) -> DataFrame:
    """Add ``target`` to one row per source (source, source_size, weight).

    A source is full at ``level = max_repeat * source_size / weight``.  With the
    sources ordered by that level, the common level of those not full is the
    largest of (total - caps before) / (weights from here on).
    """
    everything = Window.partitionBy()
    by_level = Window.orderBy("_full_at", "source")
    cap = max_repeat * F.col("source_size")
    before = F.coalesce(
        F.sum("_cap").over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)
    )
    weight_left = F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing))
    total = share * F.sum("source_size").over(everything)
    return (
        sources.withColumn("_cap", cap)
        .withColumn("_full_at", F.col("_cap") / F.col("weight"))
        .withColumn("_level", (total - before) / weight_left)
        .withColumn("target", F.least("_cap", F.max("_level").over(everything) * F.col("weight")))
        .drop("_cap", "_full_at", "_level")
    )


def _drawn(draw: Column, seed: Column, fraction: Column) -> Column:
    """True with probability ``fraction``; the same for the same draw and seed."""
    steps = 1 << 30
    return F.pmod(F.xxhash64(draw, seed), F.lit(steps)) < fraction * steps


def mix(
    docs: DataFrame,
    weights: tuple[float, ...] = (3, 1, 2),
    share: float = 1.5,
    max_repeat: float = 2.0,
    seeds: int = 32,
) -> DataFrame:
    """Documents with the times each is taken.

    Adds size (words), source_size, target (words wanted of the source), copies
    and taken (size times copies); columns of ``docs`` with these names are
    replaced.  Null is a source of its own, null and empty texts have size 0
    and copies as any other.  Equal rows are taken equally often.  An empty
    table gives an empty result.
    """
    shared_root(docs.sparkSession)
    draw = F.xxhash64("doc_id", "text")
    # Sizes feed the targets and the choice of seeds: count words once.
    sizes = docs.select("source", word_count(F.col("text")).alias("size"), draw.alias("draw")).checkpoint()
    sources = with_targets(
        cycled_weights(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), weights),
        share,
        max_repeat,
    ).withColumn("rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0))
    sources = sources.drop("weight").checkpoint()
    small = sources.count() <= BROADCAST_SOURCES

    def of_source(rows: DataFrame, right: DataFrame) -> DataFrame:
        right = right.withColumnRenamed("source", "_mix_source")
        on = rows["source"].eqNullSafe(right["_mix_source"])
        return rows.join(F.broadcast(right) if small else right, on, "left").drop("_mix_source")

    # The words each seed would take, summed per source on the map side.
    fraction = F.col("rate") - F.floor("rate")
    extra = [
        F.sum(F.when(_drawn(F.col("draw"), F.lit(j), fraction), F.col("size")).otherwise(0)).alias(f"s{j}")
        for j in range(seeds)
    ]
    sums = of_source(sizes, sources).groupBy("source").agg(F.first("source_size").alias("source_size"), F.first("rate").alias("rate"), *extra)
    misses = F.array(
        *[
            F.struct(F.abs(F.col(f"s{j}") - fraction * F.col("source_size")).alias("miss"), F.lit(j).alias("seed"))
            for j in range(seeds)
        ]
    )
    seed = sums.select("source", F.array_min(misses)["seed"].alias("_mix_seed"))
    chosen = of_source(sources, seed.checkpoint()).select(
        "source",
        F.struct("source_size", "target", "rate", F.col("_mix_seed").alias("seed")).alias("_mix"),
    )
    rate = F.col("_mix.rate")
    copies = F.floor(rate) + _drawn(draw, F.col("_mix.seed"), rate - F.floor(rate)).cast("long")
    return (
        of_source(docs, chosen)
        .withColumns(
            {
                "size": word_count(F.col("text")),
                "source_size": F.col("_mix.source_size"),
                "target": F.col("_mix.target"),
                "copies": copies,
            }
        )
        .withColumn("taken", F.col("size") * F.col("copies"))
        .drop("_mix")
    )


def emit_copies(mixed: DataFrame) -> DataFrame:
    """One row for each copy that the mix takes, numbered from 1 in ``copy``."""
    return mixed.where(F.col("copies") > 0).withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its size, its source's size and target, and the words that the mix takes of it."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "source")
    return mix(docs).select("doc_id", "size", "source_size", "target", "taken", "copies")
