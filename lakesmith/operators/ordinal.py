"""Exact order statistics without a single-partition window.

``value_positions`` gives, for every distinct value, how many rows sort before
it.  Global ranks and exact quartiles both follow from it.  The distinct values
are range-partitioned, so each range is sorted in its own task; the totals of
the ranges are a few numbers collected to the driver and turned into offsets.
Hot values collapse in the map-side count before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakesmith.functions.numeric import nan_to_null
from lakesmith.workspace import shared_root

MIN_BUCKETS = 64
MAX_BUCKETS = 4096
_NO_GROUP = "_all"


def default_buckets(parallelism: int) -> int:
    """Ranges of values: four per core of the cluster, between 64 and 4096, so
    that every core sorts a share of the distinct values."""
    return max(MIN_BUCKETS, min(MAX_BUCKETS, 4 * parallelism))


def _group_col(group: str | None) -> Column:
    return F.col(group) if group else F.lit(_NO_GROUP)


def value_positions(
    df: DataFrame,
    value: str,
    group: str | None = None,
    descending: bool = False,
    buckets: int | None = None,
    ranks: dict[str, list[int]] | None = None,
) -> tuple[DataFrame, dict[str, int]]:
    """Distinct non-null values with ``rows`` and ``before`` (rows ordered before).

    Returns the DataFrame (``_group``, value, rows, before) and the number of
    non-null rows per group.  ``group`` must have few distinct values (for
    example the column names of a profile).  With ``ranks``, only ranges that
    hold one of these places are returned.
    """
    shared_root(df.sparkSession)
    buckets = buckets or default_buckets(df.sparkSession.sparkContext.defaultParallelism)
    # The numbers of the partitions are saved with the rows, so that totals and
    # result see the same ranges.
    counts = (
        df.where(F.col(value).isNotNull())
        .groupBy(_group_col(group).alias("_group"), F.col(value))
        .agg(F.count(F.lit(1)).alias("rows"))
        .repartitionByRange(buckets, "_group", value)
        .withColumn("_bucket", F.spark_partition_id())
        .checkpoint()
    )
    per_group: dict[str, dict[int, int]] = {}
    for r in counts.groupBy("_group", "_bucket").agg(F.sum("rows").alias("n")).collect():
        per_group.setdefault(r["_group"], {})[r["_bucket"]] = r["n"]
    if not per_group:
        return counts.drop("_bucket").withColumn("before", F.lit(0).cast("long")), {}
    offsets: dict[str, dict[int, int]] = {}
    for g, sizes in per_group.items():
        before = 0
        for b in sorted(sizes, reverse=descending):
            offsets.setdefault(g, {})[b] = before
            before += sizes[b]
    if ranks is not None:
        wanted = []
        for g, rs in ranks.items():
            for b, before in offsets.get(g, {}).items():
                if any(before < r <= before + per_group[g][b] for r in rs):
                    wanted.append((g, b))
        keep = F.lit(False)
        for g, b in sorted(set(wanted)):
            keep = keep | ((F.col("_group") == g) & (F.col("_bucket") == b))
        counts = counts.where(keep)
    starts = [(g, b, before) for g, of_group in offsets.items() for b, before in of_group.items()]
    starts = df.sparkSession.createDataFrame(starts, "_group string, _bucket int, _start long")
    counts = counts.join(F.broadcast(starts), ["_group", "_bucket"])
    ordering = F.col(value).desc() if descending else F.col(value).asc()
    in_bucket = Window.partitionBy("_group", "_bucket").orderBy(ordering)
    earlier = F.sum("rows").over(in_bucket.rowsBetween(Window.unboundedPreceding, -1))
    positioned = counts.withColumn(
        "before", (F.col("_start") + F.coalesce(earlier, F.lit(0))).cast("long")
    ).drop("_bucket", "_start")
    return positioned, {g: sum(sizes.values()) for g, sizes in per_group.items()}


def rank_descending(df: DataFrame, value: str, out: str, **kwargs) -> DataFrame:
    """Add ``out`` = 1 + number of rows with a strictly greater value.

    NaN counts as NULL; NULL values rank after all others, at 1 + the number of
    non-null rows.  Equal values share a rank and leave gaps, like SQL RANK().
    """
    base = df.withColumn("_rank_value", nan_to_null(F.col(value)))
    positions, totals = value_positions(
        base.select("_rank_value"), "_rank_value", descending=True, **kwargs
    )
    non_null = totals.get(_NO_GROUP, 0)
    ranks = positions.select("_rank_value", (F.col("before") + 1).alias("_rank"))
    return (
        base.join(ranks, "_rank_value", "left")
        .withColumn(out, F.coalesce(F.col("_rank"), F.lit(non_null + 1)).cast("long"))
        .drop("_rank", "_rank_value")
    )
