"""Keep-one-per-key operators and per-key numbering.

Top-1 per key is an aggregate (``max_by`` / ``min_by`` over a struct of the
ordering columns), not a window: Spark combines each key on the map side before
the shuffle, so a key that holds a large share of all rows costs one row per
map task instead of one giant sorted partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _pick(df: DataFrame, keys: Sequence[str], order: Sequence[Column], newest: bool) -> DataFrame:
    row = F.struct(*[F.col(c) for c in df.columns])
    rank = F.struct(*order)
    agg = F.max_by(row, rank) if newest else F.min_by(row, rank)
    return df.groupBy(*keys).agg(agg.alias("_row")).select("_row.*")


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the row whose ordering tuple is greatest.

    Rows equal in the ordering tuple must be identical (repeated deliveries),
    so which of them wins does not matter.  A NULL key forms one group.
    """
    return _pick(df, keys, order, newest=True)


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the row whose ordering tuple is smallest."""
    return _pick(df, keys, order, newest=False)


def newest_first_order(date_col: str, arrival: Sequence[str]) -> list[Column]:
    """Ordering tuple for keep-newest: date text (NULL last), then latest arrival."""
    return [F.col(date_col).isNotNull(), F.col(date_col)] + [F.col(c) for c in arrival]


EXPANSION_CHUNK = 4096


def number_newest_first(
    df: DataFrame,
    key: str,
    lead: str,
    arrival: Sequence[str],
    record: Sequence[str],
    out: str = "version",
    chunk: int = EXPANSION_CHUNK,
) -> DataFrame:
    """Number the rows of each key 1, 2, ... by ``lead`` descending (NULL last),
    then by the arrival columns descending; repeated deliveries of a record
    (rows equal in ``record``) get consecutive numbers.

    A window partitioned by the key would sort a hot key's rows in one task.
    Instead repeated deliveries collapse into one record with a count, records
    are numbered inside (key, lead, first arrival column) cells, which hold
    one snapshot's records of one key and date.  Each cell is offset by the
    rows of its key on earlier-sorting dates (a window per key over one row
    per date) plus the rows of its key and date in later snapshots (a window
    per key and date over its snapshot cells).  Each record then expands to its consecutive numbers in bounded
    chunks spread over tasks.
    """
    first_arrival, rest = arrival[0], list(arrival[1:])
    # copies are equal in every column, so grouping by all of them keeps the
    # groups of ``record`` and lets a hash aggregate combine them map-side
    records = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    cell = {key: "k", lead: "l", first_arrival: "a"}
    others = [c for c in df.columns if c not in cell]
    # the cell holds its three columns, so the rows carry them only once
    records = records.select(F.struct(*[F.col(c).alias(name) for c, name in cell.items()]).alias("_cell"), *others, "_copies")
    cells = records.groupBy("_cell").agg(F.sum("_copies").alias("_cell_rows"))
    earlier = Window.unboundedPreceding
    # rows of the key on earlier-sorting dates: a window per key over one row
    # per (key, date), bounded by the calendar
    days = cells.groupBy(F.col("_cell.k").alias("_k"), F.col("_cell.l").alias("_l")).agg(F.sum("_cell_rows").alias("_day_rows"))
    by_key = Window.partitionBy("_k").orderBy(F.col("_l").desc_nulls_last())
    days = days.select("_k", "_l", F.coalesce(F.sum("_day_rows").over(by_key.rowsBetween(earlier, -1)), F.lit(0)).alias("_day_before"))
    # rows of the same key and date in later-landed snapshots
    by_day = Window.partitionBy(F.col("_cell.k"), F.col("_cell.l")).orderBy(F.col("_cell.a").desc())
    cells = cells.select(
        "_cell",
        F.coalesce(F.sum("_cell_rows").over(by_day.rowsBetween(earlier, -1)), F.lit(0)).alias("_in_day_before"),
    )
    cells = cells.join(
        days, F.col("_cell.k").eqNullSafe(F.col("_k")) & F.col("_cell.l").eqNullSafe(F.col("_l"))
    ).select("_cell", (F.col("_day_before") + F.col("_in_day_before")).alias("_cell_before"))
    in_cell = Window.partitionBy("_cell").orderBy(*[F.col(c).desc() for c in rest])
    numbered = records.withColumn(
        "_before", F.coalesce(F.sum("_copies").over(in_cell.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    )
    starts = numbered.join(cells, "_cell").select(
        *[F.col(f"_cell.{cell[c]}").alias(c) if c in cell else c for c in df.columns],
        "_copies",
        (F.col("_cell_before") + F.col("_before") + 1).cast("long").alias("_start"),
    )
    pieces = starts.select(
        *df.columns,
        "_copies",
        "_start",
        F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("_copies") - 1) / chunk).cast("long"))).alias("_chunk"),
    )
    # one shuffle by (record, chunk) spreads the chunks of a heavily repeated
    # record over tasks; splitting the rows instead would compute the windows
    # above twice
    spread = pieces.repartition(*[F.col(c) for c in record], F.col("_chunk"))
    low = F.col("_start") + F.col("_chunk") * chunk
    high = F.least(low + chunk - 1, F.col("_start") + F.col("_copies") - 1)
    return spread.select(*df.columns, F.explode(F.sequence(low, high)).alias(out))
