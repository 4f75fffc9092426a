"""Column profiles: count, mean, sample standard deviation, min, quartiles, max.

Counts and moments come from one global aggregate (no shuffle).  Exact
quartiles use ``value_positions``: the needed order statistics are located
by bucket and only those few values reach the driver, where they are
interpolated linearly at position (count - 1) * q, as NumPy does.  The
approximate profile takes quartiles from ``percentile_approx`` in the same
single aggregate, for tables too large for an exact pass.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakesmith.operators.ordinal import value_positions

QUARTILES = (0.25, 0.5, 0.75)

PROFILE_SCHEMA = T.StructType(
    [
        T.StructField("column_name", T.StringType()),
        T.StructField("count", T.LongType()),
        T.StructField("mean", T.DoubleType()),
        T.StructField("std", T.DoubleType()),
        T.StructField("min", T.DoubleType()),
        T.StructField("p25", T.DoubleType()),
        T.StructField("p50", T.DoubleType()),
        T.StructField("p75", T.DoubleType()),
        T.StructField("max", T.DoubleType()),
        T.StructField("n_rows", T.LongType()),
        T.StructField("n_columns", T.LongType()),
    ]
)


def numeric_view(df: DataFrame) -> dict[str, Column]:
    """Each column as a double: dates as days since 1970-01-01."""
    out = {}
    for field in df.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, T.DateType):
            c = F.unix_date(c)
        elif isinstance(field.dataType, T.TimestampType | T.TimestampNTZType):
            c = F.unix_micros(c.cast("timestamp"))
        out[field.name] = c.cast("double")
    return out


def _lerp(a: float, b: float, t: float) -> float:
    diff = b - a
    return b - diff * (1 - t) if t >= 0.5 else a + diff * t


def _moments(df: DataFrame, columns: Mapping[str, Column], approx_accuracy: int | None):
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for i, c in enumerate(columns.values()):
        aggs += [
            F.count(c).alias(f"n{i}"),
            F.avg(c).alias(f"mean{i}"),
            F.stddev_samp(c).alias(f"std{i}"),
            F.min(c).alias(f"min{i}"),
            F.max(c).alias(f"max{i}"),
        ]
        if approx_accuracy:
            aggs.append(F.percentile_approx(c, list(QUARTILES), approx_accuracy).alias(f"q{i}"))
    return df.agg(*aggs).first()


def _exact_quartiles(df: DataFrame, columns: Mapping[str, Column], counts: dict[str, int]):
    long = df.select(
        F.inline(F.array(*[F.struct(F.lit(n).alias("column_name"), c.alias("x")) for n, c in columns.items()]))
    )
    wanted: dict[tuple[str, int], float | None] = {}
    for name in columns:
        n = counts.get(name, 0)
        for q in QUARTILES:
            if n:
                lo = math.floor((n - 1) * q)
                wanted[(name, lo + 1)] = None
                wanted[(name, min(lo + 2, n))] = None
    if not wanted:
        return {}
    ranks: dict[str, list[int]] = {}
    for name, rank in wanted:
        ranks.setdefault(name, []).append(rank)
    positions, _ = value_positions(long, "x", group="column_name", ranks=ranks)
    cond = F.lit(False)
    for name, rank in wanted:
        cond = cond | (
            (F.col("_group") == name) & (F.col("before") < rank) & (F.col("before") + F.col("rows") >= rank)
        )
    hits = positions.where(cond).select("_group", "x", "before", "rows").collect()
    for h in hits:
        for name, rank in wanted:
            if h["_group"] == name and h["before"] < rank <= h["before"] + h["rows"]:
                wanted[(name, rank)] = h["x"]
    out = {}
    for name in columns:
        n = counts.get(name, 0)
        if not n:
            continue
        qs = []
        for q in QUARTILES:
            pos = (n - 1) * q
            lo = math.floor(pos)
            a = wanted[(name, lo + 1)]
            b = wanted[(name, min(lo + 2, n))]
            qs.append(_lerp(a, b, pos - lo))
        out[name] = qs
    return out


def profile(df: DataFrame, exact: bool = True, approx_accuracy: int = 10000) -> DataFrame:
    """One row per column of ``df`` with count, mean, std, min, p25, p50, p75,
    max, n_rows and n_columns.  Statistics skip NULLs; all but count are NULL
    for a column without values, and std is NULL below two values."""
    spark = df.sparkSession
    columns = numeric_view(df)
    cached = exact and not df.is_cached
    if cached:
        df = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        m = _moments(df, columns, None if exact else approx_accuracy)
        counts = {name: m[f"n{i}"] for i, name in enumerate(columns)}
        quartiles = _exact_quartiles(df, columns, counts) if exact else {}
    finally:
        if cached:
            df.unpersist()
    rows = []
    for i, name in enumerate(columns):
        n = m[f"n{i}"]
        if exact:
            qs = quartiles.get(name, [None, None, None])
        else:
            qs = m[f"q{i}"] or [None, None, None]
        rows.append(
            (
                name,
                n,
                m[f"mean{i}"],
                m[f"std{i}"],
                m[f"min{i}"],
                *[None if v is None else float(v) for v in qs],
                m[f"max{i}"],
                m["n_rows"],
                len(columns),
            )
        )
    return spark.createDataFrame(rows, PROFILE_SCHEMA)
