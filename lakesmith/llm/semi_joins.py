"""Keep large rows out of a shuffle when few of them have a partner."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Parts that keys are hashed to; as many rows of one integer are broadcast at most.
PARTS = 1 << 20


def might_match(rows: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """The rows whose ``column`` is in ``keys``, and a few others.

    The hashed parts that hold any key are broadcast, a table of ``PARTS`` short
    rows at most, so that rows of other parts are dropped where they are read.
    """
    part = F.pmod(F.xxhash64(column), F.lit(PARTS)).cast("int").alias("_part")
    parts = keys.select(part).distinct()
    return rows.withColumn("_part", part).join(F.broadcast(parts), "_part", "left_semi").drop("_part")


def with_partner(rows: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """The rows whose ``column`` is in ``keys``, once per key row there.

    Only rows that might match are shuffled for the exact join.  With very many
    keys every part holds some, and this becomes a plain join.
    """
    return might_match(rows, keys, column).join(keys.select(column), column)
