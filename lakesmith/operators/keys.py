"""Surrogate keys for the labels of dimension tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakesmith.operators.ordinal import value_positions


def surrogate_keys(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Number the distinct non-null labels of each column 1, 2, 3 and so on in code
    point order: column_name, label and key.

    All columns are numbered together in one pass over ``df``.  The labels are
    sorted in ranges, each in a task of its own, so a dimension may hold more
    labels than one machine can sort."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("label")) for c in columns])
    labels = df.select(F.inline(pairs)).distinct()
    # every label is there once, so the rows before it are the labels before it
    positions, _ = value_positions(labels, "label", group="column_name")
    return positions.select(F.col("_group").alias("column_name"), "label", (F.col("before") + 1).alias("key"))
