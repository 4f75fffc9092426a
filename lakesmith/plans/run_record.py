"""Runs of several steps that go on where an earlier attempt stopped."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from lakesmith.sources.tables import read_saved


def finished_steps(spark: SparkSession, path: str) -> list[str]:
    """The steps that the record at ``path`` lists, in the order in which they ended."""
    saved = read_saved(spark, path)
    return [] if saved is None else [r["step"] for r in saved.orderBy("finished_at").collect()]


def run_steps(spark: SparkSession, path: str, steps: Sequence[tuple[str, Callable[[], object]]]) -> None:
    """Do the named steps in order and list each in the record at ``path`` once it has ended.

    Listed steps are skipped, so calling this again after a failure goes on with the
    step that failed.  That step starts anew: it must replace what it left behind,
    and read what earlier steps saved, not what they returned."""
    done = set(finished_steps(spark, path))
    for name, step in steps:
        if name not in done:
            step()
            entry = spark.range(1).select(F.lit(name).alias("step"), F.current_timestamp().alias("finished_at"))
            entry.coalesce(1).write.mode("append").parquet(path)
