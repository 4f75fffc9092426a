"""Drift of the reading amounts, from profiles saved per snapshot.

A profile holds the count, sum and range of a snapshot's amounts and a quantile
sketch of them.  Profiles merge, so a month or all months so far are described
without reading old snapshots again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakesmith.functions.numeric import nan_to_null
from lakesmith.operators.profile import QUARTILES
from lakesmith.plans.readings import readings
from lakesmith.sources.tables import read_saved
from lakesmith.workspace import run_folder

#: Size of the sketches: quartiles are off by about 0.3% of the ranks.
SKETCH_SIZE = 1000


def snapshot_profiles(feed: DataFrame) -> DataFrame:
    """Per snapshot with amounts: file_name, landed_at, registros, total, minimo,
    maximo and the sketch of its amounts.  Repeated deliveries of a record count once."""
    amounts = feed.select("file_name", "position", "landed_at", nan_to_null(F.col("valor")).alias("valor"))
    return (
        amounts.where("valor IS NOT NULL")
        .distinct()
        .groupBy("file_name", "landed_at")
        .agg(
            F.count("valor").alias("registros"),
            F.sum("valor").alias("total"),
            F.min("valor").alias("minimo"),
            F.max("valor").alias("maximo"),
            F.kll_sketch_agg_double("valor", SKETCH_SIZE).alias("sketch"),
        )
    )


def save_profiles(feed: DataFrame, path: str) -> DataFrame:
    """Add the profiles of the snapshots in ``feed`` that the table at ``path``
    lacks, and return all of it."""
    saved = read_saved(feed.sparkSession, path)
    new = feed if saved is None else feed.join(saved.select("file_name"), "file_name", "left_anti")
    snapshot_profiles(new).write.mode("append").parquet(path)
    return feed.sparkSession.read.parquet(path)


def _merged() -> dict[str, Column]:
    return {
        "registros": F.sum("registros"),
        "total": F.sum("total"),
        "minimo": F.min("minimo"),
        "maximo": F.max("maximo"),
        "sketch": F.kll_merge_agg_double("sketch", SKETCH_SIZE),
    }


def profile_trend(profiles: DataFrame) -> DataFrame:
    """Per landing month two profiles: of its own amounts ('mes') and of all
    amounts up to its end ('acumulado')."""
    months = profiles.groupBy(F.trunc("landed_at", "month").alias("mes")).agg(*[c.alias(n) for n, c in _merged().items()])
    # one row a month, so a single window over all of them stays small
    so_far = Window.partitionBy(F.lit(0)).orderBy("mes").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = months.select("mes", *[c.over(so_far).alias(n) for n, c in _merged().items()])
    both = months.withColumn("periodo", F.lit("mes")).unionByName(running.withColumn("periodo", F.lit("acumulado")))
    quartiles = [F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(f"p{q * 100:.0f}") for q in QUARTILES]
    return both.select(
        "mes", "periodo", "registros", (F.col("total") / F.col("registros")).alias("media"), "minimo", "maximo", *quartiles
    )


def reading_profile_trend(spark: SparkSession, root: str) -> DataFrame:
    """How the distribution of the amounts drifts by landing month and since the start."""
    return profile_trend(save_profiles(readings(spark, root), run_folder(spark, "profiles")))
