"""Offline features per entity and date: moving average, lags and global rank.

Base rows are one per (entity, date): the latest arrival for that pair, kept
when its amount is valid.  At this grain an entity has at most one row per
calendar day, so a window partitioned by entity is bounded by the calendar
even for the hottest entity.  The moving average and both lags share one
window, hence one shuffle and one sort.  Rank is global and uses the bucketed
ranking operator instead of a single-partition window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakesmith.functions.dates import iso_date
from lakesmith.functions.numeric import valid_amount
from lakesmith.operators.dedup import latest_per_key
from lakesmith.operators.ordinal import rank_descending
from lakesmith.plans.readings import readings
from lakesmith.sources.sinks import replace_parquet
from lakesmith.sources.tables import ARRIVAL
from lakesmith.workspace import shared_root

MOVING_ROWS = 7
TOP_ENTITIES = 10


def base_rows(feed: DataFrame) -> DataFrame:
    """Per (id, data) with id >= 1 and a date: the latest arrival, kept when
    its amount is valid.  Columns id, data (date), valor."""
    scoped = feed.where((F.col("id") >= 1) & F.col("data").isNotNull()).select("id", "data", "valor", *ARRIVAL)
    latest = latest_per_key(scoped, ["id", "data"], [F.col(c) for c in ARRIVAL])
    return latest.where(valid_amount(F.col("valor"))).select("id", iso_date(F.col("data")).alias("data"), "valor")


def with_row_features(base: DataFrame) -> DataFrame:
    """Add media_movel_7d (this and up to 6 earlier rows), lag_1d and lag_7d,
    counting rows of the same id in date order, not calendar days."""
    by_id = Window.partitionBy("id").orderBy("data")
    return base.select(
        "id",
        "data",
        "valor",
        F.avg("valor").over(by_id.rowsBetween(-(MOVING_ROWS - 1), 0)).alias("media_movel_7d"),
        F.lag("valor", 1).over(by_id).alias("lag_1d"),
        F.lag("valor", MOVING_ROWS).over(by_id).alias("lag_7d"),
    )


def features(feed: DataFrame) -> DataFrame:
    """Feature rows: features computed on all base rows, then rows without a
    previous reading dropped."""
    shared_root(feed.sparkSession)
    # The rank reads the feature rows twice (value counts and the join back),
    # so they are materialised once in the shared checkpoint folder.
    rows = with_row_features(base_rows(feed)).checkpoint()
    ranked = rank_descending(rows, "valor", "rank_valor")
    return ranked.where(F.col("lag_1d").isNotNull()).select(
        "id", "data", "valor", "media_movel_7d", "rank_valor", "lag_1d", "lag_7d"
    )


def write_feature_store(feed: DataFrame, path: str) -> str:
    """Replace the feature table at ``path``."""
    return replace_parquet(features(feed), path)


def feature_store(spark: SparkSession, root: str) -> DataFrame:
    """The offline feature table per entity and date."""
    return features(readings(spark, root))


def reading_moving_average(spark: SparkSession, root: str) -> DataFrame:
    """Each base row with the mean amount of its last seven readings."""
    return with_row_features(base_rows(readings(spark, root))).select("id", "data", "valor", "media_movel_7d")


def reading_lags(spark: SparkSession, root: str) -> DataFrame:
    """Each base row with the amounts 1 and 7 readings earlier."""
    return with_row_features(base_rows(readings(spark, root))).select("id", "data", "valor", "lag_1d", "lag_7d")


def entity_summary(base: DataFrame) -> DataFrame:
    return base.groupBy("id").agg(
        F.count(F.lit(1)).cast("long").alias("readings"),
        F.min("data").alias("first_data"),
        F.max("data").alias("last_data"),
        F.sum("valor").alias("total"),
        F.avg("valor").alias("media"),
    )


def entity_reading_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per entity: readings, first and last date, total and mean amount."""
    return entity_summary(base_rows(readings(spark, root)))


def top_reading_entities(spark: SparkSession, root: str) -> DataFrame:
    """The ten entities with the largest total amount (ties by id)."""
    top = entity_summary(base_rows(readings(spark, root))).orderBy(F.col("total").desc(), F.col("id").asc()).limit(TOP_ENTITIES)
    w = Window.orderBy(F.col("total").desc(), F.col("id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("posicao"), "id", "total")


# DuckDB statements of the same results, used by the tests ---------------------

_BASE_SQL = """
SELECT id, CAST(data AS DATE) AS data, valor FROM (
  SELECT *, row_number() OVER (PARTITION BY id, data ORDER BY landed_at DESC, file_name DESC, position DESC) AS rn
  FROM reading_log WHERE id >= 1 AND data IS NOT NULL)
WHERE rn = 1 AND valor IS NOT NULL AND NOT isnan(valor) AND valor >= 0
"""

_ROW_FEATURES_SQL = f"""
SELECT id, data, valor,
       avg(valor) OVER (PARTITION BY id ORDER BY data ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS media_movel_7d,
       lag(valor, 1) OVER (PARTITION BY id ORDER BY data) AS lag_1d,
       lag(valor, 7) OVER (PARTITION BY id ORDER BY data) AS lag_7d,
       rank() OVER (ORDER BY valor DESC) AS rank_valor
FROM ({_BASE_SQL})
"""

FEATURE_STORE_SQL = f"""
SELECT id, data, valor, media_movel_7d, rank_valor, lag_1d, lag_7d FROM ({_ROW_FEATURES_SQL}) WHERE lag_1d IS NOT NULL
"""
READING_MOVING_AVERAGE_SQL = f"SELECT id, data, valor, media_movel_7d FROM ({_ROW_FEATURES_SQL})"
READING_LAGS_SQL = f"SELECT id, data, valor, lag_1d, lag_7d FROM ({_ROW_FEATURES_SQL})"
ENTITY_READING_SUMMARY_SQL = f"""
SELECT id, count(*) AS readings, min(data) AS first_data, max(data) AS last_data, sum(valor) AS total, avg(valor) AS media
FROM ({_BASE_SQL}) GROUP BY id
"""
TOP_READING_ENTITIES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total DESC, id) AS INTEGER) AS posicao, id, total FROM (
  SELECT id, sum(valor) AS total FROM ({_BASE_SQL}) GROUP BY id ORDER BY total DESC, id LIMIT 10)
"""
