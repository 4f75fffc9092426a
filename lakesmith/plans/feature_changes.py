"""Keep the feature table current as snapshots land, without building it anew.

A new snapshot arrives after all others, so its readings replace those stored for
the same entity and date.  They change the features of their own rows and of up
to seven later ones of the same entity.  Only entities with such readings are
worked on; the rest of the table is carried over, but for the global rank, which
every new amount can move.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakesmith.functions.dates import iso_date
from lakesmith.functions.numeric import valid_amount
from lakesmith.operators.dedup import latest_per_key
from lakesmith.operators.ordinal import rank_descending
from lakesmith.plans.features import FEATURE_STORE_SQL, MOVING_ROWS, base_rows, with_row_features
from lakesmith.plans.readings import readings
from lakesmith.sources.sinks import read_current, replace_parquet
from lakesmith.sources.tables import ARRIVAL
from lakesmith.workspace import run_folder, shared_root

FEATURES = ("id", "data", "valor", "media_movel_7d", "rank_valor", "lag_1d", "lag_7d")
KEY = ["id", "data"]


def _ranked(rows: DataFrame) -> DataFrame:
    return rank_descending(rows, "valor", "rank_valor").select(*FEATURES)


def start_feature_table(feed: DataFrame, path: str) -> str:
    """Save the features of all readings in ``feed`` at ``path``.

    The first reading of each entity is stored as well, since later updates need its
    amount; ``feature_rows`` leaves it out."""
    shared_root(feed.sparkSession)
    return replace_parquet(_ranked(with_row_features(base_rows(feed)).checkpoint()), path)


def feature_rows(stored: DataFrame) -> DataFrame:
    """The feature table proper: readings with one before them."""
    return stored.where(F.col("lag_1d").isNotNull())


def _with_recent(base: DataFrame) -> DataFrame:
    """Features with the amounts that they rest on besides the row's own."""
    earlier = Window.partitionBy("id").orderBy("data").rowsBetween(-MOVING_ROWS, -1)
    return with_row_features(base).withColumn("recent", F.collect_list("valor").over(earlier))


def update_feature_table(snapshot: DataFrame, path: str) -> DataFrame:
    """Bring the features saved at ``path`` up to date with a snapshot newer than
    all before, and return the rows it changed.

    ``change`` is 'insert', 'update' or 'delete'; deleted rows have no features.
    A row whose rank alone moved is updated in the table, but is no change."""
    shared_root(snapshot.sparkSession)
    stored = read_current(snapshot.sparkSession, path)
    scoped = snapshot.where((F.col("id") >= 1) & F.col("data").isNotNull()).select(*KEY, "valor", *ARRIVAL)
    arrived = (
        latest_per_key(scoped, KEY, [F.col(c) for c in ARRIVAL])
        .select("id", iso_date(F.col("data")).alias("data"), F.when(valid_amount(F.col("valor")), F.col("valor")).alias("arrived"))
        .join(stored.select(*KEY, "valor"), KEY, "left")
        .where(~F.col("arrived").eqNullSafe(F.col("valor")))
        .select(*KEY, "arrived")
        .checkpoint()
    )
    touched = arrived.select("id").distinct()
    old = stored.join(touched, "id", "left_semi").select(*KEY, "valor")
    valid = arrived.where("arrived IS NOT NULL").withColumnRenamed("arrived", "valor")
    new = old.join(arrived, KEY, "left_anti").unionByName(valid)
    after = _with_recent(new).checkpoint()
    untouched = stored.join(touched, "id", "left_anti").drop("rank_valor")
    current = _ranked(untouched.unionByName(after.drop("recent")))
    folder = replace_parquet(current, path)

    before = feature_rows(_with_recent(old)).select(*KEY, F.struct("valor", "recent").alias("before"))
    now = feature_rows(after).select(*KEY, F.struct("valor", "recent").alias("after"))
    change = F.when(F.col("before").isNull(), "insert").when(F.col("after").isNull(), "delete").otherwise("update")
    changed = (
        before.join(now, KEY, "full")
        .where(~F.col("before").eqNullSafe(F.col("after")))
        .select(*KEY, change.alias("change"))
    )
    rows = feature_rows(snapshot.sparkSession.read.parquet(folder))
    return changed.join(rows, KEY, "left").select(*KEY, "change", *[c for c in FEATURES if c not in KEY])


def feature_store_changes(spark: SparkSession, root: str) -> DataFrame:
    """The feature rows that the newest snapshot changed, for models to score again."""
    feed, path = readings(spark, root), run_folder(spark, "features")
    newest = feed.agg(F.max(F.struct("landed_at", "file_name")).alias("s")).first()["s"]
    in_newest = F.col("file_name") == F.lit(newest and newest["file_name"])
    start_feature_table(feed.where(~F.coalesce(in_newest, F.lit(False))), path)
    return update_feature_table(feed.where(in_newest), path)


# DuckDB statement of the same result, used by the tests ------------------------

_RECENT_SQL = """
SELECT id, CAST(data AS DATE) AS data, valor, list(valor) OVER (PARTITION BY id ORDER BY data ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS recent
FROM (SELECT id, data, arg_max({'v': valor}, {'t': landed_at, 'f': file_name, 'p': position}).v AS valor
      FROM reading_log WHERE id >= 1 AND data IS NOT NULL GROUP BY ALL)
WHERE valor >= 0 AND NOT isnan(valor)
"""

FEATURE_STORE_CHANGES_SQL = f"""
WITH earlier_log AS (
  SELECT * FROM reading_log
  WHERE file_name <> (SELECT arg_max(file_name, {{'t': landed_at, 'f': file_name}}) FROM reading_log)),
before AS (SELECT * FROM ({_RECENT_SQL.replace("reading_log", "earlier_log")}) WHERE len(recent) > 0),
after AS (SELECT * FROM ({_RECENT_SQL}) WHERE len(recent) > 0),
changed AS (
  SELECT id, data, CASE WHEN before.valor IS NULL THEN 'insert' WHEN after.valor IS NULL THEN 'delete' ELSE 'update' END AS change
  FROM before FULL JOIN after USING (id, data)
  WHERE before.valor IS DISTINCT FROM after.valor OR before.recent IS DISTINCT FROM after.recent)
SELECT id, data, change, valor, media_movel_7d, rank_valor, lag_1d, lag_7d
FROM changed LEFT JOIN ({FEATURE_STORE_SQL}) USING (id, data)
"""
