"""Mart layer: star schema, dashboard and report queries over the trusted readings.

The fact table is the trusted grain (one row per entity) with the date typed;
the date dimension holds one row per observed date with its calendar parts.
Serving joins the fact to the dimension.  The dimension is tiny next to the
fact (one row per calendar day), and adaptive execution turns the join into a
broadcast hash join when the measured dimension is under the broadcast
threshold, falling back to a sort-merge join otherwise.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakesmith.functions.dates import iso_date, weekday_sunday0
from lakesmith.operators.profile import profile
from lakesmith.plans.readings import readings, trusted_candidates, trusted_valid
from lakesmith.sources.sinks import replace_table
from lakesmith.workspace import run_folder

FACT_TABLE = "fato_principal"
DATE_TABLE = "dim_tempo"
TRUSTED_TABLE = "trusted"
PREVIEW_ROWS = 1000


def fact_table(valid_trusted: DataFrame) -> DataFrame:
    """Fact rows: id, valor and the date typed; no surrogate keys."""
    return valid_trusted.select(
        F.col("id").cast("long").alias("id"), F.col("valor").cast("double").alias("valor"), iso_date(F.col("data")).alias("data")
    )


def date_dimension(fact: DataFrame) -> DataFrame:
    """One row per date present in the fact, with year, month, quarter and
    weekday (Sunday 0)."""
    d = F.col("data")
    return (
        fact.select("data")
        .where(d.isNotNull())
        .distinct()
        .select(
            d,
            F.year(d).cast("long").alias("ano"),
            F.month(d).cast("long").alias("mes"),
            F.quarter(d).cast("long").alias("trimestre"),
            weekday_sunday0(d).alias("dia_semana"),
        )
    )


def star_rows(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Each fact row with the year, month and quarter of its date; facts
    without a matching date keep NULL parts."""
    return fact.join(dim.select("data", "ano", "mes", "trimestre"), "data", "left").select(
        "id", "valor", "data", "ano", "mes", "trimestre"
    )


def select_years(rows: DataFrame, years: Iterable[int] | None) -> DataFrame:
    """Rows of the chosen years; all non-null years by default, none for an
    empty choice.  A NULL year is never selected."""
    if years is None:
        return rows.where(F.col("ano").isNotNull())
    return rows.where(F.col("ano").isin(list(years)))


def kpis(rows: DataFrame) -> DataFrame:
    """One row: total (0 when empty), media (NULL when empty), registros."""
    return rows.agg(
        F.coalesce(F.sum("valor"), F.lit(0.0)).alias("total"),
        F.avg("valor").alias("media"),
        F.count(F.lit(1)).cast("long").alias("registros"),
    )


def daily_series(rows: DataFrame) -> DataFrame:
    """Total amount per date present, in date order, without gap filling."""
    return (
        rows.where(F.col("data").isNotNull())
        .groupBy("data")
        .agg(F.sum("valor").alias("valor"))
        .orderBy("data")
    )


def describe_tables(spark: SparkSession, names: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Column names and Spark types of catalog tables; tables that do not
    exist are skipped and returned in the second element."""
    rows, missing = [], []
    for name in names:
        if not spark.catalog.tableExists(name):
            missing.append(name)
            continue
        for pos, field in enumerate(spark.table(name).schema.fields, start=1):
            rows.append((name, pos, field.name, field.dataType.simpleString()))
    schema = T.StructType(
        [
            T.StructField("table_name", T.StringType()),
            T.StructField("position", T.IntegerType()),
            T.StructField("column_name", T.StringType()),
            T.StructField("column_type", T.StringType()),
        ]
    )
    return spark.createDataFrame(rows, schema), missing


STAR_TABLES = (TRUSTED_TABLE, FACT_TABLE, DATE_TABLE)


def build_star_schema(feed: DataFrame, folder: str, names: Sequence[str] = STAR_TABLES) -> dict[str, str]:
    """Create or replace the trusted, fact and date tables in the catalog, or
    those of them in ``names``, each stored as Parquet below ``folder``.  The
    fact comes from the written trusted table, the dimension from the fact."""
    spark = feed.sparkSession
    builders = {
        TRUSTED_TABLE: lambda: trusted_valid(trusted_candidates(feed)),
        FACT_TABLE: lambda: fact_table(spark.table(TRUSTED_TABLE)),
        DATE_TABLE: lambda: date_dimension(spark.table(FACT_TABLE)),
    }
    return {name: replace_table(build(), name, f"{folder}/{name}") for name, build in builders.items() if name in names}


def run_mart(feed: DataFrame, folder: str) -> DataFrame:
    """The mart job: star schema and feature table below ``folder``, then
    the data dictionary of the catalog tables."""
    from lakesmith.plans.features import write_feature_store

    build_star_schema(feed, folder)
    write_feature_store(feed, f"{folder}/features")
    described, _ = describe_tables(feed.sparkSession, STAR_TABLES)
    return described


# Queries ---------------------------------------------------------------------


def fact(spark: SparkSession, root: str) -> DataFrame:
    return fact_table(trusted_valid(trusted_candidates(readings(spark, root))))


def mart_fact(spark: SparkSession, root: str) -> DataFrame:
    """Fact table of the star schema from the valid trusted readings."""
    return fact(spark, root)


def mart_date_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Date dimension: one row per observed fact date with calendar parts."""
    return date_dimension(fact(spark, root))


def data_dictionary(spark: SparkSession, root: str) -> DataFrame:
    """Describe the columns of the mart tables, building those that the catalog lacks."""
    described, missing = describe_tables(spark, STAR_TABLES)
    if missing:
        build_star_schema(readings(spark, root), run_folder(spark, "mart"), missing)
        described, _ = describe_tables(spark, STAR_TABLES)
    return described


def dashboard_rows(spark: SparkSession, root: str) -> DataFrame:
    """Dashboard base rows: facts with the year, month and quarter of their date."""
    f = fact(spark, root)
    return star_rows(f, date_dimension(f))


def dashboard_year_choices(spark: SparkSession, root: str) -> DataFrame:
    """Distinct non-null years of the dashboard rows, ascending."""
    rows = dashboard_rows(spark, root)
    return rows.select("ano").where(F.col("ano").isNotNull()).distinct().orderBy("ano")


def dashboard_kpis(spark: SparkSession, root: str, years: Iterable[int] | None = None) -> DataFrame:
    """Total, mean and count of the dashboard rows of the chosen years."""
    return kpis(select_years(dashboard_rows(spark, root), years))


def dashboard_daily_series(spark: SparkSession, root: str, years: Iterable[int] | None = None) -> DataFrame:
    """Daily total amount of the chosen years, in date order."""
    return daily_series(select_years(dashboard_rows(spark, root), years))


def report_profile(spark: SparkSession, root: str) -> DataFrame:
    """Exact profile of every fact column over the whole fact table."""
    return profile(fact(spark, root), exact=True)


def approx_report_profile(spark: SparkSession, root: str) -> DataFrame:
    """Profile of the fact columns with approximate quartiles."""
    return profile(fact(spark, root), exact=False)


def report_daily_series(spark: SparkSession, root: str) -> DataFrame:
    """Daily total amount over the whole fact table, in date order."""
    return daily_series(fact(spark, root))


def fact_sample_rows(spark: SparkSession, root: str) -> DataFrame:
    """A quick preview: at most 1,000 fact rows, any of them."""
    return fact(spark, root).limit(PREVIEW_ROWS)


def quarterly_reading_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Total, mean and count of trusted readings per year and quarter."""
    return (
        dashboard_rows(spark, root)
        .groupBy("ano", "trimestre")
        .agg(
            F.sum("valor").alias("total"),
            F.avg("valor").alias("media"),
            F.count(F.lit(1)).cast("long").alias("registros"),
        )
    )


def weekday_reading_totals(spark: SparkSession, root: str) -> DataFrame:
    """Count, total and mean of trusted readings per day of week (Sunday 0)."""
    f = fact(spark, root)
    joined = f.join(date_dimension(f).select("data", "dia_semana"), "data")
    return joined.groupBy("dia_semana").agg(
        F.count(F.lit(1)).cast("long").alias("registros"),
        F.sum("valor").alias("total"),
        F.avg("valor").alias("media"),
    )


# DuckDB statements of the same results, used by the tests ---------------------

_FACT_SQL = """
SELECT id, valor, CAST(data AS DATE) AS data FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY data DESC NULLS LAST,
         landed_at DESC, file_name DESC, position DESC) AS rn
  FROM reading_log WHERE id IS NOT NULL)
WHERE rn = 1 AND valor IS NOT NULL AND NOT isnan(valor) AND valor >= 0 AND id > 0 AND data IS NOT NULL
"""

_DIM_SQL = f"""
SELECT DISTINCT data, CAST(year(data) AS BIGINT) AS ano, CAST(month(data) AS BIGINT) AS mes,
       CAST(quarter(data) AS BIGINT) AS trimestre, CAST(dayofweek(data) AS BIGINT) AS dia_semana
FROM ({_FACT_SQL})
"""

_ROWS_SQL = f"""
SELECT f.id, f.valor, f.data, d.ano, d.mes, d.trimestre
FROM ({_FACT_SQL}) f LEFT JOIN ({_DIM_SQL}) d USING (data)
"""

MART_FACT_SQL = _FACT_SQL
MART_DATE_DIMENSION_SQL = _DIM_SQL
DASHBOARD_ROWS_SQL = _ROWS_SQL
DASHBOARD_YEAR_CHOICES_SQL = f"SELECT DISTINCT ano FROM ({_ROWS_SQL}) WHERE ano IS NOT NULL ORDER BY ano"
DASHBOARD_KPIS_SQL = f"""
SELECT coalesce(sum(valor), 0.0) AS total, avg(valor) AS media, count(*) AS registros
FROM ({_ROWS_SQL}) WHERE ano IS NOT NULL
"""
DASHBOARD_DAILY_SERIES_SQL = f"""
SELECT data, sum(valor) AS valor FROM ({_ROWS_SQL}) WHERE ano IS NOT NULL GROUP BY data ORDER BY data
"""
REPORT_DAILY_SERIES_SQL = f"SELECT data, sum(valor) AS valor FROM ({_FACT_SQL}) GROUP BY data ORDER BY data"
QUARTERLY_READING_KPIS_SQL = f"""
SELECT ano, trimestre, sum(valor) AS total, avg(valor) AS media, count(*) AS registros
FROM ({_ROWS_SQL}) GROUP BY ano, trimestre
"""
WEEKDAY_READING_TOTALS_SQL = f"""
SELECT d.dia_semana, count(*) AS registros, sum(f.valor) AS total, avg(f.valor) AS media
FROM ({_FACT_SQL}) f JOIN ({_DIM_SQL}) d USING (data) GROUP BY d.dia_semana
"""
REPORT_PROFILE_SQL = f"""
WITH f AS ({_FACT_SQL}),
l AS (
  SELECT 'id' AS column_name, 1 AS o, CAST(id AS DOUBLE) AS x FROM f
  UNION ALL SELECT 'valor', 2, valor FROM f
  UNION ALL SELECT 'data', 3, CAST(date_diff('day', DATE '1970-01-01', data) AS DOUBLE) FROM f)
SELECT column_name, count(x) AS count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
       quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75,
       max(x) AS max, (SELECT count(*) FROM f) AS n_rows, 3 AS n_columns
FROM l GROUP BY column_name
"""
