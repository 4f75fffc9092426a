"""Health of the two landed feeds: snapshot inventory and unusable values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakesmith.functions.text import blank_text
from lakesmith.plans.orders import SQL_SPACE_CLASS
from lakesmith.sources.tables import ORDER_FEED, READING_LOG, read_table

FEEDS = {READING_LOG: "leituras", ORDER_FEED: "pedidos"}
_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def value_counts(df: DataFrame, table_name: str) -> DataFrame:
    """Per column: rows, nulls, nans (double columns), negatives (numeric
    columns) and blanks (empty or white-space text), from one aggregate."""
    aggs, entries = [F.count(F.lit(1)).alias("_rows")], []
    zero = F.lit(0).cast("long")
    for i, field in enumerate(df.schema.fields):
        c = F.col(field.name)
        t = field.dataType
        aggs.append(F.count_if(c.isNull()).alias(f"n{i}"))
        nans = F.count_if(F.isnan(c)) if isinstance(t, T.DoubleType | T.FloatType) else zero
        negatives = F.count_if(c < 0) if isinstance(t, _NUMERIC) else zero
        blanks = F.count_if(blank_text(c)) if isinstance(t, T.StringType) else zero
        aggs += [nans.alias(f"a{i}"), negatives.alias(f"g{i}"), blanks.alias(f"b{i}")]
        entries.append(
            F.struct(
                F.lit(table_name).alias("table_name"),
                F.lit(field.name).alias("column_name"),
                F.col("_rows").cast("long").alias("rows"),
                F.col(f"n{i}").cast("long").alias("nulls"),
                F.col(f"a{i}").cast("long").alias("nans"),
                F.col(f"g{i}").cast("long").alias("negatives"),
                F.col(f"b{i}").cast("long").alias("blanks"),
            )
        )
    return df.agg(*aggs).select(F.inline(F.array(*entries)))


def feed_null_counts(spark: SparkSession, root: str) -> DataFrame:
    """Missing and unusable values per column of both landed feeds."""
    frames = [value_counts(read_table(spark, root, t), t) for t in FEEDS]
    return frames[0].unionByName(frames[1])


def snapshots(feed: DataFrame, dataset: str) -> DataFrame:
    """Per snapshot of one feed: landing time, rows, distinct records, repeats."""
    return (
        feed.groupBy("file_name")
        .agg(
            F.first("landed_at").alias("landed_at"),
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct("position").alias("record_count"),
        )
        .select(
            F.lit(dataset).alias("dataset"),
            "file_name",
            "landed_at",
            F.col("row_count").cast("long"),
            F.col("record_count").cast("long"),
            (F.col("row_count") - F.col("record_count")).cast("long").alias("repeated_rows"),
        )
    )


def snapshot_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Every landed snapshot of both feeds with its landing time and size."""
    frames = [snapshots(read_table(spark, root, t).select("file_name", "landed_at", "position"), d) for t, d in FEEDS.items()]
    return frames[0].unionByName(frames[1])


# DuckDB statements of the same results, used by the tests ---------------------


# Columns of the two feeds and how each is checked: d double, n other number,
# s text, o other.
_FEED_COLUMNS = {
    "reading_log": [
        ("file_name", "s"), ("position", "n"), ("landed_at", "o"), ("id", "n"),
        ("valor", "d"), ("data", "s"), ("fonte", "s"), ("obs", "s"),
    ],
    "order_feed": [
        ("file_name", "s"), ("position", "n"), ("landed_at", "o"), ("id_pedido", "s"), ("ano", "n"),
        ("mes", "n"), ("categoria", "s"), ("regiao", "s"), ("valor", "d"), ("canal", "s"), ("detalhes", "o"),
    ],
}


def _column_sql(table: str, column: str, kind: str) -> str:
    nans = f"count(*) FILTER (WHERE isnan({column}))" if kind == "d" else "0"
    negatives = f"count(*) FILTER (WHERE {column} < 0)" if kind in "dn" else "0"
    blanks = f"count(*) FILTER (WHERE regexp_full_match({column}, '{SQL_SPACE_CLASS}*'))" if kind == "s" else "0"
    return (
        f"SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS rows, "
        f"count(*) FILTER (WHERE {column} IS NULL) AS nulls, {nans} AS nans, {negatives} AS negatives, "
        f"{blanks} AS blanks FROM {table}"
    )


FEED_NULL_COUNTS_SQL = "\nUNION ALL\n".join(
    _column_sql(t, c, k) for t, cols in _FEED_COLUMNS.items() for c, k in cols
)

SNAPSHOT_INVENTORY_SQL = """
SELECT 'leituras' AS dataset, file_name, any_value(landed_at) AS landed_at, count(*) AS row_count,
       count(DISTINCT position) AS record_count, count(*) - count(DISTINCT position) AS repeated_rows
FROM reading_log GROUP BY file_name
UNION ALL
SELECT 'pedidos', file_name, any_value(landed_at), count(*), count(DISTINCT position),
       count(*) - count(DISTINCT position)
FROM order_feed GROUP BY file_name
"""
