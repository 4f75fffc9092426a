"""Star schema of the audited orders: one fact row per order, with foreign keys to
a dimension of categories and one of regions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesmith.operators.keys import surrogate_keys
from lakesmith.plans.orders import AUDITED_ORDERS_SQL, audited_orders
from lakesmith.sources.sinks import replace_table
from lakesmith.workspace import run_folder, shared_root

FACT_TABLE = "fato_pedidos"
#: Catalog table of each dimension, by the label column that it numbers.
DIMENSIONS = {"categoria": "dim_categoria", "regiao": "dim_regiao"}


def label_dimensions(cleaned: DataFrame) -> dict[str, DataFrame]:
    """One table (<label>_id, <label>) per dimension."""
    keys = surrogate_keys(cleaned, list(DIMENSIONS))
    return {
        c: keys.where(F.col("column_name") == c).select(F.col("key").alias(f"{c}_id"), F.col("label").alias(c)) for c in DIMENSIONS
    }


def order_facts(cleaned: DataFrame, dimensions: dict[str, DataFrame]) -> DataFrame:
    """The orders with their labels replaced by keys.  Cleaned labels are never NULL,
    so every order finds its keys."""
    for c, dimension in dimensions.items():
        cleaned = cleaned.join(dimension, c)
    return cleaned.select("id_pedido", "ano", "mes", *[f"{c}_id" for c in dimensions], "valor")


def build_order_star(cleaned: DataFrame, folder: str) -> DataFrame:
    """Replace both dimensions and the fact table in the catalog, stored as Parquet
    below ``folder``; returns the fact table."""
    spark = cleaned.sparkSession
    shared_root(spark)
    # keys and facts must come from the same labels
    cleaned = cleaned.checkpoint()
    for c, dimension in label_dimensions(cleaned).items():
        replace_table(dimension, DIMENSIONS[c], f"{folder}/{DIMENSIONS[c]}")
    facts = order_facts(cleaned, {c: spark.table(name) for c, name in DIMENSIONS.items()})
    replace_table(facts, FACT_TABLE, f"{folder}/{FACT_TABLE}")
    return spark.table(FACT_TABLE)


def order_star_schema(spark: SparkSession, root: str) -> DataFrame:
    """The order fact table with foreign keys to the category and region dimensions."""
    return build_order_star(audited_orders(spark, root), run_folder(spark, "order-star"))


# DuckDB statement of the same result, used by the tests ------------------------

ORDER_STAR_SCHEMA_SQL = f"""
WITH c AS ({AUDITED_ORDERS_SQL}),
k AS (SELECT categoria, row_number() OVER (ORDER BY encode(categoria)) AS categoria_id FROM (SELECT DISTINCT categoria FROM c)),
r AS (SELECT regiao, row_number() OVER (ORDER BY encode(regiao)) AS regiao_id FROM (SELECT DISTINCT regiao FROM c))
SELECT id_pedido, ano, mes, categoria_id, regiao_id, valor FROM c JOIN k USING (categoria) JOIN r USING (regiao)
"""
