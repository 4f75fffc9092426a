"""One run from the source API to the serving tables.

The planned requests are fetched, good responses land as raw snapshots, and the
trusted table, star schema, feature table and data dictionary are replaced by what
the responses hold.  Every step saves its output and is listed in a run record, so
a run that was stopped goes on at the step where it stopped and fetches and lands
nothing twice.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesmith.plans.features import FEATURE_STORE_SQL, write_feature_store
from lakesmith.plans.mart import (
    DATE_TABLE,
    FACT_TABLE,
    MART_DATE_DIMENSION_SQL,
    MART_FACT_SQL,
    STAR_TABLES,
    TRUSTED_TABLE,
    build_star_schema,
    describe_tables,
    run_mart,
)
from lakesmith.plans.readings import quarantined_readings, readings
from lakesmith.plans.run_record import run_steps
from lakesmith.sources.api import OK_STATUS, dataset_of, land_calls
from lakesmith.sources.http import Transport, fetch
from lakesmith.sources.raw_files import BASIC, scan_tolerant
from lakesmith.sources.sinks import read_current, replace_parquet
from lakesmith.workspace import run_folder


def fetched_readings(calls: DataFrame) -> DataFrame:
    """The readings in good responses, in the shape of the landed feed.

    The responses of a run land together, in the order of their calls.  Elements
    with a value of the wrong kind are skipped, as in landed files."""
    landed_at = calls.agg(F.max("requested_at").alias("t")).first()["t"]
    files = calls.where(F.col("status") == OK_STATUS).select(
        F.format_string("%s_%019d", dataset_of(F.col("endpoint")), F.col("call_id")).alias("file_name"),
        dataset_of(F.col("endpoint")).alias("dataset"),
        F.lit(landed_at).cast("timestamp_ntz").alias("landed_at"),
        "body",
    )
    records, _ = scan_tolerant(files, BASIC)
    return records


def refresh_lake(requests: DataFrame, transport: Transport, lake: str, run: str, given: Sequence[str] = ()) -> DataFrame:
    """Refresh the tables below ``lake`` from the planned requests (request_id,
    endpoint, params) of the readings, and return the facts with their calendar parts.

    ``run`` names this refresh: the same name goes on with a stopped run, a new one
    starts over.  Below ``lake``, ``runs/<run>`` holds all calls, the rejected
    records and the run record, ``raw/<run>`` the landed snapshots."""
    spark = requests.sparkSession
    folder = f"{lake}/runs/{run}"
    planned = requests.where(dataset_of(F.col("endpoint")) == BASIC).withColumnRenamed("request_id", "call_id")

    def calls() -> DataFrame:
        return read_current(spark, f"{folder}/calls")

    def feed() -> DataFrame:
        return fetched_readings(calls())

    run_steps(
        spark,
        f"{folder}/steps",
        [
            ("fetch", lambda: replace_parquet(fetch(planned, transport, given=given), f"{folder}/calls")),
            ("land", lambda: land_calls(calls(), f"{lake}/raw/{run}")),
            ("quarantine", lambda: replace_parquet(quarantined_readings(feed()), f"{folder}/quarantine")),
            ("star schema", lambda: build_star_schema(feed(), lake)),
            ("features", lambda: write_feature_store(feed(), f"{lake}/features")),
            ("data dictionary", lambda: replace_parquet(describe_tables(spark, STAR_TABLES)[0], f"{lake}/dictionary")),
        ],
    )
    return refreshed_facts(spark)


def refreshed_facts(spark: SparkSession) -> DataFrame:
    """Each fact with the calendar parts of its date."""
    return spark.table(FACT_TABLE).join(spark.table(DATE_TABLE), "data").select(
        "id", "valor", "data", "ano", "mes", "trimestre", "dia_semana"
    )


def table_figures(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per named table: rows, first_data and last_data, and the total of its
    amounts, which is null for tables without amounts."""
    found = None
    for name, table in tables.items():
        total = F.coalesce(F.sum("valor"), F.lit(0.0)) if "valor" in table.columns else F.lit(None).cast("double")
        day = F.col("data").cast("date")
        figures = table.agg(
            F.count(F.lit(1)).alias("rows"), F.min(day).alias("first_data"), F.max(day).alias("last_data"), total.alias("total")
        ).select(F.lit(name).alias("table_name"), "*")
        found = figures if found is None else found.unionByName(figures)
    return found


def mart_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Build star schema, feature table and data dictionary in one run, and
    summarize what each table holds."""
    folder = run_folder(spark, "mart")
    replace_parquet(run_mart(readings(spark, root), folder), f"{folder}/dictionary")
    tables = {name: spark.table(name) for name in STAR_TABLES}
    return table_figures(tables | {"features": read_current(spark, f"{folder}/features")})


# DuckDB statement of the same result, used by the tests ------------------------

_FIGURES = "count(*) AS rows, min(data) AS first_data, max(data) AS last_data"

MART_REFRESH_SQL = f"""
SELECT name AS table_name, {_FIGURES}, coalesce(sum(valor), 0) AS total
FROM ({MART_FACT_SQL}), (VALUES ('{TRUSTED_TABLE}'), ('{FACT_TABLE}')) names(name) GROUP BY name
UNION ALL SELECT '{DATE_TABLE}', {_FIGURES}, NULL FROM ({MART_DATE_DIMENSION_SQL})
UNION ALL SELECT 'features', {_FIGURES}, coalesce(sum(valor), 0) FROM ({FEATURE_STORE_SQL})
"""
