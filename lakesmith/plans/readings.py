"""The basic feed: trusted readings and the queries around keep-newest.

Every snapshot of the reading feed is a full load, so one entity appears in
many snapshots.  The trusted table keeps, per entity, the record with the
greatest date text (NULL last), ties going to the latest arrival; the entity
survives only when that record carries a valid amount.  Deduplication runs
before the amount filter on purpose: an entity whose newest record is invalid
disappears rather than falling back to an older record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesmith.functions.dates import iso_date
from lakesmith.functions.numeric import nan_to_null, valid_amount
from lakesmith.operators.contracts import Contract, RowCheck, failed_checks, failure_cases
from lakesmith.operators.dedup import latest_per_key, newest_first_order, number_newest_first
from lakesmith.operators.ordinal import rank_descending
from lakesmith.sources.sinks import replace_parquet
from lakesmith.sources.tables import ARRIVAL, READING_LOG, RECORD, read_table
from lakesmith.workspace import run_folder, shared_root

TRUSTED_COLUMNS = ("id", "valor", "data")


class TrustedValidationFailed(Exception):
    """Raised instead of writing when trusted rows break the contract."""

    def __init__(self, failures: int):
        super().__init__(f"{failures} validation failure(s); trusted table not written")
        self.failures = failures


def readings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, READING_LOG)


def latest_per_entity(feed: DataFrame) -> DataFrame:
    """Per non-null id, the row with the greatest date text (NULL last), ties to
    the latest arrival; all columns of the chosen row."""
    return latest_per_key(feed.where(F.col("id").isNotNull()), ["id"], newest_first_order("data", ARRIVAL))


def trusted_candidates(feed: DataFrame) -> DataFrame:
    """Newest record per id kept only when its amount is valid: id, valor, data."""
    slim = feed.select("id", "valor", "data", *ARRIVAL)
    return latest_per_entity(slim).where(valid_amount(F.col("valor"))).select(*TRUSTED_COLUMNS)


def quarantined_readings(feed: DataFrame) -> DataFrame:
    """The trusted candidates that fail validation, with where they came from
    and the names of their failed_checks."""
    slim = feed.select("id", "valor", "data", "file_name", "position", "landed_at")
    names = failed_checks(trusted_contract(), lambda check: check.name)
    rows = latest_per_entity(slim).where(valid_amount(F.col("valor"))).withColumn("failed_checks", names)
    return rows.where(F.size("failed_checks") > 0).select(*slim.columns, "failed_checks")


def trusted_readings_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """The quarantine table of the trusted readings."""
    path = run_folder(spark, "reading-quarantine")
    quarantined_readings(readings(spark, root)).write.mode("append").parquet(path)
    return spark.read.parquet(path)


def trusted_contract() -> Contract:
    """Checks of the trusted readings: positive id and a date."""
    return Contract(
        row_checks=[
            RowCheck("id", "id_greater_than_0", ~(F.col("id") > 0), F.col("id").cast("string")),
            RowCheck("data", "data_not_null", F.col("data").isNull(), F.lit(None).cast("string")),
        ]
    )


def trusted_failures(candidates: DataFrame) -> DataFrame:
    """Every (row, failed check) of the trusted contract: id, column_name,
    check_name, failure_case.  Empty when the table is valid."""
    return failure_cases(candidates, trusted_contract(), ["id"])


def trusted_valid(candidates: DataFrame) -> DataFrame:
    """Candidate rows that pass every trusted check."""
    return candidates.where((F.col("id") > 0) & F.col("data").isNotNull())


def run_trusted_readings(feed: DataFrame, output_path: str, quarantine_path: str | None = None) -> DataFrame:
    """The trusted job: keep newest, filter, validate all rows, append those
    that fail to the quarantine table, if one is named, then replace the
    trusted Parquet table.  Raises ``TrustedValidationFailed`` and writes
    nothing when any check fails.  Returns the written table."""
    spark = feed.sparkSession
    shared_root(spark)
    # validation and the write must see the same rows: cut the lineage once
    candidates = trusted_candidates(feed).checkpoint()
    n_failures = trusted_failures(candidates).count()
    if n_failures and quarantine_path:
        quarantined_readings(feed).write.mode("append").parquet(quarantine_path)
    if n_failures:
        raise TrustedValidationFailed(n_failures)
    return spark.read.parquet(replace_parquet(candidates, output_path))


# Queries over the reading feed -------------------------------------------------


def trusted_readings(spark: SparkSession, root: str) -> DataFrame:
    """Trusted readings: newest record per entity, amount-filtered, as id, valor, data."""
    return trusted_candidates(readings(spark, root))


def trusted_readings_failures(spark: SparkSession, root: str) -> DataFrame:
    """Validation failures of the trusted readings, all checks at once."""
    return trusted_failures(trusted_candidates(readings(spark, root)))


def latest_reading_per_id(spark: SparkSession, root: str) -> DataFrame:
    """Newest record per entity with all its columns, with no amount filter."""
    feed = readings(spark, root)
    return latest_per_entity(feed).select(*feed.columns)


def reading_versions(spark: SparkSession, root: str) -> DataFrame:
    """Every record numbered per entity from newest (1) to oldest."""
    feed = readings(spark, root).select("file_name", "position", "id", "data", "landed_at")
    numbered = number_newest_first(feed, "id", "data", ARRIVAL, RECORD, out="version")
    return numbered.select("file_name", "position", "id", "data", "version")


def latest_reading_ties(spark: SparkSession, root: str) -> DataFrame:
    """Entities whose newest date holds two or more distinct amounts, so that
    keep-newest depends on arrival order.  NULL counts as a value, NaN equals NaN."""
    feed = readings(spark, root).where(F.col("id").isNotNull() & F.col("data").isNotNull())
    cells = feed.groupBy("id", "data").agg(
        F.count(F.lit(1)).alias("rows"),
        (F.count_distinct("valor") + F.max(F.col("valor").isNull().cast("int"))).alias("distinct_valores"),
    )
    newest = latest_per_key(cells, ["id"], [F.col("data")])
    return newest.where(F.col("distinct_valores") >= 2).select(
        "id", "data", F.col("rows").cast("long"), F.col("distinct_valores").cast("long")
    )


def latest_snapshot_readings(spark: SparkSession, root: str) -> DataFrame:
    """Records of the most recently landed snapshot only, repeats counted once."""
    feed = readings(spark, root)
    newest = feed.agg(F.max_by("file_name", F.struct("landed_at", "file_name")).alias("f")).first()["f"]
    if newest is None:
        return feed.limit(0)
    return feed.where(F.col("file_name") == newest).dropDuplicates(["position"])


def snapshot_resend_share(spark: SparkSession, root: str) -> DataFrame:
    """Per snapshot, the share of its records whose (id, valor, data) already
    landed in an earlier snapshot.  NULL equals NULL and NaN equals NaN."""
    rows = readings(spark, root).select(*RECORD, "landed_at", F.struct("id", "valor", "data").alias("_content"))
    # copies share their landing time, so the first landing per content comes
    # straight from the rows, combined on the map side
    first_seen = rows.groupBy("_content").agg(F.min("landed_at").alias("_first_landed"))
    records = rows.dropDuplicates(list(RECORD))
    marked = records.join(first_seen, "_content")
    return (
        marked.groupBy("file_name")
        .agg(
            F.first("landed_at").alias("landed_at"),
            F.count(F.lit(1)).alias("records"),
            F.count_if(F.col("landed_at") > F.col("_first_landed")).alias("resent"),
        )
        .select(
            "file_name",
            "landed_at",
            F.col("records").cast("long"),
            F.col("resent").cast("long"),
            (F.col("resent") / F.col("records")).alias("share"),
        )
    )


def global_amount_rank(spark: SparkSession, root: str) -> DataFrame:
    """Every reading ranked by amount over the whole table, largest first."""
    feed = readings(spark, root).select("file_name", "position", "valor")
    ranked = rank_descending(feed, "valor", "rank_valor")
    return ranked.select("file_name", "position", nan_to_null(F.col("valor")).alias("valor"), "rank_valor")


def reading_landing_lag(spark: SparkSession, root: str) -> DataFrame:
    """Records per number of days between the reading date and its landing date."""
    feed = readings(spark, root).where(F.col("data").isNotNull())
    records = feed.select(*RECORD, "landed_at", "data").dropDuplicates(list(RECORD))
    lag = F.datediff(F.to_date(F.col("landed_at")), iso_date(F.col("data"))).cast("long")
    return records.groupBy(lag.alias("lag_days")).agg(F.count(F.lit(1)).cast("long").alias("records"))


# DuckDB statements of the same results, used by the tests ---------------------

_NEWEST_PER_ID_SQL = """
SELECT *, row_number() OVER (PARTITION BY id ORDER BY data DESC NULLS LAST,
       landed_at DESC, file_name DESC, position DESC) AS rn
FROM reading_log WHERE id IS NOT NULL
"""

TRUSTED_READINGS_SQL = f"""
SELECT id, valor, data FROM ({_NEWEST_PER_ID_SQL})
WHERE rn = 1 AND valor IS NOT NULL AND NOT isnan(valor) AND valor >= 0
"""

TRUSTED_READINGS_FAILURES_SQL = f"""
WITH t AS ({TRUSTED_READINGS_SQL})
SELECT id, 'id' AS column_name, 'id_greater_than_0' AS check_name, CAST(id AS VARCHAR) AS failure_case
FROM t WHERE NOT (id > 0)
UNION ALL
SELECT id, 'data', 'data_not_null', CAST(NULL AS VARCHAR) FROM t WHERE data IS NULL
"""

LATEST_READING_PER_ID_SQL = f"""
SELECT file_name, position, landed_at, id, valor, data, fonte, obs
FROM ({_NEWEST_PER_ID_SQL}) WHERE rn = 1
"""

READING_VERSIONS_SQL = """
SELECT file_name, position, id, data,
       row_number() OVER (PARTITION BY id ORDER BY data DESC NULLS LAST,
                          landed_at DESC, file_name DESC, position DESC) AS version
FROM reading_log
"""

LATEST_READING_TIES_SQL = """
WITH r AS (SELECT * FROM reading_log WHERE id IS NOT NULL AND data IS NOT NULL),
top AS (SELECT id, max(data) AS data FROM r GROUP BY id)
SELECT id, data, count(*) AS rows,
       count(DISTINCT valor) + max(CASE WHEN valor IS NULL THEN 1 ELSE 0 END) AS distinct_valores
FROM r JOIN top USING (id, data)
GROUP BY id, data
HAVING count(DISTINCT valor) + max(CASE WHEN valor IS NULL THEN 1 ELSE 0 END) >= 2
"""

LATEST_SNAPSHOT_READINGS_SQL = """
SELECT DISTINCT ON (position) file_name, position, landed_at, id, valor, data, fonte, obs
FROM reading_log
WHERE file_name = (SELECT file_name FROM reading_log ORDER BY landed_at DESC, file_name DESC LIMIT 1)
"""

SNAPSHOT_RESEND_SHARE_SQL = """
WITH rec AS (SELECT DISTINCT file_name, position, landed_at, id, valor, data FROM reading_log),
first_seen AS (SELECT id, valor, data, min(landed_at) AS first_landed FROM rec GROUP BY id, valor, data)
SELECT file_name, any_value(landed_at) AS landed_at, count(*) AS records,
       count(*) FILTER (WHERE rec.landed_at > f.first_landed) AS resent,
       count(*) FILTER (WHERE rec.landed_at > f.first_landed) / count(*) AS share
FROM rec JOIN first_seen f
  ON rec.id IS NOT DISTINCT FROM f.id AND rec.valor IS NOT DISTINCT FROM f.valor
 AND rec.data IS NOT DISTINCT FROM f.data
GROUP BY file_name
"""

GLOBAL_AMOUNT_RANK_SQL = """
WITH r AS (SELECT file_name, position, CASE WHEN isnan(valor) THEN NULL ELSE valor END AS valor FROM reading_log)
SELECT file_name, position, valor,
       CASE WHEN valor IS NULL THEN (SELECT count(valor) FROM r) + 1
            ELSE rank() OVER (ORDER BY valor DESC) END AS rank_valor
FROM r
"""

READING_LANDING_LAG_SQL = """
WITH rec AS (SELECT DISTINCT file_name, position, landed_at, data FROM reading_log WHERE data IS NOT NULL)
SELECT CAST(CAST(data AS DATE) - CAST(landed_at AS DATE) AS BIGINT) * -1 AS lag_days, count(*) AS records
FROM rec GROUP BY 1
"""
