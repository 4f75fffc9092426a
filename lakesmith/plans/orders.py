"""The audited feed: orders cleaned by ordered rules, gated on the discard rate.

Scope is the order years 2020 to 2025; rows outside it are not counted
anywhere.  Rules run in order, each on the survivors of the earlier ones:
every arrival of an order key after its first is a duplicate, then a missing
category is dropped, then a missing, NaN or negative amount.  Survivors get
cleaned labels.  The job checks the input contract first, tags the rows once,
derives ledger, summary and verdict from the tags, appends the audit row, and
only then (if the gate passes) replaces the written year/month partitions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakesmith.functions.numeric import nan_to_null, valid_amount
from lakesmith.functions.text import category_label, region_label
from lakesmith.operators.contracts import (
    Contract,
    at_least_zero,
    coerce,
    coercible,
    converted,
    failed_checks,
    failure_cases,
    first_failure,
    in_range,
    not_empty,
    not_null,
    raise_on_first_failure,
    violation_counts,
)
from lakesmith.operators.dedup import first_per_key
from lakesmith.operators.quality import (
    DEFAULT_LIMIT_PCT,
    DiscardRule,
    audit_rows,
    discard_ledger,
    enforce_gate,
    expand_tags,
    gate_verdict,
    quality_summary,
    reason_table,
    tag_records,
)
from lakesmith.sources.sinks import write_partitions, write_stats
from lakesmith.sources.tables import ARRIVAL, ORDER_FEED, RECORD, read_table
from lakesmith.workspace import run_folder, shared_root

YEAR_RANGE = (2020, 2025)
MONTH_RANGE = (1, 12)
PARTITION_COLUMNS = ("ano", "mes")
CLEAN_COLUMNS = ("id_pedido", "ano", "mes", "categoria", "regiao", "valor")

# Discard reasons, in rule order.
DUPLICATE = "duplicata por id_pedido"
NULL_CATEGORY = "categoria nula"
BAD_AMOUNT = "valor negativo (corrompido)"



def order_rules() -> tuple[DiscardRule, ...]:
    """The cleaning rules after the duplicate rule, in order."""
    return (
        DiscardRule(NULL_CATEGORY, F.col("categoria").isNull()),
        DiscardRule(BAD_AMOUNT, ~valid_amount(F.col("valor"))),
    )


REASON_COLUMNS = {"duplicata": DUPLICATE, "categoria_nula": NULL_CATEGORY, "valor_invalido": BAD_AMOUNT}



def order_contract() -> Contract:
    """The input contract of the audited job, checks in declared order."""
    return Contract(
        row_checks=[
            not_null("id_pedido"),
            not_null("ano"),
            in_range("ano", *YEAR_RANGE),
            not_null("mes"),
            in_range("mes", *MONTH_RANGE),
            not_null("categoria"),
            at_least_zero("valor"),
        ],
        table_checks=[not_empty()],
    )


#: Types of the declared columns, as ``DataFrame.dtypes`` writes them.
ORDER_TYPES = {"id_pedido": "string", "ano": "bigint", "mes": "bigint", "categoria": "string", "regiao": "string", "valor": "double"}

TRUSTED_SCHEMA = T.StructType(
    [
        T.StructField("id_pedido", T.StringType()),
        T.StructField("categoria", T.StringType()),
        T.StructField("regiao", T.StringType()),
        T.StructField("valor", T.DoubleType()),
        T.StructField("ano", T.LongType()),
        T.StructField("mes", T.LongType()),
    ]
)


def orders(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, ORDER_FEED)


def in_scope(feed: DataFrame) -> DataFrame:
    """Rows whose order year lies in the audited range (NULL years are out)."""
    return feed.where(F.col("ano").between(*YEAR_RANGE))


def contract_input(feed: DataFrame) -> DataFrame:
    """In-scope rows with NaN amounts read as NULL, as the contract sees them."""
    return in_scope(feed).withColumn("valor", nan_to_null(F.col("valor")))


def tag_orders(feed: DataFrame) -> DataFrame:
    """In-scope records tagged with the first rule that discards them."""
    scoped = in_scope(feed).select(*RECORD, "landed_at", "id_pedido", "ano", "mes", "categoria", "regiao", "valor")
    return tag_records(scoped, "id_pedido", list(RECORD), list(ARRIVAL), DUPLICATE, order_rules())


def clean_orders(tagged: DataFrame) -> DataFrame:
    """Survivors with cleaned labels: one row per kept order key."""
    return tagged.where(F.col("motivo").isNull()).select(
        "id_pedido",
        "ano",
        "mes",
        category_label(F.col("categoria")).alias("categoria"),
        region_label(F.col("regiao")).alias("regiao"),
        "valor",
    )


def label_mapping(feed: DataFrame) -> DataFrame:
    """Every distinct raw category and region spelling with its cleaned label."""
    raw = feed.select(
        F.inline(
            F.array(
                F.struct(F.lit("categoria").alias("column_name"), F.col("categoria").alias("raw")),
                F.struct(F.lit("regiao").alias("column_name"), F.col("regiao").alias("raw")),
            )
        )
    ).distinct()
    label = F.when(F.col("column_name") == "categoria", category_label(F.col("raw"))).otherwise(region_label(F.col("raw")))
    return raw.select("column_name", "raw", label.alias("normalized"))


def _run_at(moment: dt.datetime) -> Column:
    return F.make_timestamp_ntz(
        F.lit(moment.year), F.lit(moment.month), F.lit(moment.day),
        F.lit(moment.hour), F.lit(moment.minute), F.lit(moment.second + moment.microsecond / 1e6).cast("decimal(16,6)"),
    )


def run_audited_orders(
    feed: DataFrame,
    trusted_path: str,
    audit_path: str,
    limit_pct: float = DEFAULT_LIMIT_PCT,
    check_contract: bool = True,
    quarantine_path: str | None = None,
) -> DataFrame:
    """The audited job.  Requires the declared columns and converts them to
    their types, writes rows that break the contract to the quarantine table, if
    one is named, stops on the first contract failure (values that cannot be
    converted come first), tags the rows once and publishes them.  Returns the
    stats of the partitions written (files, mib, rows)."""
    started = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    typed = coerce(feed, ORDER_TYPES)
    if quarantine_path:
        quarantine_contract_failures(feed, quarantine_path)
    conversions, feed = conversion_contract(feed), typed
    if check_contract:
        if conversions.row_checks:
            raise_on_first_failure(first_failure(violation_counts(feed, conversions)).first())
        raise_on_first_failure(first_failure(violation_counts(contract_input(feed), order_contract())).first())
    shared_root(feed.sparkSession)
    # ledger, audit, gate and write must see the same tags: cut the lineage once
    return publish_orders(tag_orders(feed).checkpoint(), trusted_path, audit_path, started, limit_pct)


def publish_orders(
    tagged: DataFrame, trusted_path: str, audit_path: str, started: dt.datetime, limit_pct: float = DEFAULT_LIMIT_PCT
) -> DataFrame:
    """Append the audit rows of saved tags, raise ``QualityGateFailed`` above the
    limit and otherwise replace the written year/month partitions under
    ``trusted_path``.  Returns their stats."""
    audit = audit_rows(tagged, DUPLICATE, order_rules(), _run_at(started), limit_pct)
    audit.write.mode("append").parquet(audit_path)
    enforce_gate(gate_verdict(quality_summary(tagged), limit_pct).first())
    cleaned = clean_orders(tagged)
    write_partitions(cleaned, trusted_path, list(PARTITION_COLUMNS))
    return write_stats(tagged.sparkSession, trusted_path, cleaned.select(*PARTITION_COLUMNS))


def conversion_contract(feed: DataFrame) -> Contract:
    """One check for every declared column that has another type in ``feed``."""
    return Contract([coercible(c, t) for c, t in converted(feed, ORDER_TYPES).items()])


def checked_orders(feed: DataFrame) -> DataFrame:
    """The rows with their declared columns converted, and ``failed_checks``: the
    values that cannot be converted and, for in-scope rows, the broken checks of
    the contract."""
    scoped = F.when(F.col("ano").between(*YEAR_RANGE), failed_checks(order_contract())).otherwise(F.array().cast("array<string>"))
    failed = F.concat(failed_checks(conversion_contract(feed)).cast("array<string>"), scoped)
    return coerce(feed, ORDER_TYPES).withColumn("failed_checks", failed)


def contract_failures(feed: DataFrame) -> DataFrame:
    """Every row that ``checked_orders`` finds fault with, unchanged, with its
    failed_checks; a row delivered twice is there twice."""
    other = converted(feed, ORDER_TYPES)
    # rows of typed feeds can only fail in scope, which the scan can filter
    failing = checked_orders(feed if other else in_scope(feed)).where(F.size("failed_checks") > 0)
    return failing.select(*[F.col(f"_raw_{c}" if c in other else c).alias(c) for c in feed.columns], "failed_checks")


def quarantine_contract_failures(feed: DataFrame, path: str) -> None:
    """Append the rows that break the contract to the quarantine table at ``path``."""
    contract_failures(feed).write.mode("append").parquet(path)


def read_trusted_orders(spark: SparkSession, path: str) -> DataFrame:
    """Read a trusted order tree back with the partition columns as long."""
    return spark.read.schema(TRUSTED_SCHEMA).parquet(path).select(*CLEAN_COLUMNS)


# Queries ---------------------------------------------------------------------


def audited_orders(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned orders: one row per surviving order key with cleaned labels."""
    return clean_orders(tag_orders(orders(spark, root)))


def order_contract_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """The quarantine table of the order contract: whole rows with their failed checks."""
    path = run_folder(spark, "order-quarantine")
    quarantine_contract_failures(orders(spark, root), path)
    return spark.read.parquet(path)


def order_contract_violations(spark: SparkSession, root: str) -> DataFrame:
    """Rows failing each check of the order contract, every check listed."""
    return violation_counts(contract_input(orders(spark, root)), order_contract()).drop("check_order")


def order_contract_check(spark: SparkSession, root: str) -> DataFrame:
    """Fail-fast verdict of the order contract: the first failing check."""
    return first_failure(violation_counts(contract_input(orders(spark, root)), order_contract()))


def order_contract_failures(spark: SparkSession, root: str) -> DataFrame:
    """Every (in-scope row, broken check) pair, for quarantine."""
    cases = failure_cases(contract_input(orders(spark, root)), order_contract(), ["file_name", "position", "id_pedido"])
    return cases.drop("failure_case")


def order_rule_tags(spark: SparkSession, root: str) -> DataFrame:
    """Every in-scope row with the first rule that discards it, or NULL."""
    shared_root(spark)
    # the tag rows and the rebuilt extra copies read the same tagged records
    tagged = tag_orders(orders(spark, root)).checkpoint()
    return expand_tags(tagged, DUPLICATE, ["file_name", "position", "id_pedido"])


def order_discard_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Rows and share discarded per reason, for reasons that discard rows."""
    return discard_ledger(tag_orders(orders(spark, root)), DUPLICATE, order_rules()).drop("_order")


def order_quality_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rows in, kept and discarded, and the rounded discard rate."""
    return quality_summary(tag_orders(orders(spark, root)))


def order_quality_gate(spark: SparkSession, root: str, limit_pct: float = DEFAULT_LIMIT_PCT) -> DataFrame:
    """The gate verdict for the rounded discard rate against the limit."""
    return gate_verdict(quality_summary(tag_orders(orders(spark, root))), limit_pct)


def order_quality_audit(spark: SparkSession, root: str, limit_pct: float = DEFAULT_LIMIT_PCT) -> DataFrame:
    """The audit rows one run appends: totals, verdict and ledger."""
    started = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    return audit_rows(tag_orders(orders(spark, root)), DUPLICATE, order_rules(), _run_at(started), limit_pct)


def order_partition_write(spark: SparkSession, root: str) -> DataFrame:
    """Write the cleaned orders partitioned by year and month; per written
    partition, the orders and amount read back."""
    path = run_folder(spark, "trusted-orders")
    write_partitions(audited_orders(spark, root), path, list(PARTITION_COLUMNS))
    back = read_trusted_orders(spark, path)
    return back.groupBy("ano", "mes").agg(
        F.count(F.lit(1)).cast("long").alias("rows"), F.sum("valor").alias("total")
    )


def trusted_write_stats(spark: SparkSession, root: str) -> DataFrame:
    """Files, MiB and rows produced by the partitioned trusted write."""
    path = run_folder(spark, "trusted-orders")
    write_partitions(audited_orders(spark, root), path, list(PARTITION_COLUMNS))
    return write_stats(spark, path)


def order_label_normalization(spark: SparkSession, root: str) -> DataFrame:
    """Every raw category and region spelling with its cleaned label."""
    return label_mapping(orders(spark, root))


def order_duplicate_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Order keys sent more than once, with their number of distinct versions."""
    version = F.struct("ano", "mes", "categoria", "regiao", "valor")
    return (
        orders(spark, root)
        .groupBy("id_pedido")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(version).alias("versions"))
        .where(F.col("rows") >= 2)
        .select(
            "id_pedido",
            F.col("rows").cast("long"),
            F.col("versions").cast("long"),
            (F.col("versions") > 1).alias("conflicting"),
        )
    )


def order_ledger_by_partition(spark: SparkSession, root: str) -> DataFrame:
    """Discards per rule for each year and month of in-scope rows."""
    t = reason_table(tag_orders(orders(spark, root)), ["ano", "mes"], DUPLICATE, REASON_COLUMNS)
    return t.select("ano", "mes", "total", *REASON_COLUMNS, "mantidos")


def order_quality_by_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Discards per rule for each landed snapshot with in-scope rows."""
    t = reason_table(tag_orders(orders(spark, root)), ["file_name", "landed_at"], DUPLICATE, REASON_COLUMNS)
    return t.select("file_name", "landed_at", "total", *REASON_COLUMNS, "mantidos")


def order_label_spellings(spark: SparkSession, root: str) -> DataFrame:
    """Per cleaned category or region label: distinct raw spellings and rows.

    Rows are counted per raw value first (map-side combined), so the label
    expressions run once per distinct spelling."""
    feed = orders(spark, root)
    raw = feed.select(
        F.inline(
            F.array(
                F.struct(F.lit("categoria").alias("column_name"), F.col("categoria").alias("raw")),
                F.struct(F.lit("regiao").alias("column_name"), F.col("regiao").alias("raw")),
            )
        )
    ).groupBy("column_name", "raw").agg(F.count(F.lit(1)).alias("n"))
    label = F.when(F.col("column_name") == "categoria", category_label(F.col("raw"))).otherwise(region_label(F.col("raw")))
    return raw.groupBy("column_name", label.alias("normalized")).agg(
        F.count(F.lit(1)).cast("long").alias("spellings"), F.sum("n").cast("long").alias("rows")
    )


def first_order_per_key(spark: SparkSession, root: str) -> DataFrame:
    """The first-arrived record of every order key, any year, all columns."""
    feed = orders(spark, root)
    return first_per_key(feed, ["id_pedido"], [F.col(c) for c in ARRIVAL]).select(*feed.columns)


def category_region_totals(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned orders, total and mean amount per category and region."""
    return audited_orders(spark, root).groupBy("categoria", "regiao").agg(
        F.count(F.lit(1)).cast("long").alias("pedidos"), F.sum("valor").alias("total"), F.avg("valor").alias("media")
    )


def category_monthly_totals(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned orders and total amount per year, month and category."""
    return audited_orders(spark, root).groupBy("ano", "mes", "categoria").agg(
        F.count(F.lit(1)).cast("long").alias("pedidos"), F.sum("valor").alias("total")
    )


# DuckDB statements of the same results, used by the tests ---------------------

# Python's white space, listed: tab to carriage return, the information
# separators, space, next line, no-break space, Ogham space, en quad to hair
# space, line and paragraph separators, narrow no-break, medium mathematical
# and ideographic spaces.
SQL_SPACE_CLASS = "[\t\n\x0b\x0c\r\x1c-\x1f \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"

_TAGS_SQL = """
WITH s AS (SELECT * FROM order_feed WHERE ano BETWEEN 2020 AND 2025),
t AS (SELECT *, row_number() OVER (PARTITION BY id_pedido ORDER BY landed_at, file_name, position) AS rn FROM s)
SELECT *, CASE WHEN rn > 1 THEN 'duplicata por id_pedido'
               WHEN categoria IS NULL THEN 'categoria nula'
               WHEN valor IS NULL OR isnan(valor) OR valor < 0 THEN 'valor negativo (corrompido)' END AS motivo
FROM t
"""


def _strip_sql(c: str) -> str:
    return f"regexp_replace({c}, '^{SQL_SPACE_CLASS}+|{SQL_SPACE_CLASS}+$', '', 'g')"


def _title_sql(c: str) -> str:
    ch = "substr(__s, __i, 1)"
    prev = "substr(__s, __i - 1, 1)"
    body = (
        f"array_to_string(list_transform(range(1, length(__s) + 1), lambda __i: CASE WHEN __i > 1 AND lower({prev}) <> upper({prev}) "
        f"THEN lower({ch}) ELSE upper({ch}) END), '')"
    )
    return f"(SELECT {body} FROM (SELECT {c} AS __s))"


_CLEAN_SQL = f"""
SELECT id_pedido, ano, mes, {_title_sql(_strip_sql('categoria'))} AS categoria,
       upper({_strip_sql("coalesce(regiao, 'Não informada')")}) AS regiao, valor
FROM ({_TAGS_SQL}) WHERE motivo IS NULL
"""

AUDITED_ORDERS_SQL = _CLEAN_SQL

ORDER_RULE_TAGS_SQL = f"SELECT file_name, position, id_pedido, motivo FROM ({_TAGS_SQL})"

_PCT = "((2 * {n} * 10000 + {t}) // (2 * {t})) / 100.0"

ORDER_DISCARD_LEDGER_SQL = f"""
WITH t AS ({_TAGS_SQL}), total AS (SELECT count(*) AS n FROM t)
SELECT motivo, count(*) AS registros_descartados,
       {_PCT.format(n="count(*)", t="any_value(total.n)")} AS percentual
FROM t, total WHERE motivo IS NOT NULL GROUP BY motivo
"""

ORDER_QUALITY_SUMMARY_SQL = f"""
WITH t AS ({_TAGS_SQL})
SELECT count(*) AS total_inicial, count(*) FILTER (WHERE motivo IS NULL) AS total_final,
       count(*) FILTER (WHERE motivo IS NOT NULL) AS total_descartado,
       CASE WHEN count(*) > 0 THEN {_PCT.format(n="count(*) FILTER (WHERE motivo IS NOT NULL)", t="count(*)")} END AS pct_descartado
FROM t
"""

ORDER_QUALITY_GATE_SQL = f"""
SELECT pct_descartado, 30.0 AS limite_pct,
       CASE WHEN pct_descartado <= 30.0 THEN 'APROVADO' ELSE 'REPROVADO' END AS veredicto
FROM ({ORDER_QUALITY_SUMMARY_SQL})
"""

_CONTRACT_INPUT = "(SELECT * REPLACE (CASE WHEN isnan(valor) THEN NULL ELSE valor END AS valor) FROM order_feed WHERE ano BETWEEN 2020 AND 2025)"

ORDER_CONTRACT_VIOLATIONS_SQL = f"""
SELECT column_name, check_name, failing_rows FROM (
  SELECT 0 AS o, 'id_pedido' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE id_pedido IS NULL) AS failing_rows FROM {_CONTRACT_INPUT}
  UNION ALL SELECT 1, 'ano', 'not_null', count(*) FILTER (WHERE ano IS NULL) FROM {_CONTRACT_INPUT}
  UNION ALL SELECT 2, 'ano', 'in_range', count(*) FILTER (WHERE ano NOT BETWEEN 2020 AND 2025) FROM {_CONTRACT_INPUT}
  UNION ALL SELECT 3, 'mes', 'not_null', count(*) FILTER (WHERE mes IS NULL) FROM {_CONTRACT_INPUT}
  UNION ALL SELECT 4, 'mes', 'in_range', count(*) FILTER (WHERE mes NOT BETWEEN 1 AND 12) FROM {_CONTRACT_INPUT}
  UNION ALL SELECT 5, 'categoria', 'not_null', count(*) FILTER (WHERE categoria IS NULL) FROM {_CONTRACT_INPUT}
  UNION ALL SELECT 6, 'valor', 'greater_or_equal_0', count(*) FILTER (WHERE valor < 0) FROM {_CONTRACT_INPUT}
  UNION ALL SELECT 7, 'table', 'not_empty', CASE WHEN count(*) = 0 THEN 1 ELSE 0 END FROM {_CONTRACT_INPUT})
"""

ORDER_CONTRACT_CHECK_SQL = f"""
WITH v AS (SELECT row_number() OVER () AS o, * FROM ({ORDER_CONTRACT_VIOLATIONS_SQL})),
f AS (SELECT * FROM v WHERE failing_rows > 0 ORDER BY o LIMIT 1)
SELECT (SELECT count(*) FROM f) = 0 AS passed, (SELECT column_name FROM f) AS column_name,
       (SELECT check_name FROM f) AS check_name, coalesce((SELECT failing_rows FROM f), 0) AS failing_rows
"""

ORDER_CONTRACT_FAILURES_SQL = f"""
WITH i AS {_CONTRACT_INPUT}
SELECT file_name, position, id_pedido, 'id_pedido' AS column_name, 'not_null' AS check_name FROM i WHERE id_pedido IS NULL
UNION ALL SELECT file_name, position, id_pedido, 'ano', 'not_null' FROM i WHERE ano IS NULL
UNION ALL SELECT file_name, position, id_pedido, 'ano', 'in_range' FROM i WHERE ano NOT BETWEEN 2020 AND 2025
UNION ALL SELECT file_name, position, id_pedido, 'mes', 'not_null' FROM i WHERE mes IS NULL
UNION ALL SELECT file_name, position, id_pedido, 'mes', 'in_range' FROM i WHERE mes NOT BETWEEN 1 AND 12
UNION ALL SELECT file_name, position, id_pedido, 'categoria', 'not_null' FROM i WHERE categoria IS NULL
UNION ALL SELECT file_name, position, id_pedido, 'valor', 'greater_or_equal_0' FROM i WHERE valor < 0
"""

ORDER_LABEL_NORMALIZATION_SQL = f"""
SELECT DISTINCT 'categoria' AS column_name, categoria AS raw, {_title_sql(_strip_sql('categoria'))} AS normalized FROM order_feed
UNION ALL
SELECT DISTINCT 'regiao', regiao, upper({_strip_sql("coalesce(regiao, 'Não informada')")}) FROM order_feed
"""

ORDER_LABEL_SPELLINGS_SQL = f"""
WITH r AS (
  SELECT 'categoria' AS column_name, categoria AS raw, {_title_sql(_strip_sql('categoria'))} AS normalized FROM order_feed
  UNION ALL
  SELECT 'regiao', regiao, upper({_strip_sql("coalesce(regiao, 'Não informada')")}) FROM order_feed)
SELECT column_name, normalized, count(DISTINCT coalesce(raw, chr(0))) AS spellings, count(*) AS rows
FROM r GROUP BY column_name, normalized
"""

ORDER_DUPLICATE_CONFLICTS_SQL = """
SELECT id_pedido, count(*) AS rows, count(DISTINCT (ano, mes, categoria, regiao, valor)) AS versions,
       count(DISTINCT (ano, mes, categoria, regiao, valor)) > 1 AS conflicting
FROM order_feed GROUP BY id_pedido HAVING count(*) >= 2
"""

_REASON_COUNTS = """count(*) AS total,
       count(*) FILTER (WHERE motivo = 'duplicata por id_pedido') AS duplicata,
       count(*) FILTER (WHERE motivo = 'categoria nula') AS categoria_nula,
       count(*) FILTER (WHERE motivo = 'valor negativo (corrompido)') AS valor_invalido,
       count(*) FILTER (WHERE motivo IS NULL) AS mantidos"""

ORDER_LEDGER_BY_PARTITION_SQL = f"SELECT ano, mes, {_REASON_COUNTS} FROM ({_TAGS_SQL}) GROUP BY ano, mes"

ORDER_QUALITY_BY_SNAPSHOT_SQL = f"SELECT file_name, any_value(landed_at) AS landed_at, {_REASON_COUNTS} FROM ({_TAGS_SQL}) GROUP BY file_name"

FIRST_ORDER_PER_KEY_SQL = """
SELECT file_name, position, landed_at, id_pedido, ano, mes, categoria, regiao, valor, canal, detalhes FROM (
  SELECT *, row_number() OVER (PARTITION BY id_pedido ORDER BY landed_at, file_name, position) AS rn FROM order_feed)
WHERE rn = 1
"""

CATEGORY_REGION_TOTALS_SQL = f"""
SELECT categoria, regiao, count(*) AS pedidos, sum(valor) AS total, avg(valor) AS media FROM ({_CLEAN_SQL}) GROUP BY ALL
"""

CATEGORY_MONTHLY_TOTALS_SQL = f"""
SELECT ano, mes, categoria, count(*) AS pedidos, sum(valor) AS total FROM ({_CLEAN_SQL}) GROUP BY ALL
"""

ORDER_PARTITION_WRITE_SQL = f"""
SELECT ano, mes, count(*) AS rows, sum(valor) AS total FROM ({_CLEAN_SQL}) GROUP BY ano, mes
"""
