"""Old order exports brought into the trusted orders beside the feed.

Exports deliver every field as text.  Their rows enter like those of the feed:
declared columns are converted, rows with a value that cannot be converted or that
breaks the contract go to quarantine as they came, and the others of both sources
are cleaned together, so that an order sent by both counts once, as first arrived.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesmith.operators.contracts import converted
from lakesmith.operators.quality import DEFAULT_LIMIT_PCT, QualityGateFailed
from lakesmith.plans.orders import (
    AUDITED_ORDERS_SQL,
    ORDER_TYPES,
    checked_orders,
    clean_orders,
    orders,
    publish_orders,
    read_trusted_orders,
    tag_orders,
)
from lakesmith.sources.tables import ARRIVAL, ORDER_EXPORTS, read_table
from lakesmith.workspace import run_folder, shared_root

COLUMNS = (*ARRIVAL, *ORDER_TYPES)


def saved_checks(feeds: Sequence[DataFrame]) -> list[DataFrame]:
    """The rows of each feed as ``checked_orders`` gives them.  Raises ``MissingColumns``
    before anything is written.

    Feeds delivered as text are saved on the way: a filter on the saved rows does
    not convert their texts anew, once for every check that names them."""
    checked = [checked_orders(feed) for feed in feeds]
    return [_saved(rows) if converted(feed, ORDER_TYPES) else rows for feed, rows in zip(feeds, checked)]


def _saved(checked: DataFrame) -> DataFrame:
    raw = [c for c in checked.columns if c.startswith("_raw_")]
    path = run_folder(checked.sparkSession, "checked-orders")
    checked.select(*COLUMNS, *raw, "failed_checks").write.parquet(path)
    return checked.sparkSession.read.parquet(path)


def quarantine_orders(checked: Sequence[DataFrame], path: str) -> None:
    """Append the checked rows that cannot enter to the quarantine table at ``path``, with
    their values as text and their failed_checks."""
    for rows in checked:
        text = [F.col(f"_raw_{c}" if f"_raw_{c}" in rows.columns else c).cast("string").alias(c) for c in ORDER_TYPES]
        failing = rows.where(F.size("failed_checks") > 0)
        failing.select(*ARRIVAL, *text, "failed_checks").write.mode("append").parquet(path)


def accepted_orders(checked: Sequence[DataFrame]) -> DataFrame:
    """The checked rows of all feeds that can enter, with the declared types, columns matched by name."""
    return reduce(DataFrame.unionByName, [rows.where(F.size("failed_checks") == 0).select(*COLUMNS) for rows in checked])


def saved_tags(feeds: Sequence[DataFrame], quarantine_path: str) -> DataFrame:
    """Quarantine the rows that cannot enter and tag the others with the cleaning rule
    that discards them.  Raises ``MissingColumns`` before anything is written."""
    shared_root(feeds[0].sparkSession)
    checked = saved_checks(feeds)
    quarantine_orders(checked, quarantine_path)
    # ledger, audit, gate and write must see the same tags: cut the lineage once
    return tag_orders(accepted_orders(checked)).checkpoint()


def run_backfill(
    feeds: Sequence[DataFrame],
    trusted_path: str,
    audit_path: str,
    quarantine_path: str,
    limit_pct: float = DEFAULT_LIMIT_PCT,
) -> DataFrame:
    """Clean several order feeds together, typed or as text, and replace the
    year/month partitions they fill.  Stops and reports like ``run_audited_orders``,
    but rows that break the contract do not stop it."""
    started = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    return publish_orders(saved_tags(feeds, quarantine_path), trusted_path, audit_path, started, limit_pct)


def orders_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned orders of the old exports and the feed together, written unless the
    quality gate stops it."""
    feeds = [read_table(spark, root, ORDER_EXPORTS), orders(spark, root)]
    started, folder = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), run_folder(spark, "backfill")
    tagged = saved_tags(feeds, f"{folder}/quarantine")
    try:
        publish_orders(tagged, f"{folder}/trusted", f"{folder}/audit", started)
    except QualityGateFailed as stopped:
        logging.getLogger(__name__).warning("orders not written: %s", stopped)
        return clean_orders(tagged)
    return read_trusted_orders(spark, f"{folder}/trusted")


# DuckDB statement of the same result, used by the tests ------------------------

_NUMBER = r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?"


def _stated(c: str) -> str:
    return f"CASE WHEN trim({c}) NOT IN ('', 'NaN') THEN trim({c}) END"


def _bad(c: str) -> str:
    return f"({_stated(c)} IS NOT NULL AND NOT regexp_full_match({_stated(c)}, '{_NUMBER}'))"


_ACCEPTED_SQL = f"""
SELECT * FROM (
  SELECT file_name, position, landed_at, id_pedido,
         CAST(round(TRY_CAST({_stated("ano")} AS DOUBLE)) AS BIGINT) AS ano,
         CAST(round(TRY_CAST({_stated("mes")} AS DOUBLE)) AS BIGINT) AS mes,
         categoria, regiao, TRY_CAST({_stated("valor")} AS DOUBLE) AS valor
  FROM order_exports WHERE NOT ({_bad("ano")} OR {_bad("mes")} OR {_bad("valor")})
  UNION ALL
  SELECT file_name, position, landed_at, id_pedido, ano, mes, categoria, regiao, valor FROM order_feed)
WHERE ano BETWEEN 2020 AND 2025 AND id_pedido IS NOT NULL AND mes BETWEEN 1 AND 12 AND categoria IS NOT NULL
  AND (valor IS NULL OR isnan(valor) OR valor >= 0)
"""

ORDERS_BACKFILL_SQL = AUDITED_ORDERS_SQL.replace("order_feed", f"({_ACCEPTED_SQL})")
