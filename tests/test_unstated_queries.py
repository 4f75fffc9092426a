"""Queries without a SQL statement, checked by their purpose or by brute
force in plain Python over the landed tables."""

import json
import math
import os

import duckdb
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from lakesmith.plans import mart, orders

NUMBER = (int, float)


def _folders():
    base = os.environ["TEST_DATA_DIR"]
    return [os.path.join(base, d) for d in ("sf0.001", "odd") if os.path.isdir(os.path.join(base, d))]


@pytest.fixture(scope="module", params=_folders(), ids=os.path.basename)
def folder(request):
    return request.param


def test_approx_profile_ranks_within_one_percent(spark, folder):
    fact = mart.fact(spark, folder)
    values = {
        "id": sorted(r[0] for r in fact.select(F.col("id").cast("double")).collect()),
        "valor": sorted(r[0] for r in fact.select("valor").collect()),
        "data": sorted(r[0] for r in fact.select(F.unix_date("data").cast("double")).collect()),
    }
    for row in mart.approx_report_profile(spark, folder).collect():
        vals = values[row["column_name"]]
        n = len(vals)
        assert row["count"] == n and row["n_rows"] == n and row["n_columns"] == 3
        for q, got in ((0.25, row["p25"]), (0.5, row["p50"]), (0.75, row["p75"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n


def test_fact_sample_rows_are_fact_rows(spark, folder):
    fact = {tuple(r) for r in mart.fact(spark, folder).collect()}
    sample = [tuple(r) for r in mart.fact_sample_rows(spark, folder).collect()]
    assert len(sample) == min(1000, len(fact)) == len(set(sample))
    assert set(sample) <= fact


def test_audit_rows_repeat_summary_over_ledger(spark, folder):
    audit = orders.order_quality_audit(spark, folder).collect()
    summary = orders.order_quality_summary(spark, folder).first()
    ledger = {r["motivo"]: (r["registros_descartados"], r["percentual"]) for r in orders.order_discard_ledger(spark, folder).collect()}
    assert {r["motivo"]: (r["registros_descartados"], r["percentual"]) for r in audit} == ledger
    for r in audit:
        assert (r["total_inicial"], r["total_final"], r["pct_descartado"], r["limite_pct"]) == (
            summary["total_inicial"],
            summary["total_final"],
            summary["pct_descartado"],
            30.0,
        )
        assert r["veredicto"] == ("APROVADO" if summary["pct_descartado"] <= 30.0 else "REPROVADO")


def test_write_stats_count_the_audited_rows(spark, folder):
    stats = orders.trusted_write_stats(spark, folder).first()
    assert stats["rows"] == orders.audited_orders(spark, folder).count()
    assert stats["files"] >= orders.audited_orders(spark, folder).select("ano", "mes").distinct().count()
    assert stats["mib"] > 0


KINDS = {
    "leituras": {"id": "i", "valor": "n", "data": "s"},
    "pedidos": {"id_pedido": "s", "ano": "i", "mes": "i", "categoria": "s", "regiao": "s", "valor": "n"},
}


def _ok(value, kind):
    if value is None:
        return True
    if isinstance(value, bool):
        return False
    return {"i": isinstance(value, int), "n": isinstance(value, NUMBER), "s": isinstance(value, str)}[kind]


def _parse(body):
    try:
        value = json.loads(body)
    except ValueError:
        return None
    return value if isinstance(value, list) else None


def _bad(dataset, element):
    return not isinstance(element, dict) or any(not _ok(element.get(f), k) for f, k in KINDS[dataset].items() if f in element)


def _records(folder, dataset, columns):
    rows = []
    for f in pq.read_table(f"{folder}/raw_files.parquet").to_pylist():
        if f["dataset"] != dataset:
            continue
        for pos, e in enumerate(_parse(f["body"]) or []):
            if not _bad(dataset, e):
                rows.append({"file_name": f["file_name"], "position": pos, "landed_at": f["landed_at"], **{c: e.get(c) for c in columns}})
    return pd.DataFrame(rows, columns=["file_name", "position", "landed_at", *columns])
