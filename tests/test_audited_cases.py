"""Audited cleaning on hand-written rows: rule order, copies, ledger and the
30% gate boundary."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lakesmith.operators.contracts import ContractViolation
from lakesmith.operators.quality import QualityGateFailed
from lakesmith.plans import orders

SCHEMA = (
    "file_name string, position long, landed_at timestamp_ntz, id_pedido string, ano long, mes long, "
    "categoria string, regiao string, valor double"
)
T0 = dt.datetime(2024, 1, 1)


def _rows(with_h=True):
    rows = [
        (0, "A", 2024, 1, " cama-mesa ", " sul", 10.0),
        (1, "A", 2024, 2, "outra", "sul", 99.0),
        (2, "B", 2020, 12, "ELETRÔNICOS", None, 0.0),
        (3, "C", 2025, 6, "d'água", "", 5.0),
        (4, "D", 2024, 1, "tv 4k", "norte", None),
        (5, "D", 2024, 1, "tv 4k", "norte", 8.0),
        (6, "E", 2024, 1, "tv 4k", "norte", 1.0),
        (7, "F", 2024, 1, "livros", "sul", 2.0),
        (8, "G", 2024, 1, "livros", "sul", 3.0),
        (9, "H", 2024, 1, "livros", "sul", 4.0),
        (10, "I", 2019, 1, "livros", "sul", 4.0),
    ]
    if not with_h:
        rows = [r for r in rows if r[1] != "H"]
    return [("pedidos_1.json", seq, T0, *rest) for seq, *rest in rows]


def test_cleaning_and_gate_boundary(spark):
    feed = spark.createDataFrame(_rows(), SCHEMA)
    tagged = orders.tag_orders(feed)
    clean = {r["id_pedido"]: r for r in orders.clean_orders(tagged).collect()}
    assert sorted(clean) == ["A", "B", "C", "E", "F", "G", "H"]
    assert (clean["A"]["categoria"], clean["A"]["regiao"]) == ("Cama-Mesa", "SUL")
    assert (clean["B"]["categoria"], clean["B"]["regiao"]) == ("Eletrônicos", "NÃO INFORMADA")
    assert (clean["C"]["categoria"], clean["C"]["regiao"]) == ("D'Água", "")
    assert clean["E"]["categoria"] == "Tv 4K"
    ledger = {r["motivo"]: (r["registros_descartados"], r["percentual"]) for r in orders.discard_ledger(tagged, orders.DUPLICATE, orders.order_rules()).collect()}
    assert ledger == {orders.DUPLICATE: (2, 20.0), orders.BAD_AMOUNT: (1, 10.0)}
    summary = orders.quality_summary(tagged).first()
    assert (summary["total_inicial"], summary["total_final"], summary["pct_descartado"]) == (10, 7, 30.0)
    assert orders.gate_verdict(orders.quality_summary(tagged)).first()["veredicto"] == "APROVADO"


def test_gate_fails_above_limit_and_audit_is_kept(spark, tmp_out):
    feed = spark.createDataFrame(_rows(with_h=False), SCHEMA)
    verdict = orders.gate_verdict(orders.quality_summary(orders.tag_orders(feed))).first()
    assert (verdict["pct_descartado"], verdict["veredicto"]) == (33.33, "REPROVADO")
    with pytest.raises(QualityGateFailed):
        orders.run_audited_orders(feed, f"{tmp_out}/trusted", f"{tmp_out}/audit", check_contract=False)
    audit = spark.read.parquet(f"{tmp_out}/audit")
    assert audit.where(F.col("veredicto") == "REPROVADO").count() == 2
    with pytest.raises(Exception):
        spark.read.parquet(f"{tmp_out}/trusted").count()


def test_contract_stops_first(spark, tmp_out):
    feed = spark.createDataFrame(_rows(), SCHEMA).withColumn(
        "categoria", F.when(F.col("id_pedido") == "F", None).otherwise(F.col("categoria"))
    )
    with pytest.raises(ContractViolation) as err:
        orders.run_audited_orders(feed, f"{tmp_out}/trusted", f"{tmp_out}/audit")
    assert (err.value.column, err.value.check, err.value.failing_rows) == ("categoria", "not_null", 1)


def test_copies_are_duplicates_once(spark):
    rows = _rows()
    # a repeated delivery of the first row, and a later row with a NULL category
    rows.append(rows[0])
    rows.append(("pedidos_2.json", 0, T0 + dt.timedelta(days=1), "B", 2024, 1, None, "sul", 1.0))
    tagged = orders.tag_orders(spark.createDataFrame(rows, SCHEMA))
    tags = orders.expand_tags(tagged, orders.DUPLICATE, ["file_name", "position", "id_pedido"])
    counts = {r["motivo"]: r["count"] for r in tags.groupBy("motivo").count().collect()}
    assert counts == {orders.DUPLICATE: 4, orders.BAD_AMOUNT: 1, None: 7}
    assert orders.quality_summary(tagged).first()["total_inicial"] == 12


def test_partition_write_keeps_other_partitions(spark, tmp_out):
    from lakesmith.sources.sinks import write_partitions

    path = f"{tmp_out}/tree"
    old = spark.createDataFrame([("Z", 2019, 12, "X", "Y", 1.0), ("A", 2024, 1, "old", "old", 5.0)], "id_pedido string, ano long, mes long, categoria string, regiao string, valor double")
    write_partitions(old, path, ["ano", "mes"])
    feed = spark.createDataFrame(_rows(), SCHEMA)
    write_partitions(orders.clean_orders(orders.tag_orders(feed)), path, ["ano", "mes"])
    back = {(r["id_pedido"], r["ano"], r["mes"]) for r in orders.read_trusted_orders(spark, path).collect()}
    assert ("Z", 2019, 12) in back
    assert ("A", 2024, 1) in back and len([b for b in back if b[0] == "A"]) == 1
    assert len(back) == 8


def test_many_copies_expand_in_chunks(spark):
    # made-up: one order delivered 23 times in one snapshot, one other order
    rows = [("pedidos_1.json", 0, T0, "A", 2024, 1, "livros", "sul", 1.0)] * 23
    rows.append(("pedidos_1.json", 1, T0, "B", 2024, 1, None, "sul", 1.0))
    tagged = orders.tag_orders(spark.createDataFrame(rows, SCHEMA))
    tags = orders.expand_tags(tagged, orders.DUPLICATE, ["file_name", "position", "id_pedido"], chunk=5)
    counts = {r["motivo"]: r["count"] for r in tags.groupBy("motivo").count().collect()}
    assert counts == {None: 1, orders.DUPLICATE: 22, orders.NULL_CATEGORY: 1}
