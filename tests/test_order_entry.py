"""Orders that arrive as text: conversion, quarantine, and the star schema made of clean ones."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakesmith.functions.casts import tolerant_cast
from lakesmith.operators.contracts import ContractViolation, MissingColumns
from lakesmith.operators.keys import surrogate_keys
from lakesmith.operators.quality import QualityGateFailed
from lakesmith.plans import backfill, order_star, orders

TEXT = (
    "file_name string, position long, landed_at timestamp_ntz, id_pedido string, ano string, mes string, "
    "categoria string, regiao string, valor string, canal int"
)
TYPED = TEXT.replace("ano string, mes string", "ano long, mes long").replace("valor string", "valor double")
T0 = dt.datetime(2024, 1, 1)


def _rows(spark, rows, schema=TEXT, day=0):
    landed = T0 + dt.timedelta(days=day)
    return spark.createDataFrame([(f"{day}.csv", i, landed, *r, 1) for i, r in enumerate(rows)], schema)


@pytest.mark.parametrize(
    "text,whole,number",
    [
        (" 7 ", 7, 7.0),
        ("07", 7, 7.0),
        ("\t7.0\xa0", 7, 7.0),
        ("2.5", 3, 2.5),
        ("-2.5", -3, -2.5),
        ("4.09e+01", 41, 40.9),
        ("12,50", None, None),
        ("R$ 5", None, None),
        ("", None, None),
        ("NaN", None, None),
        ("7d", None, None),
        ("0x10", None, None),
        ("99999999999999999999999", None, 1e23),
        (None, None, None),
    ],
)
def test_number_texts(spark, text, whole, number):
    row = spark.createDataFrame([(text,)], "t string").select(
        tolerant_cast(F.col("t"), T.StringType(), "bigint"), tolerant_cast(F.col("t"), T.StringType(), "double")
    )
    assert tuple(row.first()) == (whole, number)


GOOD = ("2024.0", " 7 ", " livros ", "sul", "1.5e1")
EXPORT = [
    ("A", *GOOD),
    ("B", "2024", "7", "livros", "sul", "12,50"),
    ("C", "dois mil", "7", "livros", "sul", "1"),
    ("D", "2024", "13", "livros", None, "-1"),
    ("E", "2019", "13", None, None, "1"),
    ("F", "2024", "7", "livros", None, "NaN"),
    *[(f"G{i}", *GOOD) for i in range(5)],
]


def test_backfill_quarantines_and_cleans_both_feeds_together(spark, tmp_out):
    feed = _rows(spark, [("A", 2024, 8, "outra", "sul", 2.0), ("B", 2024, 8, "jogos", "sul", 2.0)], TYPED, day=1)
    export = _rows(spark, EXPORT)
    stats = backfill.run_backfill([export, feed], f"{tmp_out}/t", f"{tmp_out}/a", f"{tmp_out}/q").first()
    kept = {r["id_pedido"]: tuple(r)[1:] for r in orders.read_trusted_orders(spark, f"{tmp_out}/t").collect()}
    # A came first in the export; the broken B of the export does not hide the feed's
    assert kept["A"] == (2024, 7, "Livros", "SUL", 15.0) and kept["B"] == (2024, 8, "Jogos", "SUL", 2.0)
    assert stats["rows"] == len(kept) == 7
    rejected = {r["id_pedido"]: (r["valor"], r["failed_checks"]) for r in spark.read.parquet(f"{tmp_out}/q").collect()}
    assert rejected == {
        "B": ("12,50", ["valor dtype_double"]),
        "C": ("1", ["ano dtype_bigint"]),
        "D": ("-1", ["mes in_range", "valor greater_or_equal_0"]),
    }
    assert {r["motivo"] for r in spark.read.parquet(f"{tmp_out}/a").collect()} == {orders.DUPLICATE, orders.BAD_AMOUNT}


def test_backfill_converts_the_texts_of_an_export_only_once(spark, capsys):
    accepted = backfill.accepted_orders(backfill.saved_checks([_rows(spark, EXPORT)]))
    accepted.explain()
    plan = capsys.readouterr().out
    assert "failed_checks" in plan and "regexp_replace" not in plan
    assert accepted.where("id_pedido = 'A'").select("ano", "mes", "valor").first() == (2024, 7, 15.0)


def test_backfill_stops_at_the_gate_and_on_missing_columns(spark, tmp_out):
    bad = _rows(spark, [("A", *GOOD), ("B", *GOOD[:4], None)])
    with pytest.raises(QualityGateFailed):
        backfill.run_backfill([bad], f"{tmp_out}/t", f"{tmp_out}/a", f"{tmp_out}/q")
    assert spark.read.parquet(f"{tmp_out}/a").first()["veredicto"] == "REPROVADO"
    with pytest.raises(MissingColumns, match="mes"):
        backfill.run_backfill([bad.drop("mes")], f"{tmp_out}/t", f"{tmp_out}/a2", f"{tmp_out}/q2")


def test_audited_job_converts_text_and_names_the_column_it_cannot(spark, tmp_out):
    stats = orders.run_audited_orders(_rows(spark, [("A", *GOOD)]), f"{tmp_out}/t", f"{tmp_out}/a").first()
    assert stats["rows"] == 1
    with pytest.raises(ContractViolation) as stopped:
        orders.run_audited_orders(_rows(spark, EXPORT), f"{tmp_out}/t", f"{tmp_out}/a", quarantine_path=f"{tmp_out}/q")
    assert (stopped.value.column, stopped.value.check) == ("ano", "dtype_bigint")
    assert spark.read.parquet(f"{tmp_out}/q").count() == 3
    with pytest.raises(MissingColumns, match="regiao"):
        orders.run_audited_orders(_rows(spark, EXPORT).drop("regiao"), f"{tmp_out}/t", f"{tmp_out}/a")


def test_keys_follow_code_points_without_gaps(spark):
    labels = ["b", "a", "", "Z", "é", "é", "a", "\U0001f600", "￮", None] + [f"x{i}" for i in range(300)]
    df = spark.createDataFrame([(x, "same") for x in labels], "one string, two string")
    keys = {(r["column_name"], r["label"]): r["key"] for r in surrogate_keys(df, ["one", "two"]).collect()}
    expected = {("one", x): i for i, x in enumerate(sorted(set(labels) - {None}), 1)}
    assert keys == expected | {("two", "same"): 1}
    assert surrogate_keys(df.limit(0), ["one"]).count() == 0


def test_order_star_gives_back_the_cleaned_orders(spark, tmp_out):
    rows = [(f"P{i}", 2024, None if i % 5 == 0 else 13, "livros" if i % 2 else f"c{i}", "" if i % 3 else None, float(i)) for i in range(40)]
    cleaned = orders.clean_orders(orders.tag_orders(_rows(spark, rows, TYPED))).checkpoint()
    for _ in range(2):
        facts = order_star.build_order_star(cleaned, tmp_out)
    back = facts.join(spark.table("dim_categoria"), "categoria_id").join(spark.table("dim_regiao"), "regiao_id")
    assert sorted(map(tuple, back.select(*cleaned.columns).collect()), key=repr) == sorted(map(tuple, cleaned.collect()), key=repr)
