"""Strict casts, contract coercion, NULLs-last sorts, the distributed fetch
with a recorded-response transport, and the mart job."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lakesmith.functions.casts import project_cast, sort_nulls_last
from lakesmith.operators.contracts import Contract, MissingColumns, coerce, coercible, violation_counts
from lakesmith.plans import mart, readings
from lakesmith.sources.sinks import read_current


def test_strict_cast_rounds_and_fails(spark):
    df = spark.createDataFrame([(2.7, "3")], "x double, s string")
    r = project_cast(df, [("x", "int", "x"), ("s", "int", "s")]).first()
    assert (r["x"], r["s"]) == (3, 3)
    with pytest.raises(Exception):
        project_cast(spark.createDataFrame([("x",)], "s string"), [("s", "int", "s")]).collect()


def test_coerce_counts_values_that_do_not_survive(spark):
    df = spark.createDataFrame([("1", "a"), ("x", "b"), (None, "c")], "id string, extra string")
    coerced = coerce(df, {"id": "bigint"})
    assert coerced.columns[:2] == ["id", "extra"]
    counts = violation_counts(coerced, Contract([coercible("id", "bigint")])).first()
    assert counts["failing_rows"] == 1
    with pytest.raises(MissingColumns):
        coerce(df, {"valor": "double"})


def test_sort_puts_nulls_last(spark):
    df = spark.createDataFrame([(2,), (None,), (1,)], "x int")
    assert [r["x"] for r in sort_nulls_last(df, "x").collect()] == [1, 2, None]


def test_mart_job_builds_tables_and_dictionary(spark, data_dir, tmp_out):
    feed = readings.readings(spark, os.path.join(data_dir, "sf0.001"))
    described = {(r["table_name"], r["column_name"]): r["column_type"] for r in mart.run_mart(feed, tmp_out).collect()}
    assert described[("trusted", "data")] == "string"
    assert described[("fato_principal", "data")] == "date"
    assert described[("dim_tempo", "dia_semana")] == "bigint"
    assert read_current(spark, f"{tmp_out}/features").count() > 0
    _, missing = mart.describe_tables(spark, ["fato_principal", "no_such_table"])
    assert missing == ["no_such_table"]
    assert spark.table("fato_principal").where(F.col("id") <= 0).count() == 0


def test_quarantine_keeps_repeated_rows_and_comes_before_the_stop(spark, data_dir, tmp_out):
    from lakesmith.operators.contracts import ContractViolation
    from lakesmith.plans import orders

    feed = orders.orders(spark, os.path.join(data_dir, "sf0.001"))
    twice = feed.unionByName(feed)
    with pytest.raises(ContractViolation):
        orders.run_audited_orders(twice, f"{tmp_out}/t", f"{tmp_out}/a", quarantine_path=f"{tmp_out}/q")
    assert spark.read.parquet(f"{tmp_out}/q").count() == 2 * orders.contract_failures(feed).count()


def test_quarantined_readings_are_the_failing_candidates(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    kept = readings.trusted_readings_quarantine(spark, root)
    failures = readings.trusted_readings_failures(spark, root).count()
    assert kept.select(F.explode("failed_checks")).count() == failures > 0
    assert kept.count() == kept.select("id").distinct().count()


def test_stats_leave_out_partitions_of_earlier_runs(spark, tmp_out):
    from lakesmith.sources.sinks import write_partitions, write_stats

    first = spark.createDataFrame([(2020, 1, 1.0), (2021, None, 2.0)], "ano long, mes long, valor double")
    later = spark.createDataFrame([(2021, None, 3.0), (2021, None, 4.0)], first.schema)
    write_partitions(first, f"{tmp_out}/t", ["ano", "mes"])
    write_partitions(later, f"{tmp_out}/t", ["ano", "mes"])
    assert write_stats(spark, f"{tmp_out}/t", later.select("ano", "mes")).first()["rows"] == 2
    assert write_stats(spark, f"{tmp_out}/t").first()["rows"] == 3


def test_strict_cast_keeps_large_integers_and_rounds_doubles_to_even(spark):
    from lakesmith.functions.casts import project_cast

    row = spark.createDataFrame([("9007199254740993", 2.5, "2.5")], "a string, b double, c string")
    got = project_cast(row, [("a", "bigint", "a"), ("b", "bigint", "b"), ("c", "bigint", "c")]).first()
    assert tuple(got) == (9007199254740993, 2, 3)


def test_failed_rebuild_leaves_the_old_table(spark, tmp_out):
    from lakesmith.sources.sinks import replace_table

    replace_table(spark.range(3), "rebuilt", f"{tmp_out}/rebuilt")
    with pytest.raises(Exception, match="stop here"):
        replace_table(spark.range(3).select(F.raise_error(F.lit("stop here")).alias("id")), "rebuilt", f"{tmp_out}/rebuilt")
    assert spark.table("rebuilt").count() == 3


def test_a_write_that_stops_anywhere_leaves_the_old_version(spark, tmp_out, monkeypatch):
    from lakesmith.sources import sinks

    path = f"{tmp_out}/table"
    assert sinks.read_current(spark, path) is None
    sinks.replace_parquet(spark.range(3), path)
    with pytest.raises(Exception, match="stop here"):
        sinks.replace_parquet(spark.range(9).select(F.when(F.col("id") > 7, F.raise_error(F.lit("stop here"))).alias("id")), path)
    assert sinks.read_current(spark, path).count() == 3

    def stopped(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(sinks, "_switch", stopped)
        with pytest.raises(KeyboardInterrupt):
            sinks.replace_parquet(spark.range(4), path)
    assert sinks.read_current(spark, path).count() == 3
    # a table may be replaced by rows computed from itself
    sinks.replace_parquet(sinks.read_current(spark, path).where("id > 0"), path)
    assert sinks.read_current(spark, path).count() == 2


def test_replaced_tables_follow_new_rows_and_new_columns(spark, tmp_out):
    from lakesmith.sources.sinks import replace_table

    for rows in (spark.range(2), spark.range(5), spark.range(4).withColumn("more", F.lit("x"))):
        replace_table(rows, "followed", f"{tmp_out}/followed")
        assert spark.table("followed").columns == rows.columns
        assert spark.table("followed").count() == rows.count()
