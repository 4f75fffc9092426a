"""Bucketed rank, numbering and profiles against brute force."""

import math
import random

from pyspark.sql import functions as F

from lakesmith.operators.dedup import latest_per_key, newest_first_order, number_newest_first
from lakesmith.operators.ordinal import rank_descending
from lakesmith.operators.profile import profile


def test_rank_matches_brute_force(spark):
    rnd = random.Random(7)
    values = [rnd.choice([None, float("nan"), 0.0, 5.0, 9.99e8]) if rnd.random() < 0.3 else round(rnd.uniform(-50, 500), 1) for _ in range(3000)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "k long, v double")
    got = {r["k"]: r["r"] for r in rank_descending(df, "v", "r", buckets=16).collect()}
    clean = [None if v is None or math.isnan(v) else v for v in values]
    non_null = [v for v in clean if v is not None]
    for k, v in enumerate(clean):
        want = len(non_null) + 1 if v is None else 1 + sum(1 for x in non_null if x > v)
        assert got[k] == want


def test_numbering_matches_brute_force(spark):
    rnd = random.Random(3)
    rows = []
    for i in range(2000):
        key = rnd.choice([None, 1, 2, 3, 4242, 4242, 4242])
        date = rnd.choice([None, "2024-01-01", "2024-01-02", "2024-01-03"])
        rows.append((key, date, rnd.randint(0, 5), f"f{rnd.randint(0, 9)}", i))
    # made-up repeated deliveries: one record eleven more times, others twice
    rows += [rows[7]] * 11 + rows[100:140]
    df = spark.createDataFrame(rows, "id long, data string, landed_at long, file_name string, position long")
    numbered = number_newest_first(df, "id", "data", ["landed_at", "file_name", "position"], ["file_name", "position"], chunk=4)
    got = {}
    for r in numbered.collect():
        got.setdefault(r["position"], []).append(r["version"])

    def order(r):
        return (r[1] is not None, r[1] or "", r[2], r[3], r[4])

    for key in {r[0] for r in rows}:
        mine = sorted([r for r in rows if r[0] == key], key=order, reverse=True)
        expected, version = {}, 1
        for r in mine:
            expected.setdefault(r[4], []).append(version)
            version += 1
        for pos, versions in expected.items():
            assert sorted(got[pos]) == versions


def test_latest_per_key_null_date_loses(spark):
    df = spark.createDataFrame([(1, None, 9), (1, "2024-01-01", 1), (2, None, 3)], "id long, data string, position long")
    got = {r["id"]: r["position"] for r in latest_per_key(df, ["id"], newest_first_order("data", ["position"])).collect()}
    assert got == {1: 1, 2: 3}


def optimized_plan(df, capsys):
    capsys.readouterr()
    df.explain("extended")
    return capsys.readouterr().out.split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0].splitlines()


def test_numbering_carries_cell_columns_once(spark, capsys):
    df = spark.createDataFrame([(1, "2024-01-01", 5, "f", 0)], "id long, data string, landed_at long, file_name string, position long")
    numbered = number_newest_first(df, "id", "data", ["landed_at", "file_name", "position"], ["file_name", "position"])
    made = [line.split("], [")[-1] for line in optimized_plan(numbered, capsys) if " AS _cell#" in line]
    assert made
    assert all(columns.count("landed_at#") == 1 for columns in made)


def test_profile_of_one_to_four(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (None,)], "x double")
    r = profile(df).first()
    assert (r["count"], r["mean"], r["min"], r["max"], r["n_rows"], r["n_columns"]) == (4, 2.5, 1.0, 4.0, 5, 1)
    assert math.isclose(r["std"], 1.290994, rel_tol=1e-6)
    assert (r["p25"], r["p50"], r["p75"]) == (1.75, 2.5, 3.25)


def test_profile_empty_and_single(spark):
    df = spark.createDataFrame([(None, 3.0)], "x double, y double")
    rows = {r["column_name"]: r for r in profile(df).collect()}
    assert rows["x"]["count"] == 0 and rows["x"]["mean"] is None and rows["x"]["p50"] is None
    assert rows["y"]["std"] is None and rows["y"]["p25"] == 3.0


def test_profile_quartiles_brute_force(spark):
    import numpy as np

    rnd = random.Random(11)
    vals = [float(rnd.randint(0, 40)) for _ in range(999)]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    r = profile(df.select(F.col("x")), exact=True).first()
    assert [r["p25"], r["p50"], r["p75"]] == [float(np.percentile(vals, q)) for q in (25, 50, 75)]
