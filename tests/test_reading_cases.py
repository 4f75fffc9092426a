"""Keep-newest, then filter; star schema, KPIs and features on hand-written rows."""

import datetime as dt

import pytest

from lakesmith.plans import features, mart, readings

SCHEMA = "file_name string, position long, landed_at timestamp_ntz, id long, valor double, data string, fonte string, obs string"
T0 = dt.datetime(2024, 5, 1)


def _feed(spark, rows):
    return spark.createDataFrame([("leituras_1.json", seq, T0, i, v, d, None, None) for seq, i, v, d in rows], SCHEMA)


CASE = [
    (0, 1, 10.0, "2024-01-01"),
    (1, 1, 20.0, "2024-01-07"),
    (2, 2, 5.0, "2024-01-01"),
    (3, 2, -1.0, "2024-01-02"),
    (4, None, 7.0, "2024-01-03"),
    (5, 3, None, "2024-01-03"),
    (6, 4, 0.0, "2024-04-01"),
    (7, 4, 9.0, None),
    (8, 5, float("nan"), "2024-02-01"),
]


def test_keep_newest_then_filter(spark):
    got = {r["id"]: (r["valor"], r["data"]) for r in readings.trusted_candidates(_feed(spark, CASE)).collect()}
    assert got == {1: (20.0, "2024-01-07"), 4: (0.0, "2024-04-01")}


def test_star_schema_and_kpis(spark):
    fact = mart.fact_table(readings.trusted_valid(readings.trusted_candidates(_feed(spark, CASE))))
    dim = {tuple(r) for r in mart.date_dimension(fact).collect()}
    assert dim == {(dt.date(2024, 1, 7), 2024, 1, 1, 0), (dt.date(2024, 4, 1), 2024, 4, 2, 1)}
    k = mart.kpis(mart.select_years(mart.star_rows(fact, mart.date_dimension(fact)), None)).first()
    assert (k["total"], k["media"], k["registros"]) == (20.0, 10.0, 2)
    empty = mart.kpis(mart.select_years(mart.star_rows(fact, mart.date_dimension(fact)), [])).first()
    assert (empty["total"], empty["media"], empty["registros"]) == (0.0, None, 0)


def test_validation_failures_stop_the_write(spark, tmp_out):
    rows = CASE + [(9, 0, 1.0, "2024-01-01"), (10, 6, 1.0, None)]
    feed = _feed(spark, rows)
    failures = {(r["id"], r["check_name"], r["failure_case"]) for r in readings.trusted_failures(readings.trusted_candidates(feed)).collect()}
    assert failures == {(0, "id_greater_than_0", "0"), (6, "data_not_null", None)}
    with pytest.raises(readings.TrustedValidationFailed):
        readings.run_trusted_readings(feed, f"{tmp_out}/trusted")
    written = readings.run_trusted_readings(_feed(spark, CASE), f"{tmp_out}/trusted")
    assert written.count() == 2


def test_feature_rows_not_days(spark):
    rows = [(i, 1, float(i + 1), f"2024-01-0{i + 1}") for i in range(8)]
    rows += [(8, 1, 9.0, "2024-02-01"), (9, 2, 9.0, "2024-01-05")]
    out = {r["data"]: r for r in features.features(_feed(spark, rows)).collect()}
    assert len(out) == 8
    r = out[dt.date(2024, 1, 2)]
    assert (r["valor"], r["media_movel_7d"], r["rank_valor"], r["lag_1d"], r["lag_7d"]) == (2.0, 1.5, 9, 1.0, None)
    r = out[dt.date(2024, 1, 8)]
    assert (r["media_movel_7d"], r["rank_valor"], r["lag_1d"], r["lag_7d"]) == (5.0, 3, 7.0, 1.0)
    r = out[dt.date(2024, 2, 1)]
    assert (r["media_movel_7d"], r["rank_valor"], r["lag_1d"], r["lag_7d"]) == (6.0, 1, 8.0, 2.0)
