"""Jobs that follow the readings over time: history, revisions, incremental
features and saved profiles.  The small feeds are made up for the tests."""

import datetime as dt
import math
import random

import pytest
from lakesmith.plans import feature_changes, features, profile_trend
from lakesmith.plans.readings import trusted_candidates
from lakesmith.sources.sinks import read_current

SCHEMA = "file_name string, position long, landed_at timestamp_ntz, id long, valor double, data string"
START = dt.datetime(2024, 1, 1)


def _feed(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def _random_rows(seed, snapshots=12, size=25):
    """Snapshots with late, corrected, resent and invalid readings of few entities; some land together."""
    rng = random.Random(seed)
    rows = []
    for n in range(snapshots):
        at = START + dt.timedelta(hours=9 * (n - n % 4 // 3))
        for p in range(size):
            valor = rng.choice([None, math.nan, -1.0, 0.0, 0.1, 0.2, 5.0, 5.0, 9.99e8])
            data = rng.choice([None, *[f"2024-01-{d:02d}" for d in range(1, 12)]])
            rows.append((f"s{n:02d}", p, at, rng.choice([None, -1, 0, 1, 1, 1, 2, 3]), valor, data))
        rows.append(rows[-1])
    return rows


def _set(df):
    rows = [tuple(r) for r in df.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_updated_features_equal_a_full_rebuild(spark, tmp_out):
    rows = _random_rows(4, snapshots=5, size=12)
    path = f"{tmp_out}/features"
    feature_changes.start_feature_table(_feed(spark, [r for r in rows if r[0] < "s02"]), path)
    for name in ("s02", "s03", "s04"):
        old = {r[:2]: r for r in map(tuple, feature_changes.feature_rows(read_current(spark, path)).drop("rank_valor").collect())}
        changes = feature_changes.update_feature_table(_feed(spark, [r for r in rows if r[0] == name]), path)
        for r in changes.drop("rank_valor").collect():
            key, change = (r["id"], r["data"]), r["change"]
            assert (key in old) == (change != "insert")
            if change == "delete":
                del old[key]
            else:
                old[key] = (*key, *r[3:])
        stored = feature_changes.feature_rows(read_current(spark, path))
        assert _set(stored) == _set(features.features(_feed(spark, [r for r in rows if r[0] <= name])))
        assert set(old.values()) == _set(stored.drop("rank_valor"))


def test_a_resent_snapshot_changes_no_feature(spark, tmp_out):
    rows = [("a", d, START, 1, float(d), f"2024-01-{d:02d}") for d in range(1, 10)]
    feature_changes.start_feature_table(_feed(spark, rows), f"{tmp_out}/features")
    again = [("b", p, START + dt.timedelta(days=1), *rest) for _, p, _, *rest in rows]
    assert feature_changes.update_feature_table(_feed(spark, again), f"{tmp_out}/features").count() == 0


def test_profiles_are_saved_once_and_merge_within_one_percent(spark, tmp_out):
    rng = random.Random(5)
    rows = [
        (f"s{n}", p, START + dt.timedelta(days=20 * n), 1, rng.choice([None, math.nan, rng.gauss(0, 9), 1.0]), None)
        for n in range(4)
        for p in range(3000)
    ]
    early = [r for r in rows if r[0] < "s2"]
    profile_trend.save_profiles(_feed(spark, early + early[:50]), f"{tmp_out}/profiles")
    # the first snapshots are not needed again
    profile_trend.save_profiles(_feed(spark, rows[len(early) :]), f"{tmp_out}/profiles")
    saved = profile_trend.save_profiles(_feed(spark, rows), f"{tmp_out}/profiles")
    assert saved.count() == 4
    trend = profile_trend.profile_trend(saved).collect()
    assert len(trend) == 2 * len({r[2].month for r in rows})
    for row in trend:
        months = [row["mes"].month] if row["periodo"] == "mes" else range(1, row["mes"].month + 1)
        amounts = sorted(r[4] for r in rows if r[2].month in months and r[4] is not None and not math.isnan(r[4]))
        n = len(amounts)
        assert (row["registros"], row["minimo"], row["maximo"]) == (n, amounts[0], amounts[-1])
        assert row["media"] == pytest.approx(sum(amounts) / n)
        for q in (0.25, 0.5, 0.75):
            places = [i + 1 for i, a in enumerate(amounts) if a == row[f"p{q * 100:.0f}"]]
            assert min(abs(i - math.ceil(q * n)) for i in places) <= 0.01 * n
