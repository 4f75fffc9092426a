"""Laws of the jobs: nothing lost or counted twice, dedup idempotent, results
independent of partitioning, failed runs leave earlier output untouched,
replayed stream batches replace themselves."""

import math
import os

import pytest
from pyspark.sql import functions as F

from lakesmith.operators.quality import QualityGateFailed
from lakesmith.plans import orders, readings


@pytest.fixture(scope="module")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


def _rows(df):
    def canon(v):
        return "nan" if isinstance(v, float) and math.isnan(v) else v

    return sorted((tuple(canon(v) for v in r) for r in df.collect()), key=repr)


def test_kept_plus_discarded_is_input(spark, small):
    feed = orders.orders(spark, small)
    tagged = orders.tag_orders(feed)
    summary = orders.quality_summary(tagged).first()
    ledger = orders.discard_ledger(tagged, orders.DUPLICATE, orders.order_rules())
    assert summary["total_inicial"] == orders.in_scope(feed).count()
    assert summary["total_final"] == orders.clean_orders(tagged).count()
    assert summary["total_descartado"] == ledger.agg(F.sum("registros_descartados")).first()[0]
    tags = orders.expand_tags(tagged, orders.DUPLICATE, ["file_name", "position", "id_pedido"])
    assert tags.count() == summary["total_inicial"]


def test_keep_newest_is_idempotent(spark, small):
    once = readings.latest_per_entity(readings.readings(spark, small))
    twice = readings.latest_per_entity(once)
    assert _rows(once) == _rows(twice)


def test_results_do_not_depend_on_partitioning(spark, small):
    feed = readings.readings(spark, small)
    a = readings.trusted_candidates(feed)
    b = readings.trusted_candidates(feed.repartition(37, "position"))
    assert _rows(a) == _rows(b)
    o = orders.orders(spark, small)
    assert _rows(orders.clean_orders(orders.tag_orders(o))) == _rows(orders.clean_orders(orders.tag_orders(o.repartition(13))))


def test_failed_gate_leaves_previous_output(spark, small, tmp_out):
    feed = orders.orders(spark, small)
    trusted, audit = f"{tmp_out}/trusted", f"{tmp_out}/audit"
    orders.run_audited_orders(feed, trusted, audit, check_contract=False)
    before = _rows(orders.read_trusted_orders(spark, trusted))
    with pytest.raises(QualityGateFailed):
        orders.run_audited_orders(feed, trusted, audit, limit_pct=1.0, check_contract=False)
    assert _rows(orders.read_trusted_orders(spark, trusted)) == before
    assert spark.read.parquet(audit).select("run_at").distinct().count() == 2


def test_failed_validation_leaves_previous_output(spark, small, tmp_out):
    path = f"{tmp_out}/trusted"
    valid = readings.trusted_valid(readings.trusted_candidates(readings.readings(spark, small)))
    valid.write.parquet(path)
    before = _rows(spark.read.parquet(path))
    with pytest.raises(readings.TrustedValidationFailed):
        readings.run_trusted_readings(readings.readings(spark, small), path)
    assert _rows(spark.read.parquet(path)) == before
