"""Physical plans: no single-partition exchange over data rows, no Python
outside the JSON splitting step, filters and columns pushed to the scan."""

import contextlib
import io
import os

import pytest

from lakesmith.plans import features, mart, orders, readings


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


ROW_LEVEL = [
    readings.global_amount_rank,
    readings.reading_versions,
    readings.trusted_readings,
    readings.snapshot_resend_share,
    features.feature_store,
    orders.order_rule_tags,
    orders.audited_orders,
    mart.dashboard_rows,
]


@pytest.mark.parametrize("query", ROW_LEVEL, ids=lambda q: q.__name__)
def test_no_single_partition_or_python(spark, data_dir, query):
    plan = _plan(query(spark, os.path.join(data_dir, "sf0.001")))
    assert "SinglePartition" not in plan
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scan_reads_only_needed_columns(spark, data_dir):
    plan = _plan(readings.trusted_readings(spark, os.path.join(data_dir, "sf0.001")))
    schema_lines = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert schema_lines and all("fonte" not in line and "obs" not in line for line in schema_lines)
    assert "PushedFilters: [IsNotNull(id)]" in plan


def test_year_scope_is_pushed_down(spark, data_dir):
    plan = _plan(orders.audited_orders(spark, os.path.join(data_dir, "sf0.001")))
    assert "GreaterThanOrEqual(ano,2020)" in plan and "LessThanOrEqual(ano,2025)" in plan
    assert "canal" not in "".join(line for line in plan.splitlines() if "ReadSchema" in line)


def test_top_one_per_key_is_combined_before_the_shuffle(spark, data_dir):
    plan = _plan(readings.latest_reading_per_id(spark, os.path.join(data_dir, "sf0.001")))
    assert "partial_max_by" in plan
