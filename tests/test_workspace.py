"""Shared folders come from the session's checkpoint setting."""

from lakesmith.workspace import run_folder, shared_root


def test_shared_root_follows_the_session(spark):
    root = shared_root(spark)
    assert root
    assert spark.sparkContext.getCheckpointDir()
    a, b = run_folder(spark, "job"), run_folder(spark, "job")
    assert a != b and a.startswith(root) and b.startswith(root)
