"""A build whose checks fail raises and leaves the previously live tables in place."""

import pytest
from pyspark.sql import functions as F

from fareway import config
from fareway.operators import quality
from fareway.plans import modeling
from fareway.plans.workspace import Workspace
from fareway.sources.loadlog import live_files


def live_set(ws, table):
    return {r["file_path"] for r in live_files(ws.log.read(), table).collect()}


def test_failing_check_keeps_previous_tables(spark, sf01, monkeypatch):
    ws = Workspace(spark, sf01)
    first = {r["model"]: r for r in modeling.build_models(ws, "2025-05-15 00:00:00").collect()}
    assert all(r["checks_failed"] == 0 for r in first.values())
    before = {t: live_set(ws, t) for t in (config.STAGING_TABLE, config.FACT_TABLE, modeling.DIM_DATE_TABLE)}
    real_suite = quality.suite

    def failing_suite(*frames):
        # A made-up failure for the test: every not_null check reports one violating row.
        out = real_suite(*frames)
        bad = F.col("check_name") == "not_null"
        return out.withColumn("failures", F.when(bad, F.lit(1)).otherwise(F.col("failures"))).withColumn(
            "passed", F.col("failures") == 0)

    monkeypatch.setattr(quality, "suite", failing_suite)
    with pytest.raises(quality.CheckFailed):
        modeling.build_models(ws, "2025-05-16 00:00:00")
    after = {t: live_set(ws, t) for t in before}
    assert after == before


def test_rebuild_gives_same_rows(spark, sf01):
    ws = Workspace(spark, sf01)
    one = sorted(tuple(r) for r in modeling.build_models(ws, "2025-05-15 00:00:00").collect())
    two = sorted(tuple(r) for r in modeling.build_models(ws, "2025-05-16 00:00:00").collect())
    assert one == two
