"""Broadcast hints are given only to sides that pass the row and byte bounds."""

from fareway.operators.joins import small_side


def hinted(df) -> bool:
    return "broadcast" in df._jdf.queryExecution().analyzed().toString().lower()


def test_small_side_bounds(spark):
    zones = spark.range(265).selectExpr("id AS location_id", "concat('zone ', id) AS zone")
    assert hinted(small_side(zones))
    assert not hinted(small_side(zones, max_rows=100))
    assert not hinted(small_side(zones, max_bytes=1000))
    empty = spark.range(0).selectExpr("id AS k")
    assert hinted(small_side(empty))
