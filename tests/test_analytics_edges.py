"""Reports over rows with unusual values."""

from fareway.operators import analytics


def test_duplicate_trips_hold_few_rows_a_task(spark, monkeypatch):
    monkeypatch.setattr(analytics, "ROWS_PER_TASK", 10)
    rows = [(i, float(i), "a") for i in range(1, 190)] + [(0, 0.0, None), (0, -0.0, None), (0, float("nan"), "b")] * 2
    trips = spark.createDataFrame(rows, "id long, fare double, flag string")
    found = analytics.duplicate_trips(trips, trips.columns)
    assert found.rdd.getNumPartitions() == 20
    assert sorted((r.flag or "", r.copies) for r in found.collect()) == [("", 4), ("b", 2)]
