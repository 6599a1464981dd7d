"""Queries whose rows are not fixed exactly, checked against brute-force computations in pandas."""

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from fareway.operators import learning, models
from fareway.plans import learning as learning_jobs
from fareway.plans import maintenance, reports
from fareway.sources.tables import taxi_zones, trip_records


def test_inverted_intervals_rows_are_inverted_and_distinct(spark, sf01):
    raw = trip_records(spark, sf01)
    qualifying = raw.where("tpep_pickup_datetime > tpep_dropoff_datetime")
    for n in (0, 3, 20, 10**6):
        out = reports.inverted_intervals(spark, sf01, n)
        assert out.count() == min(n, qualifying.count())
        assert out.exceptAll(qualifying.select(*out.columns)).count() == 0


def test_fare_quantiles_within_rank_error(spark, sf01):
    out = {r["pickup_hour"]: r for r in reports.fare_quantiles_by_hour(spark, sf01).collect()}
    fct = reports.facts(spark, sf01).select("pickup_hour", "fare_amount").toPandas()
    for hour, grp in fct.groupby("pickup_hour"):
        fares = np.sort(grp["fare_amount"].to_numpy())
        n = len(fares)
        assert out[hour]["trip_count"] == n
        for q, col in ((0.5, "fare_p50"), (0.9, "fare_p90"), (0.99, "fare_p99")):
            value = out[hour][col]
            assert value in set(fares)
            # With ties a value covers a range of ranks: rows below it up to rows at or below it.
            below = int(np.searchsorted(fares, value, side="left"))
            at_most = int(np.searchsorted(fares, value, side="right"))
            assert below <= math.ceil(q * n + 0.01 * n) and at_most >= math.floor(q * n - 0.01 * n)


def test_tip_drivers_match_brute_force(spark, sf01):
    got = {(r["factor"], r["payment_type"], r["level"]): r for r in learning_jobs.tip_drivers(spark, sf01).collect()}
    rows = learning.with_tip_ratio(learning_jobs.trips_with_zone(spark, sf01)).select(
        "tip_pct", F.hour("tpep_pickup_datetime").alias("hour"), "payment_type", "pickup_zone").toPandas()
    groups = [("payment_type", None, rows)]
    groups += [(factor, kind, own) for kind, own in rows.groupby("payment_type") for factor in ("hour", "pickup_zone")]
    for factor, kind, own in groups:
        mean, spread = own["tip_pct"].mean(), ((own["tip_pct"] - own["tip_pct"].mean()) ** 2).sum()
        levels = own.groupby(factor)["tip_pct"].agg(["count", "mean"])
        share = (levels["count"] * (levels["mean"] - mean) ** 2).sum()
        for level, row in levels.iterrows():
            r = got[(factor, kind, str(level))]
            assert r["trip_count"] == row["count"]
            assert r["mean_tip_pct"] == pytest.approx(row["mean"] * 100)
            assert r["effect_pct_points"] == pytest.approx((row["mean"] - mean) * 100, abs=1e-9)
            if spread > 1e-9:
                assert r["explained_share"] == pytest.approx(share / spread, abs=1e-9)


def test_demand_forecast_matches_brute_force(spark):
    base = dt.datetime(2025, 3, 3, 0, 0)
    rows = []
    for week in range(6):
        for h in (8, 17):
            for k in range(3 if h == 17 else 1):
                pickup = base + dt.timedelta(days=7 * week, hours=h, minutes=k)
                rows.append((pickup, 161 if k < 2 else 7))
    # Made-up trips for the test: zone 161 busy at 17:00 on Mondays, zone 7 once per week; an early row of the next
    # delivery and a wrong date lie after the history.
    rows += [(dt.datetime(2025, 4, 15, 9), 161), (dt.datetime(2031, 1, 1, 9), 7)]
    trips = spark.createDataFrame(rows, "tpep_pickup_datetime timestamp_ntz, pu_location_id bigint")
    out = learning.demand_forecast(trips, dt.date(2025, 4, 14)).toPandas()
    assert len(out) == 2 * 168
    hours = {dt.datetime(2025, 4, 14) + dt.timedelta(hours=h) for h in range(168)}
    assert {t.to_pydatetime() for t in pd.to_datetime(out["forecast_hour"])} == hours
    expected = {(r.pu_location_id, r.forecast_hour.to_pydatetime()): r.expected_trips for r in out.itertuples() if r.expected_trips}
    monday = dt.datetime(2025, 4, 14)
    assert expected == pytest.approx({
        (161, monday.replace(hour=8)): 1.0, (161, monday.replace(hour=17)): 2.0, (7, monday.replace(hour=17)): 1.0,
    })
    assert learning.demand_forecast(trips, dt.date(2025, 3, 5)).count() == 0


def test_scd2_handles_vanish_return_and_repeats(spark):
    # Made-up snapshots for the test: zone 1 renamed, zone 2 vanishes and returns, zone 3 repeated in one export.
    d = [dt.date(2024, 1, 1), dt.date(2024, 4, 1), dt.date(2024, 7, 1)]
    rows = [
        (d[0], 1, "B", "Old", "Boro Zone"), (d[1], 1, "B", "New", "Boro Zone"), (d[2], 1, "B", "New", "Boro Zone"),
        (d[0], 2, None, "Two", None), (d[2], 2, None, "Two", None),
        (d[0], 3, "C", "Three", "Airports"), (d[0], 3, "C", "Three", "Airports"),
        (d[1], 3, "C", "Three", "Airports"), (d[2], 3, "C", "Three", "Airports"),
    ]
    snaps = spark.createDataFrame(rows, "snapshot_date date, location_id bigint, borough string, zone string, "
                                        "service_zone string")
    got = sorted((tuple(r) for r in maintenance.scd2(snaps).collect()), key=str)
    assert got == sorted([
        (1, "B", "Old", "Boro Zone", d[0], d[1], False),
        (1, "B", "New", "Boro Zone", d[1], None, True),
        (2, None, "Two", None, d[0], d[1], False),
        (2, None, "Two", None, d[2], None, True),
        (3, "C", "Three", "Airports", d[0], None, True),
    ], key=str)
    assert sorted((tuple(r) for r in maintenance.scd2(snaps.unionAll(snaps)).collect()), key=str) == got


def test_zone_pair_durations_within_rank_error(spark, sf01):
    from fareway.operators import analytics

    trips = models.cleaned_trips(trip_records(spark, sf01))
    zones = taxi_zones(spark, sf01)
    got = {(r["pickup_borough"], r["dropoff_borough"], r["pickup_hour"]): r
           for r in analytics.zone_pair_durations(trips, zones).collect()}
    z = zones.select("location_id", "borough")
    pdf = (trips.join(z.withColumnRenamed("location_id", "pu_location_id").withColumnRenamed("borough", "pb"),
                      "pu_location_id", "left")
           .join(z.withColumnRenamed("location_id", "do_location_id").withColumnRenamed("borough", "db"),
                 "do_location_id", "left")
           .select("pb", "db", F.hour("tpep_pickup_datetime").alias("h"), "trip_duration_minutes").toPandas())
    assert sum(r["trip_count"] for r in got.values()) == len(pdf)
    for (pb, db, h), grp in pdf.groupby(["pb", "db", "h"], dropna=False):
        key = (None if pd.isna(pb) else pb, None if pd.isna(db) else db, h)
        values = np.sort(grp["trip_duration_minutes"].to_numpy())
        n = len(values)
        for q, col in ((0.5, "duration_p50"), (0.9, "duration_p90")):
            v = got[key][col]
            below = int(np.searchsorted(values, v, side="left"))
            at_most = int(np.searchsorted(values, v, side="right"))
            assert below <= math.ceil(q * n + 0.01 * n) and at_most >= math.floor(q * n - 0.01 * n)
