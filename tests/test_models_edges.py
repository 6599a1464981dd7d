"""Edge rows through the model chain, with answers worked out by hand, in UTC and in a zone with daylight saving."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from fareway import config
from fareway.operators import analytics, models, occupancy, quality

BASE = dict(
    vendor_id=1, passenger_count=1, ratecode_id=1, store_and_fwd_flag="N", pu_location_id=161, do_location_id=1,
    payment_type=1, extra=0.0, mta_tax=0.5, tolls_amount=0.0, improvement_surcharge=1.0, total_amount=13.5,
    congestion_surcharge=2.5, airport_fee=0.0, source_file="landing/yellow_taxi/year=2025/month=01/f.parquet",
)


def ts(text):
    return dt.datetime.fromisoformat(text) if text else None


def trip(pickup="2025-01-15 10:00:00", dropoff="2025-01-15 10:10:00", fare=10.0, dist=2.0, tip=2.0, **extra):
    row = dict(BASE, tpep_pickup_datetime=ts(pickup), tpep_dropoff_datetime=ts(dropoff), fare_amount=fare,
               trip_distance=dist, tip_amount=tip)
    row.update(extra)
    return tuple(row[c] for c in config.TRIP_COLUMN_NAMES)


# (label, row, kept by staging, kept by the outlier filter, expected duration)
CASES = [
    ("plain", trip(), True, True, 10),
    ("crosses a minute", trip("2025-01-15 10:00:59", "2025-01-15 10:01:01"), True, True, 1),
    ("within a minute", trip("2025-01-15 10:00:01", "2025-01-15 10:00:59"), True, True, 0),
    ("zero length", trip("2025-01-15 10:00:00", "2025-01-15 10:00:00"), True, True, 0),
    ("daylight saving gap", trip("2024-03-10 01:59:30", "2024-03-10 02:30:10"), True, True, 31),
    ("month end", trip("2025-01-31 23:55:00", "2025-02-01 00:05:00"), True, True, 10),
    ("new year", trip("2024-12-31 23:55:00", "2025-01-01 00:05:00"), False, False, None),
    ("inverted", trip("2025-01-15 10:10:00", "2025-01-15 10:00:00"), False, False, None),
    ("null pickup", trip(None, "2025-01-15 10:00:00"), False, False, None),
    ("null dropoff", trip("2025-01-15 10:00:00", None), False, False, None),
    ("2008", trip("2008-12-31 10:00:00", "2008-12-31 10:10:00"), False, False, None),
    ("2009 floor", trip("2009-01-01 00:00:00", "2009-01-01 00:10:00"), True, False, None),
    ("2024 floor", trip("2024-01-01 00:00:00", "2024-01-01 00:10:00"), True, True, 10),
    ("2026", trip("2026-01-15 10:00:00", "2026-01-15 10:10:00"), True, True, 10),
    ("upper bounds", trip(fare=500.0, dist=100.0, tip=0.0), True, True, 10),
    ("zero fare", trip(fare=0.0), True, False, None),
    ("negative fare", trip(fare=-1.0), True, False, None),
    ("fare above 500", trip(fare=500.01), True, False, None),
    ("NaN fare", trip(fare=float("nan")), True, False, None),
    ("null fare", trip(fare=None), True, False, None),
    ("zero distance", trip(dist=0.0), True, False, None),
    ("distance above 100", trip(dist=100.01), True, False, None),
    ("null distance", trip(dist=None), True, False, None),
    ("negative tip", trip(tip=-0.01), True, False, None),
    ("null tip", trip(tip=None), True, False, None),
    ("NaN tip", trip(tip=float("nan")), True, True, 10),
    ("null passengers", trip(passenger_count=None), True, True, 10),
]


@pytest.fixture(params=["UTC", "America/New_York"])
def zoned(spark, request):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


def frame(spark, rows):
    return spark.createDataFrame(rows, config.ddl(config.TRIP_COLUMNS))


@pytest.mark.parametrize("label,row,staged,kept,duration", CASES, ids=[c[0] for c in CASES])
def test_edge_row(zoned, label, row, staged, kept, duration):
    raw = frame(zoned, [row])
    assert models.stage_trips(raw).count() == int(staged)
    enriched = models.cleaned_trips(raw).collect()
    assert len(enriched) == int(kept)
    if kept:
        assert enriched[0]["trip_duration_minutes"] == duration
        reason = frame(zoned, [row]).select(quality.quarantine_reason().alias("r")).first()["r"]
        assert reason is None


def test_plain_measures(spark):
    e = models.cleaned_trips(frame(spark, [trip()])).first()
    assert e["tip_pct"] == pytest.approx(0.2)
    assert e["fare_per_mile"] == pytest.approx(5.0)
    f = models.fct_trips(frame(spark, [trip("2025-01-31 23:55:00", "2025-02-01 00:05:00")])).first()
    assert f["pickup_date"] == dt.date(2025, 1, 31) and f["pickup_hour"] == 23


def test_quarantine_plus_facts_is_everything(spark):
    rows = [c[1] for c in CASES]
    raw = frame(spark, rows)
    rejected = raw.withColumn("r", quality.quarantine_reason()).where("r IS NOT NULL").count()
    assert rejected + models.fct_trips(raw).count() == len(rows)


def test_duplicates_are_kept_and_nan_tip_hour_is_nan(spark):
    raw = frame(spark, [trip(), trip(), trip(tip=float("nan"), pickup="2025-01-15 11:00:00",
                                           dropoff="2025-01-15 11:10:00")])
    rows = {r["pickup_hour"]: r for r in analytics.hourly_kpis(models.fct_trips(raw)).collect()}
    assert rows[10]["trip_count"] == 2
    assert rows[10]["total_revenue"] == 20.0
    assert rows[10]["avg_tip_pct"] == 20.0
    assert math.isnan(rows[11]["avg_tip_pct"])


def test_infinite_tip_falls_into_the_last_bucket(spark):
    raw = frame(spark, [trip(tip=float("inf")), trip(tip=5.0), trip(tip=0.5)])
    rows = {r["bucket"]: r["trip_count"] for r in analytics.tip_histogram(models.fct_trips(raw)).collect()}
    assert rows == {10: 2, 1: 1}


def test_trips_under_way_across_midnight(zoned):
    # Two trips meet from 23:30 to 00:15; one ends as another begins; a zero-length trip never counts.
    raw = frame(zoned, [
        trip("2024-03-09 23:00:00", "2024-03-10 00:15:00"), trip("2024-03-09 23:30:00", "2024-03-10 02:30:00"),
        trip("2024-03-10 02:30:00", "2024-03-10 02:45:00"), trip("2024-03-10 02:40:00", "2024-03-10 02:40:00"),
    ])
    days = models.dim_date(zoned, "2024-03-09", "2024-03-10")
    rows = reports_by_hour(occupancy.trips_under_way(models.cleaned_trips(raw), days))
    assert len(rows) == 48
    assert {k: v for k, v in rows.items() if v != (0, 0.0)} == {
        (9, 23): (2, 1.5), (10, 0): (2, 1.25), (10, 1): (1, 1.0), (10, 2): (1, 0.75),
    }


def reports_by_hour(out):
    return {(r["date_key"].day, r["hour"]): (r["peak_trips"], r["avg_trips"]) for r in out.collect()}


def test_dim_date_shape(spark):
    d = models.dim_date(spark)
    assert d.count() == 487
    assert d.where("is_weekend").count() == 138
    first = d.orderBy("date_key").first()
    assert first["day_name"] == "Monday" and first["year"] == 2024
    assert d.orderBy(F.desc("date_key")).first()["day_name"] == "Thursday"
    assert models.dim_date(spark, "2024-02-01", "2024-01-01").count() == 0


def test_model_chain_stays_in_the_jvm(spark):
    raw = frame(spark, [trip()])
    plan = models.fct_trips(raw)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
