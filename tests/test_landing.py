"""Landing month files on the executors: byte-for-byte copies, never overwriting, failures kept per period."""

import os

from pyspark.sql import functions as F

from fareway.operators import models
from fareway.sources import landing
from fareway.sources.tables import trip_records


def test_land_files_copies_missing_periods(spark, tmp_path):
    src = tmp_path / "source"
    os.makedirs(src)
    for month in (1, 2):
        (src / f"yellow_tripdata_2025-{month:02d}.parquet").write_bytes(bytes(range(256)) * (month * 10))
    dest = tmp_path / "bucket"
    existing = dest / "landing/yellow_taxi/year=2025/month=02/yellow_tripdata_2025-02.parquet"
    os.makedirs(existing.parent)
    existing.write_bytes(b"already here")
    plan = spark.createDataFrame(
        [("raw.yellow_taxi_trips", p, "fetch", 0, 0,
          f"landing/yellow_taxi/year=2025/month={p[-2:]}/yellow_tripdata_{p}.parquet")
         for p in ("2025-01", "2025-02", "2025-03")],
        "table_name string, period string, status string, object_count bigint, landed_bytes bigint, file_key string",
    )
    template = f"file://{src}/yellow_tripdata_{{year}}-{{month:02d}}.parquet"
    out = {r["period"]: r for r in landing.land_files(plan, template, str(dest)).collect()}
    assert out["2025-01"]["status"] == "landed"
    landed = dest / "landing/yellow_taxi/year=2025/month=01/yellow_tripdata_2025-01.parquet"
    assert landed.read_bytes() == (src / "yellow_tripdata_2025-01.parquet").read_bytes()
    assert out["2025-02"]["status"] == "present" and existing.read_bytes() == b"already here"
    assert out["2025-03"]["status"] == "failed" and out["2025-03"]["error"]
    leftovers = [f for _, _, files in os.walk(dest) for f in files if f.endswith(".tmp")]
    assert leftovers == []


def test_models_do_not_depend_on_session_zone(spark, sf01):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = models.fct_trips(trip_records(spark, sf01)).withColumn("d", F.col("tpep_pickup_datetime").cast("string"))
        utc_rows = sorted(map(str, utc.collect()))
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        ny = models.fct_trips(trip_records(spark, sf01)).withColumn("d", F.col("tpep_pickup_datetime").cast("string"))
        assert sorted(map(str, ny.collect())) == utc_rows
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
