"""Whole ingestion over real files: land month files from a source, list them, register them in place, read them."""

import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from fareway import config
from fareway.plans import ingestion
from fareway.plans.workspace import Workspace
from fareway.sources import landing
from fareway.sources.raw_table import ParquetFileStore, raw_table_scan


def test_ingest_lands_lists_registers_and_reads(spark, tmp_path):
    trips = pq.read_table(os.path.join(data_dir("sf0.01"), "trip_records.parquet"))
    source = tmp_path / "source"
    os.makedirs(source)
    months = {"2024-02": "landing/yellow_taxi/year=2024/month=02/yellow_tripdata_2024-02.parquet",
              "2024-03": "landing/yellow_taxi/year=2024/month=03/yellow_tripdata_2024-03.parquet"}
    for period, path in months.items():
        part = trips.filter(pc.equal(trips.column("source_file"), path)).drop(["source_file"])
        pq.write_table(part, source / f"yellow_tripdata_{period}.parquet")
    bucket = tmp_path / "bucket"
    # Made-up requests for the test: two published months, one reversed range, one month not yet published.
    requests = spark.createDataFrame(
        [(1, config.RAW_TABLE, "2024-02", "2024-03"), (2, config.RAW_TABLE, "2024-03", "2024-02"),
         (3, config.RAW_TABLE, "2026-01", None)],
        "request_id bigint, table_name string, start_period string, end_period string",
    )
    empty = spark.createDataFrame([], "object_path string, bucket string, size_bytes bigint, "
                                      "last_modified timestamp_ntz, etag string")
    ws = Workspace(spark, str(tmp_path), with_history=False, store=ParquetFileStore(spark, str(bucket)))
    template = f"file://{source}/yellow_tripdata_{{year}}-{{month:02d}}.parquet"
    report = {(r["period"], r["status"]): r for r in
              ingestion.ingest(ws, requests, empty, "2025-05-15 00:00:00", template, str(bucket)).collect()}
    assert report[("2026-01", "missing")]["file_path"] is None
    for period, path in months.items():
        assert report[(period, "registered")]["file_path"] == path
        assert report[(period, "registered")]["record_count"] == sum(
            1 for p in trips.column("source_file").to_pylist() if p == path)
    listed = landing.list_objects(spark, str(bucket), config.LANDING_BUCKET)
    again = ingestion.ingest(ws, requests, listed, "2025-05-16 00:00:00")
    assert {r["status"] for r in again.collect()} == {"skipped", "missing"}
    raw = raw_table_scan(ws.log.read(), ws.store)
    expected = spark.read.parquet(os.path.join(data_dir("sf0.01"), "trip_records.parquet")).where(
        F.col("source_file").isin(list(months.values())))
    assert raw.count() == expected.count()
    assert raw.select(*config.TRIP_COLUMN_NAMES).exceptAll(expected.select(*config.TRIP_COLUMN_NAMES)).count() == 0
    # April is published but its source has no file: the run fails with its name, and March stays registered.
    later = spark.createDataFrame([(4, config.RAW_TABLE, "2024-03", "2024-04")], requests.schema)
    other = Workspace(spark, str(tmp_path), with_history=False, store=ParquetFileStore(spark, str(bucket)))
    with pytest.raises(landing.FetchFailed, match="2024-04"):
        ingestion.ingest(other, later, listed, "2025-05-17 00:00:00", template, str(bucket))
    assert [r["file_path"] for r in other.log.read().collect()] == [months["2024-03"]]
