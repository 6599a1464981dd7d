"""The raw table read from real landed Parquet files equals the delivered-row view of the same files."""

import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from conftest import data_dir
from fareway import config
from fareway.plans.ingestion import ensure_raw_table
from fareway.plans.workspace import Workspace
from fareway.sources.loadlog import live_files
from fareway.sources.raw_table import DeliveredRowStore, ParquetFileStore, raw_table_scan
from fareway.sources.tables import load_log_table, trip_records


def land_copies(root: str) -> dict[str, str]:
    """Writes one Parquet file per delivered source file under ``root``; returns how each was altered."""
    table = pq.read_table(os.path.join(data_dir("sf0.01"), "trip_records.parquet"))
    altered = {}
    for i, path in enumerate(sorted(set(table.column("source_file").to_pylist()))):
        part = table.filter(pc.equal(table.column("source_file"), path)).drop(["source_file"])
        if i == 1:
            part = part.select(list(reversed(part.column_names)))
            altered[path] = "reordered"
        elif i == 2:
            part = part.drop(["airport_fee"])
            altered[path] = "missing airport_fee"
        target = os.path.join(root, path)
        os.makedirs(os.path.dirname(target), exist_ok=True)
        pq.write_table(part, target)
    return altered


def test_a_new_table_takes_the_schema_of_the_earliest_file(spark, tmp_path):
    bucket, names = tmp_path / "bucket", []
    for month, columns in (("02", "vendor_id long"), ("01", "VendorID int, cbd_fee double")):
        names.append(f"landing/yellow_taxi/year=2024/month={month}/yellow_tripdata_2024-{month}.parquet")
        spark.createDataFrame([], columns).write.parquet(str(bucket / names[-1]))
    listed = [("landing", name, 10, None) for name in names]
    objects = spark.createDataFrame(listed, "bucket string, object_path string, size_bytes long, last_modified timestamp_ntz")
    ws = Workspace(spark, str(tmp_path), str(tmp_path / "warehouse"), with_history=False, store=ParquetFileStore(spark, str(bucket)))
    for found in (objects, objects.limit(0)):  # a table that exists keeps its schema
        schema = [tuple(r)[:3] for r in ensure_raw_table(ws, found).collect()]
        assert schema == [(1, "VendorID", "int"), (2, "cbd_fee", "double")]


def test_file_store_reads_registered_files_by_name(spark, sf01, tmp_path):
    root = str(tmp_path / "bucket")
    altered = land_copies(root)
    log = load_log_table(spark, sf01)
    from_files = raw_table_scan(log, ParquetFileStore(spark, root))
    from_rows = raw_table_scan(log, DeliveredRowStore(trip_records(spark, sf01)))
    missing = [p for p, how in altered.items() if how == "missing airport_fee"][0]
    expected = from_rows.withColumn(
        "airport_fee", F.when(F.col("source_file") == missing, F.lit(None)).otherwise(F.col("airport_fee"))
    )
    assert from_files.columns == config.TRIP_COLUMN_NAMES
    assert from_files.exceptAll(expected).count() == 0 and expected.exceptAll(from_files).count() == 0
    live = {r["file_path"] for r in live_files(log, config.RAW_TABLE).collect()}
    assert any(" " in p for p in live)
    assert {r["source_file"] for r in from_files.select("source_file").distinct().collect()} <= live
