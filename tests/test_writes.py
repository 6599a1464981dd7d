"""Laws of the writing jobs: reruns add nothing, old loads read the same, rollback restores, compaction keeps rows."""

import os

import pytest
from pyspark.sql import functions as F

from fareway import config
from fareway.plans import history, ingestion, maintenance, modeling
from fareway.plans.workspace import Workspace
from fareway.sources import raw_table
from fareway.sources.loadlog import live_files
from fareway.sources.tables import ingest_requests, storage_objects, trip_corrections, trip_records


def rows_of(df):
    return sorted(tuple(str(x) for x in r) for r in df.collect())


def test_register_twice_adds_nothing(spark, sf01):
    ws = Workspace(spark, sf01)
    objects = storage_objects(spark, sf01)
    first = ingestion.register(ws, objects, "2025-05-15 00:00:00").collect()
    assert len(first) > 0
    assert ingestion.register(ws, objects, "2025-05-16 00:00:00").count() == 0
    pending = ingestion.landing.pending_files(objects, ws.log.read())
    assert pending.count() == 0


def test_ingest_rerun_reads_skipped(spark, sf01):
    ws = Workspace(spark, sf01)
    requests, objects = ingest_requests(spark, sf01), storage_objects(spark, sf01)
    first = ingestion.ingest(ws, requests, objects, "2025-05-15 00:00:00")
    assert first.where("status = 'registered'").count() > 0
    second = ingestion.ingest(ws, requests, objects, "2025-05-16 00:00:00")
    assert second.where("status = 'registered'").count() == 0
    assert second.count() == first.count()
    schema = ingestion.ensure_raw_table(ws, objects).collect()
    assert [r["column_name"] for r in schema] == [c for c in config.TRIP_COLUMN_NAMES if c != "source_file"]


def test_backfill_rerun_is_all_zeros(spark, sf01):
    ws = Workspace(spark, sf01)
    objects = storage_objects(spark, sf01)
    first = ingestion.backfill(ws, objects, "2025-03", "2025-04").collect()
    assert sum(r["files_registered"] for r in first) >= 1
    again = ingestion.backfill(ws, objects, "2025-03", "2025-04").collect()
    assert all(r["files_registered"] == 0 and r["rows_registered"] == 0 for r in again)
    assert again[-1]["cumulative_rows"] == first[-1]["cumulative_rows"]


def test_old_loads_read_the_same_after_new_ones(spark, sf01):
    ws = Workspace(spark, sf01)
    before = raw_table.read_as_of(ws.log.read(), ws.store, at="2025-05-14 00:00:00").count()
    ingestion.register(ws, storage_objects(spark, sf01), "2025-05-15 00:00:00")
    after = raw_table.read_as_of(ws.log.read(), ws.store, at="2025-05-14 00:00:00").count()
    assert before == after
    assert raw_table.raw_table_scan(ws.log.read(), ws.store).count() > before


def test_rollback_restores_target_file_set(spark, sf01):
    ws = Workspace(spark, sf01)
    log = ws.log.read()
    loads = sorted(r["load_id"] for r in log.where(F.col("table_name") == config.FACT_TABLE)
                   .select("load_id").distinct().collect())
    target = loads[-3]
    history.rollback(ws, config.FACT_TABLE, target, "2025-05-15 00:00:00")
    now = {r["file_path"] for r in live_files(ws.log.read(), config.FACT_TABLE).collect()}
    then = {r["file_path"] for r in live_files(log.where(F.col("load_id") <= target), config.FACT_TABLE).collect()}
    assert now == then
    loads_before = ws.log.read().select("load_id").distinct().count()
    assert history.rollback(ws, config.FACT_TABLE, target, "2025-05-16 00:00:00").count() == 0
    assert ws.log.read().select("load_id").distinct().count() == loads_before


def test_compaction_keeps_every_row(spark, sf01):
    ws = Workspace(spark, sf01)
    log = ws.log.read()
    before = rows_of(raw_table.raw_table_scan(log, ws.store))
    out = history.compact(ws, small_bytes=80_000, target_bytes=200_000).first()
    assert out["small_files"] >= 2
    assert out["files_after"] < out["files_before"]
    assert out["rows_after"] == out["rows_before"] == len(before)
    assert rows_of(raw_table.raw_table_scan(ws.log.read(), ws.store)) == before
    big = live_files(log, config.RAW_TABLE).where(F.col("file_size") >= 80_000).select("file_path")
    still = live_files(ws.log.read(), config.RAW_TABLE).select("file_path")
    assert big.subtract(still).count() == 0


def test_merge_twice_is_merge_once(spark, sf01):
    trips, corrections = trip_records(spark, sf01), trip_corrections(spark, sf01)
    once = maintenance.merge_corrections(trips, corrections)
    twice = maintenance.merge_corrections(once, corrections)
    assert rows_of(once) == rows_of(twice)


def test_overwrite_period_rerun(spark, sf01):
    ws = Workspace(spark, sf01, with_history=False)
    rows = trip_records(spark, sf01)
    resend = F.col("source_file").endswith(maintenance.RESEND_SUFFIX)
    folder = f"{ws.table_dir('raw.by_period')}/data"
    maintenance.load_by_file_period(ws, rows.where(~resend), folder, "raw.by_period")
    replacement = rows.where(resend & (maintenance.path_period("source_file") == "2024-10"))
    loaded = ws.log.read().agg(F.max("load_id")).first()[0]
    first = rows_of(maintenance.overwrite(ws, folder, "2024-10", replacement, "raw.by_period"))
    second = rows_of(maintenance.overwrite(ws, folder, "2024-10", replacement, "raw.by_period"))
    assert first == second
    untouched = rows_of(maintenance.overwrite(ws, folder, "2024-03", replacement.limit(0), "raw.by_period"))
    assert untouched == first
    from fareway.sources.catalog import table_scan

    as_loaded = table_scan(spark, ws.log.read().where(F.col("load_id") <= loaded), "raw.by_period",
                           config.TRIP_COLUMNS)
    assert rows_of(as_loaded) == rows_of(rows.where(~resend))


def test_month_range_read_prunes_partitions(spark, sf01):
    ws = Workspace(spark, sf01)
    folder = ws.new_version_dir(config.FACT_TABLE)
    modeling.write_by_month(modeling.fct_trips(spark, sf01), folder, rows_per_file=500)
    df = modeling.read_months(spark, folder, config.FACT_COLUMNS, "2024-03", "2024-05")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "pickup_month" in plan
    assert df.columns == config.FACT_COLUMN_NAMES
    assert modeling.read_months(spark, folder, config.FACT_COLUMNS, "2024-05", "2024-03").count() == 0
    files = spark.read.parquet(folder).select(F.col("_metadata.file_path")).distinct().count()
    months = spark.read.parquet(folder).select("pickup_month").distinct().count()
    assert files > months


def test_layer_counts_report_missing_table(spark, tmp_path):
    out = {r["layer"]: r for r in modeling.layer_row_counts(spark, str(tmp_path)).collect()}
    assert all(out[x]["row_count"] is None and out[x]["error"] for x in ("raw", "staging", "intermediate", "marts"))
    assert out["dim_date"]["row_count"] == 487 and out["dim_date"]["error"] is None


def test_contract_reports_schema_breaks(spark):
    df = spark.createDataFrame([(1, "x", None)], "vendor_id int, extra_col string, tpep_pickup_datetime timestamp_ntz")
    out = {(r["column_name"], r["issue"]): r["violations"] for r in
           modeling.quality.contract_violations(spark, df, "raw", config.TRIP_COLUMNS, ["tpep_pickup_datetime"]).collect()}
    assert out[("vendor_id", "type")] == 1
    assert out[("extra_col", "extra")] == 1
    assert out[("fare_amount", "missing")] == 1
    assert out[("tpep_pickup_datetime", "nulls")] == 1


@pytest.mark.parametrize("n", [0, 5, 10**9])
def test_export_sample_is_one_file_of_input_rows(spark, sf01, tmp_path, n):
    rows = trip_records(spark, sf01)
    out = modeling.export_sample(rows, "2024-01", n, str(tmp_path / f"s{n}"))
    month_rows = rows.where(F.col("source_file").contains("year=2024/month=01/"))
    assert out.count() == min(n, month_rows.count())
    assert out.exceptAll(month_rows).count() == 0
    assert len([f for f in os.listdir(tmp_path / f"s{n}") if f.endswith(".parquet")]) == 1


def test_reports_run_on_the_stored_fact_table(spark, sf01):
    from fareway.operators import analytics

    ws = Workspace(spark, sf01)
    folder = ws.new_version_dir(config.FACT_TABLE)
    modeling.write_by_month(modeling.fct_trips(spark, sf01), folder)
    stored = modeling.read_months(spark, folder, config.FACT_COLUMNS, "2025-01", "2025-03")
    direct = modeling.fct_trips(spark, sf01).where(
        F.date_format("tpep_pickup_datetime", "yyyy-MM").between("2025-01", "2025-03"))
    assert rows_of(analytics.hourly_kpis(stored)) == rows_of(analytics.hourly_kpis(direct))
    assert "PartitionFilters" in analytics.hourly_kpis(stored)._jdf.queryExecution().executedPlan().toString()
