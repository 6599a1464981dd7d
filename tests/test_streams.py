"""Streams resume from their checkpoint without losing or repeating input, and an idle rerun does nothing."""

import os

from pyspark.sql import functions as F

from conftest import same_rows
from fareway import config
from fareway.operators import analytics, models
from fareway.plans import ingestion
from fareway.plans.workspace import Workspace
from fareway.sources.catalog import table_scan
from fareway.sources.tables import load_log_table, read_table, storage_objects, trip_records
from fareway.streaming import jobs


def split_into(df, folder, parts, column):
    """Writes ``df`` as ``parts`` single Parquet files ``part-<i>.parquet``, one per bucket of ``column``."""
    for i in range(parts):
        out = os.path.join(folder, f"tmp-{i}")
        df.where(F.abs(F.hash(column)) % parts == i).coalesce(1).write.parquet(out)
        data = [f for f in os.listdir(out) if f.endswith(".parquet")][0]
        os.rename(os.path.join(out, data), os.path.join(folder, f"part-{i}.parquet"))


def test_hourly_stream_survives_a_restart(spark, sf01, tmp_path):
    trips = trip_records(spark, sf01)
    staged = tmp_path / "staged"
    split_into(trips, str(staged), 4, "tpep_pickup_datetime")
    source, out, ckpt = tmp_path / "in", str(tmp_path / "out"), str(tmp_path / "ckpt")
    os.makedirs(source)
    schema = config.ddl(config.TRIP_COLUMNS)
    for i in range(2):
        os.rename(staged / f"part-{i}.parquet", source / f"part-{i}.parquet")
    jobs.hourly_stream(jobs.file_stream(spark, str(source), schema), out, ckpt)
    for i in range(2, 4):
        os.rename(staged / f"part-{i}.parquet", source / f"part-{i}.parquet")
    jobs.hourly_stream(jobs.file_stream(spark, str(source), schema), out, ckpt)
    jobs.hourly_stream(jobs.file_stream(spark, str(source), schema), out, ckpt)
    expected = [tuple(r) for r in analytics.hourly_kpis(models.fct_trips(trips)).collect()]
    same_rows([tuple(r) for r in jobs.read_hourly(spark, out).collect()], expected, last_place=2)


def test_register_stream_resumes_without_repeats(spark, sf01, tmp_path):
    objects = storage_objects(spark, sf01)
    staged, source, ckpt = tmp_path / "staged", tmp_path / "in", str(tmp_path / "ckpt")
    split_into(objects, str(staged), 3, "object_path")
    os.makedirs(source)
    ws = Workspace(spark, sf01)
    expected = ingestion.register(Workspace(spark, sf01), objects).collect()
    os.rename(staged / "part-0.parquet", source / "part-0.parquet")
    jobs.register_stream(ws, jobs.file_stream(spark, str(source), jobs.OBJECT_SCHEMA), ckpt)
    for i in (1, 2):
        os.rename(staged / f"part-{i}.parquet", source / f"part-{i}.parquet")
    jobs.register_stream(ws, jobs.file_stream(spark, str(source), jobs.OBJECT_SCHEMA), ckpt)
    added = ws.log.read().join(load_log_table(spark, sf01).select("entry_id"), "entry_id", "left_anti")
    got = added.select("file_path", "record_count", "file_size").collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, expected))


def test_refresh_runs_once_per_new_load(spark, sf01, tmp_path):
    ws = Workspace(spark, sf01)
    ckpt = str(tmp_path / "ckpt")
    log_files = tmp_path / "log"
    os.makedirs(log_files)
    split_into(load_log_table(spark, sf01), str(log_files), 1, "entry_id")
    stream = jobs.file_stream(spark, str(log_files), config.ddl(config.LOG_COLUMNS))
    jobs.refresh_stream(ws, stream, ckpt)
    builds = ws.log.read().where(F.col("table_name") == config.FACT_TABLE).select("load_id").distinct().count()
    jobs.refresh_stream(ws, jobs.file_stream(spark, str(log_files), config.ddl(config.LOG_COLUMNS)), ckpt)
    again = ws.log.read().where(F.col("table_name") == config.FACT_TABLE).select("load_id").distinct().count()
    assert again == builds
    facts = table_scan(spark, ws.log.read(), config.FACT_TABLE, config.FACT_COLUMNS)
    raw = ws.log.read()
    from fareway.sources.raw_table import raw_table_scan

    expected = models.fct_trips(raw_table_scan(load_log_table(spark, sf01), ws.store))
    assert facts.exceptAll(expected).count() == 0 and expected.exceptAll(facts).count() == 0
    assert raw.count() > 0


def test_registration_commit_triggers_one_rebuild(spark, sf01, tmp_path):
    ws = Workspace(spark, sf01)
    ckpt = str(tmp_path / "ckpt")
    registered = ingestion.register(ws, storage_objects(spark, sf01), "2025-05-15 00:00:00").count()
    assert registered > 0
    jobs.refresh_stream(ws, jobs.log_stream(ws), ckpt)
    builds = ws.log.read().where(F.col("table_name") == config.FACT_TABLE).where(
        F.col("committed_at") > F.lit("2025-05-15 00:00:00").cast("timestamp_ntz")).select("load_id").distinct()
    first = builds.count()
    assert first == 1
    # The rebuild's own commit reaches the stream too, but holds no raw-table add: it triggers nothing.
    jobs.refresh_stream(ws, jobs.log_stream(ws), ckpt)
    assert builds.count() == first
    facts = table_scan(spark, ws.log.read(), config.FACT_TABLE, config.FACT_COLUMNS)
    from fareway.sources.raw_table import raw_table_scan

    expected = models.fct_trips(raw_table_scan(ws.log.read(), ws.store))
    assert facts.exceptAll(expected).count() == 0 and expected.exceptAll(facts).count() == 0


def test_backlog_in_small_batches_gives_the_same_report(spark, sf01, tmp_path):
    trips = trip_records(spark, sf01)
    source = tmp_path / "in"
    os.makedirs(source)
    split_into(trips, str(source), 5, "source_file")
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    stream = jobs.file_stream(spark, str(source), config.ddl(config.TRIP_COLUMNS), files_per_batch=2)
    jobs.hourly_stream(stream, out, ckpt)
    expected = [tuple(r) for r in analytics.hourly_kpis(models.fct_trips(trips)).collect()]
    same_rows([tuple(r) for r in jobs.read_hourly(spark, out).collect()], expected, last_place=2)
    batches = [f for f in os.listdir(os.path.join(ckpt, "commits")) if not f.startswith(".")]
    assert len(batches) == 3


def test_streams_read_tables_stored_in_parts(spark, sf01, tmp_path):
    for name in ("trip_records", "load_log", "storage_objects"):
        read_table(spark, sf01, name).repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    for query in (jobs.stream_hourly_kpis, jobs.refresh_on_load, jobs.stream_register_files):
        expected = sorted(map(tuple, query(spark, sf01).collect()), key=str)
        assert expected
        same_rows(sorted(map(tuple, query(spark, str(tmp_path)).collect()), key=str), expected, last_place=2)
