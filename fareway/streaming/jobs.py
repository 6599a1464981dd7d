"""Structured Streaming jobs: register landed files as they appear, rebuild the models after each raw load,
and keep the hourly report current while trip rows arrive.

Every job keeps its progress in a checkpoint folder, so a restart resumes after the last committed
micro-batch. Sinks are idempotent per batch (registration is an anti join against the log, a rebuild replaces
whole tables, the report is rewritten whole), so a batch replayed after a failure changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareway import config
from fareway.operators import models
from fareway.plans.ingestion import REGISTER_FILES_SQL, register
from fareway.plans.modeling import FCT_TRIPS_SQL, RAW_SCAN_SQL, build_models, over_raw_table
from fareway.plans.reports import HOURLY_KPIS_SQL
from fareway.plans.stored_models import MODELS, has_model, update_models
from fareway.plans.workspace import Workspace
from fareway.sources.catalog import table_scan
from fareway.sources.tables import table_path

OBJECT_SCHEMA = "object_path string, bucket string, size_bytes bigint, last_modified timestamp_ntz, etag string"


# Files per micro-batch: a backlog is worked off in bounded batches (every file is still read).
FILES_PER_BATCH = 1000


def file_stream(spark: SparkSession, folder: str, schema: str,
                files_per_batch: int | None = FILES_PER_BATCH) -> DataFrame:
    """A stream of the Parquet files that appear in ``folder``, oldest first, at most ``files_per_batch`` files
    per micro-batch."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def table_stream(spark: SparkSession, src_dir: str, name: str, schema: str) -> DataFrame:
    """A stream of all files of one table of a source folder, be it stored as a single file or as a folder of parts."""
    # A stream takes a single file only as the match of a pattern; this one matches the table alone.
    return file_stream(spark, table_path(src_dir, f"{{{name}}}"), schema)


def _run(query_builder, checkpoint: str) -> None:
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def register_stream(ws: Workspace, objects: DataFrame, checkpoint: str, committed_at: str | None = None) -> None:
    """Registers landed trip files from a stream of storage listings, one load per micro-batch with new files."""

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        register(ws, batch, committed_at)

    _run(objects.writeStream.foreachBatch(per_batch), checkpoint)


def stream_register_files(spark: SparkSession, src_dir: str) -> DataFrame:
    """Registers every pending landed trip file from the listing read as a stream; returns what it added."""
    ws = Workspace(spark, src_dir)
    objects = table_stream(spark, src_dir, "storage_objects", OBJECT_SCHEMA)
    register_stream(ws, objects, f"{ws.root}/_checkpoints/register")
    added = ws.log._read_paths([ws.log.folder])
    if added is None:
        return spark.createDataFrame([], "file_path string, record_count bigint, file_size bigint")
    return added.where(
        (F.col("table_name") == config.RAW_TABLE) & (F.col("action") == "add")
    ).select("file_path", "record_count", "file_size")


def refresh_stream(ws: Workspace, log_stream: DataFrame, checkpoint: str) -> None:
    """Brings the models up to date for each micro-batch of log rows holding an add to the raw table.

    The first build is a full one; after that only the months that the new files hold are written anew.
    """

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        raw_adds = batch.where((F.col("table_name") == config.RAW_TABLE) & (F.col("action") == "add"))
        if raw_adds.isEmpty():
            return
        if all(has_model(ws, name) for name in MODELS):
            update_models(ws, list(MODELS))
        else:
            build_models(ws)

    _run(log_stream.writeStream.foreachBatch(per_batch), checkpoint)


def log_stream(ws: Workspace) -> DataFrame:
    """The commits a workspace appends to its load log, as a stream (one new file per commit)."""
    return file_stream(ws.spark, ws.log.folder, config.ddl(config.LOG_COLUMNS))


def refresh_on_load(spark: SparkSession, src_dir: str) -> DataFrame:
    """Rebuilds the models whenever the load log shows a new raw load; returns the stored fact table."""
    ws = Workspace(spark, src_dir)
    log_stream = table_stream(spark, src_dir, "load_log", config.ddl(config.LOG_COLUMNS))
    refresh_stream(ws, log_stream, f"{ws.root}/_checkpoints/refresh")
    return table_scan(spark, ws.log.read(), config.FACT_TABLE, config.FACT_COLUMNS)


def hourly_stream(trips: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Maintains trips, fare sums and tip ratios per pickup hour from a stream of raw trip rows.

    The aggregate state is 24 rows, kept in the checkpoint; no watermark is set because no row may be dropped
    for lateness. Each micro-batch rewrites the complete result.
    """
    fct = models.fct_trips(trips)
    agg = fct.groupBy("pickup_hour").agg(
        F.count("*").alias("trip_count"),
        F.sum("fare_amount").alias("fare_sum"),
        F.avg("tip_pct").alias("tip_mean"),
    )

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        # Each micro-batch writes the complete report to its own folder (a replay rewrites the same one), so
        # readers never see a half-written report: they read the latest finished batch.
        batch.coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/batch={batch_id}")

    _run(agg.writeStream.outputMode("complete").foreachBatch(per_batch), checkpoint)


def read_hourly(spark: SparkSession, out_dir: str) -> DataFrame:
    """The hourly report from the stream output, rounded as the batch report is."""
    reports = spark.read.parquet(out_dir)
    latest = reports.agg(F.max("batch")).first()[0]
    return (
        reports.where(F.col("batch") == latest)
        .select(
            "pickup_hour",
            "trip_count",
            F.round("fare_sum", 2).alias("total_revenue"),
            F.round(F.col("tip_mean") * 100, 1).alias("avg_tip_pct"),
        )
        .orderBy("pickup_hour")
    )


def stream_hourly_kpis(spark: SparkSession, src_dir: str) -> DataFrame:
    """The hourly report kept current over trip rows read as a stream."""
    ws = Workspace(spark, src_dir, with_history=False)
    trips = table_stream(spark, src_dir, "trip_records", config.ddl(config.TRIP_COLUMNS))
    out_dir = f"{ws.root}/hourly_kpis"
    hourly_stream(trips, out_dir, f"{ws.root}/_checkpoints/hourly")
    return read_hourly(spark, out_dir)


# Reference SQL (DuckDB dialect): what each stream has produced once it has read all its input.
STREAM_REGISTER_FILES_SQL = REGISTER_FILES_SQL
REFRESH_ON_LOAD_SQL = RAW_SCAN_SQL + over_raw_table(FCT_TRIPS_SQL)
STREAM_HOURLY_KPIS_SQL = HOURLY_KPIS_SQL
