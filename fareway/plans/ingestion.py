"""Ingestion jobs: expand requested periods, land month files, create the raw table, register files in place.

Registration never copies data: it appends load-log rows naming landed files. Every step is an anti join
against what is already registered, so a rerun, a restart after a stop, or a replayed batch adds nothing twice.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareway import config
from fareway.plans.workspace import Workspace, replace_table_files, stored_version
from fareway.sources import landing
from fareway.sources.catalog import shared_path, shared_scan
from fareway.sources.loadlog import live_files
from fareway.sources.raw_table import stored_path
from fareway.sources.tables import append_batches, ingest_requests, storage_objects

REJECTED_TABLE = "reports.rejected_objects"
REGISTERED = "file_path string, record_count bigint, file_size bigint"


def period_keys(spark: SparkSession, src_dir: str) -> DataFrame:
    """Each request's months with landing prefix and expected file key."""
    return landing.period_keys(ingest_requests(spark, src_dir))


def land_files(spark: SparkSession, src_dir: str, last_published: str = config.LAST_PUBLISHED) -> DataFrame:
    """Per requested period: already landed, to fetch, or not published, with the landed objects' count and bytes."""
    plan = landing.land_plan(ingest_requests(spark, src_dir), storage_objects(spark, src_dir),
                             last_published=last_published)
    return plan.drop("file_key")


def storage_listing(spark: SparkSession, src_dir: str, prefix: str = "warehouse/marts/fct_trips/",
                    suffix: str = ".parquet") -> DataFrame:
    """Stored objects under a prefix ending with a suffix."""
    return landing.storage_listing(storage_objects(spark, src_dir), prefix, suffix)


def validate_landing(spark: SparkSession, src_dir: str, root: str | None = None) -> DataFrame:
    """Each landing object with the reason it is not a loadable trip file, or ok.

    Rejected objects and their reasons are kept as the table ``reports.rejected_objects``.
    """
    ws = Workspace(spark, src_dir, root)
    judged = landing.validate_landing(storage_objects(spark, src_dir))
    rejected = stored_version(ws, judged.where("reason <> 'ok'"), REJECTED_TABLE)
    replace_table_files(ws, REJECTED_TABLE, rejected, None)
    return judged


def pending_files(spark: SparkSession, src_dir: str, root: str | None = None) -> DataFrame:
    """Landed trip files not yet registered in the raw table."""
    ws = Workspace(spark, src_dir, root)
    return landing.pending_files(storage_objects(spark, src_dir), ws.log.read())


def _with_counts(ws: Workspace, files: DataFrame) -> DataFrame:
    """``file_path, record_count, file_size`` for listed objects, counting each file's delivered rows."""
    paths = files.select(F.col("object_path").alias("file_path"), F.col("size_bytes").alias("file_size")).distinct()
    counts = ws.store.row_counts(paths.select("file_path"))
    return paths.join(counts, "file_path", "left").select(
        "file_path", F.col("actual_count").alias("record_count"), "file_size"
    )


def register(ws: Workspace, objects: DataFrame, committed_at: str | None = None,
             table_name: str = config.RAW_TABLE, only: DataFrame | None = None) -> DataFrame:
    """Registers every pending trip file (optionally only those in ``only.object_path``) as one append load.

    Returns the committed ``file_path, record_count, file_size``; an empty result when nothing was pending.
    """
    pending = landing.pending_files(objects, ws.log.read(), table_name)
    if only is not None:
        pending = pending.join(only.select("object_path").distinct(), "object_path", "left_semi")
    rows = _materialise(ws, _with_counts(ws, pending), "register")
    if rows.limit(1).count() == 0:
        return ws.spark.createDataFrame([], REGISTERED)
    committed = ws.log.append(rows, table_name, "append", committed_at)
    return committed.select("file_path", "record_count", "file_size")


def _materialise(ws: Workspace, df: DataFrame, label: str) -> DataFrame:
    """Writes a small work list (one row per file) to the run folder and reads it back, so the rows of the
    files it counts are scanned once however often the list is used, and a retry starts from the list."""
    folder = f"{ws.root}/_runs/{label}-{uuid.uuid4().hex[:8]}"
    df.write.mode("overwrite").parquet(folder)
    return ws.spark.read.parquet(folder)


def register_files(spark: SparkSession, src_dir: str, committed_at: str | None = None, root: str | None = None) -> DataFrame:
    """Registers every pending landed trip file in place, with its row count."""
    ws = Workspace(spark, src_dir, root)
    return register(ws, storage_objects(spark, src_dir), committed_at)


def record_load(spark: SparkSession, src_dir: str, committed_at: str = "2025-05-15 00:00:00", root: str | None = None) -> DataFrame:
    """Appends the pending files to the raw table's log as one new load and returns the new log rows."""
    ws = Workspace(spark, src_dir, root)
    pending = landing.pending_files(storage_objects(spark, src_dir), ws.log.read())
    rows = _materialise(ws, _with_counts(ws, pending), "record")
    if rows.limit(1).count() == 0:
        return spark.createDataFrame([], config.ddl(config.LOG_COLUMNS))
    return ws.log.append(rows, config.RAW_TABLE, "append", committed_at)


def ensure_raw_table(ws: Workspace, objects: DataFrame, table_name: str = config.RAW_TABLE) -> DataFrame:
    """Creates the raw table's schema from that of the earliest landed trip file, once; returns the stored schema.

    The schema is kept as an empty, unpartitioned Parquet dataset in the table folder; later calls read it
    and write nothing. Without a landed file the table gets the declared trip columns.
    """
    spark = ws.spark
    schema_dir = f"{ws.table_dir(table_name)}/_schema"
    try:
        stored = spark.read.parquet(schema_dir)
    except AnalysisException:
        earliest = landing.trip_files(objects).where(F.col("size_bytes") > 0).orderBy("period", "object_path").first()
        declared = config.ddl([c for c in config.TRIP_COLUMNS if c[0] != "source_file"])
        schema = ws.store.schema_of(earliest["object_path"]) if earliest else declared
        spark.createDataFrame([], schema).write.mode("ignore").parquet(schema_dir)
        stored = spark.read.parquet(schema_dir)
    fields = [
        (i + 1, f.name, f.dataType.simpleString(), True) for i, f in enumerate(stored.schema.fields)
    ]
    return spark.createDataFrame(fields, "position bigint, column_name string, data_type string, nullable boolean")


def infer_table_schema(spark: SparkSession, src_dir: str, root: str | None = None) -> DataFrame:
    """The raw table's schema, created from the earliest landed trip file if the table is absent."""
    ws = Workspace(spark, src_dir, root)
    return ensure_raw_table(ws, storage_objects(spark, src_dir))


def ingest(ws: Workspace, requests: DataFrame, objects: DataFrame, committed_at: str | None = None,
           source_template: str | None = None, landing_dir: str | None = None) -> DataFrame:
    """The whole ingestion job. Returns one row per requested trip file (skipped, invalid or registered) and
    one per requested period without any trip file (missing).

    The report is materialised before the registration commit, so it describes this run even though the
    registration changes what a later read of the log would say. If a fetch fails, the other periods are still
    registered before ``FetchFailed`` names the failed ones.
    """
    spark = ws.spark
    failed = []
    if source_template and landing_dir:
        # One status row per fetched period; the listing is then taken again so new files are seen.
        fetched = landing.land_files(landing.land_plan(requests, objects), source_template, landing_dir).collect()
        failed = [f"{r['period']}: {r['error']}" for r in fetched if r["status"] == "failed"]
        objects = landing.list_objects(spark, landing_dir, config.LANDING_BUCKET)
    periods = landing.period_keys(requests).select("table_name", "period").distinct()
    files = landing.trip_files(objects).select("object_path", "period", "size_bytes")
    registered = live_files(ws.log.read(), config.RAW_TABLE).select(
        F.col("file_path").alias("object_path"), F.lit(True).alias("was_registered")
    )
    wanted = periods.join(files, "period", "left").join(registered, "object_path", "left")
    counts = ws.store.row_counts(wanted.where(F.col("object_path").isNotNull()).select(
        F.col("object_path").alias("file_path")))
    status = (
        F.when(F.col("object_path").isNull(), "missing")
        .when(F.coalesce(F.col("was_registered"), F.lit(False)), "skipped")
        .when(F.col("size_bytes") == 0, "invalid")
        .otherwise("registered")
    )
    report = wanted.join(counts.withColumnRenamed("file_path", "object_path"), "object_path", "left").select(
        "table_name",
        "period",
        F.col("object_path").alias("file_path"),
        status.alias("status"),
        F.when(status.isin("skipped", "registered"), F.col("actual_count")).cast("bigint").alias("record_count"),
        F.col("size_bytes"),
    )
    report_dir = f"{ws.root}/_runs/ingest-{uuid.uuid4().hex[:8]}"
    report.write.mode("overwrite").parquet(report_dir)
    report = spark.read.parquet(report_dir)
    if not objects.isEmpty():
        ensure_raw_table(ws, objects)
    new = report.where(F.col("status") == "registered").select(
        "file_path", "record_count", F.col("size_bytes").alias("file_size")
    ).dropDuplicates(["file_path"])
    if new.limit(1).count() > 0:
        ws.log.append(new, config.RAW_TABLE, "append", committed_at)
    if failed:
        raise landing.FetchFailed("; ".join(failed))
    return report.drop("size_bytes")


def ingest_periods(spark: SparkSession, src_dir: str, committed_at: str | None = None, root: str | None = None) -> DataFrame:
    """Whole ingestion job over the requests, listing, log and landed rows of a source folder."""
    ws = Workspace(spark, src_dir, root)
    return ingest(ws, ingest_requests(spark, src_dir), storage_objects(spark, src_dir), committed_at)


def backfill(ws: Workspace, objects: DataFrame, first: str, last: str, committed_at: str | None = None) -> DataFrame:
    """Registers a range of months in ascending order, one load per month with pending files.

    The work list (pending trip files of the range with their row counts) is computed in one pass and written
    to the run folder; then each month with work is committed as its own load, in month order. Pending files
    are an anti join against the log, so a rerun after a stop resumes at the first unfinished month.
    Returns per month the files and rows it registered and the raw table's rows after it.
    """
    spark = ws.spark
    before_rows = ws.store.row_counts(live_files(ws.log.read(), config.RAW_TABLE).select("file_path")).agg(
        F.coalesce(F.sum("actual_count"), F.lit(0)).alias("n")
    ).first()["n"]
    pending = landing.pending_files(objects, ws.log.read()).where(F.col("period").between(first, last))
    work_dir = f"{ws.root}/_runs/backfill-{uuid.uuid4().hex[:8]}"
    _with_counts(ws, pending).join(pending.select(F.col("object_path").alias("file_path"), "period"), "file_path") \
        .write.mode("overwrite").parquet(work_dir)
    work = spark.read.parquet(work_dir)
    # One entry per month that has files to register: bounded by the calendar, not by the data.
    months_with_work = sorted(r["period"] for r in work.select("period").distinct().collect())
    for month in months_with_work:
        ws.log.append(work.where(F.col("period") == month).drop("period"), config.RAW_TABLE, "append", committed_at)
    fy, fm = (int(x) for x in first.split("-"))
    ly, lm = (int(x) for x in last.split("-"))
    spine = spark.range(fy * 12 + fm - 1, ly * 12 + lm).select(
        F.format_string("%04d-%02d", F.floor(F.col("id") / 12), F.col("id") % 12 + 1).alias("period")
    )
    per_month = spine.join(
        work.groupBy("period").agg(
            F.count("*").alias("files_registered"), F.sum("record_count").alias("rows_registered")
        ),
        "period",
        "left",
    ).fillna(0, ["files_registered", "rows_registered"])
    running = Window.orderBy("period").rowsBetween(Window.unboundedPreceding, 0)
    return per_month.select(
        "period",
        F.col("files_registered").cast("bigint"),
        F.col("rows_registered").cast("bigint"),
        (F.lit(before_rows) + F.sum("rows_registered").over(running)).cast("bigint").alias("cumulative_rows"),
    )


def backfill_periods(spark: SparkSession, src_dir: str, first: str = "2024-01", last: str = "2025-04", root: str | None = None) -> DataFrame:
    """Loads a historical range month by month, reporting what each month added."""
    ws = Workspace(spark, src_dir, root)
    return backfill(ws, storage_objects(spark, src_dir), first, last)


APPEND_SCHEMA = [("id", "bigint"), ("name", "string"), ("category", "string"), ("amount", "double")]


def rejected_batches(batches: DataFrame) -> DataFrame:
    """Batch numbers holding a row with a NULL required ``id``."""
    return batches.groupBy("batch_no").agg(F.count_if(F.col("id").isNull()).alias("null_ids")).where("null_ids > 0")


def appended(ws: Workspace, log: DataFrame, table_name: str) -> DataFrame:
    """The rows of a table filled by ``append``, as of the end of ``log``."""
    columns = [("batch_no", "bigint"), *APPEND_SCHEMA]
    return shared_scan(ws.spark, log, table_name, columns, "batch_no", ws.table_dir(table_name))


def append(
    ws: Workspace, batches: DataFrame, table_name: str = "demo.orders", committed_at: str | None = None
) -> DataFrame:
    """Appends a backlog of batches to a table with a declared schema, one load per accepted batch.

    Batches with a NULL ``id`` are rejected whole. Accepted rows are written together, as a file for each small batch would
    cost more than its rows, and each batch's parts of the files are logged as their own load, in batch order. Returns the
    whole table.
    """
    spark = ws.spark
    rejected = rejected_batches(batches).select("batch_no")
    # Rejected batch numbers are recorded beside the table; they add nothing to it or to its history.
    rejected.write.mode("append").parquet(f"{ws.table_dir(table_name)}/_rejected_batches")
    accepted = batches.join(rejected, "batch_no", "left_anti").select(
        F.col("batch_no").cast("bigint"), *[F.col(n).cast(t).alias(n) for n, t in APPEND_SCHEMA]
    )
    folder = ws.new_version_dir(table_name)
    accepted.write.mode("append").parquet(folder)
    data = spark.read.schema(accepted.schema).parquet(folder)
    files = data.groupBy(shared_path("batch_no").alias("file_path"), "batch_no").agg(
        F.count("*").alias("record_count"), F.max("_metadata.file_size").alias("bytes"), F.first(stored_path()).alias("file")
    )
    # The bytes of a file are shared out by rows.
    share = F.col("record_count") / F.sum("record_count").over(Window.partitionBy("file"))
    files = files.withColumn("file_size", F.ceil(F.col("bytes") * share))
    load_id, first_entry = ws.log.next_ids()
    order = Window.orderBy("batch_no", "file_path")
    rows = files.select(
        (F.lit(first_entry - 1) + F.row_number().over(order)).cast("bigint").alias("entry_id"),
        (F.lit(load_id - 1) + F.dense_rank().over(Window.orderBy("batch_no"))).cast("bigint").alias("load_id"),
        (F.lit(committed_at).cast("timestamp_ntz") if committed_at else F.localtimestamp()).alias("committed_at"),
        F.lit(table_name).alias("table_name"),
        F.lit("append").alias("operation"),
        F.lit("add").alias("action"),
        "file_path",
        F.col("record_count").cast("bigint"),
        F.col("file_size").cast("bigint"),
    )
    rows.coalesce(1).write.mode("append").parquet(ws.log.folder)
    return appended(ws, ws.log.read(), table_name)


def append_rows(spark: SparkSession, src_dir: str, root: str | None = None) -> DataFrame:
    """Appends the submitted batches to the declared-schema table; batches with a NULL id are rejected."""
    ws = Workspace(spark, src_dir, root, with_history=False)
    return append(ws, append_batches(spark, src_dir))


def batch_totals(batches: DataFrame) -> DataFrame:
    """Row count and amount total of the table as of each accepted batch."""
    accepted = batches.join(rejected_batches(batches).select("batch_no"), "batch_no", "left_anti")
    per_batch = accepted.groupBy("batch_no").agg(F.count("*").alias("n"), F.sum("amount").alias("amt"))
    running = Window.orderBy("batch_no").rowsBetween(Window.unboundedPreceding, 0)
    return per_batch.select(
        "batch_no",
        F.sum("n").over(running).cast("bigint").alias("rows_as_of"),
        F.coalesce(F.sum("amt").over(running), F.lit(0.0)).alias("amount_as_of"),
    )


def batch_totals_as_of(spark: SparkSession, src_dir: str) -> DataFrame:
    """Rows and amount of the appended table as of each accepted batch."""
    return batch_totals(append_batches(spark, src_dir))


# Reference SQL (DuckDB dialect) over the input tables registered as views under their own names. For jobs
# that register files, it states the result of a first run over the given log.

TRIP_FILES_SQL = """
WITH trip_files AS (
    SELECT object_path, size_bytes, last_modified,
           regexp_extract(object_path, 'year=(\\d{4})/', 1) || '-' ||
           regexp_extract(object_path, '/month=(\\d{2})/', 1) AS period
    FROM storage_objects
    WHERE bucket = 'landing'
      AND regexp_matches(object_path, '^landing/yellow_taxi/year=\\d{4}/month=\\d{2}/[^/]+$')
      AND ends_with(regexp_extract(object_path, '[^/]+$'), '.parquet')
      AND NOT starts_with(regexp_extract(object_path, '[^/]+$'), '.')
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY table_name, file_path ORDER BY load_id DESC, entry_id DESC) AS rn
    FROM load_log
), registered AS (
    SELECT file_path FROM ranked WHERE rn = 1 AND action = 'add' AND table_name = 'raw.yellow_taxi_trips'
), counts AS (SELECT source_file, count(*) AS n FROM trip_records GROUP BY 1)
"""

PERIOD_KEYS_SQL = """
WITH r AS (
    SELECT request_id, table_name, trim(start_period) AS s, trim(end_period) AS e, end_period IS NULL AS one
    FROM ingest_requests
), idx AS (
    SELECT request_id, table_name,
           CASE WHEN regexp_matches(s, '^\\d{4}-\\d{1,2}$')
                 AND TRY_CAST(split_part(s, '-', 2) AS INT) BETWEEN 1 AND 12
                THEN TRY_CAST(split_part(s, '-', 1) AS INT) * 12 + TRY_CAST(split_part(s, '-', 2) AS INT) - 1 END AS si,
           CASE WHEN regexp_matches(e, '^\\d{4}-\\d{1,2}$')
                 AND TRY_CAST(split_part(e, '-', 2) AS INT) BETWEEN 1 AND 12
                THEN TRY_CAST(split_part(e, '-', 1) AS INT) * 12 + TRY_CAST(split_part(e, '-', 2) AS INT) - 1 END AS ei,
           one
    FROM r
), months AS (
    SELECT request_id, table_name, unnest(generate_series(si, CASE WHEN one THEN si ELSE ei END)) AS m
    FROM idx WHERE si IS NOT NULL AND (one OR ei IS NOT NULL)
)
SELECT request_id, table_name, CAST(m // 12 AS BIGINT) AS year, CAST(m % 12 + 1 AS BIGINT) AS month,
       printf('%04d-%02d', m // 12, m % 12 + 1) AS period,
       printf('landing/yellow_taxi/year=%04d/month=%02d/', m // 12, m % 12 + 1) AS landing_prefix,
       printf('landing/yellow_taxi/year=%04d/month=%02d/yellow_tripdata_%04d-%02d.parquet',
              m // 12, m % 12 + 1, m // 12, m % 12 + 1) AS file_key
FROM months
"""

LAND_FILES_SQL = TRIP_FILES_SQL + """
, periods AS (SELECT DISTINCT table_name, period FROM (""" + PERIOD_KEYS_SQL + """) pk)
SELECT p.table_name, p.period,
       CASE WHEN count(*) FILTER (WHERE f.size_bytes > 0) > 0 THEN 'present'
            WHEN p.period > '2025-04' OR p.period < '2009-01' THEN 'missing' ELSE 'fetch' END AS status,
       count(f.object_path) AS object_count, coalesce(sum(f.size_bytes), 0) AS landed_bytes
FROM periods p LEFT JOIN trip_files f ON f.period = p.period
GROUP BY p.table_name, p.period
"""

STORAGE_LISTING_SQL = """
SELECT object_path, size_bytes, last_modified FROM storage_objects
WHERE starts_with(object_path, 'warehouse/marts/fct_trips/') AND ends_with(object_path, '.parquet')
"""

VALIDATE_LANDING_SQL = """
WITH o AS (
    SELECT object_path, size_bytes, regexp_extract(object_path, '[^/]*$') AS name,
           CASE WHEN regexp_matches(object_path, 'year=\\d{4}/') AND regexp_matches(object_path, '/month=\\d{1,2}/')
                THEN regexp_extract(object_path, 'year=(\\d{4})/', 1) || '-' ||
                     lpad(regexp_extract(object_path, '/month=(\\d{1,2})/', 1), 2, '0') END AS folder_period
    FROM storage_objects WHERE bucket = 'landing'
)
SELECT object_path,
       CASE WHEN starts_with(name, '_') OR starts_with(name, '.') THEN 'marker'
            WHEN NOT ends_with(name, '.parquet') THEN 'not_parquet'
            WHEN size_bytes = 0 THEN 'empty'
            WHEN regexp_extract(name, 'yellow_tripdata_(\\d{4}-\\d{2})', 1) = ''
              OR folder_period IS NULL
              OR regexp_extract(name, 'yellow_tripdata_(\\d{4}-\\d{2})', 1) <> folder_period THEN 'period_mismatch'
            ELSE 'ok' END AS reason
FROM o
"""

PENDING_FILES_SQL = TRIP_FILES_SQL + """
SELECT object_path, period, size_bytes, last_modified FROM trip_files
WHERE size_bytes > 0 AND object_path NOT IN (SELECT file_path FROM registered)
"""

REGISTER_FILES_SQL = TRIP_FILES_SQL + """
SELECT object_path AS file_path, coalesce(c.n, 0) AS record_count, size_bytes AS file_size
FROM trip_files f LEFT JOIN counts c ON c.source_file = f.object_path
WHERE size_bytes > 0 AND object_path NOT IN (SELECT file_path FROM registered)
"""

INGEST_PERIODS_SQL = TRIP_FILES_SQL + """
, periods AS (SELECT DISTINCT table_name, period FROM (""" + PERIOD_KEYS_SQL + """) pk)
SELECT p.table_name, p.period, f.object_path AS file_path,
       CASE WHEN f.object_path IS NULL THEN 'missing'
            WHEN f.object_path IN (SELECT file_path FROM registered) THEN 'skipped'
            WHEN f.size_bytes = 0 THEN 'invalid' ELSE 'registered' END AS status,
       CASE WHEN f.object_path IS NULL OR (f.size_bytes = 0 AND f.object_path NOT IN (SELECT file_path FROM registered))
            THEN NULL ELSE coalesce(c.n, 0) END AS record_count
FROM periods p LEFT JOIN trip_files f ON f.period = p.period LEFT JOIN counts c ON c.source_file = f.object_path
"""

BACKFILL_PERIODS_SQL = TRIP_FILES_SQL + """
, months AS (
    SELECT printf('%04d-%02d', m // 12, m % 12 + 1) AS period
    FROM range(2024 * 12, 2025 * 12 + 4) t(m)
), per_month AS (
    SELECT m.period, count(f.object_path) AS files_registered, coalesce(sum(coalesce(c.n, 0)), 0) AS rows_registered
    FROM months m
    LEFT JOIN trip_files f
      ON f.period = m.period AND f.size_bytes > 0 AND f.object_path NOT IN (SELECT file_path FROM registered)
    LEFT JOIN counts c ON c.source_file = f.object_path
    GROUP BY m.period
), before AS (
    SELECT coalesce(sum(c.n), 0) AS n FROM registered r JOIN counts c ON c.source_file = r.file_path
)
SELECT period, files_registered, rows_registered,
       (SELECT n FROM before) + sum(rows_registered) OVER (ORDER BY period) AS cumulative_rows
FROM per_month
"""

BATCH_TOTALS_AS_OF_SQL = """
WITH ok AS (SELECT batch_no FROM append_batches GROUP BY batch_no HAVING count(*) FILTER (WHERE id IS NULL) = 0),
per AS (
    SELECT batch_no, count(*) AS n, sum(amount) AS amt FROM append_batches WHERE batch_no IN (SELECT batch_no FROM ok)
    GROUP BY batch_no
)
SELECT batch_no, sum(n) OVER w AS rows_as_of, coalesce(sum(amt) OVER w, 0.0) AS amount_as_of
FROM per WINDOW w AS (ORDER BY batch_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

APPEND_ROWS_SQL = """
SELECT batch_no, id, name, category, amount FROM append_batches
WHERE batch_no NOT IN (SELECT batch_no FROM append_batches WHERE id IS NULL)
"""

RECORD_LOAD_SQL = TRIP_FILES_SQL + """
, pending AS (
    SELECT object_path AS file_path, coalesce(c.n, 0) AS record_count, size_bytes AS file_size
    FROM trip_files f LEFT JOIN counts c ON c.source_file = f.object_path
    WHERE size_bytes > 0 AND object_path NOT IN (SELECT file_path FROM registered)
)
SELECT (SELECT max(entry_id) FROM load_log) + row_number() OVER (ORDER BY file_path) AS entry_id,
       (SELECT max(load_id) + 1 FROM load_log) AS load_id, TIMESTAMP '2025-05-15 00:00:00' AS committed_at,
       'raw.yellow_taxi_trips' AS table_name, 'append' AS operation, 'add' AS action,
       file_path, record_count, file_size
FROM pending
"""
