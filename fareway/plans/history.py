"""Table history and maintenance jobs over the load log of a source folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareway import config
from fareway.operators import history
from fareway.plans.modeling import ENRICH_TRIPS_SQL
from fareway.plans.workspace import Workspace, written_files
from fareway.sources import raw_table
from fareway.sources.loadlog import live_files
from fareway.operators import models
from fareway.sources.tables import load_log_table, storage_objects, trip_records

DEFAULT_CLOCK = "2025-05-15 00:00:00"


def load_history(spark: SparkSession, src_dir: str) -> DataFrame:
    """One row per table write: when, what operation, files and records added and removed."""
    return history.load_history(load_log_table(spark, src_dir))


def current_load(spark: SparkSession, src_dir: str) -> DataFrame:
    """Each table's latest load and what is live in it now."""
    return history.current_load(load_log_table(spark, src_dir))


def table_files(spark: SparkSession, src_dir: str) -> DataFrame:
    """Every table's live data files with row counts and sizes."""
    return history.table_files(load_log_table(spark, src_dir))


def files_per_load(spark: SparkSession, src_dir: str) -> DataFrame:
    """Files, rows and bytes visible right after every load of every table."""
    return history.files_per_load(load_log_table(spark, src_dir))


def file_change_counts(spark: SparkSession, src_dir: str) -> DataFrame:
    """Files added, kept and deleted by each load, and the total after it."""
    return history.file_change_counts(load_log_table(spark, src_dir))


def storage_growth(spark: SparkSession, src_dir: str) -> DataFrame:
    """Live files and bytes of each table at the end of every day with a load."""
    return history.storage_growth(load_log_table(spark, src_dir))


def double_registrations(spark: SparkSession, src_dir: str) -> DataFrame:
    """Files added again to a table while already live."""
    return history.double_registrations(load_log_table(spark, src_dir))


def raw_table_scan(spark: SparkSession, src_dir: str, root: str | None = None) -> DataFrame:
    """The raw table's current rows: rows of the landed files registered now."""
    ws = Workspace(spark, src_dir, root)
    return raw_table.raw_table_scan(ws.log.read(), ws.store)


def read_as_of(spark: SparkSession, src_dir: str, load_id: int | None = None,
               at: str | None = "2024-09-01 00:00:00", root: str | None = None) -> DataFrame:
    """The raw table's rows as of a load id, or as of a time (default 2024-09-01)."""
    ws = Workspace(spark, src_dir, root)
    if load_id is not None:
        at = None
    return raw_table.read_as_of(ws.log.read(), ws.store, load_id=load_id, at=at)


def read_increment(spark: SparkSession, src_dir: str, start: str = "2024-06-01 00:00:00",
                   end: str = "2024-09-01 00:00:00", root: str | None = None) -> DataFrame:
    """Rows appended to the raw table between two times."""
    ws = Workspace(spark, src_dir, root)
    return raw_table.read_increment(ws.log.read(), ws.store, start, end)


def reconcile_load_counts(spark: SparkSession, src_dir: str, root: str | None = None) -> DataFrame:
    """Registered raw files whose logged row count is missing or differs from the rows they hold."""
    ws = Workspace(spark, src_dir, root)
    log = ws.log.read()
    live = live_files(log, config.RAW_TABLE).select("file_path", F.col("record_count").alias("logged_count"))
    actual = ws.store.row_counts(live)
    return live.join(actual, "file_path").where(
        F.col("logged_count").isNull() | (F.col("logged_count") != F.col("actual_count"))
    ).select("file_path", "logged_count", "actual_count")


def expired_files(spark: SparkSession, src_dir: str, clock: str = DEFAULT_CLOCK, retention_days: int = 30) -> DataFrame:
    """Data files needed only by loads outside the retention window."""
    return history.expired_files(load_log_table(spark, src_dir), storage_objects(spark, src_dir), clock, retention_days)


def orphan_files(spark: SparkSession, src_dir: str, clock: str = DEFAULT_CLOCK, grace_days: int = 3) -> DataFrame:
    """Stored warehouse files no load mentions, older than the grace period."""
    return history.orphan_files(storage_objects(spark, src_dir), load_log_table(spark, src_dir), clock, grace_days)


def rollback(ws: Workspace, table_name: str, target_load_id: int | None, committed_at: str) -> DataFrame:
    """Appends one compensating load that restores ``table_name`` to its file set as of the target load."""
    log = ws.log.read()
    if target_load_id is None:
        loads = (
            log.where(F.col("table_name") == table_name).select("load_id").distinct()
            .orderBy(F.desc("load_id")).limit(2).collect()
        )
        target_load_id = loads[-1]["load_id"]
    rows = history.rollback_rows(log, table_name, target_load_id)
    committed = ws.log.append(rows, table_name, "rollback", committed_at)
    return committed.select(
        "load_id", "committed_at", "table_name", "operation", "action", "file_path", "record_count", "file_size"
    )


def rollback_load(spark: SparkSession, src_dir: str, table_name: str = config.FACT_TABLE,
                  target_load_id: int | None = None, committed_at: str = DEFAULT_CLOCK, root: str | None = None) -> DataFrame:
    """Restores a table (default the fact table) to its second-latest load by a compensating load."""
    return rollback(Workspace(spark, src_dir, root), table_name, target_load_id, committed_at)


SMALL_FILE_BYTES = 64 * 1024 * 1024
TARGET_FILE_BYTES = 128 * 1024 * 1024


def compact(ws: Workspace, table_name: str = config.RAW_TABLE, small_bytes: int = SMALL_FILE_BYTES,
            target_bytes: int = TARGET_FILE_BYTES, committed_at: str | None = None) -> DataFrame:
    """Rewrites a table's small live files into files of about ``target_bytes`` and logs one replace load.

    Files at or above the threshold are untouched. The rewritten rows go to a new warehouse folder; the
    landed originals are only marked removed in the log, never deleted.
    """
    spark = ws.spark
    log = ws.log.read()
    live = live_files(log, table_name)
    small = live.where(F.col("file_size") < small_bytes)
    stats = live.agg(
        F.count("*").alias("files_before"),
        F.count_if(F.col("file_size") < small_bytes).alias("small_files"),
        F.coalesce(F.sum(F.when(F.col("file_size") < small_bytes, F.col("file_size"))), F.lit(0)).alias("small_bytes"),
    ).first()
    rows_before = raw_table.raw_table_scan(log, ws.store, table_name).count()
    if stats["small_files"] >= 2:
        out_files = max(1, -(-int(stats["small_bytes"]) // target_bytes))
        folder = ws.new_version_dir(table_name)
        ws.store.rows_of(small).repartition(out_files).write.mode("overwrite").parquet(folder)
        new = written_files(spark, folder, config.ddl(config.TRIP_COLUMNS)).select(
            "file_path", F.lit("add").alias("action"), "record_count", "file_size"
        )
        removed = small.select("file_path", F.lit("remove").alias("action"), "record_count", "file_size")
        ws.log.append(removed.unionByName(new), table_name, "replace", committed_at)
    after = live_files(ws.log.read(), table_name)
    files_after = after.count()
    rows_after = ws.store.rows_of(after).count()
    return spark.createDataFrame(
        [(table_name, int(stats["files_before"]), int(stats["small_files"]), files_after, rows_before, rows_after)],
        "table_name string, files_before bigint, small_files bigint, files_after bigint, rows_before bigint, "
        "rows_after bigint",
    )


def compact_files(spark: SparkSession, src_dir: str, root: str | None = None) -> DataFrame:
    """Compacts the raw table's small files and reports file and row counts before and after."""
    return compact(Workspace(spark, src_dir, root))


def late_rows_by_load(spark: SparkSession, src_dir: str) -> DataFrame:
    """Per raw load, the cleaned rows its files delivered for earlier months, by file month and pickup month."""
    return history.late_rows_by_load(
        load_log_table(spark, src_dir), models.cleaned_trips(trip_records(spark, src_dir)), config.RAW_TABLE
    )


# Reference SQL (DuckDB dialect) over the input tables registered as views under their own names. Liveness
# is spelled out directly here: a path is live after load L when its latest row up to L is an add.

LIVE_SQL = """
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY table_name, file_path ORDER BY load_id DESC, entry_id DESC) AS rn
    FROM load_log
), live AS (SELECT * FROM ranked WHERE rn = 1 AND action = 'add')
"""

LOAD_HISTORY_SQL = """
WITH loads AS (
    SELECT table_name, load_id, min(committed_at) AS committed_at, min(operation) AS operation,
           count(DISTINCT CASE WHEN action = 'add' THEN file_path END) AS added_files,
           count(DISTINCT CASE WHEN action = 'remove' THEN file_path END) AS removed_files,
           coalesce(sum(CASE WHEN action = 'add' THEN record_count END), 0) AS added_records,
           coalesce(sum(CASE WHEN action = 'remove' THEN record_count END), 0) AS removed_records
    FROM load_log GROUP BY table_name, load_id
)
SELECT *, lag(load_id) OVER (PARTITION BY table_name ORDER BY load_id) AS parent_load_id FROM loads
"""

CURRENT_LOAD_SQL = LIVE_SQL + """
, latest AS (
    SELECT table_name, max(load_id) AS load_id, arg_max(committed_at, load_id) AS committed_at
    FROM load_log GROUP BY table_name
)
SELECT l.table_name, l.load_id, l.committed_at,
       (SELECT count(*) FROM live v WHERE v.table_name = l.table_name) AS live_files,
       (SELECT sum(record_count) FROM live v WHERE v.table_name = l.table_name) AS live_records
FROM latest l
"""

TABLE_FILES_SQL = LIVE_SQL + """
SELECT table_name, file_path, record_count, file_size, load_id AS added_load_id FROM live
"""

FILES_PER_LOAD_SQL = """
WITH loads AS (SELECT DISTINCT table_name, load_id FROM load_log),
state AS (
    SELECT l.table_name, l.load_id, g.file_path, g.action, g.record_count, g.file_size,
           row_number() OVER (PARTITION BY l.table_name, l.load_id, g.file_path
                              ORDER BY g.load_id DESC, g.entry_id DESC) AS rn
    FROM loads l JOIN load_log g ON g.table_name = l.table_name AND g.load_id <= l.load_id
)
SELECT l.table_name, l.load_id,
       count(s.file_path) AS live_files, sum(s.record_count) AS live_records, sum(s.file_size) AS live_bytes
FROM loads l LEFT JOIN state s
  ON s.table_name = l.table_name AND s.load_id = l.load_id AND s.rn = 1 AND s.action = 'add'
GROUP BY l.table_name, l.load_id
"""

FILE_CHANGE_COUNTS_SQL = """
WITH loads AS (SELECT DISTINCT table_name, load_id FROM load_log),
after_state AS (
    SELECT l.table_name, l.load_id, g.file_path, g.action,
           row_number() OVER (PARTITION BY l.table_name, l.load_id, g.file_path
                              ORDER BY g.load_id DESC, g.entry_id DESC) AS rn
    FROM loads l JOIN load_log g ON g.table_name = l.table_name AND g.load_id <= l.load_id
), before_state AS (
    SELECT l.table_name, l.load_id, g.file_path, g.action,
           row_number() OVER (PARTITION BY l.table_name, l.load_id, g.file_path
                              ORDER BY g.load_id DESC, g.entry_id DESC) AS rn
    FROM loads l JOIN load_log g ON g.table_name = l.table_name AND g.load_id < l.load_id
), a AS (SELECT table_name, load_id, file_path FROM after_state WHERE rn = 1 AND action = 'add'),
b AS (SELECT table_name, load_id, file_path FROM before_state WHERE rn = 1 AND action = 'add')
SELECT l.table_name, l.load_id,
       (SELECT count(*) FROM a WHERE a.table_name = l.table_name AND a.load_id = l.load_id
          AND NOT EXISTS (SELECT 1 FROM b WHERE b.table_name = a.table_name AND b.load_id = a.load_id
                          AND b.file_path = a.file_path)) AS added_files,
       (SELECT count(*) FROM a WHERE a.table_name = l.table_name AND a.load_id = l.load_id
          AND EXISTS (SELECT 1 FROM b WHERE b.table_name = a.table_name AND b.load_id = a.load_id
                      AND b.file_path = a.file_path)) AS existing_files,
       (SELECT count(*) FROM b WHERE b.table_name = l.table_name AND b.load_id = l.load_id
          AND NOT EXISTS (SELECT 1 FROM a WHERE a.table_name = b.table_name AND a.load_id = b.load_id
                          AND a.file_path = b.file_path)) AS deleted_files,
       (SELECT count(*) FROM a WHERE a.table_name = l.table_name AND a.load_id = l.load_id) AS total_files
FROM loads l
"""

STORAGE_GROWTH_SQL = """
WITH days AS (
    SELECT table_name, CAST(committed_at AS DATE) AS day, max(load_id) AS last_load
    FROM load_log GROUP BY ALL
), state AS (
    SELECT d.table_name, d.day, g.file_path, g.action, g.file_size,
           row_number() OVER (PARTITION BY d.table_name, d.day, g.file_path
                              ORDER BY g.load_id DESC, g.entry_id DESC) AS rn
    FROM days d JOIN load_log g ON g.table_name = d.table_name AND g.load_id <= d.last_load
)
SELECT d.table_name, d.day, count(s.file_path) AS live_files, sum(s.file_size) AS live_bytes
FROM days d LEFT JOIN state s ON s.table_name = d.table_name AND s.day = d.day AND s.rn = 1 AND s.action = 'add'
GROUP BY d.table_name, d.day
"""

DOUBLE_REGISTRATIONS_SQL = """
WITH o AS (
    SELECT *, lag(action) OVER (PARTITION BY table_name, file_path ORDER BY load_id, entry_id) AS prev_action
    FROM load_log
)
SELECT table_name, file_path,
       count(*) FILTER (WHERE action = 'add' AND prev_action = 'add') AS extra_adds,
       min(load_id) FILTER (WHERE action = 'add') AS first_load_id,
       max(load_id) FILTER (WHERE action = 'add') AS last_load_id
FROM o GROUP BY ALL HAVING count(*) FILTER (WHERE action = 'add' AND prev_action = 'add') > 0
"""

RAW_TABLE_SCAN_SQL = LIVE_SQL + """
SELECT t.* FROM trip_records t
WHERE t.source_file IN (SELECT file_path FROM live WHERE table_name = 'raw.yellow_taxi_trips')
"""

READ_AS_OF_SQL = """
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY table_name, file_path ORDER BY load_id DESC, entry_id DESC) AS rn
    FROM load_log WHERE committed_at <= TIMESTAMP '2024-09-01 00:00:00'
), live AS (SELECT * FROM ranked WHERE rn = 1 AND action = 'add')
SELECT t.* FROM trip_records t
WHERE t.source_file IN (SELECT file_path FROM live WHERE table_name = 'raw.yellow_taxi_trips')
"""

READ_INCREMENT_SQL = """
WITH r_end AS (
    SELECT *, row_number() OVER (PARTITION BY table_name, file_path ORDER BY load_id DESC, entry_id DESC) AS rn
    FROM load_log WHERE committed_at <= TIMESTAMP '2024-09-01 00:00:00' AND table_name = 'raw.yellow_taxi_trips'
), r_start AS (
    SELECT *, row_number() OVER (PARTITION BY table_name, file_path ORDER BY load_id DESC, entry_id DESC) AS rn
    FROM load_log WHERE committed_at <= TIMESTAMP '2024-06-01 00:00:00' AND table_name = 'raw.yellow_taxi_trips'
)
SELECT t.* FROM trip_records t
WHERE t.source_file IN (SELECT file_path FROM r_end WHERE rn = 1 AND action = 'add')
  AND t.source_file NOT IN (SELECT file_path FROM r_start WHERE rn = 1 AND action = 'add')
"""

RECONCILE_LOAD_COUNTS_SQL = LIVE_SQL + """
, actual AS (SELECT source_file, count(*) AS n FROM trip_records GROUP BY 1)
SELECT v.file_path, v.record_count AS logged_count, coalesce(a.n, 0) AS actual_count
FROM live v LEFT JOIN actual a ON a.source_file = v.file_path
WHERE v.table_name = 'raw.yellow_taxi_trips' AND (v.record_count IS NULL OR v.record_count <> coalesce(a.n, 0))
"""

EXPIRED_FILES_SQL = """
WITH loads AS (SELECT DISTINCT table_name, load_id, committed_at FROM load_log),
retained AS (
    SELECT table_name, load_id FROM loads
    WHERE committed_at >= TIMESTAMP '2025-05-15 00:00:00' - INTERVAL 30 DAY
    UNION SELECT table_name, max(load_id) FROM loads GROUP BY table_name
), state AS (
    SELECT l.table_name, l.load_id, g.file_path, g.action,
           row_number() OVER (PARTITION BY l.table_name, l.load_id, g.file_path
                              ORDER BY g.load_id DESC, g.entry_id DESC) AS rn
    FROM (SELECT DISTINCT table_name, load_id FROM loads) l
    JOIN load_log g ON g.table_name = l.table_name AND g.load_id <= l.load_id
), needed AS (SELECT table_name, load_id, file_path FROM state WHERE rn = 1 AND action = 'add'),
latest AS (
    SELECT table_name, file_path, arg_max(file_size, (load_id, entry_id)) AS file_size FROM load_log GROUP BY ALL
), candidates AS (
    SELECT DISTINCT table_name, file_path FROM needed
    EXCEPT
    SELECT DISTINCT n.table_name, n.file_path FROM needed n JOIN retained r USING (table_name, load_id)
)
SELECT c.table_name, c.file_path, l.file_size,
       EXISTS (SELECT 1 FROM storage_objects o WHERE o.object_path = c.file_path) AS present
FROM candidates c JOIN latest l USING (table_name, file_path)
WHERE NOT starts_with(c.file_path, 'landing/')
"""

ORPHAN_FILES_SQL = """
SELECT object_path, size_bytes, last_modified FROM storage_objects
WHERE bucket = 'warehouse' AND last_modified < TIMESTAMP '2025-05-15 00:00:00' - INTERVAL 3 DAY
  AND object_path NOT IN (SELECT file_path FROM load_log)
"""

ROLLBACK_LOAD_SQL = """
WITH t AS (SELECT * FROM load_log WHERE table_name = 'marts.fct_trips'),
target AS (SELECT load_id FROM (SELECT DISTINCT load_id FROM t) ORDER BY load_id DESC LIMIT 1 OFFSET 1),
now_state AS (
    SELECT file_path, action = 'add' AS live, record_count, file_size FROM (
        SELECT *, row_number() OVER (PARTITION BY file_path ORDER BY load_id DESC, entry_id DESC) AS rn FROM t
    ) WHERE rn = 1
), then_state AS (
    SELECT file_path, action = 'add' AS live FROM (
        SELECT *, row_number() OVER (PARTITION BY file_path ORDER BY load_id DESC, entry_id DESC) AS rn
        FROM t WHERE load_id <= (SELECT load_id FROM target)
    ) WHERE rn = 1
)
SELECT (SELECT max(load_id) + 1 FROM load_log) AS load_id, TIMESTAMP '2025-05-15 00:00:00' AS committed_at,
       'marts.fct_trips' AS table_name, 'rollback' AS operation,
       CASE WHEN coalesce(n.live, false) THEN 'remove' ELSE 'add' END AS action,
       n.file_path, n.record_count, n.file_size
FROM now_state n LEFT JOIN then_state h USING (file_path)
WHERE coalesce(n.live, false) <> coalesce(h.live, false)
"""

LATE_ROWS_BY_LOAD_SQL = """
WITH adds AS (
    SELECT DISTINCT load_id, file_path FROM load_log WHERE table_name = 'raw.yellow_taxi_trips' AND action = 'add'
), e AS (""" + ENRICH_TRIPS_SQL + """), late AS (
    SELECT source_file,
           regexp_extract(source_file, 'year=(\\d{4})/', 1) || '-' ||
           regexp_extract(source_file, '/month=(\\d{2})/', 1) AS file_period,
           strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_month
    FROM e
)
SELECT a.load_id, l.file_period, l.pickup_month, count(*) AS late_rows
FROM late l JOIN adds a ON a.file_path = l.source_file
WHERE l.pickup_month < l.file_period
GROUP BY ALL
"""
