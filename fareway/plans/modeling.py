"""Model jobs: staging, facts, the calendar, month-partitioned storage, quarantine, and the full rebuild.

Stored models are written to a fresh folder and then swapped in by one load-log commit that removes the
previous files and adds the new ones, so a failing run leaves the previous tables live.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareway import config
from fareway.functions import (
    calendar_date,
    day_name,
    is_weekend,
    landing_key,
    minutes_crossed,
    part,
    path_period,
    safe_ratio,
    year_month,
)
from fareway.operators import models, quality
from fareway.plans.workspace import Workspace, input_changes, inputs_name, replacement_rows, written_files
from fareway.sources.raw_table import raw_table_scan
from fareway.sources.tables import taxi_zones, trip_records

MONTH_COLUMN = "pickup_month"
# Columns of the fact table that may never be NULL.
FACT_REQUIRED = ["tpep_pickup_datetime", "pickup_date", "pickup_hour"]
DIM_DATE_TABLE = "marts.dim_date"
# Rows per written file; a month larger than this is spread over several files.
ROWS_PER_FILE = 4_000_000


def stage_trips(spark: SparkSession, src_dir: str) -> DataFrame:
    """Staging model over every delivered trip row."""
    return models.stage_trips(trip_records(spark, src_dir))


def filter_outliers(spark: SparkSession, src_dir: str) -> DataFrame:
    """Staged trips with plausible fare, distance and tip, from 2024 on."""
    return models.filter_outliers(models.stage_trips(trip_records(spark, src_dir)))


def enrich_trips(spark: SparkSession, src_dir: str) -> DataFrame:
    """Filtered trips with duration in minutes, tip ratio and fare per mile."""
    return models.cleaned_trips(trip_records(spark, src_dir))


def fct_trips(spark: SparkSession, src_dir: str) -> DataFrame:
    """The twelve-column fact table over every delivered trip row."""
    return models.fct_trips(trip_records(spark, src_dir))


def dim_date(spark: SparkSession, src_dir: str | None = None) -> DataFrame:
    """The calendar dimension, 2024-01-01 to 2025-05-01."""
    return models.dim_date(spark)


def dim_zones(spark: SparkSession, src_dir: str) -> DataFrame:
    """The zone dimension with trimmed names and an airport flag."""
    return models.dim_zones(taxi_zones(spark, src_dir))


def trip_time_parts(spark: SparkSession, src_dir: str) -> DataFrame:
    """Per raw trip: the calendar parts, minute difference, day name, weekend flag, safe ratios and landing key."""
    raw = trip_records(spark, src_dir)
    p = "tpep_pickup_datetime"
    return raw.select(
        "source_file",
        p,
        "tpep_dropoff_datetime",
        part("year", p).alias("pickup_year"),
        part("month", p).alias("pickup_month"),
        part("day", p).alias("pickup_day"),
        part("hour", p).alias("pickup_hour"),
        calendar_date(p).alias("pickup_date"),
        minutes_crossed(p, "tpep_dropoff_datetime").alias("duration_minutes"),
        day_name(calendar_date(p)).alias("day_name"),
        is_weekend(calendar_date(p)).alias("is_weekend"),
        safe_ratio("tip_amount", "fare_amount").alias("tip_ratio"),
        safe_ratio("fare_amount", "trip_distance").alias("fare_per_mile"),
        F.when(F.col(p).isNotNull(), landing_key(F.year(p), F.month(p))).alias("landing_key"),
    )


def write_by_month(df: DataFrame, folder: str, ts_column: str = "tpep_pickup_datetime",
                   rows_per_file: int = ROWS_PER_FILE) -> None:
    """Writes ``df`` partitioned by the year-month of ``ts_column``.

    The rebalance lets adaptive execution split a large month across several tasks (and so files) instead of
    funnelling it into one, and ``maxRecordsPerFile`` caps each file.
    """
    with_month = df.withColumn(MONTH_COLUMN, year_month(ts_column))
    (
        with_month.hint("rebalance", MONTH_COLUMN)
        .write.mode("overwrite")
        .option("maxRecordsPerFile", rows_per_file)
        .option("partitionOverwriteMode", "static").partitionBy(MONTH_COLUMN)
        .parquet(folder)
    )


def read_months(spark: SparkSession, folder: str, columns: list[tuple[str, str]], first: str | None = None,
                last: str | None = None) -> DataFrame:
    """Reads a month-partitioned table, pruned to the months in ``[first, last]``; the partition column is dropped."""
    schema = config.ddl(columns + [(MONTH_COLUMN, "string")])
    df = spark.read.schema(schema).parquet(folder)
    if first is not None:
        df = df.where(F.col(MONTH_COLUMN) >= first)
    if last is not None:
        df = df.where(F.col(MONTH_COLUMN) <= last)
    return df.drop(MONTH_COLUMN)


def month_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of each stored pickup month of a month-partitioned fact table."""
    schema = config.ddl(config.FACT_COLUMNS + [(MONTH_COLUMN, "string")])
    return spark.read.schema(schema).parquet(folder).groupBy(MONTH_COLUMN).agg(F.count("*").alias("row_count"))


def write_month_partitions(spark: SparkSession, src_dir: str, folder: str | None = None, root: str | None = None) -> DataFrame:
    """Stores the fact table partitioned by pickup month and reports the rows of each stored month."""
    ws = Workspace(spark, src_dir, root)
    folder = folder or ws.new_version_dir(config.FACT_TABLE)
    write_by_month(fct_trips(spark, src_dir), folder)
    return month_counts(spark, folder)


def read_month_range(spark: SparkSession, src_dir: str, first: str = "2024-03", last: str = "2024-05", root: str | None = None) -> DataFrame:
    """Stores the fact table by month, then reads back only the months of ``[first, last]``."""
    ws = Workspace(spark, src_dir, root)
    folder = ws.new_version_dir(config.FACT_TABLE)
    write_by_month(fct_trips(spark, src_dir), folder)
    return read_months(spark, folder, config.FACT_COLUMNS, first, last)


def export_sample(rows: DataFrame, month: str, n: int, folder: str) -> DataFrame:
    """Writes up to ``n`` rows delivered for ``month`` (by their file's folders) as exactly one Parquet file.

    The limit is the point of the job: a bounded sample for sharing. Which rows is left to the plan, so
    Spark stops reading once it has ``n`` rows.
    """
    sample = rows.where(path_period("source_file") == month).limit(n)
    sample.coalesce(1).write.mode("overwrite").parquet(folder)
    return rows.sparkSession.read.schema(config.ddl(config.TRIP_COLUMNS)).parquet(folder)


def export_sample_job(spark: SparkSession, src_dir: str, month: str = "2024-01", n: int = 10000, root: str | None = None) -> DataFrame:
    """A sample of one landed month's raw trips, written to a single Parquet file."""
    ws = Workspace(spark, src_dir, root, with_history=False)
    return export_sample(trip_records(spark, src_dir), month, n, f"{ws.root}/exports/sample-{month}")


def quarantine(raw: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Writes every raw row the models reject to ``folder`` with its first broken rule.

    Returns the quarantined rows (read back) and the accepted rows, unchanged. One pass over the input
    decides both; the accepted side is the model chain's own filter.
    """
    reason = quality.quarantine_reason()
    raw.withColumn("reason", reason).where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(folder)
    spark = raw.sparkSession
    rejected = spark.read.schema(config.ddl(config.TRIP_COLUMNS + [("reason", "string")])).parquet(folder)
    accepted = models.filter_outliers(models.stage_trips(raw))
    return rejected, accepted


def quarantine_rejects(spark: SparkSession, src_dir: str, root: str | None = None) -> DataFrame:
    """Sets aside every raw trip the models reject, with the first rule it breaks."""
    ws = Workspace(spark, src_dir, root)
    rejected, _ = quarantine(trip_records(spark, src_dir), f"{ws.root}/quarantine/trip_rejects")
    return rejected


def layer_row_counts(spark: SparkSession, src_dir: str, root: str | None = None) -> DataFrame:
    """Rows in each layer of the model chain, counted in one pass over the raw table.

    If the raw table is missing, every layer that follows from it is reported with the error.
    """
    staged = models.staging_rule()
    clean = staged & models.outlier_rule()
    counts = {"raw": F.count("*"), "staging": F.count_if(staged), "intermediate": F.count_if(clean), "marts": F.count_if(clean)}
    try:
        ws = Workspace(spark, src_dir, root)
        wide = raw_table_scan(ws.log.read(), ws.store).agg(*[count.alias(layer) for layer, count in counts.items()])
        layers = wide.unpivot([], list(counts), "layer", "row_count").withColumn("error", F.lit(None).cast("string"))
    except AnalysisException as exc:
        message = (str(exc).strip().splitlines() or ["table could not be read"])[0]
        layers = spark.range(1).select(
            F.explode(F.lit(list(counts))).alias("layer"), F.lit(None).cast("bigint").alias("row_count"), F.lit(message).alias("error")
        )
    dates = models.dim_date(spark).agg(
        F.lit("dim_date").alias("layer"), F.count("*").alias("row_count"), F.lit(None).cast("string").alias("error")
    )
    return layers.unionByName(dates)


def build_models(ws: Workspace, committed_at: str | None = None) -> DataFrame:
    """Rebuilds staging, the fact table and the calendar from the raw table, tests them, then replaces them.

    The seven checks run on the freshly written data before any load-log commit; a failure raises
    ``CheckFailed`` and the previous tables stay live. Returns one row per model: rows, months, failed checks.
    """
    spark = ws.spark
    log = ws.log.read()
    raw = raw_table_scan(log, ws.store)
    calendar = models.dim_date(spark)

    stg_dir = ws.new_version_dir(config.STAGING_TABLE)
    fct_dir = ws.new_version_dir(config.FACT_TABLE)
    dim_dir = ws.new_version_dir(DIM_DATE_TABLE)
    # Raw is scanned once, for staging; the facts are built from the stored staging rows, reading only the
    # columns they need, so they always agree with the staging table they were derived from.
    write_by_month(models.stage_trips(raw), stg_dir)
    stg_back = read_months(spark, stg_dir, config.TRIP_COLUMNS)
    fct = models.fact_columns(models.enrich_trips(models.filter_outliers(stg_back)))
    write_by_month(fct, fct_dir)
    calendar.coalesce(1).write.mode("overwrite").parquet(dim_dir)

    if raw.limit(1).count() == 0:
        raise quality.CheckFailed("no raw row could be read; the stored tables stay as they are")
    fct_back = read_months(spark, fct_dir, config.FACT_COLUMNS)
    dim_back = spark.read.parquet(dim_dir)
    enriched_back = models.cleaned_trips(stg_back)
    checks = quality.suite(stg_back, enriched_back, fct_back, dim_back)
    owner = F.when(F.col("model") == "int_trips_enriched", "fct_trips").otherwise(F.col("model"))
    failed = checks.groupBy(owner.alias("model")).agg(F.count_if(~F.col("passed")).alias("checks_failed"))
    failed_rows = failed.collect()  # three rows, one per model
    if any(r["checks_failed"] for r in failed_rows):
        raise quality.CheckFailed(f"data checks failed: {[(r['model'], r['checks_failed']) for r in failed_rows]}")
    # Names and types come from the plan that produced the facts (no scan); NULLs from the written rows.
    schema_issues = quality.contract_violations(spark, fct, "fct_trips", config.FACT_COLUMNS, [])
    null_issues = quality.contract_violations(spark, fct_back, "fct_trips", config.FACT_COLUMNS, FACT_REQUIRED)
    broken = schema_issues.unionByName(null_issues).collect()
    if broken:
        raise quality.CheckFailed(f"fact table breaks its contract: {[tuple(r) for r in broken]}")

    month = config.ddl(config.TRIP_COLUMNS + [("pickup_month", "string")])
    fmonth = config.ddl(config.FACT_COLUMNS + [("pickup_month", "string")])
    names = {config.STAGING_TABLE: "stg_yellow_taxi_trips", config.FACT_TABLE: "fct_trips", DIM_DATE_TABLE: "dim_date"}
    # The three models go live together: one commit holds an overwrite load per model.
    committed = ws.log.append_loads(
        [
            (replacement_rows(ws, config.STAGING_TABLE, written_files(spark, stg_dir, month)),
             config.STAGING_TABLE, "overwrite"),
            (replacement_rows(ws, config.FACT_TABLE, written_files(spark, fct_dir, fmonth)),
             config.FACT_TABLE, "overwrite"),
            (replacement_rows(ws, DIM_DATE_TABLE, written_files(spark, dim_dir, "date_key date")),
             DIM_DATE_TABLE, "overwrite"),
            # The raw files behind the models, so that later loads can be applied month by month.
            *[(input_changes(log, log, name), inputs_name(name), "overwrite") for name in (config.STAGING_TABLE, config.FACT_TABLE)],
        ],
        committed_at,
    )
    # Row and month counts come from the new files' metadata; the data is not scanned again.
    model = F.create_map(*[F.lit(x) for kv in names.items() for x in kv])[F.col("table_name")]
    part_month = F.regexp_extract("file_path", f"{MONTH_COLUMN}=([^/]+)/", 1)
    out = committed.where(F.col("action") == "add").groupBy(model.alias("model")).agg(
        F.sum("record_count").cast("bigint").alias("row_count"),
        F.when(F.first(F.col("table_name")) != DIM_DATE_TABLE, F.count_distinct(part_month)).cast("bigint")
        .alias("month_count"),
    )
    reported = spark.createDataFrame([(name,) for name in names.values()], "model string")
    return reported.join(out, "model", "left").join(failed, "model", "left").select(
        "model",
        F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"),
        "month_count",
        F.coalesce(F.col("checks_failed"), F.lit(0)).cast("bigint").alias("checks_failed"),
    )


def build_models_job(spark: SparkSession, src_dir: str, root: str | None = None) -> DataFrame:
    """Whole transformation job over the raw table of a source folder."""
    return build_models(Workspace(spark, src_dir, root))


def check_suite(spark: SparkSession, src_dir: str, root: str | None = None) -> DataFrame:
    """The seven declared data tests on the models built from the raw table."""
    ws = Workspace(spark, src_dir, root)
    raw = raw_table_scan(ws.log.read(), ws.store)
    staged = models.stage_trips(raw)
    enriched = models.cleaned_trips(raw)
    return quality.suite(staged, enriched, models.fact_columns(enriched), models.dim_date(spark))


# Reference SQL (DuckDB dialect) over the input tables registered as views under their own names.

STAGE_TRIPS_SQL = """
SELECT * FROM trip_records
WHERE tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
  AND year(tpep_pickup_datetime) = year(tpep_dropoff_datetime)
  AND tpep_pickup_datetime <= tpep_dropoff_datetime
  AND tpep_pickup_datetime >= TIMESTAMP '2009-01-01 00:00:00'
"""

FILTER_OUTLIERS_SQL = "SELECT * FROM (" + STAGE_TRIPS_SQL + """) s
WHERE fare_amount > 0 AND fare_amount <= 500 AND trip_distance > 0 AND trip_distance <= 100
  AND tip_amount >= 0 AND tpep_pickup_datetime >= TIMESTAMP '2024-01-01 00:00:00'
"""

ENRICH_TRIPS_SQL = """
SELECT *, date_diff('minute', tpep_pickup_datetime, tpep_dropoff_datetime) AS trip_duration_minutes,
       CASE WHEN fare_amount > 0 THEN tip_amount / fare_amount END AS tip_pct,
       CASE WHEN trip_distance > 0 THEN fare_amount / trip_distance END AS fare_per_mile
FROM (""" + FILTER_OUTLIERS_SQL + ") f"

FCT_TRIPS_SQL = """
SELECT tpep_pickup_datetime, tpep_dropoff_datetime, CAST(tpep_pickup_datetime AS DATE) AS pickup_date,
       CAST(hour(tpep_pickup_datetime) AS BIGINT) AS pickup_hour, passenger_count, trip_distance, fare_amount,
       tip_amount, tip_pct, trip_duration_minutes, fare_per_mile, payment_type
FROM (""" + ENRICH_TRIPS_SQL + ") e"

TRIP_TIME_PARTS_SQL = """
SELECT source_file, tpep_pickup_datetime, tpep_dropoff_datetime,
       CAST(year(tpep_pickup_datetime) AS BIGINT) AS pickup_year,
       CAST(month(tpep_pickup_datetime) AS BIGINT) AS pickup_month,
       CAST(day(tpep_pickup_datetime) AS BIGINT) AS pickup_day,
       CAST(hour(tpep_pickup_datetime) AS BIGINT) AS pickup_hour,
       CAST(tpep_pickup_datetime AS DATE) AS pickup_date,
       date_diff('minute', tpep_pickup_datetime, tpep_dropoff_datetime) AS duration_minutes,
       dayname(tpep_pickup_datetime) AS day_name,
       dayofweek(tpep_pickup_datetime) IN (0, 6) AS is_weekend,
       CASE WHEN fare_amount > 0 THEN tip_amount / fare_amount END AS tip_ratio,
       CASE WHEN trip_distance > 0 THEN fare_amount / trip_distance END AS fare_per_mile,
       strftime(tpep_pickup_datetime, 'landing/yellow_taxi/year=%Y/month=%m/yellow_tripdata_%Y-%m.parquet')
           AS landing_key
FROM trip_records
"""

DIM_ZONES_SQL = """
SELECT location_id AS zone_key, borough, regexp_replace(zone, '^\\s+|\\s+$', '', 'g') AS zone_name, service_zone,
       coalesce(service_zone = 'Airports', false) AS is_airport
FROM taxi_zones
"""

QUARANTINE_REJECTS_SQL = """
SELECT * FROM (
    SELECT *,
           CASE WHEN tpep_pickup_datetime IS NULL OR tpep_dropoff_datetime IS NULL THEN 'null_timestamp'
                WHEN year(tpep_pickup_datetime) <> year(tpep_dropoff_datetime) THEN 'crosses_year'
                WHEN tpep_pickup_datetime > tpep_dropoff_datetime THEN 'inverted'
                WHEN tpep_pickup_datetime < TIMESTAMP '2009-01-01 00:00:00' THEN 'before_2009'
                WHEN NOT coalesce(fare_amount > 0 AND fare_amount <= 500, false) THEN 'bad_fare'
                WHEN NOT coalesce(trip_distance > 0 AND trip_distance <= 100, false) THEN 'bad_distance'
                WHEN NOT coalesce(tip_amount >= 0, false) THEN 'bad_tip'
                WHEN tpep_pickup_datetime < TIMESTAMP '2024-01-01 00:00:00' THEN 'before_2024'
           END AS reason
    FROM trip_records
) WHERE reason IS NOT NULL
"""

WRITE_MONTH_PARTITIONS_SQL = """
SELECT strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_month, count(*) AS row_count
FROM (""" + FCT_TRIPS_SQL + """) f GROUP BY 1
"""

READ_MONTH_RANGE_SQL = "SELECT * FROM (" + FCT_TRIPS_SQL + """) f
WHERE strftime(tpep_pickup_datetime, '%Y-%m') BETWEEN '2024-03' AND '2024-05'
"""

RAW_SCAN_SQL = """
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY table_name, file_path ORDER BY load_id DESC, entry_id DESC) AS rn
    FROM load_log
), raw AS (
    SELECT * FROM trip_records WHERE source_file IN (
        SELECT file_path FROM ranked WHERE rn = 1 AND action = 'add' AND table_name = 'raw.yellow_taxi_trips')
)
"""


def over_raw_table(sql: str) -> str:
    """A model query rewritten to read the raw table instead of every delivered row."""
    return sql.replace("FROM trip_records", "FROM raw")


LAYER_ROW_COUNTS_SQL = RAW_SCAN_SQL + """
SELECT 'raw' AS layer, (SELECT count(*) FROM raw) AS row_count, CAST(NULL AS VARCHAR) AS error
UNION ALL SELECT 'staging', (SELECT count(*) FROM (""" + over_raw_table(STAGE_TRIPS_SQL) + """)), NULL
UNION ALL SELECT 'intermediate', (SELECT count(*) FROM (""" + over_raw_table(ENRICH_TRIPS_SQL) + """)), NULL
UNION ALL SELECT 'marts', (SELECT count(*) FROM (""" + over_raw_table(FCT_TRIPS_SQL) + """)), NULL
UNION ALL SELECT 'dim_date', 487, NULL
"""

BUILD_MODELS_SQL = RAW_SCAN_SQL + """
SELECT 'stg_yellow_taxi_trips' AS model, count(*) AS row_count,
       count(DISTINCT strftime(tpep_pickup_datetime, '%Y-%m')) AS month_count, 0 AS checks_failed
FROM (""" + over_raw_table(STAGE_TRIPS_SQL) + """)
UNION ALL
SELECT 'fct_trips', count(*), count(DISTINCT strftime(tpep_pickup_datetime, '%Y-%m')), 0
FROM (""" + over_raw_table(FCT_TRIPS_SQL) + """)
UNION ALL SELECT 'dim_date', 487, NULL, 0
"""

CHECK_SUITE_SQL = RAW_SCAN_SQL + """
, stg AS (""" + over_raw_table(STAGE_TRIPS_SQL) + """), enr AS (""" + over_raw_table(ENRICH_TRIPS_SQL) + """),
checks AS (
    SELECT 'stg_yellow_taxi_trips' AS model, 'tpep_pickup_datetime' AS column_name, 'not_null' AS check_name,
           count(*) FILTER (WHERE tpep_pickup_datetime IS NULL) AS failures FROM stg
    UNION ALL SELECT 'int_trips_enriched', 'tpep_pickup_datetime', 'not_null',
           count(*) FILTER (WHERE tpep_pickup_datetime IS NULL) FROM enr
    UNION ALL SELECT 'int_trips_enriched', 'tip_pct', 'not_null', count(*) FILTER (WHERE tip_pct IS NULL) FROM enr
    UNION ALL SELECT 'int_trips_enriched', 'fare_per_mile', 'not_null',
           count(*) FILTER (WHERE fare_per_mile IS NULL) FROM enr
    UNION ALL SELECT 'fct_trips', 'tpep_pickup_datetime', 'not_null',
           count(*) FILTER (WHERE tpep_pickup_datetime IS NULL) FROM enr
    UNION ALL SELECT 'dim_date', 'date_key', 'not_null', 0
    UNION ALL SELECT 'dim_date', 'date_key', 'unique', 0
)
SELECT *, failures = 0 AS passed FROM checks
"""
