"""Table maintenance and dimension jobs: period overwrite, correction merge, zone history, dimension joins and
reading across schema and partition-layout changes."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareway import config
from fareway.functions import calendar_date, path_period
from fareway.operators import models
from fareway.operators.joins import small_side
from fareway.operators.quality import TRIP_KEY
from fareway.plans.modeling import ENRICH_TRIPS_SQL
from fareway.plans.workspace import Workspace, replace_table_files, written_files
from fareway.sources.catalog import table_scan
from fareway.sources.loadlog import live_files
from fareway.sources.tables import taxi_zones, trip_records, zone_snapshots

PERIOD_COLUMN = "file_period"
RESEND_SUFFIX = "-resend.parquet"


# Period overwrite -----------------------------------------------------------------------------------------

def load_by_file_period(ws: Workspace, rows: DataFrame, folder: str, table_name: str,
                        committed_at: str | None = None) -> None:
    """Stores trip rows partitioned by the month their file was delivered for, logged as one load."""
    (
        rows.withColumn(PERIOD_COLUMN, path_period("source_file"))
        .hint("rebalance", PERIOD_COLUMN)
        .write.mode("overwrite")
        .partitionBy(PERIOD_COLUMN)
        .parquet(folder)
    )
    schema = config.ddl(config.TRIP_COLUMNS + [(PERIOD_COLUMN, "string")])
    replace_table_files(ws, table_name, written_files(ws.spark, folder, schema), committed_at)


def overwrite(ws: Workspace, folder: str, period: str, replacement: DataFrame, table_name: str,
              committed_at: str | None = None) -> DataFrame:
    """Replaces every row of one period with ``replacement`` by one load, and returns the table after it.

    The replacement is written to a new version folder and swapped in by a single log commit that removes the
    period's live files and adds the new ones; other periods are untouched, no file is deleted (earlier loads
    stay readable), and rerunning with the same rows gives the same table. An empty replacement changes
    nothing. The table is read through the log, from its live files.
    """
    spark = ws.spark
    schema = config.ddl(config.TRIP_COLUMNS + [(PERIOD_COLUMN, "string")])
    marker = f"{PERIOD_COLUMN}={period}/"
    if replacement.limit(1).count() > 0:
        version = f"{folder}/v-{uuid.uuid4().hex[:12]}"
        replacement.withColumn(PERIOD_COLUMN, F.lit(period)).write.partitionBy(PERIOD_COLUMN).parquet(version)
        before = live_files(ws.log.read(), table_name).where(F.col("file_path").contains(marker))
        after = written_files(spark, version, schema)
        changes = before.select("file_path", F.lit("remove").alias("action"), "record_count", "file_size").unionByName(
            after.select("file_path", F.lit("add").alias("action"), "record_count", "file_size")
        )
        ws.log.append(changes, table_name, "overwrite", committed_at)
    return table_scan(spark, ws.log.read(), table_name, config.TRIP_COLUMNS)


def overwrite_period(spark: SparkSession, src_dir: str, period: str = "2024-10", root: str | None = None) -> DataFrame:
    """Reloads one month from its re-delivered file, replacing that month's rows without duplicates."""
    ws = Workspace(spark, src_dir, root, with_history=False)
    rows = trip_records(spark, src_dir)
    resend = F.col("source_file").endswith(RESEND_SUFFIX)
    folder = f"{ws.table_dir('raw.trips_by_period')}/data"
    load_by_file_period(ws, rows.where(~resend), folder, "raw.trips_by_period")
    replacement = rows.where(resend & (path_period("source_file") == period))
    return overwrite(ws, folder, period, replacement, "raw.trips_by_period")


# Correction merge -----------------------------------------------------------------------------------------

def latest_corrections(corrections: DataFrame) -> DataFrame:
    """Per trip key, the correction that applies: greatest ``emitted_at``, ties to the greater id.

    Exact replays share a ``correction_id`` and count once; keys with a NULL part can match nothing and are dropped.
    """
    key_ok = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in TRIP_KEY])
    unique = corrections.where(key_ok).dropDuplicates(["correction_id"])
    pick = F.max_by(
        F.struct("op", "fare_amount", "tip_amount", "correction_id"), F.struct("emitted_at", "correction_id")
    )
    return unique.groupBy(*TRIP_KEY).agg(pick.alias("c")).select(
        *TRIP_KEY,
        F.col("c.op").alias("op"),
        F.col("c.fare_amount").alias("new_fare"),
        F.col("c.tip_amount").alias("new_tip"),
        F.col("c.correction_id").alias("correction_id"),
    )


def with_corrections(target: DataFrame, latest: DataFrame) -> DataFrame:
    """Target rows after the one correction that applies to each trip key."""
    joined = target.join(latest, TRIP_KEY, "left")
    kept = joined.where(F.col("op").isNull() | (F.col("op") != "D"))
    upd = F.col("op") == "U"
    return kept.select(
        *[
            F.when(upd, F.col("new_fare")).otherwise(F.col("fare_amount")).alias(c) if c == "fare_amount"
            else F.when(upd, F.col("new_tip")).otherwise(F.col("tip_amount")).alias(c) if c == "tip_amount"
            else F.col(c)
            for c in config.TRIP_COLUMN_NAMES
        ]
    )


def merge_corrections(target: DataFrame, corrections: DataFrame) -> DataFrame:
    """Upserts the latest correction of each trip key into the target: ``D`` deletes every row with the key,
    ``U`` sets fare and tip; other rows pass unchanged. Applying the same feed again changes nothing."""
    # The latest corrections are one row per corrected trip; broadcast them when their count allows, so the
    # target (and any trip key repeated across many rows) is never shuffled for the merge.
    return with_corrections(target, small_side(latest_corrections(corrections)))


# Zone history ---------------------------------------------------------------------------------------------

ZONE_VALUES = ["borough", "zone", "service_zone"]


def scd2(snapshots: DataFrame) -> DataFrame:
    """Validity intervals of each zone's (borough, zone, service_zone) across ordered snapshots.

    A version starts where the zone first appears, where its values differ from the previous snapshot (NULL
    equal to NULL), or where it reappears after an absence; it ends at the first later snapshot where it
    changed or is absent. Windows run per zone over its snapshots only.
    """
    rows = snapshots.dropDuplicates(["location_id", "snapshot_date"])
    dates = rows.select("snapshot_date").distinct()
    indexed_dates = dates.select(
        "snapshot_date", (F.dense_rank().over(Window.orderBy("snapshot_date")) - 1).alias("idx")
    )
    dates_b = small_side(indexed_dates)
    z = rows.join(dates_b, "snapshot_date")
    w = Window.partitionBy("location_id").orderBy("idx")
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.lag(c).over(w)) for c in ZONE_VALUES])
    starts = F.lag("idx").over(w).isNull() | (F.lag("idx").over(w) != F.col("idx") - 1) | ~same
    flagged = z.withColumn("starts", F.when(starts, 1).otherwise(0))
    run = flagged.withColumn("run", F.sum("starts").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    versions = run.groupBy("location_id", "run").agg(
        F.min_by(F.struct(*ZONE_VALUES), F.col("idx")).alias("v"),
        F.min("idx").alias("first_idx"),
        F.max("idx").alias("end_idx"),
    )
    ends = small_side(indexed_dates.select(F.col("idx").alias("end_next"), F.col("snapshot_date").alias("valid_to")))
    starts_d = small_side(
        indexed_dates.select(F.col("idx").alias("first_idx"), F.col("snapshot_date").alias("valid_from"))
    )
    out = (
        versions.join(starts_d, "first_idx")
        .withColumn("end_next", F.col("end_idx") + 1)
        .join(ends, "end_next", "left")
    )
    return out.select(
        "location_id",
        F.col("v.borough").alias("borough"),
        F.col("v.zone").alias("zone"),
        F.col("v.service_zone").alias("service_zone"),
        "valid_from",
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def scd2_snapshot(spark: SparkSession, src_dir: str) -> DataFrame:
    """Zone lookup history as validity intervals, one row per version of each zone."""
    return scd2(zone_snapshots(spark, src_dir))


def zone_as_of(trips: DataFrame, versions: DataFrame) -> DataFrame:
    """Labels each trip with the pickup zone's version valid on its pickup date.

    Versions are few (zones times snapshots) and size-checked before broadcasting, so the hot pickup zone
    never meets a shuffle; the date condition is applied to the equi-joined candidates of one zone.
    """
    v = small_side(versions.select(
        F.col("location_id").alias("pu_location_id"),
        F.col("zone").alias("zone_at_pickup"),
        F.col("borough").alias("borough_at_pickup"),
        F.col("service_zone").alias("service_zone_at_pickup"),
        "valid_from",
        "valid_to",
    ))
    d = calendar_date("tpep_pickup_datetime")
    cond = (
        (trips["pu_location_id"] == v["pu_location_id"])
        & (v["valid_from"] <= d)
        & (v["valid_to"].isNull() | (d < v["valid_to"]))
    )
    return trips.join(v, cond, "left").select(
        "tpep_pickup_datetime",
        trips["pu_location_id"],
        "fare_amount",
        "zone_at_pickup",
        "borough_at_pickup",
        "service_zone_at_pickup",
    )


def zone_as_of_join(spark: SparkSession, src_dir: str) -> DataFrame:
    """Cleaned trips labelled with the pickup zone as it was on the pickup date."""
    return zone_as_of(models.cleaned_trips(trip_records(spark, src_dir)), scd2(zone_snapshots(spark, src_dir)))


def with_dimensions(trips: DataFrame, zones: DataFrame, calendar: DataFrame) -> DataFrame:
    """Adds pickup and dropoff zone names and boroughs and weekday attributes via size-checked broadcasts."""
    z = small_side(zones.select("location_id", "borough", "zone"))
    pu = z.select(F.col("location_id").alias("pu_location_id"), F.col("borough").alias("pickup_borough"),
                  F.col("zone").alias("pickup_zone"))
    do = z.select(F.col("location_id").alias("do_location_id"), F.col("borough").alias("dropoff_borough"),
                  F.col("zone").alias("dropoff_zone"))
    cal = small_side(calendar.select(F.col("date_key").alias("_d"), "day_name", "is_weekend"))
    return (
        trips.withColumn("_d", calendar_date("tpep_pickup_datetime"))
        .join(pu, "pu_location_id", "left")
        .join(do, "do_location_id", "left")
        .join(cal, "_d", "left")
        .select(
            "tpep_pickup_datetime",
            "pu_location_id",
            "do_location_id",
            "pickup_borough",
            "pickup_zone",
            "dropoff_borough",
            "dropoff_zone",
            "day_name",
            "is_weekend",
            "fare_amount",
            "tip_pct",
            "trip_duration_minutes",
        )
    )


def join_dimensions(spark: SparkSession, src_dir: str) -> DataFrame:
    """Cleaned trips enriched with zone names, boroughs and weekday attributes."""
    return with_dimensions(
        models.cleaned_trips(trip_records(spark, src_dir)), taxi_zones(spark, src_dir), models.dim_date(spark)
    )


# Reading across layout changes ----------------------------------------------------------------------------

def read_schema_versions(spark: SparkSession, layouts: list[tuple[str, dict[str, str]]],
                         columns: list[tuple[str, str]] = config.TRIP_COLUMNS) -> DataFrame:
    """Reads folders written under different schemas into the current one, without rewriting them.

    ``layouts`` pairs each folder with the renames from its column names to current ones. Every folder is read
    with its own schema, renamed, cast to the current types (widening), and the parts are unioned by name:
    a column a layout lacks reads as NULL, and columns newer than the current schema are kept at the end.
    """
    parts = []
    for folder, renames in layouts:
        df = spark.read.parquet(folder)
        for old, new in renames.items():
            if old in df.columns:
                df = df.withColumnRenamed(old, new)
        types = dict(columns)
        df = df.select(*[F.col(c).cast(types[c]).alias(c) if c in types else F.col(c) for c in df.columns])
        parts.append(df)
    merged = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    for name, kind in columns:
        if name not in merged.columns:
            merged = merged.withColumn(name, F.lit(None).cast(kind))
    extras = [c for c in merged.columns if c not in dict(columns)]
    return merged.select(*[n for n, _ in columns], *extras)


def read_month_and_day_layouts(spark: SparkSession, monthly: str, daily: str, first: str, last: str,
                               columns: list[tuple[str, str]] = config.FACT_COLUMNS) -> DataFrame:
    """Reads fact data stored by month (``pickup_month=YYYY-MM``) and later by day (``pickup_day=YYYY-MM-DD``)
    as one table, pruned to the months ``[first, last]`` in both layouts; partition columns are dropped."""
    by_month = spark.read.schema(config.ddl(columns + [("pickup_month", "string")])).parquet(monthly)
    by_month = by_month.where((F.col("pickup_month") >= first) & (F.col("pickup_month") <= last)).drop("pickup_month")
    by_day = spark.read.schema(config.ddl(columns + [("pickup_day", "string")])).parquet(daily)
    # Day partitions sort as text, so the month range is a range of day prefixes.
    by_day = by_day.where((F.col("pickup_day") >= f"{first}-01") & (F.col("pickup_day") <= f"{last}-31")).drop(
        "pickup_day"
    )
    return by_month.unionByName(by_day)


# Reference SQL (DuckDB dialect) over the input tables registered as views under their own names.

SCD2_SNAPSHOT_SQL = """
WITH s AS (SELECT DISTINCT * FROM zone_snapshots),
d AS (
    SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date) - 1 AS idx
    FROM (SELECT DISTINCT snapshot_date FROM s)
), z AS (SELECT s.*, d.idx FROM s JOIN d USING (snapshot_date)),
f AS (
    SELECT *,
           CASE WHEN lag(idx) OVER w IS NULL OR lag(idx) OVER w <> idx - 1
                  OR borough IS DISTINCT FROM lag(borough) OVER w
                  OR zone IS DISTINCT FROM lag(zone) OVER w
                  OR service_zone IS DISTINCT FROM lag(service_zone) OVER w THEN 1 ELSE 0 END AS starts
    FROM z WINDOW w AS (PARTITION BY location_id ORDER BY idx)
), r AS (SELECT *, sum(starts) OVER (PARTITION BY location_id ORDER BY idx) AS run FROM f),
v AS (
    SELECT location_id, run, min(idx) AS first_idx, max(idx) AS end_idx,
           first(borough ORDER BY idx) AS borough, first(zone ORDER BY idx) AS zone,
           first(service_zone ORDER BY idx) AS service_zone
    FROM r GROUP BY location_id, run
)
SELECT v.location_id, v.borough, v.zone, v.service_zone, d1.snapshot_date AS valid_from,
       d2.snapshot_date AS valid_to, d2.snapshot_date IS NULL AS is_current
FROM v JOIN d d1 ON d1.idx = v.first_idx LEFT JOIN d d2 ON d2.idx = v.end_idx + 1
"""


ZONE_AS_OF_JOIN_SQL = "WITH versions AS (" + SCD2_SNAPSHOT_SQL + "), e AS (" + ENRICH_TRIPS_SQL + """)
SELECT e.tpep_pickup_datetime, e.pu_location_id, e.fare_amount, v.zone AS zone_at_pickup,
       v.borough AS borough_at_pickup, v.service_zone AS service_zone_at_pickup
FROM e LEFT JOIN versions v
  ON v.location_id = e.pu_location_id AND v.valid_from <= CAST(e.tpep_pickup_datetime AS DATE)
 AND (v.valid_to IS NULL OR CAST(e.tpep_pickup_datetime AS DATE) < v.valid_to)
"""

JOIN_DIMENSIONS_SQL = "WITH e AS (" + ENRICH_TRIPS_SQL + """),
dim AS (
    SELECT CAST(d AS DATE) AS date_key, dayname(d) AS day_name, dayofweek(d) IN (0, 6) AS is_weekend
    FROM unnest(generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2025-05-01', INTERVAL 1 DAY)) t(d)
)
SELECT e.tpep_pickup_datetime, e.pu_location_id, e.do_location_id, pz.borough AS pickup_borough,
       pz.zone AS pickup_zone, dz.borough AS dropoff_borough, dz.zone AS dropoff_zone, dim.day_name, dim.is_weekend,
       e.fare_amount, e.tip_pct, e.trip_duration_minutes
FROM e
LEFT JOIN taxi_zones pz ON pz.location_id = e.pu_location_id
LEFT JOIN taxi_zones dz ON dz.location_id = e.do_location_id
LEFT JOIN dim ON dim.date_key = CAST(e.tpep_pickup_datetime AS DATE)
"""

MERGE_TRIPS_SQL = """
WITH c AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY correction_id) AS copy FROM trip_corrections
        WHERE vendor_id IS NOT NULL AND tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
          AND pu_location_id IS NOT NULL AND do_location_id IS NOT NULL
    ) WHERE copy = 1
), latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime, pu_location_id, do_location_id
            ORDER BY emitted_at DESC, correction_id DESC) AS rn
        FROM c
    ) WHERE rn = 1
)
SELECT t.vendor_id, t.tpep_pickup_datetime, t.tpep_dropoff_datetime, t.passenger_count, t.trip_distance,
       t.ratecode_id, t.store_and_fwd_flag, t.pu_location_id, t.do_location_id, t.payment_type,
       CASE WHEN l.op = 'U' THEN l.fare_amount ELSE t.fare_amount END AS fare_amount,
       t.extra, t.mta_tax,
       CASE WHEN l.op = 'U' THEN l.tip_amount ELSE t.tip_amount END AS tip_amount,
       t.tolls_amount, t.improvement_surcharge, t.total_amount, t.congestion_surcharge, t.airport_fee, t.source_file
FROM trip_records t
LEFT JOIN latest l
  ON l.vendor_id = t.vendor_id AND l.tpep_pickup_datetime = t.tpep_pickup_datetime
 AND l.tpep_dropoff_datetime = t.tpep_dropoff_datetime AND l.pu_location_id = t.pu_location_id
 AND l.do_location_id = t.do_location_id
WHERE l.op IS NULL OR l.op <> 'D'
"""

OVERWRITE_PERIOD_SQL = """
WITH t AS (
    SELECT *, regexp_extract(source_file, 'year=(\\d{4})/', 1) || '-' ||
              regexp_extract(source_file, '/month=(\\d{2})/', 1) AS p,
           ends_with(source_file, '-resend.parquet') AS resend
    FROM trip_records
), has_resend AS (SELECT count(*) > 0 AS yes FROM t WHERE resend AND p = '2024-10')
SELECT * EXCLUDE (p, resend) FROM t
WHERE (NOT resend AND (p <> '2024-10' OR NOT (SELECT yes FROM has_resend)))
   OR (resend AND p = '2024-10')
"""
