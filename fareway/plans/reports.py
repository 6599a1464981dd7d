"""Report jobs over a source folder of trip tables. Each takes ``(spark, src_dir)`` and returns a lazy DataFrame.

The fact rows are derived from every delivered trip row through the model chain; nothing is stored, so
Catalyst folds the models and the report into one plan and prunes the scan to the columns it needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fareway import config
from fareway.operators import analytics, models, occupancy
from fareway.plans.maintenance import MERGE_TRIPS_SQL, merge_corrections
from fareway.sources.tables import taxi_zones, trip_corrections, trip_records


def facts(spark: SparkSession, src_dir: str) -> DataFrame:
    """The fact rows of every delivered trip, as the reports read them."""
    return models.fct_trips(trip_records(spark, src_dir))


def cleaned(spark: SparkSession, src_dir: str) -> DataFrame:
    """Every delivered trip through staging, the outlier filter and enrichment."""
    return models.cleaned_trips(trip_records(spark, src_dir))


def hourly_kpis(spark: SparkSession, src_dir: str) -> DataFrame:
    """Trips, fare revenue and mean tip percentage by pickup hour over the fact table."""
    return analytics.hourly_kpis(facts(spark, src_dir))


def range_profile(spark: SparkSession, src_dir: str) -> DataFrame:
    """Range and bad-value profile of raw fares, distances and tips."""
    return analytics.range_profile(trip_records(spark, src_dir))


def time_bounds(spark: SparkSession, src_dir: str) -> DataFrame:
    """Earliest and latest raw pickup."""
    return analytics.time_bounds(trip_records(spark, src_dir))


def count_before(spark: SparkSession, src_dir: str, cutoff: str = config.FACT_FLOOR) -> DataFrame:
    """Raw trips picked up before a cut-off."""
    return analytics.count_before(trip_records(spark, src_dir), cutoff)


def inverted_intervals(spark: SparkSession, src_dir: str, n: int = 20) -> DataFrame:
    """Up to n raw trips that end before they start."""
    return analytics.inverted_intervals(trip_records(spark, src_dir), n)


def named_metrics(spark: SparkSession, src_dir: str) -> DataFrame:
    """Trip count, revenue and mean distance by pickup month and payment type."""
    return analytics.named_metrics(facts(spark, src_dir))


def daily_kpis(spark: SparkSession, src_dir: str) -> DataFrame:
    """Daily trips, revenue and tipping over the calendar dimension."""
    return analytics.daily_kpis(facts(spark, src_dir), models.dim_date(spark))


def weekday_hour_demand(spark: SparkSession, src_dir: str) -> DataFrame:
    """Demand, revenue and tipping by day of week and pickup hour."""
    return analytics.weekday_hour_demand(facts(spark, src_dir))


def tip_by_payment_hour(spark: SparkSession, src_dir: str) -> DataFrame:
    """Share of tipped trips and mean tip percentage by payment type and pickup hour."""
    return analytics.tip_by_payment_hour(facts(spark, src_dir))


def zone_hourly_demand(spark: SparkSession, src_dir: str) -> DataFrame:
    """Trips, revenue and tipping by pickup zone and hour over cleaned trips."""
    return analytics.zone_hourly_demand(cleaned(spark, src_dir))


def top_routes(spark: SparkSession, src_dir: str, k: int = 10) -> DataFrame:
    """The k busiest zone pairs of each pickup month."""
    return analytics.top_routes(cleaned(spark, src_dir), k)


def zone_revenue_rank(spark: SparkSession, src_dir: str) -> DataFrame:
    """Pickup zones ranked by monthly fare revenue, with their share."""
    return analytics.zone_revenue_rank(cleaned(spark, src_dir))


def rolling_7day_trips(spark: SparkSession, src_dir: str) -> DataFrame:
    """Daily trips and trailing seven-day trips and revenue over the calendar."""
    return analytics.rolling_7day_trips(facts(spark, src_dir), models.dim_date(spark))


def monthly_trend(spark: SparkSession, src_dir: str) -> DataFrame:
    """Monthly trips and revenue with growth against the previous month."""
    return analytics.monthly_trend(facts(spark, src_dir))


def fare_quantiles_by_hour(spark: SparkSession, src_dir: str) -> DataFrame:
    """Approximate fare median, 90th and 99th percentiles per pickup hour."""
    return analytics.fare_quantiles_by_hour(facts(spark, src_dir))


def approx_distinct_routes(spark: SparkSession, src_dir: str) -> DataFrame:
    """Distinct zone pairs used each day."""
    return analytics.distinct_routes_per_day(cleaned(spark, src_dir))


def tip_histogram(spark: SparkSession, src_dir: str) -> DataFrame:
    """Distribution of tip ratio in 5-point buckets per payment type."""
    return analytics.tip_histogram(facts(spark, src_dir))


def out_of_month_rows(spark: SparkSession, src_dir: str) -> DataFrame:
    """Raw rows whose pickup month differs from their file's month."""
    return analytics.out_of_month_rows(trip_records(spark, src_dir))


def duplicate_trips(spark: SparkSession, src_dir: str) -> DataFrame:
    """Raw rows occurring more than once, with their number of copies."""
    return analytics.duplicate_trips(trip_records(spark, src_dir), config.TRIP_COLUMN_NAMES)


def payment_mix_trend(spark: SparkSession, src_dir: str) -> DataFrame:
    """Monthly shares of card, cash and other payments over cleaned trips, with the card share's change."""
    return analytics.payment_mix_trend(cleaned(spark, src_dir))


def borough_flows(spark: SparkSession, src_dir: str) -> DataFrame:
    """Monthly trips, revenue and duration between pickup and dropoff boroughs over cleaned trips."""
    return analytics.borough_flows(cleaned(spark, src_dir), taxi_zones(spark, src_dir))


def zone_pair_durations(spark: SparkSession, src_dir: str) -> DataFrame:
    """Approximate median and 90th percentile duration between boroughs by pickup hour, over cleaned trips."""
    return analytics.zone_pair_durations(cleaned(spark, src_dir), taxi_zones(spark, src_dir))


def trips_under_way(spark: SparkSession, src_dir: str) -> DataFrame:
    """Peak and average number of busy taxis in every hour of the calendar."""
    return occupancy.trips_under_way(cleaned(spark, src_dir), models.dim_date(spark))


def correction_impact(spark: SparkSession, src_dir: str) -> DataFrame:
    """How the correction feed changes the monthly trips, revenue and tips already reported."""
    delivered = trip_records(spark, src_dir)
    return analytics.correction_impact(
        models.fct_trips(delivered), models.fct_trips(merge_corrections(delivered, trip_corrections(spark, src_dir)))
    )


# Reference SQL (DuckDB dialect) over the input tables registered as views under their own names. Tests
# compare the jobs above with it.

FCT_TRIPS_SQL = """
WITH stg AS (
    SELECT * FROM trip_records
    WHERE tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
      AND year(tpep_pickup_datetime) = year(tpep_dropoff_datetime)
      AND tpep_pickup_datetime <= tpep_dropoff_datetime
      AND tpep_pickup_datetime >= TIMESTAMP '2009-01-01 00:00:00'
), enriched AS (
    SELECT *,
           date_diff('minute', tpep_pickup_datetime, tpep_dropoff_datetime) AS trip_duration_minutes,
           CASE WHEN fare_amount > 0 THEN tip_amount / fare_amount END AS tip_pct,
           CASE WHEN trip_distance > 0 THEN fare_amount / trip_distance END AS fare_per_mile
    FROM stg
    WHERE fare_amount > 0 AND fare_amount <= 500 AND trip_distance > 0 AND trip_distance <= 100
      AND tip_amount >= 0 AND tpep_pickup_datetime >= TIMESTAMP '2024-01-01 00:00:00'
), fct AS (
    SELECT tpep_pickup_datetime, tpep_dropoff_datetime, CAST(tpep_pickup_datetime AS DATE) AS pickup_date,
           CAST(hour(tpep_pickup_datetime) AS BIGINT) AS pickup_hour, passenger_count, trip_distance,
           fare_amount, tip_amount, tip_pct, trip_duration_minutes, fare_per_mile, payment_type
    FROM enriched
)
"""

HOURLY_KPIS_SQL = FCT_TRIPS_SQL + """
SELECT pickup_hour, count(*) AS trip_count, round(sum(fare_amount), 2) AS total_revenue,
       round(avg(tip_pct) * 100, 1) AS avg_tip_pct
FROM fct GROUP BY pickup_hour ORDER BY pickup_hour
"""

RANGE_PROFILE_SQL = """
SELECT min(fare_amount) AS min_fare, max(fare_amount) AS max_fare, min(trip_distance) AS min_dist,
       max(trip_distance) AS max_dist, min(tip_amount) AS min_tip, max(tip_amount) AS max_tip,
       sum(CASE WHEN fare_amount <= 0 THEN 1 ELSE 0 END) AS zero_or_neg_fare_count,
       sum(CASE WHEN trip_distance <= 0 THEN 1 ELSE 0 END) AS zero_dist_count,
       sum(CASE WHEN tip_amount < 0 THEN 1 ELSE 0 END) AS neg_tip_count
FROM trip_records
"""

TIME_BOUNDS_SQL = """
SELECT min(tpep_pickup_datetime) AS min_pickup, max(tpep_pickup_datetime) AS max_pickup FROM trip_records
"""

COUNT_BEFORE_SQL = """
SELECT count(*) AS row_count FROM trip_records WHERE tpep_pickup_datetime < TIMESTAMP '2024-01-01 00:00:00'
"""

NAMED_METRICS_SQL = FCT_TRIPS_SQL + """
SELECT strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_month, payment_type, count(*) AS trip_count,
       sum(fare_amount) AS total_revenue, avg(trip_distance) AS avg_trip_distance
FROM fct GROUP BY ALL
"""

DAILY_KPIS_SQL = FCT_TRIPS_SQL + """
, dim AS (
    SELECT CAST(d AS DATE) AS date_key, dayname(d) AS day_name, dayofweek(d) IN (0, 6) AS is_weekend
    FROM unnest(generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2025-05-01', INTERVAL 1 DAY)) t(d)
), daily AS (
    SELECT pickup_date, count(*) AS n, sum(fare_amount) AS rev, avg(tip_pct) * 100 AS pct FROM fct GROUP BY 1
)
SELECT date_key, day_name, is_weekend, coalesce(n, 0) AS trip_count, coalesce(rev, 0.0) AS total_revenue,
       pct AS avg_tip_pct
FROM dim LEFT JOIN daily ON pickup_date = date_key
"""

WEEKDAY_HOUR_DEMAND_SQL = FCT_TRIPS_SQL + """
SELECT dayname(pickup_date) AS day_name, pickup_hour, count(*) AS trip_count, sum(fare_amount) AS total_revenue,
       avg(tip_pct) * 100 AS avg_tip_pct
FROM fct GROUP BY ALL
"""

TIP_BY_PAYMENT_HOUR_SQL = FCT_TRIPS_SQL + """
SELECT payment_type, pickup_hour, count(*) AS trip_count,
       avg(CASE WHEN tip_amount > 0 AND CAST(tip_amount AS VARCHAR) NOT ILIKE '%nan%' THEN 1.0 ELSE 0.0 END) AS tipped_share,
       avg(tip_pct) * 100 AS avg_tip_pct, avg(fare_amount) AS avg_fare
FROM fct GROUP BY ALL
"""

ZONE_HOURLY_DEMAND_SQL = FCT_TRIPS_SQL + """
SELECT pu_location_id, CAST(hour(tpep_pickup_datetime) AS BIGINT) AS pickup_hour, count(*) AS trip_count,
       sum(fare_amount) AS total_revenue, avg(tip_pct) * 100 AS avg_tip_pct,
       avg(trip_duration_minutes) AS avg_duration_minutes
FROM enriched GROUP BY ALL
"""

TOP_ROUTES_SQL = FCT_TRIPS_SQL + """
, pairs AS (
    SELECT strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_month, pu_location_id, do_location_id,
           count(*) AS trip_count, avg(fare_amount) AS avg_fare
    FROM enriched GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY pickup_month
                                 ORDER BY trip_count DESC, pu_location_id, do_location_id) AS route_rank
    FROM pairs
)
SELECT pickup_month, route_rank, pu_location_id, do_location_id, trip_count, avg_fare
FROM ranked WHERE route_rank <= 10
"""

ZONE_REVENUE_RANK_SQL = FCT_TRIPS_SQL + """
, z AS (
    SELECT strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_month, pu_location_id,
           sum(fare_amount) AS total_revenue
    FROM enriched GROUP BY ALL
)
SELECT pickup_month, pu_location_id, total_revenue,
       total_revenue / sum(total_revenue) OVER (PARTITION BY pickup_month) AS revenue_share,
       rank() OVER (PARTITION BY pickup_month ORDER BY total_revenue DESC) AS revenue_rank
FROM z
"""

ROLLING_7DAY_TRIPS_SQL = FCT_TRIPS_SQL + """
, dim AS (
    SELECT CAST(d AS DATE) AS date_key
    FROM unnest(generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2025-05-01', INTERVAL 1 DAY)) t(d)
)
SELECT date_key,
       (SELECT count(*) FROM fct WHERE pickup_date = date_key) AS trip_count,
       (SELECT count(*) FROM fct WHERE pickup_date BETWEEN date_key - 6 AND date_key) AS trips_7d,
       (SELECT coalesce(sum(fare_amount), 0.0) FROM fct
         WHERE pickup_date BETWEEN date_key - 6 AND date_key) AS revenue_7d
FROM dim
"""

MONTHLY_TREND_SQL = FCT_TRIPS_SQL + """
, m AS (
    SELECT year(tpep_pickup_datetime) * 12 + month(tpep_pickup_datetime) - 1 AS idx,
           count(*) AS trip_count, sum(fare_amount) AS total_revenue
    FROM fct GROUP BY 1
)
SELECT printf('%04d-%02d', cur.idx // 12, cur.idx % 12 + 1) AS pickup_month, cur.trip_count, cur.total_revenue,
       prev.trip_count AS prev_trip_count, cur.trip_count / prev.trip_count - 1 AS trip_growth
FROM m cur LEFT JOIN m prev ON prev.idx = cur.idx - 1
"""

APPROX_DISTINCT_ROUTES_SQL = FCT_TRIPS_SQL + """
SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, count(*) AS trip_count,
       count(DISTINCT (pu_location_id, do_location_id)) AS distinct_routes
FROM enriched GROUP BY 1
"""

TIP_HISTOGRAM_SQL = FCT_TRIPS_SQL + """
, b AS (
    SELECT payment_type,
           (SELECT max(k) FROM range(0, 11) r(k) WHERE tip_pct >= k / 20.0) AS bucket
    FROM fct WHERE tip_pct IS NOT NULL AND CAST(tip_pct AS VARCHAR) NOT ILIKE '%nan%'
), h AS (SELECT payment_type, bucket, count(*) AS trip_count FROM b GROUP BY ALL)
SELECT payment_type, bucket, trip_count,
       trip_count / sum(trip_count) OVER (PARTITION BY payment_type) AS share
FROM h
"""

OUT_OF_MONTH_ROWS_SQL = """
WITH r AS (
    SELECT source_file,
           regexp_extract(source_file, 'year=(\\d{4})/', 1) || '-' ||
           regexp_extract(source_file, '/month=(\\d{2})/', 1) AS file_period,
           strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_month
    FROM trip_records WHERE tpep_pickup_datetime IS NOT NULL
)
SELECT source_file, file_period, pickup_month,
       CASE WHEN pickup_month < file_period THEN 'late' ELSE 'early' END AS direction, count(*) AS row_count
FROM r WHERE pickup_month <> file_period GROUP BY ALL
"""

DUPLICATE_TRIPS_SQL = """
SELECT *, count(*) AS copies FROM trip_records GROUP BY ALL HAVING count(*) >= 2
"""

PAYMENT_MIX_TREND_SQL = FCT_TRIPS_SQL + """
, m AS (
    SELECT year(tpep_pickup_datetime) * 12 + month(tpep_pickup_datetime) - 1 AS idx, count(*) AS trip_count,
           avg(CASE WHEN payment_type = 1 THEN 1.0 ELSE 0.0 END) AS card_share,
           avg(CASE WHEN payment_type = 2 THEN 1.0 ELSE 0.0 END) AS cash_share
    FROM enriched GROUP BY 1
)
SELECT printf('%04d-%02d', cur.idx // 12, cur.idx % 12 + 1) AS pickup_month, cur.trip_count, cur.card_share,
       cur.cash_share, 1.0 - cur.card_share - cur.cash_share AS other_share,
       cur.card_share - prev.card_share AS card_share_change
FROM m cur LEFT JOIN m prev ON prev.idx = cur.idx - 1
"""

TRIPS_UNDER_WAY_SQL = FCT_TRIPS_SQL + """
, hours AS (
    SELECT h FROM unnest(generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2025-05-01 23:00:00', INTERVAL 1 HOUR)) t(h)
), parts AS (
    SELECT h, greatest(tpep_pickup_datetime, h) AS a, least(tpep_dropoff_datetime, h + INTERVAL 1 HOUR) AS b
    FROM hours JOIN fct ON tpep_pickup_datetime < h + INTERVAL 1 HOUR AND tpep_dropoff_datetime > h
    WHERE tpep_pickup_datetime < tpep_dropoff_datetime
), busy AS (
    SELECT x.h, x.a, count(*) AS n
    FROM (SELECT DISTINCT h, a FROM parts) x JOIN parts y ON y.h = x.h AND y.a <= x.a AND y.b > x.a
    GROUP BY ALL
), peaks AS (SELECT h, max(n) AS peak FROM busy GROUP BY h),
means AS (SELECT h, sum(date_diff('microsecond', a, b)) / 3600000000.0 AS mean FROM parts GROUP BY h)
SELECT CAST(h AS DATE) AS date_key, hour(h) AS hour, coalesce(peak, 0) AS peak_trips,
       CAST(coalesce(mean, 0) AS DOUBLE) AS avg_trips
FROM hours LEFT JOIN peaks USING (h) LEFT JOIN means USING (h)
"""

CORRECTION_IMPACT_SQL = "WITH merged AS (" + MERGE_TRIPS_SQL + "), delivered AS (" + FCT_TRIPS_SQL + """
SELECT * FROM fct), corrected AS (""" + FCT_TRIPS_SQL.replace("FROM trip_records", "FROM merged") + """
SELECT * FROM fct), d AS (
    SELECT strftime(tpep_pickup_datetime, '%Y-%m') AS m, count(*) AS n, sum(fare_amount) AS rev,
           sum(CASE WHEN CAST(tip_amount AS VARCHAR) NOT ILIKE '%nan%' THEN tip_amount END) AS tips
    FROM delivered GROUP BY 1
), c AS (
    SELECT strftime(tpep_pickup_datetime, '%Y-%m') AS m, count(*) AS n, sum(fare_amount) AS rev,
           sum(CASE WHEN CAST(tip_amount AS VARCHAR) NOT ILIKE '%nan%' THEN tip_amount END) AS tips
    FROM corrected GROUP BY 1
)
SELECT m AS pickup_month, coalesce(d.n, 0) AS trips_delivered, coalesce(c.n, 0) AS trips_corrected,
       coalesce(d.rev, 0.0) AS revenue_delivered, coalesce(c.rev, 0.0) AS revenue_corrected,
       coalesce(d.tips, 0.0) AS tips_delivered, coalesce(c.tips, 0.0) AS tips_corrected
FROM d FULL JOIN c USING (m)
"""

BOROUGH_FLOWS_SQL = FCT_TRIPS_SQL + """
SELECT strftime(e.tpep_pickup_datetime, '%Y-%m') AS pickup_month, pz.borough AS pickup_borough,
       dz.borough AS dropoff_borough, count(*) AS trip_count, sum(e.fare_amount) AS total_revenue,
       avg(e.trip_duration_minutes) AS avg_duration_minutes
FROM enriched e
LEFT JOIN taxi_zones pz ON pz.location_id = e.pu_location_id
LEFT JOIN taxi_zones dz ON dz.location_id = e.do_location_id
GROUP BY ALL
"""
