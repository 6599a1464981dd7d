"""The input tables and models as Spark SQL views, so analysts can query them with ``spark.sql``.

Views are lazy: a query over ``fct_trips`` is planned through the whole model chain down to the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fareway.operators import models
from fareway.sources.catalog import register_views
from fareway.sources.tables import load_log_table, taxi_zones, trip_records

HOURLY_KPIS_SPARK_SQL = """
SELECT pickup_hour, count(*) AS trip_count, round(sum(fare_amount), 2) AS total_revenue,
       round(avg(tip_pct) * 100, 1) AS avg_tip_pct
FROM fct_trips GROUP BY pickup_hour ORDER BY pickup_hour
"""


def register_trip_views(spark: SparkSession, src_dir: str) -> list[str]:
    """Registers trip_records, the models, the calendar, zones and the load log as temporary views."""
    raw = trip_records(spark, src_dir)
    staged = models.stage_trips(raw)
    enriched = models.enrich_trips(models.filter_outliers(staged))
    return register_views(
        spark,
        {
            "trip_records": raw,
            "stg_yellow_taxi_trips": staged,
            "int_trips_enriched": enriched,
            "fct_trips": models.fact_columns(enriched),
            "dim_date": models.dim_date(spark),
            "taxi_zones": taxi_zones(spark, src_dir),
            "dim_zones": models.dim_zones(taxi_zones(spark, src_dir)),
            "load_log": load_log_table(spark, src_dir),
        },
    )


def hourly_kpis_sql(spark: SparkSession, src_dir: str) -> DataFrame:
    """The flagship report written in Spark SQL over the registered views."""
    register_trip_views(spark, src_dir)
    return spark.sql(HOURLY_KPIS_SPARK_SQL)
