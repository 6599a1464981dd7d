"""Spark SQL views and Arrow hand-offs."""

from pyspark.sql import functions as F

from conftest import same_rows
from fareway.operators import analytics, models
from fareway.plans import reports, views
from fareway.sources import arrow
from fareway.sources.tables import trip_records


def test_sql_views_match_dataframe_report(spark, sf01):
    names = views.register_trip_views(spark, sf01)
    assert "fct_trips" in names
    got = [tuple(r) for r in views.hourly_kpis_sql(spark, sf01).collect()]
    same_rows(got, [tuple(r) for r in reports.hourly_kpis(spark, sf01).collect()], rel=0, abs_tol=0)
    assert spark.sql("SELECT count(*) FROM dim_date").first()[0] == 487


def test_arrow_round_trip_is_exact(spark, sf01):
    report = analytics.hourly_kpis(models.fct_trips(trip_records(spark, sf01)))
    table = arrow.to_arrow(report)
    back = arrow.from_arrow(spark, table, "pickup_hour bigint, trip_count bigint, total_revenue double, avg_tip_pct double")
    same_rows([tuple(r) for r in back.collect()], [tuple(r) for r in report.collect()], rel=0, abs_tol=0)
    times = trip_records(spark, sf01).select("tpep_pickup_datetime").where(F.col("tpep_pickup_datetime").isNotNull())
    sample = times.orderBy("tpep_pickup_datetime").limit(5)
    again = arrow.from_arrow(spark, arrow.to_arrow(sample), "tpep_pickup_datetime timestamp_ntz")
    assert [r[0] for r in again.collect()] == [r[0] for r in sample.collect()]


def test_arrow_batches_run_in_tasks(spark, sf01):
    import pyarrow as pa
    import pyarrow.compute as pc

    def fare_cents(batch: pa.RecordBatch) -> pa.RecordBatch:
        fares = batch.column(0)
        return pa.RecordBatch.from_arrays([pc.cast(pc.round(pc.multiply(fares, 100)), pa.int64())], ["cents"])

    fares = trip_records(spark, sf01).select("fare_amount").where("fare_amount IS NOT NULL AND NOT isnan(fare_amount)")
    out = arrow.map_arrow_batches(fares, fare_cents, "cents bigint")
    assert out.count() == fares.count()
    expected = fares.agg(F.sum(F.round(F.col("fare_amount") * 100).cast("bigint"))).first()[0]
    assert out.agg(F.sum("cents")).first()[0] == expected
