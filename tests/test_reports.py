"""Report jobs against reference SQL run by DuckDB over the same tables (sf0.01)."""

import pytest

from conftest import duck_rows, same_rows
from fareway.plans import reports

CASES = [
    ("hourly_kpis", reports.HOURLY_KPIS_SQL, 2),
    ("range_profile", reports.RANGE_PROFILE_SQL, None),
    ("time_bounds", reports.TIME_BOUNDS_SQL, None),
    ("count_before", reports.COUNT_BEFORE_SQL, None),
    ("named_metrics", reports.NAMED_METRICS_SQL, None),
    ("daily_kpis", reports.DAILY_KPIS_SQL, None),
    ("weekday_hour_demand", reports.WEEKDAY_HOUR_DEMAND_SQL, None),
    ("tip_by_payment_hour", reports.TIP_BY_PAYMENT_HOUR_SQL, None),
    ("zone_hourly_demand", reports.ZONE_HOURLY_DEMAND_SQL, None),
    ("top_routes", reports.TOP_ROUTES_SQL, None),
    ("zone_revenue_rank", reports.ZONE_REVENUE_RANK_SQL, None),
    ("rolling_7day_trips", reports.ROLLING_7DAY_TRIPS_SQL, None),
    ("monthly_trend", reports.MONTHLY_TREND_SQL, None),
    ("approx_distinct_routes", reports.APPROX_DISTINCT_ROUTES_SQL, None),
    ("tip_histogram", reports.TIP_HISTOGRAM_SQL, None),
    ("out_of_month_rows", reports.OUT_OF_MONTH_ROWS_SQL, None),
    ("duplicate_trips", reports.DUPLICATE_TRIPS_SQL, None),
    ("payment_mix_trend", reports.PAYMENT_MIX_TREND_SQL, None),
    ("borough_flows", reports.BOROUGH_FLOWS_SQL, None),
    ("trips_under_way", reports.TRIPS_UNDER_WAY_SQL, None),
    ("correction_impact", reports.CORRECTION_IMPACT_SQL, None),
]


@pytest.mark.parametrize("name,sql,last_place", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, sf01, duck_sf01, name, sql, last_place):
    actual = [tuple(r) for r in getattr(reports, name)(spark, sf01).collect()]
    expected = duck_rows(duck_sf01, sql)
    same_rows(actual, expected, last_place=last_place)
