"""Model jobs against reference SQL run by DuckDB over the same tables (sf0.01)."""

import pytest

from conftest import duck_rows, same_rows
from fareway.plans import modeling

CASES = [
    ("stage_trips", modeling.STAGE_TRIPS_SQL),
    ("filter_outliers", modeling.FILTER_OUTLIERS_SQL),
    ("enrich_trips", modeling.ENRICH_TRIPS_SQL),
    ("fct_trips", modeling.FCT_TRIPS_SQL),
    ("trip_time_parts", modeling.TRIP_TIME_PARTS_SQL),
    ("dim_zones", modeling.DIM_ZONES_SQL),
    ("quarantine_rejects", modeling.QUARANTINE_REJECTS_SQL),
    ("write_month_partitions", modeling.WRITE_MONTH_PARTITIONS_SQL),
    ("read_month_range", modeling.READ_MONTH_RANGE_SQL),
    ("layer_row_counts", modeling.LAYER_ROW_COUNTS_SQL),
    ("build_models_job", modeling.BUILD_MODELS_SQL),
    ("check_suite", modeling.CHECK_SUITE_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_model_matches_sql(spark, sf01, duck_sf01, name, sql):
    actual = [tuple(r) for r in getattr(modeling, name)(spark, sf01).collect()]
    same_rows(actual, duck_rows(duck_sf01, sql))
