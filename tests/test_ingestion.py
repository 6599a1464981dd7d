"""Ingestion jobs against reference SQL run by DuckDB over the same tables (sf0.01)."""

import pytest

from conftest import duck_rows, same_rows
from fareway.plans import ingestion

CASES = [
    ("period_keys", ingestion.PERIOD_KEYS_SQL),
    ("land_files", ingestion.LAND_FILES_SQL),
    ("storage_listing", ingestion.STORAGE_LISTING_SQL),
    ("validate_landing", ingestion.VALIDATE_LANDING_SQL),
    ("pending_files", ingestion.PENDING_FILES_SQL),
    ("register_files", ingestion.REGISTER_FILES_SQL),
    ("ingest_periods", ingestion.INGEST_PERIODS_SQL),
    ("backfill_periods", ingestion.BACKFILL_PERIODS_SQL),
    ("batch_totals_as_of", ingestion.BATCH_TOTALS_AS_OF_SQL),
    ("append_rows", ingestion.APPEND_ROWS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_ingestion_matches_sql(spark, sf01, duck_sf01, name, sql):
    actual = [tuple(r) for r in getattr(ingestion, name)(spark, sf01).collect()]
    same_rows(actual, duck_rows(duck_sf01, sql))
