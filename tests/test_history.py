"""Load-log history jobs against reference SQL run by DuckDB over the same tables (sf0.01)."""

import pytest

from pyspark.sql import functions as F

from conftest import duck_rows, same_rows
from fareway.plans import history

CASES = [
    ("load_history", history.LOAD_HISTORY_SQL),
    ("current_load", history.CURRENT_LOAD_SQL),
    ("table_files", history.TABLE_FILES_SQL),
    ("files_per_load", history.FILES_PER_LOAD_SQL),
    ("file_change_counts", history.FILE_CHANGE_COUNTS_SQL),
    ("storage_growth", history.STORAGE_GROWTH_SQL),
    ("double_registrations", history.DOUBLE_REGISTRATIONS_SQL),
    ("raw_table_scan", history.RAW_TABLE_SCAN_SQL),
    ("read_as_of", history.READ_AS_OF_SQL),
    ("read_increment", history.READ_INCREMENT_SQL),
    ("reconcile_load_counts", history.RECONCILE_LOAD_COUNTS_SQL),
    ("expired_files", history.EXPIRED_FILES_SQL),
    ("orphan_files", history.ORPHAN_FILES_SQL),
    ("late_rows_by_load", history.LATE_ROWS_BY_LOAD_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_history_matches_sql(spark, sf01, duck_sf01, name, sql):
    actual = [tuple(r) for r in getattr(history, name)(spark, sf01).collect()]
    same_rows(actual, duck_rows(duck_sf01, sql))
