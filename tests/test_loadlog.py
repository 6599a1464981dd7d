"""The load log: commits, consolidation into a snapshot, and reads that see every row exactly once."""

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from fareway.sources.loadlog import LoadLog


def files(spark, table, n):
    return spark.createDataFrame([(f"{table}/f{i}.parquet", i, 100 * i) for i in range(n)],
                                 "file_path string, record_count bigint, file_size bigint")


def test_consolidated_log_reads_the_same_rows(spark, tmp_path):
    folder = str(tmp_path / "_load_log")
    log = LoadLog(spark, folder)
    for i in range(3):
        log.append(files(spark, "t", i + 1), "db.t", "append", f"2025-01-0{i + 1} 00:00:00")
    before = sorted(map(tuple, log.read().collect()))
    assert log.consolidate() == 3
    assert sorted(map(tuple, log.read().collect())) == before
    log.append(files(spark, "u", 2), "db.u", "append", "2025-01-05 00:00:00")
    after = sorted(map(tuple, log.read().collect()))
    assert len(after) == len(before) + 2
    assert log.read().agg(F.max("load_id")).first()[0] == 4
    reopened = LoadLog(spark, folder)
    assert reopened.snapshot == 3 and sorted(map(tuple, reopened.read().collect())) == after


def test_a_log_opened_before_consolidation_loses_no_commit(spark, tmp_path):
    folder = str(tmp_path / "_load_log")
    LoadLog(spark, folder).append(files(spark, "t", 1), "db.t", "append")
    early, late = LoadLog(spark, folder), LoadLog(spark, folder)
    late.consolidate()
    early.append(files(spark, "u", 2), "db.u", "append")
    assert late.read().count() == LoadLog(spark, folder).read().count() == 3


def test_history_that_is_missing_is_an_error(spark, tmp_path):
    with pytest.raises(AnalysisException):
        LoadLog(spark, str(tmp_path / "_load_log"), [str(tmp_path / "gone.parquet")]).read().count()


def test_entry_ids_rise_within_a_load_and_stay_unique(spark, tmp_path):
    log = LoadLog(spark, str(tmp_path / "_load_log"))
    log.append(files(spark, "t", 5), "db.t", "append", "2025-01-01 00:00:00")
    log.append(files(spark, "t", 3), "db.t", "append", "2025-01-02 00:00:00")
    rows = log.read().orderBy("load_id", "entry_id").collect()
    ids = [r["entry_id"] for r in rows]
    assert ids == sorted(ids) and len(set(ids)) == len(ids) == 8
    assert [r["load_id"] for r in rows] == [1] * 5 + [2] * 3
