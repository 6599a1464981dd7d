"""A warehouse that later runs open again: compacted rows, registered files, appended batches and failed builds."""

import pytest

from fareway.operators.quality import CheckFailed
from fareway.plans import history, ingestion, modeling
from fareway.plans.workspace import Workspace, written_files
from fareway.sources import raw_table
from fareway.sources.catalog import table_scan
from fareway.sources.loadlog import live_files


def rows_of(ws):
    return sorted(map(str, raw_table.raw_table_scan(ws.log.read(), ws.store).collect()))


def test_compacted_rows_are_read_by_a_new_workspace(spark, sf01, tmp_path):
    root = str(tmp_path / "ware house+1")
    before = rows_of(Workspace(spark, sf01, root))
    out = history.compact(Workspace(spark, sf01, root), small_bytes=80_000, target_bytes=200_000).first()
    assert out["rows_before"] == out["rows_after"] == len(before) and out["files_after"] < out["files_before"]
    assert rows_of(Workspace(spark, sf01, root)) == before


def test_a_second_registration_adds_nothing(spark, sf01, tmp_path):
    assert ingestion.register_files(spark, sf01, root=str(tmp_path)).count() > 0
    assert ingestion.register_files(spark, sf01, root=str(tmp_path)).count() == 0


def test_each_append_logs_its_own_files(spark, tmp_path):
    ws = Workspace(spark, str(tmp_path), str(tmp_path / "warehouse"), with_history=False)
    for batch in (1, 2):
        rows = spark.createDataFrame([(batch, batch, "a", "b", 1.0)], "batch_no long, id long, name string, category string, amount double")
        assert sorted(r.batch_no for r in ingestion.append(ws, rows).collect()) == list(range(1, batch + 1))
    log = ws.log.read()
    assert log.select("load_id").distinct().count() == log.count() == 2


def test_small_batches_share_files_and_keep_their_own_loads(spark, tmp_path):
    ws = Workspace(spark, str(tmp_path), str(tmp_path / "warehouse"), with_history=False)
    columns = "batch_no long, id long, name string, category string, amount double"
    old = f"{ws.table_dir('demo.orders')}/version=0"  # a batch in a folder of its own
    spark.createDataFrame([(0, 0, "a", "b", 1.0)], columns).write.partitionBy("batch_no").parquet(old)
    ws.log.append(written_files(spark, old, "id long"), "demo.orders", "append")
    rows = [(batch, 10 * batch + i, "a", "b", 1.0) for batch in range(1, 101) for i in range(3)]
    table = ingestion.append(ws, spark.createDataFrame(rows, columns).coalesce(2))
    assert sorted(map(tuple, table.collect())) == [(0, 0, "a", "b", 1.0), *rows]
    assert len(table.inputFiles()) <= 10
    log = ws.log.read()
    assert log.select("load_id").distinct().count() == 101
    early = ingestion.appended(ws, log.where("load_id <= 5"), "demo.orders")
    assert sorted(r.batch_no for r in early.collect()) == [0, *(b for b in range(1, 5) for _ in range(3))]


def test_rejected_objects_are_kept_with_their_reason(spark, sf01, tmp_path):
    judged = ingestion.validate_landing(spark, sf01, str(tmp_path))
    columns = [("object_path", "string"), ("reason", "string")]
    kept = table_scan(spark, Workspace(spark, sf01, str(tmp_path)).log.read(), ingestion.REJECTED_TABLE, columns)
    assert sorted(kept.collect()) == sorted(r for r in judged.collect() if r.reason != "ok") != []


def test_a_build_without_raw_rows_keeps_the_tables(spark, sf01, tmp_path):
    ws = Workspace(spark, sf01, str(tmp_path), with_history=False)
    with pytest.raises(CheckFailed):
        modeling.build_models(ws)
    assert live_files(ws.log.read()).count() == 0
