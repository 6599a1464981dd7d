"""Exact copies against a lasting index, in one delivery and over several."""

import hashlib

from fareway.llm import digests

SCHEMA = "doc_id long, text string, digest string, row string"


def rows_of(spark, rows):
    return spark.createDataFrame([(i, t, "own", "own") for i, t in rows], SCHEMA)


def found(df):
    return sorted(((r.doc_id, r.keep_id, r.group_size, r.kept) for r in df.collect()), key=str)


def test_the_largest_id_of_equal_texts_stays(spark, tmp_path):
    index = digests.open_index(spark, str(tmp_path / "index"), buckets=4)
    rows = [(1, "Abc É"), (7, "aBC É"), (3, "abc é"), (4, None), (5, ""), (6, "x" * 200_000), (6, "x" * 200_000), (None, "abc É"), (None, "own")]
    got = digests.add_delivery(rows_of(spark, rows), index)
    assert {bytes(r.digest) for r in got.where("doc_id = 7").collect()} == {hashlib.sha256("abc É".encode()).digest()}
    want = [(1, 7, 3, False), (7, 7, 3, True), (None, 7, 3, False), (3, 3, 1, True), (4, 5, 2, False), (5, 5, 2, True)]
    want += [(6, 6, 2, False), (6, 6, 2, True), (None, None, 1, True)]
    assert found(got) == sorted(want, key=str)


def test_later_deliveries_keep_what_the_index_holds(spark, tmp_path):
    index = digests.open_index(spark, str(tmp_path / "index"), buckets=4)
    digests.add_delivery(rows_of(spark, [(1, "a"), (2, "b"), (None, "c")]), index)
    spark.sql(f"DROP TABLE {index}")  # a new session knows no tables
    assert digests.open_index(spark, str(tmp_path / "index"), buckets=4) == index
    again = digests.add_delivery(rows_of(spark, [(9, "A"), (2, "b"), (8, "d"), (None, "c"), (7, "c")]), index)
    want = [(9, 1, 1, False), (2, 2, 1, True), (8, 8, 1, True), (None, None, 2, False), (7, None, 2, False)]
    assert found(again) == sorted(want, key=str)
    assert spark.table(index).count() == 4


def test_no_rows(spark, tmp_path):
    index = digests.open_index(spark, str(tmp_path / "index"), buckets=4)
    assert digests.add_delivery(rows_of(spark, []), index).collect() == []


def test_an_indexed_side_is_not_shuffled(spark, tmp_path):
    index = digests.open_index(spark, str(tmp_path / "index"), buckets=4)
    digests.add_delivery(rows_of(spark, [(1, "a")]), index)
    plan = spark.range(9).selectExpr("CAST(CAST(id AS STRING) AS BINARY) AS digest").join(spark.table(index).hint("merge"), "digest", "left_anti")
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in text and text.count("Exchange hashpartitioning") == 1
