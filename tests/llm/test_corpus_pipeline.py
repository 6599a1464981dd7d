"""Stages of the corpus pipeline on small made-up documents."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from fareway.llm.mixing import whole_budgets
from fareway.llm.store import stored

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(rng, words):
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 9))) for _ in range(words))


@pytest.fixture
def table(spark):
    """Documents from ``(doc_id, text, source)``."""
    return lambda rows: spark.createDataFrame([(i, t, "en", s, len(t or "")) for i, t, s in rows], SCHEMA)


def test_only_long_repeats_are_cut(spark, table):
    rng = random.Random(1)
    sentence, passage = prose(rng, 15), prose(rng, 80)
    assert 50 < len(sentence) < 200 < len(passage)
    own = [prose(rng, 60) for _ in range(4)]
    texts = [f"{own[0]} {sentence}", f"{own[1]}\n{sentence}", f"{own[2]} {passage}", f"{own[3]}\n{passage}"]
    docs = table([(i, t, "web") for i, t in enumerate(texts)])
    left = {r.doc_id: r.text for r in corpus_pipeline.drop_repeated_passages(spark, docs, "").collect()}
    assert [left[i] for i in range(3)] == texts[:3]
    assert left[3].strip() == own[3]


def test_toxic_rows_go_alone(spark, table, tmp_path):
    """Made-up texts with a stand-in for an insult; ids are missing or shared by toxic and clean rows."""
    rng = random.Random(2)
    clean, toxic = [prose(rng, 20) for _ in range(12)], [f"zounds {prose(rng, 20)} zounds" for _ in range(12)]
    labelled = [(i, t, "web") for i, t in enumerate(clean + toxic)]
    spark.createDataFrame([(i, int(i >= 12)) for i in range(24)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    odd = [(None, clean[0], "web"), (None, "zounds", "web"), (50, clean[1], None), (50, "zounds zounds", None)]
    left = corpus_pipeline.drop_toxic(spark, table(labelled + odd), str(tmp_path))
    assert left.columns == table(odd).columns
    want = [*labelled[:12], odd[0], odd[2]]
    assert sorted((r.doc_id or -1, r.text) for r in left.collect()) == sorted((i or -1, t) for i, t, _ in want)


def test_one_row_of_each_group_stays(spark, table):
    rng = random.Random(3)
    a, b, c, d = (prose(rng, 40) for _ in range(4))
    rows = [(None, a), (7, a), (3, a + " more"), (5, b), (5, b), (5, c), (None, d), (None, d), (8, ""), (8, ""), (9, ""), (10, None)]
    left = corpus_pipeline.drop_near_duplicates(spark, table([(i, t, "web") for i, t in rows]), "").collect()
    want = [(3, a + " more"), (5, b), (5, c), (None, d), (8, ""), (9, ""), (10, None)]
    assert sorted(map(str, [(r.doc_id, r.text) for r in left])) == sorted(map(str, want))


def test_targets_follow_weights_above_one_pass(spark):
    sources = spark.createDataFrame([("a", 100, 3.0), ("b", 600, 1.0), ("c", 300, 2.0), (None, 0, 1.0)], "source string, source_size long, weight double")
    got = {r.source: r.target for r in whole_budgets(sources, 1.5, 4).collect()}
    assert got == pytest.approx({"a": 400, "b": 600, "c": 500, None: 0})
    assert sum(r.target for r in whole_budgets(sources, 4, 4).collect()) == pytest.approx(4000)


def test_mix_moves_shares_and_keeps_all(spark, table):
    rows = [(i, "one two three four five", "abc"[i % 3]) for i in range(300)]
    mixed = corpus_pipeline.mix_sources(spark, table(rows), "").collect()
    assert {r.doc_id for r in mixed} == set(range(300))
    words = [sum(r.source == s for r in mixed) for s in "abc"]
    assert words == pytest.approx([210, 100, 140], abs=1)


def test_rows_that_share_an_id_are_cut_each_on_its_own(spark, table):
    """The passage stays once; a replacement character that the text had before stays too."""
    rng = random.Random(4)
    passage = "é" * 5 + prose(rng, 80)
    own = [prose(rng, n) for n in (60, 5, 30, 12)]
    rows = [(9, f"{own[0]} \ufffd {passage}", "web"), (9, f"{passage} {own[1]}", "web"), (None, f"{own[2]} {passage}", "web"), (2, f"{passage} {own[3]}", "web")]
    docs = table(rows).withColumn("spans", F.lit("own")).withColumn("n_removed", F.lit("own"))
    left = corpus_pipeline.drop_repeated_passages(spark, docs, "").collect()
    assert all(r.spans == r.n_removed == "own" and r.n_chars == len(r.text) for r in left)
    texts = {r.text.strip().replace("  ", " ") for r in left}
    assert texts == {f"{own[0]} \ufffd", own[1], own[2], f"{passage} {own[3]}"}


def test_all_stages_on_odd_rows(spark, tmp_path):
    """Made-up documents with shared and missing ids, copies, null and empty texts, and columns with clashing names."""
    rng = random.Random(5)
    texts = [prose(rng, 60) for _ in range(30)]
    rows = [(i, t, "en", "abc"[i % 3], len(t)) for i, t in enumerate(texts)]
    rows += [(3, prose(rng, 50), "en", "a", 1), (None, prose(rng, 40), None, None, 1), (None, texts[0], "en", "b", 1), (5, texts[5], "en", "c", 1)]
    rows += [(90, None, "en", "a", None), (91, "", "en", None, 0), (92, f"zounds {prose(rng, 9)} zounds", "en", "a", 1)]
    docs = spark.createDataFrame(rows, SCHEMA).withColumns({c: F.lit("own") for c in ("row", "number", "_copies", "spans", "score")})
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, 0) for i in range(30)] + [(92, 1)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    left = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stored(stage(spark, left, str(tmp_path)), name)
        assert left.columns == docs.columns, name
    kept = {(r.doc_id, r.text) for r in left.collect()}
    clean = {(r[0], r[1]) for r in rows if r[0] != 92} - {(None, texts[0])}
    assert kept == clean
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in pieces} == {i for i, _ in clean}
    assert sum(r.length for r in pieces) == sum({(r.sequence_id, r.offset): r.length for r in pieces}.values())


def test_stages_without_rows(spark, table, tmp_path):
    spark.createDataFrame([(1, 1), (2, 0)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, table([]), str(tmp_path)).collect() == [], name
