"""How much work the search for repeated passages passes on, and how rows reach the tasks."""

import random

import numpy as np
import pyarrow as pa

from fareway.llm import repeats, store
from fareway.llm.text import chunks


def doubtful(texts):
    """The spans of which the first comparison leaves single passages to compare, by text."""
    chunk = next(chunks(pa.array(texts)))
    found = repeats.groups(chunk, 50)
    found["doc"] = found.pop("text")
    parts = pa.Table.from_batches(repeats.dealt(found, np.zeros(0, dtype=np.uint64)))
    rows = repeats.compared(parts).to_pylist()
    return {r["doc"]: repeats.spans_of(r["spans"]).tolist() for r in rows if not r["sure"]}


def test_common_phrases_leave_nothing_to_compare():
    """The texts are random letters made up for this test, around one phrase."""
    rng = random.Random(5)

    def text(phrase):
        return "".join(rng.choices("abcdefgh", k=200)) + phrase + "".join(rng.choices("abcdefgh", k=200))

    assert doubtful([text("on the other side of the road") for _ in range(50)]) == {}
    passage = "".join(rng.choices("abcdefgh", k=60))
    found = doubtful([text(passage) for _ in range(3)])
    for begin in range(200, 211):  # passages that all three hold are either compared or gone
        assert all(any(start <= begin < start + count for start, count in found[i]) for i in found)


def test_rows_of_one_row_group_reach_many_tasks(spark, tmp_path, monkeypatch):
    spark.range(3000).selectExpr("id doc_id", "repeat(string(id), 9) text").coalesce(1).write.parquet(str(tmp_path / "one"))
    docs = spark.read.parquet(str(tmp_path / "one"))
    assert store.spread(docs) is docs
    monkeypatch.setattr(store, "TASK_ROWS", 100)
    dealt = store.spread(docs)
    sizes = [r["count"] for r in dealt.groupBy(store.F.spark_partition_id()).count().collect()]
    assert len(sizes) > 1 and max(sizes) < 1500
    assert sorted(dealt.collect()) == sorted(docs.collect())
    assert store.spread(dealt) is dealt
    assert {r.n_removed for r in repeats.remove_repeats(docs).collect()} == {0}


def test_passages_of_many_chunks_are_dealt_together(spark):
    """The texts are random letters made up for this test, each larger than a chunk."""
    rng = random.Random(7)
    texts = [(i, "".join(rng.choices("abcdefgh", k=300_000))) for i in range(12)]
    docs = spark.createDataFrame(texts, "_doc long, text string").coalesce(1)
    spans = np.array([[0, 500]], dtype="<u4").tobytes()
    doubtful = spark.createDataFrame([(i, [bytearray(spans)]) for i, _ in texts], "_doc long, spans array<binary>")
    buckets = 16
    splitters = np.array([(i << 48) // buckets for i in range(1, buckets)], dtype=np.uint64)
    dealt = repeats.passages(docs, repeats.F.broadcast(doubtful), splitters, 50).select("bucket", "size").collect()
    assert sum(r["size"] for r in dealt) == 12 * 500
    assert sorted(r["bucket"] for r in dealt) == list(range(buckets))  # one row for each, not one for each chunk


def test_buckets_grow_with_the_passages_left_to_compare(spark, monkeypatch):
    """Texts around one passage, all made up for this test."""
    rng = random.Random(9)
    passage = "".join(rng.choices("abcdefgh", k=400))
    texts = [(i, "".join(rng.choices("abcdefgh", k=100)) + passage[i:]) for i in range(8)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    expected = sorted((r["doc_id"], r["n_removed"]) for r in repeats.remove_repeats(docs, 200).collect())
    assert [n for _, n in expected] == [0] + [400 - i for i in range(1, 8)]
    monkeypatch.setattr(repeats, "BUCKET_GROUPS", 10)
    assert repeats.buckets_for(spark, 1000) == 100
    assert sorted((r["doc_id"], r["n_removed"]) for r in repeats.remove_repeats(docs, 200).collect()) == expected


def test_what_many_buckets_find_in_a_text_travels_in_few_rows(spark, monkeypatch):
    """Texts around one passage, all made up for this test."""
    rng = random.Random(11)
    passage = "".join(rng.choices("abcdefgh", k=500))
    texts = [(i, "".join(rng.choices("abcdefgh", k=100)) + passage) for i in range(40)]
    docs = spark.createDataFrame(texts, "_doc long, text string").coalesce(1)
    spans = np.array([[0, 551]], dtype="<u4").tobytes()
    doubtful = spark.createDataFrame([(i, [bytearray(spans)]) for i, _ in texts], "_doc long, spans array<binary>")
    buckets = repeats.passages(docs, repeats.F.broadcast(doubtful), repeats.even_splitters(16), 50)

    monkeypatch.setattr(repeats, "SHARE_GROUPS", 1001)
    for size, shares in ((1000, 1), (3000, 3)):
        rows = [repeats.shared_out(repeats.compared(pa.Table.from_pylist([r.asDict()])), shares) for r in buckets.collect()]
        assert sum(map(len, rows)) <= 16 * shares  # a row for each text would make up to 16 * 39
        found = repeats.repeats_in(buckets, size).collect()
        assert sorted(r["doc"] for r in found) == list(range(1, 40))  # one row for each text, not one for each bucket too
        for row in found:
            [[start, count]] = repeats.spans_of(row["spans"]).tolist()
            assert row["sure"] and 90 < start <= 100 and start + count == 551  # letters before the passage may agree too
