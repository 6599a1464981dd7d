"""The block index against a plain search, and how many toxic documents are found."""

import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from fareway.llm import toxicity
from fareway.llm.text import chunks


def prose(rng, kinds, size):
    return " ".join(f"{rng.choice('abcdefgh')}{'xyz'[rng.randrange(kinds)] * rng.randint(1, 9)}" for _ in range(size))


@pytest.fixture(scope="module")
def index(spark):
    """Made-up examples: some alike, equal, very long or without words."""
    rng = random.Random(1)
    texts = [prose(rng, 1 + i % 3, rng.randint(1, 40)) for i in range(60)]
    texts += [texts[0], texts[0], None, "", "12 34", prose(rng, 3, 5000)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(len(texts))], "doc_id long, toxic int")
    found = toxicity.example_words(toxicity.sampled_examples(docs, labels, 500)[0])
    return texts, toxicity.indexed(docs, found, {0: 50, 1: 16})


@pytest.mark.parametrize("block,first,common", [(4, 1, 5), (4, 2, 1000), (64, 3, 1)])
def test_neighbours_equal_a_plain_search(index, monkeypatch, block, first, common):
    texts, built = index
    for name, value in {"BLOCK": block, "FIRST": first, "COMMON": common, "TEXTS": 7}.items():
        monkeypatch.setattr(toxicity, name, value)
    built = toxicity.Index(**{name: getattr(built, name) for name in toxicity.Index.__dataclass_fields__})
    weights = dict(zip(built.known, built.weight))

    def vector(text):
        words = re.findall("[a-z]+", text or "")
        codes = toxicity.words(next(chunks(pa.array([text]))))[0] if words else []
        own = {c: (1 + np.log(n)) * weights[c] for c, n in Counter(codes).items() if c in weights}
        length = np.sqrt(sum(x * x for x in own.values()))
        return {c: x / length for c, x in own.items()}

    examples = {i: vector(t) for i, t in enumerate(texts)}
    rng = random.Random(2)
    asked = [prose(rng, 3, n) for n in (1, 5, 30, 400)] + texts[:20] + texts[-5:] + ["unknown words"]
    for text, (at, cosines) in zip(asked, built.nearest(next(chunks(pa.array(asked), 1 << 20)), 6)):
        own = vector(text)
        plain = {i: round(sum(x * v.get(c, 0) for c, x in own.items()), 6) for i, v in examples.items()}
        want = sorted((-c, i) for i, c in plain.items() if c > 0)[:6]
        assert cosines == pytest.approx([-c for c, _ in want], abs=2e-6)
        assert all(plain[i] == pytest.approx(c, abs=2e-6) for i, c in zip(built.ids[at], cosines))


def test_most_toxic_documents_are_found(spark):
    """On documents whose labels were not learned from."""
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    held = toxicity.toxic_documents(spark, folder).where("held_out").join(labels, "doc_id")
    counts = Counter(map(tuple, held.select("toxic", "predicted").collect()))
    assert counts[1, 1] >= 0.9 * (counts[1, 0] + counts[1, 1]) > 50
    assert counts[0, 1] <= 0.02 * (counts[0, 0] + counts[0, 1])


def test_odd_tables(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, None), (2, "c")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (2, 0), (None, 1), (3, None)], "doc_id long, toxic int")
    got = sorted((str(r.doc_id), r.score) for r in toxicity.score_texts(docs, labels).collect())
    assert got == [("1", 1.0), ("1", 1.0), ("2", 0.0), ("None", 0.0)]
    assert toxicity.score_texts(docs.limit(0), labels).collect() == []
    assert {r.score for r in toxicity.score_texts(docs, labels.limit(0)).collect()} == {0.0}
