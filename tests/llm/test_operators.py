"""Every operator against a plain version on small rows, with null, empty, long and repeated texts and without rows."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from fareway.llm import language, line_quality, mixing, packing, repeats, shingle_join, token_counts, toxicity, url_rules, vector_search
from fareway.llm.components import components
from fareway.llm.text import chunks

SCHEMA = "doc_id long, text string, lang string, source string, score string, n_bytes string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def texts():
    """Made-up texts: random words, copies with changes, shared passages, and odd ones."""
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdeéßñ", k=rng.randint(1, 8))) for _ in range(400)]
    plain = [" ".join(rng.choices(words, k=rng.randint(5, 300))) for _ in range(40)]
    changed = []
    for text in plain[:12]:
        own = text.split(" ")
        own[rng.randrange(len(own))] = "new"
        changed.append(" ".join(own))
    passage = " ".join(rng.choices(words, k=30))
    shared = [f"{a} {passage}\n{b}" for a, b in zip(plain[20:26], plain[26:32])]
    odd = [None, "", " \n\t", "one", "Two Words", "two words", "a\u00a0b\u2028 c \n", "x" * 3000, "ab " * 2000, "日本語 のテキスト。"]
    return plain + plain[:4] + changed + shared + odd


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "xy"[i % 2] if i % 7 else None, f"s{i % 3}" if i % 5 else None, "own", None) for i, t in enumerate(texts())]
    return spark.createDataFrame(rows + rows[-1:], SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_shingle_groups_equal_brute_force(docs, none):
    sets = {}
    for i, text in enumerate(texts()):
        own = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
        sets[i] = {tuple(own[k : k + 3]) for k in range(max(len(own) - 2, 1))} if own else set()
    least = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in range(a):
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
                    least[a] = least[b] = min(least[a], least[b])
    got = {(r.doc_id, r.n_shingles, r.component_id) for r in shingle_join.similar_groups(docs, 3, 90).collect()}
    assert got == {(i, len(s), least[i]) for i, s in sets.items()}
    assert shingle_join.similar_groups(none).collect() == []


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(90, 80)], "u long, v long")
    assert {(r.node, r.component) for r in components(edges).collect()} == {(i, 1) for i in range(2, 41)} | {(90, 80)}


def test_large_clusters_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(shingle_join, "BLOCK_SETS", 4)
    rng = random.Random(1)
    base = [f"w{i}" for i in range(200)]
    rows = []
    for i in range(20):
        own = list(base)
        own[rng.randrange(200)] = f"other{i}"
        rows.append((i, " ".join(own)))
    found = shingle_join.similar_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.component_id for r in found.collect()} == {0}


def test_repeats_equal_brute_force(docs, none):
    first, rows = {}, [(i, (t or "").encode()) for i, t in enumerate(texts())]
    for i, data in rows:
        for k in range(len(data) - 49):
            first.setdefault(data[k : k + 50], i)
    want = set()
    for i, data in rows:
        gone = [False] * len(data)
        for k in range(len(data) - 49):
            if first[data[k : k + 50]] < i:
                gone[k : k + 50] = [True] * 50
        kept = bytes(b for b, g in zip(data, gone) if not g)
        runs = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        want.add((i, len(data), sum(gone), runs, hashlib.sha256(kept).hexdigest()))
    found = repeats.remove_repeats(docs)
    assert {(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(r.kept).hexdigest()) for r in found.collect()} == want
    assert found.columns[:5] == ["doc_id", "text", "lang", "source", "score"]
    assert repeats.remove_repeats(none).collect() == []


def test_packing_round_trip(docs, none):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    pieces = sorted(packing.pack(docs, path, 64).collect(), key=lambda r: (r.sequence_id, r.offset))
    at, ids = 0, {}
    for r in pieces:
        assert (r.sequence_id, r.offset) == divmod(at, 64) and len(r.token_ids) == 4 * r.length > 0
        at += r.length
        ids.setdefault(r.doc_id, []).extend(np.frombuffer(r.token_ids, "<u4").tolist())
    for i, text in enumerate(texts()):
        want = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert ids[i] == want * (1 + (i == len(texts()) - 1))
    assert packing.pack(none, path).collect() == []


def test_token_counts_equal_greedy_match(docs, none):
    pieces = [b" ", b" a", b"ab", b"abc", b"bcd", b"cde", b"bcde", b" two", b"xxxx", "é".encode(), b"aba"]
    known = set(pieces)

    def greedy(word):
        count = 0
        while word:
            size = next((n for n in range(len(word), 1, -1) if word[:n] in known), 1)
            word, count = word[size:], count + 1
        return count

    got = {(r.doc_id, r.n_words, r.n_tokens) for r in token_counts.count_tokens(docs, pieces).collect()}
    own = [WORD.findall(t or "") for t in texts()]
    assert got == {(i, len(w), sum(greedy(b" " + x.encode()) for x in w)) for i, w in enumerate(own)}
    assert token_counts.count_tokens(none, pieces).collect() == []


def test_budgets_fill_and_share_the_excess(spark):
    rows = [("a", 100, 3.0), ("b", 1000, 1.0), (None, 400, 2.0)]
    sources = spark.createDataFrame(rows, "source string, source_size long, weight double")
    # 2,250 words: a stops at 200, the rest is shared 1 to 2, null stops at 800, and b takes what is left.
    assert {r.source: r.target for r in mixing.budgets(sources).collect()} == {"a": 200, None: 800, "b": 1250}


def test_mix_reaches_targets(docs, none):
    sizes = docs.select("doc_id", "source", mixing.word_count("text").alias("size"))
    from pyspark.sql import functions as F

    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    rows = mixing.mix(sizes, mixing.budgets(mixing.cycled_weights(sources))).collect()
    assert len(rows) == docs.count() and all(0 <= r.taken <= 2 * r.size for r in rows)
    taken = Counter()
    for r in rows:
        taken[r.source] += r.taken
    assert all(abs(taken[r.source] - r.target) <= 1 for r in rows)
    assert sorted(map(str, mixing.mix(sizes, mixing.budgets(mixing.cycled_weights(sources))).collect())) == sorted(map(str, rows))


def test_url_rules(spark):
    urls = {
        "http://A.Example.com/en/x?y": ("a.example.com", "/en/x", "example.com/en/", "block"),
        "https://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        "x://example.com/english": ("example.com", "/english", "com/", "allow"),
        "http://notexample.net/es/#q": ("notexample.net", "/es/", "net/es/", "block"),
        "http://b.com?x=/en/": ("b.com", "", None, "allow"),
        "no scheme/net/es/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(u, "own") for u in urls], "url string, rule string")
    found = url_rules.judge(pages, url_rules.PAGE_RULES).collect()
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in found} == urls
    assert url_rules.judge(pages.limit(0), url_rules.PAGE_RULES).collect() == []


def test_quality_counts(spark):
    good = "\n".join(" ".join(f"word{i}x{k}" for k in range(9)) + "." for i in range(9))
    bars = "\n".join(f"home{i} | shop{i} | about{i} | more{i} | login{i} | map{i}" for i in range(12))
    double = "a b c d. \nx\n\nx\na b c <e>"
    rows = [(1, good), (2, bars), (3, double), (4, None), (5, ""), (6, "é ß")]
    found = {r.doc_id: r for r in line_quality.clean_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[1].kept and found[1].text == good
    assert not found[2].kept and not found[2].base_failed
    r = found[3]
    assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (10, 13, 2, 1, 6)
    assert found[6].word_chars == 2 and all(found[i].base_failed and found[i].n_words == 0 for i in (4, 5))


def test_search_equals_brute_force(spark):
    rng = np.random.default_rng(0)
    rows = [(i, [float(x) for x in rng.integers(-2, 3, 6) / 4]) for i in range(120)]
    rows += [(120, None), (121, [None, 1.0]), (122, [float("nan")]), (123, [1.0, 2.0]), (124, []), (125, rows[0][1])]
    good = {i: np.floor(256 * np.array(v + [0.0] * (6 - len(v)))).astype(int) for i, v in rows if i not in (120, 121, 122)}
    want = set()
    for q in range(0, 126, 25):
        best = sorted((-int(good[q] @ v), i) for i, v in good.items() if i != q)[:5]
        want |= {(q, k + 1, i, -s) for k, (s, i) in enumerate(best)}
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = vector_search.search(vectors, vectors.vec_id % 25 == 0)
    assert {(r.query_id, r["rank"], r.vec_id, r.score) for r in found.collect()} == want
    assert vector_search.search(vectors.limit(0), vectors.vec_id % 25 == 0).collect() == []


def test_network_gradients():
    rng = np.random.default_rng(0)
    network = language.Network(3, 2)
    network.weights = {k: w.astype(np.float64) for k, w in network.weights.items()}
    data, target = rng.integers(97, 100, (5, 4)), np.array([0, 1, 2, 1])
    _, grad = network.gradients(data, target)
    for name, at in (("x", (0, 1, 98)), ("x", (1, 4, 97)), ("u", (1, 3, 1)), ("out", (2, 3)), ("bias", (1, 0))):
        losses = []
        for step in (1e-2, -2e-2):
            network.weights[name][at] += step
            losses.append(network.gradients(data, target)[0])
        network.weights[name][at] += 1e-2
        assert abs((losses[0] - losses[1]) / 2e-2 - grad[name][at]) < 1e-4


def test_odd_texts_have_no_language(docs, none):
    network = language.Network(2)
    found = {r.doc_id: r for r in language.recognise(docs, network, ["x", "y"]).collect()}
    assert all((found[i].lang_pred == "und") == (not any(c.isalpha() for c in t or "")) for i, t in enumerate(texts()))
    assert language.learn(none) == (None, [])
    assert language.recognise(none, None, []).collect() == []


def test_held_out_languages_and_toxicity(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    found = language.document_languages(spark, sf01).where("held_out").join(docs, "doc_id").select("lang_pred", "lang").collect()
    assert np.mean([r.lang_pred == r.lang for r in found]) > 0.97
    labels = spark.read.parquet(f"{sf01}/labels.parquet")
    scored = toxicity.toxic_documents(spark, sf01).where("held_out").join(labels, "doc_id").select("predicted", "toxic").collect()
    assert np.mean([r.predicted == r.toxic for r in scored]) > 0.9


def test_toxicity_without_labels(docs, spark):
    labels = spark.createDataFrame([(1, None)], "doc_id long, toxic int")
    assert {r.score for r in toxicity.score_texts(docs, labels).collect()} == {0.0}


def test_toxicity_from_few_labels(spark):
    """Made-up texts with a stand-in for an insult; every text with a known word gets neighbours, however few labels exist."""
    rng = random.Random(5)
    plain = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(60)]
    rows = [(i, " ".join(rng.choices(plain, k=20) + ["zounds"] * (i % 4 == 0))) for i in range(40)]
    docs = spark.createDataFrame([*rows, (40, "Zounds!"), (41, plain[0]), (42, "unheard"), (43, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(24)], "doc_id long, toxic int")
    got = {r.doc_id: r for r in toxicity.score_texts(docs, labels, k=5).collect()}
    assert [got[i].score >= 0.5 for i in range(42)] == [i % 4 == 0 for i in range(41)] + [False]
    assert all(got[i].neighbours for i in range(42))
    assert not got[42].neighbours and not got[43].neighbours


@pytest.mark.parametrize("letters, end", [("कखगघचछजझ", "।"), ("অআইকখগঘচ", "।"), ("ابتثجحخد", "۔"), ("ابتثجحخد", "؟"), ("ሀለሐመሠረሰቀ", "።"), ("あいうえおかき", "。")])
def test_sentences_end_in_every_script(letters, end):
    """Made-up words; clean lines stay whatever script they are in."""
    rng = random.Random(4)
    lines = [" ".join("".join(rng.choices(letters, k=5)) for _ in range(12)) for _ in range(8)]
    ended, cut = (line_quality.clean(next(chunks(pa.array([x]))), line_quality.Rules()) for x in ((end + "\n").join(lines) + end, "\n".join(lines)))
    assert ended["kept"][0] and ended["words_left"][0] == 96
    assert not cut["kept"][0]
