"""Scores texts for toxicity by their nearest labelled examples.

A bounded number of labelled examples of each kind is indexed by all of their words. Every text becomes a TF-IDF vector over
these words, with document frequencies counted over all texts, and an exact search finds the examples with the highest
cosine. Words that tell the kinds apart weigh more, and none weighs nothing. The examples' votes, weighted by similarity and
by how common their kind is, give the score; the examples themselves are the evidence.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareway.llm.store import short_batches, stored
from fareway.llm.text import LOWER, Chunk, chunks, ragged, runs
from fareway.sources.tables import read_table

EXAMPLES_PER_KIND = 2048
NEIGHBOURS = 15
#: Texts that are searched for at once, examples of a block, and blocks that are searched first for each text.
TEXTS, BLOCK, FIRST = 256, 64, 3
COMMON = 256
PIECES = 32
SCORED = {
    "doc_id": T.LongType(),
    "score": T.DoubleType(),
    "neighbours": T.ArrayType(T.LongType()),
    "cosines": T.ArrayType(T.DoubleType()),
}
WORD_BYTE = ((np.arange(256) | 32) >= 97) & ((np.arange(256) | 32) <= 122) | (np.arange(256) >= 0x80)


def words(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
    """Codes of the words of a chunk, without case, and the text that each stands in."""
    lowered = Chunk(chunk.first, LOWER[chunk.data], chunk.offsets)
    starts, ends, first = runs(WORD_BYTE[lowered.data], lowered.offsets)
    return lowered.hashes(starts, ends), np.repeat(np.arange(len(chunk)), np.diff(first))


def counted(chunk: Chunk, known: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places in ``known``, which is sorted, of each text's distinct words, the texts in order, and the words' counts."""
    codes, texts = words(chunk)
    if not len(known):
        return texts[:0], texts[:0], texts[:0]
    at = np.minimum(np.searchsorted(known, codes), len(known) - 1)
    mine = known[at] == codes
    pairs, counts = np.unique(texts[mine] * len(known) + at[mine], return_counts=True)
    return pairs % len(known), pairs // len(known), counts


def sampled_examples(docs: DataFrame, labels: DataFrame, per_kind: int) -> tuple[DataFrame, dict[int, int]]:
    """Texts of up to ``per_kind`` labelled documents of each kind, and how many labels each kind has."""
    labels = labels.where("toxic IN (0, 1) AND doc_id IS NOT NULL").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    totals = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    # A sort with a limit keeps the first rows of every task, so no task ranks all labels of a kind.
    clean, toxic = (labels.where(F.col("toxic") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_kind) for kind in (0, 1))
    chosen = clean.unionByName(toxic)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # two kinds of at most per_kind rows
    return stored(texts, "toxicity-examples"), totals


def example_words(examples: DataFrame) -> pa.Table:
    """``doc_id, toxic, words``: the codes of all words of each example, repeated as in its text."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch["text"]):
                codes, texts = words(chunk)
                edges = np.searchsorted(texts, np.arange(len(chunk) + 1)).astype(np.int32)
                own = [batch[c].slice(chunk.first, len(chunk)) for c in ("doc_id", "toxic")]
                found = pa.ListArray.from_arrays(edges, pa.array(codes.view(np.int64)))
                yield pa.RecordBatch.from_arrays([*own, found], names=["doc_id", "toxic", "words"])

    found = examples.select("doc_id", "toxic", "text").mapInArrow(find, "doc_id long, toxic int, words array<long>")
    return found.toArrow().sort_by([("doc_id", "ascending"), ("toxic", "ascending")])  # two kinds of at most per_kind rows


def texts_with(docs: DataFrame, known: np.ndarray) -> tuple[np.ndarray, int]:
    """How many texts hold each known word, and how many texts there are.

    Every task adds up its own texts, and its sums are shuffled as a few long pieces.
    """
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        total = np.zeros(len(known) + 1, dtype=np.int64)
        for batch in batches:
            for chunk in chunks(batch["text"]):
                total += np.bincount(counted(chunk, known)[0], minlength=len(total))
                total[-1] += len(chunk)
        yield pa.RecordBatch.from_pydict({"piece": np.arange(PIECES, dtype=np.int32), "n": pa.array(np.array_split(total, PIECES))})

    def add(parts: pa.Table) -> pa.Table:
        total = parts["n"].combine_chunks().flatten().to_numpy().reshape(len(parts), -1).sum(axis=0)
        return pa.table({"piece": parts["piece"][:1], "n": pa.array([total])})

    kinds = "piece int, n array<long>"
    sums = docs.select("text").mapInArrow(count, kinds).groupBy("piece").applyInArrow(add, kinds).toArrow().sort_by("piece")
    total = sums["n"].combine_chunks().flatten().to_numpy() if len(sums) else np.zeros(len(known) + 1, dtype=np.int64)
    return total[:-1], int(total[-1])


def telling(number: np.ndarray, toxic: np.ndarray, kinds: np.ndarray, size: int) -> np.ndarray:
    """How far each word's share of toxic examples is from its share of the others: chi-square, about 1 by chance.

    ``number`` and ``toxic`` have an entry for each word of each example, ``kinds`` the number of examples of each kind.
    """
    if not kinds.all():
        return np.zeros(size)
    clean, bad = (np.bincount(number[toxic == kind], minlength=size) for kind in (0, 1))
    share = (clean + bad) / kinds.sum()
    noise = share * (1 - share) * (1 / kinds).sum()
    return np.where(noise > 0, (bad / kinds[1] - clean / kinds[0]) ** 2 / np.where(noise > 0, noise, 1), 0)


@dataclass
class Index:
    """Examples in blocks, and for each known word the examples that hold it, with its share of their vectors.

    The largest share of a word in each block bounds what the block's examples can have in common with a text. A block is
    searched only if that reaches the similarity of the neighbours already found.
    """

    ids: np.ndarray
    toxic: np.ndarray
    votes: np.ndarray
    known: np.ndarray
    weight: np.ndarray
    edges: np.ndarray
    example: np.ndarray
    share: np.ndarray
    without: float

    @cached_property
    def blocks(self) -> int:
        return -(-len(self.ids) // BLOCK)

    @cached_property
    def common(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The column of each word that many examples hold, else -1; these words' shares by example, and the largest by block."""
        size = np.diff(self.edges)
        often = np.flatnonzero(size >= COMMON)
        column = np.full(len(size), -1)
        column[often] = np.arange(len(often))
        table = np.zeros((len(often), self.blocks * BLOCK))
        at = ragged(self.edges[often], size[often])
        table[np.repeat(np.arange(len(often)), size[often]), self.example[at]] = self.share[at]
        return column, table, table.reshape(len(often), self.blocks, BLOCK).max(axis=2, initial=0)

    @cached_property
    def lists(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Each word's examples cut by block: where the parts begin, their blocks and largest shares, and each word's parts."""
        word, block = np.repeat(np.arange(len(self.known)), np.diff(self.edges)), self.example // BLOCK
        new = np.ones(len(word), dtype=bool)
        new[1:] = (word[1:] != word[:-1]) | (block[1:] != block[:-1])
        first = np.flatnonzero(new)
        most = np.maximum.reduceat(self.share, first) if len(first) else self.share
        return np.append(first, len(word)), block[first], most, np.searchsorted(word[first], np.arange(len(self.known) + 1))

    def cosines(self, number: np.ndarray, texts: np.ndarray, weights: np.ndarray, rows: int, k: int) -> np.ndarray:
        """Cosine of each of ``rows`` texts with every example that can be among its ``k`` nearest, else 0."""
        column, table, table_most = self.common
        begins, block, most, parts = self.lists
        often = column[number] >= 0
        dense = np.zeros((rows, len(table)))
        dense[texts[often], column[number[often]]] = weights[often]
        number, texts, weights = number[~often], texts[~often], weights[~often]
        size = parts[number + 1] - parts[number]
        part, text, weight = ragged(parts[number], size), np.repeat(texts, size), np.repeat(weights, size)
        bound = np.bincount(text * self.blocks + block[part], weight * most[part], minlength=rows * self.blocks)
        bound = bound.reshape(rows, -1) + dense @ table_most
        found = np.zeros((rows, self.blocks * BLOCK))

        def search(wanted: np.ndarray) -> None:
            for b in np.flatnonzero(wanted.any(axis=0)):
                asks = np.flatnonzero(wanted[:, b])
                found[asks, b * BLOCK : (b + 1) * BLOCK] = dense[asks] @ table[:, b * BLOCK : (b + 1) * BLOCK]
            own = wanted[text, block[part]]
            size = begins[part[own] + 1] - begins[part[own]]
            at = ragged(begins[part[own]], size)
            cells = np.repeat(text[own] * found.shape[1], size) + self.example[at]
            found.ravel()[:] += np.bincount(cells, np.repeat(weight[own], size) * self.share[at], minlength=found.size)

        first = bound >= np.partition(bound, -min(FIRST, self.blocks), axis=1)[:, -min(FIRST, self.blocks), None]
        search(first)
        least = np.partition(found, -k, axis=1)[:, -k, None]
        search(~first & (bound > 0) & (bound >= least - 1e-5))
        return np.round(found[:, : len(self.ids)], 6)

    def nearest(self, chunk: Chunk, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each text, places and cosines of the ``k`` most similar examples, ties to the smaller id; none with cosine 0."""
        number, texts, counts = counted(chunk, self.known)
        weights = unit((1 + np.log(counts)) * self.weight[number], texts, len(chunk))
        k = min(k, len(self.ids))
        for first in range(0, len(chunk), TEXTS):
            rows = min(TEXTS, len(chunk) - first)
            own = slice(*np.searchsorted(texts, [first, first + rows]))
            cosines = self.cosines(number[own], texts[own] - first, weights[own], rows, k)
            least = np.partition(cosines, -k, axis=1)[:, -k]
            for row, limit in zip(cosines, least):
                at = np.flatnonzero((row >= limit) & (row > 0))
                at = at[np.lexsort((self.ids[at], -row[at]))][:k]
                yield at, row[at]

    def score(self, at: np.ndarray, cosine: np.ndarray) -> float:
        """Share of the votes for toxic; examples without any word vote where nothing is similar."""
        if not len(at):
            return self.without
        votes = self.votes[at] * cosine
        return float((votes * self.toxic[at]).sum() / votes.sum())


def unit(weights: np.ndarray, texts: np.ndarray, rows: int) -> np.ndarray:
    """The weights of each text's words, scaled to a vector of length 1."""
    return weights / np.sqrt(np.bincount(texts, weights**2, minlength=rows))[texts]


def alike(number: np.ndarray, example: np.ndarray, share: np.ndarray, examples: int) -> np.ndarray:
    """An order of the examples in which similar ones stand together, each behind the nearest of some leaders."""
    nearest, leader = np.zeros(examples), np.zeros(examples, dtype=np.int64)
    for lead in range(0, examples, BLOCK):
        own = example == lead
        vector = np.zeros(number.max(initial=-1) + 1)
        vector[number[own]] = share[own]
        cosine = np.bincount(example, share * vector[number], minlength=examples)
        closer = cosine > nearest
        nearest[closer], leader[closer] = cosine[closer], lead
    return np.lexsort((-nearest, leader))


def indexed(docs: DataFrame, examples: pa.Table, totals: dict[int, int]) -> Index:
    """An index of ``examples``, with document frequencies from ``docs``; ``totals`` has the number of labels of each kind."""
    toxic = examples["toxic"].to_numpy()
    kinds = np.bincount(toxic, minlength=2)
    votes = np.array([totals[t] for t in toxic]) / kinds[toxic]
    found = examples["words"].combine_chunks()
    size = found.value_lengths().to_numpy()
    known, number = np.unique(found.flatten().to_numpy().view(np.uint64), return_inverse=True)
    # By word, then by example.
    pairs, counts = np.unique(number * len(toxic) + np.repeat(np.arange(len(toxic)), size), return_counts=True)
    number, example = pairs // len(toxic), pairs % len(toxic)

    frequency, total = texts_with(docs, known)
    weight = (1 + np.log((1 + total) / (1 + frequency))) * (1 + telling(number, toxic[example], kinds, len(known)))
    share = unit((1 + np.log(counts)) * weight[number], example, len(toxic))
    edges = np.searchsorted(number, np.arange(len(known) + 1))
    empty = votes[size == 0].sum()
    without = float((votes * toxic)[size == 0].sum() / empty) if empty else 0.0

    order = alike(number, example, share, len(toxic))
    example = np.argsort(order)[example]
    by_block = np.lexsort((example, number))
    ids = examples["doc_id"].to_numpy()[order]
    return Index(ids, toxic[order], votes[order], known, weight, edges, example[by_block], share[by_block], without)


def score_texts(
    docs: DataFrame, labels: DataFrame, per_kind: int = EXAMPLES_PER_KIND, k: int = NEIGHBOURS, extra: tuple[str, ...] = ()
) -> DataFrame:
    """``doc_id, score, neighbours, cosines`` for each row of ``docs``, learned from ``labels``.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; other values are ignored). Only
    the text counts. ``score`` is between 0 and 1. A text without any word of the examples, such as a null or empty one, has
    no neighbours and gets the share of toxic labels among examples without words. Without labels every score is 0.
    Repeated rows stay. The columns ``extra`` of each row stay too.
    """
    short_batches(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", *extra)
    examples, totals = sampled_examples(docs, labels, per_kind)
    found = example_words(examples)
    if not len(found):
        none = F.array().cast("array<long>"), F.array().cast("array<double>")
        return docs.select("doc_id", F.lit(0.0).alias("score"), none[0].alias("neighbours"), none[1].alias("cosines"), *extra)
    shared = docs.sparkSession.sparkContext.broadcast(indexed(docs, found, totals))

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        for batch in batches:
            for chunk in chunks(batch["text"]):
                near = list(index.nearest(chunk, k))
                columns = [
                    batch["doc_id"].slice(chunk.first, len(chunk)),
                    pa.array([index.score(*x) for x in near], pa.float64()),
                    pa.array([index.ids[at] for at, _ in near], pa.list_(pa.int64())),
                    pa.array([cosine for _, cosine in near], pa.list_(pa.float64())),
                    *(batch[c].slice(chunk.first, len(chunk)) for c in extra),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=[*SCORED, *extra])

    return docs.mapInArrow(vote, T.StructType([*(T.StructField(*x) for x in SCORED.items()), *(docs.schema[c] for c in extra)]))


def held_out(doc_id: str, parts: int, part: int) -> Column:
    """Whether a document belongs to the part that models are tested on, by a checksum of its id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % parts == part


def toxic_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from the labels of four fifths of them."""
    labels = read_table(spark, sf_dir, "labels").where(~held_out("doc_id", 5, 0))
    scored = score_texts(read_table(spark, sf_dir, "documents"), labels)
    return scored.select(
        "doc_id",
        held_out("doc_id", 5, 0).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "neighbours",
    )
