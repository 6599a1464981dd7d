"""Counts the word pieces of documents without building them.

The vocabulary is a trie of byte strings. Greedy longest match of a word follows the trie; where it can't go on, a failure
link leads to the state that remains after the pieces matched so far are taken off, and the number of those pieces is known
beforehand. So a word's count takes time in proportion to its bytes. The automaton runs over many words at once, a byte of
each at a time, and over each distinct word of a batch once.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareway.llm.text import chunks, per_text
from fareway.sources.tables import read_table


class Automaton:
    """Greedy longest match over ``pieces``. Each single byte counts as a piece, so every word can be matched."""

    def __init__(self, pieces: Iterable[bytes]):
        known = {bytes([b]) for b in range(256)} | {p for p in pieces if p}
        nodes = {b"": 0}
        for piece in sorted(known, key=lambda p: (len(p), p)):
            for size in range(1, len(piece) + 1):
                nodes.setdefault(piece[:size], len(nodes))
        child = {(nodes[s[:-1]], s[-1]): v for s, v in nodes.items() if s}
        fail, pops = np.zeros(len(nodes), dtype=np.int64), np.zeros(len(nodes), dtype=np.int64)
        for text, node in sorted(nodes.items(), key=lambda x: len(x[0])):
            if text in known:
                pops[node] = 1
            elif text:
                at, taken = fail[nodes[text[:-1]]], pops[nodes[text[:-1]]]
                while (at, text[-1]) not in child:
                    at, taken = fail[at], taken + pops[at]
                fail[node], pops[node] = child[at, text[-1]], taken
        self.fail, self.pops = fail, pops
        edges = sorted((node * 256 + byte, to) for (node, byte), to in child.items())
        self.edges, self.targets = (np.array(x, dtype=np.int64) for x in zip(*edges))

    def counts(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, before: bytes = b"") -> np.ndarray:
        """Pieces of each run of bytes in ``data``, as if ``before`` stood in front of it."""
        order = np.argsort(starts - ends, kind="stable")
        starts, sizes = starts[order], (ends - starts)[order]
        state, count = np.zeros(len(starts), dtype=np.int64), np.zeros(len(starts), dtype=np.int64)
        longer = len(sizes) - np.searchsorted(sizes[::-1], np.arange(sizes[0] if len(sizes) else 0), side="right")
        for byte in before:
            self._step(state, count, np.full(len(state), byte))
        for at, n in enumerate(longer):
            self._step(state[:n], count[:n], data[starts[:n] + at])
        while (left := np.flatnonzero(state)).size:
            count[left] += self.pops[state[left]]
            state[left] = self.fail[state[left]]
        out = np.empty_like(count)
        out[order] = count
        return out

    def _step(self, state: np.ndarray, count: np.ndarray, byte: np.ndarray) -> None:
        todo = np.arange(len(state))
        while todo.size:
            key = state[todo] * 256 + byte[todo]
            edge = np.minimum(np.searchsorted(self.edges, key), len(self.edges) - 1)
            found = self.edges[edge] == key
            state[todo[found]] = self.targets[edge[found]]
            todo = todo[~found]
            count[todo] += self.pops[state[todo]]
            state[todo] = self.fail[state[todo]]


def byte_level_pieces(path: str) -> list[bytes]:
    """The byte strings in a byte-level vocabulary file.

    Such files write bytes that print as the character of that number, and the others as characters from 256 on.
    """
    printing = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printing]
    byte_of = {chr(b): b for b in printing} | {chr(256 + i): b for i, b in enumerate(others)}
    with open(path, encoding="utf-8") as file:
        vocabulary = json.load(file)["model"]["vocab"]
    return [bytes(byte_of[c] for c in piece) for piece in vocabulary if all(c in byte_of for c in piece)]


def count_tokens(docs: DataFrame, pieces: Iterable[bytes], before: bytes = b" ") -> DataFrame:
    """``doc_id, n_words, n_tokens`` for each row: its words, and their greedy word pieces.

    Words are runs of bytes that are not ASCII white space; each is matched with ``before`` in front, as word-initial
    pieces are stored. Null and empty texts have 0 of both. Other columns are ignored and repeated rows stay.
    """
    automaton = docs.sparkSession.sparkContext.broadcast(Automaton(pieces))  # as large as the vocabulary

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch["text"]):
                starts, ends, first = chunk.words()
                _, pick, word = np.unique(chunk.hashes(starts, ends), return_index=True, return_inverse=True)
                tokens = automaton.value.counts(chunk.data, starts[pick], ends[pick], before)[word]
                columns = [np.diff(first), per_text(tokens, first)]
                ids = batch["doc_id"].slice(chunk.first, len(chunk))
                yield pa.RecordBatch.from_arrays([ids, *map(pa.array, columns)], names=["doc_id", "n_words", "n_tokens"])

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return docs.mapInArrow(count, "doc_id long, n_words long, n_tokens long")


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words and word pieces of every document."""
    pieces = byte_level_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return count_tokens(read_table(spark, sf_dir, "documents"), pieces)
