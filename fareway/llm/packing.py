"""Packs documents into sequences of a fixed number of tokens: concatenate, then cut.

Every document becomes token ids with an end mark. All documents form one long run of ids, cut every ``length`` ids, so
only the last sequence needs padding. A first pass writes the ids and counts them by partition; prefix sums over the
partitions' totals then give each document its place in the run without a sort or a shuffle of the ids.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareway.llm.store import stored
from fareway.llm.text import WHITE, Chunk, binaries, chunks, ragged, runs
from fareway.sources.tables import read_table

SEQUENCE_TOKENS = 2048
END_ID = 1
ODD_SPACE = re.compile(r"[^\S \t-\r]")
BATCH_BYTES = 3 << 20
#: Distinct words whose ids a Python worker remembers, about 32 bytes each, and how many new ones it encodes at once.
KNOWN_WORDS, WORDS_AT_ONCE = 1 << 20, 200
PIECES = (
    "doc_id long, start long, length long, token_ids binary, doc_tokens long, sequence_id long, offset long"
)


class Encoder:
    """Token ids of many texts at once; ids of known words are remembered from one batch to the next.

    The tokenizer never joins a word to the white space after it, so a text's ids are those of its words, each with the
    white space before it, one after the other. Texts with other than ASCII white space, with white space at their end, or
    with a special token are encoded whole.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        size = self.tokenizer.get_vocab_size()
        self.widths = np.array([len(self.tokenizer.id_to_token(i) or "") for i in range(size)], dtype=np.int64)
        self.special = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.keys = np.zeros(0, dtype=np.uint64)
        self.starts = self.counts = self.uses = np.zeros(0, dtype=np.int64)
        self.ids = np.zeros(0, dtype=np.uint32)

    def _forget(self) -> None:
        """Forgets the words of a single batch, or all if they are still too many."""
        keep = self.uses > (1 if np.count_nonzero(self.uses > 1) < KNOWN_WORDS // 2 else self.uses.max())
        self.keys, self.starts, self.counts, self.uses = (x[keep] for x in (self.keys, self.starts, self.counts, self.uses))
        self.ids = self.ids[ragged(self.starts, self.counts)]
        self.starts = np.cumsum(self.counts) - self.counts

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, dtype=np.uint32) for x in found]

    def _special(self, data: np.ndarray) -> list[int]:
        """Where special tokens begin."""
        raw = data.tobytes()
        return [m.start() for token in self.special for m in re.finditer(re.escape(token), raw)]

    def _learn(self, keys: np.ndarray, data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> None:
        """Encodes words that aren't known yet; ``keys`` are distinct."""
        at = np.searchsorted(self.keys, keys)
        new = np.ones(len(keys), dtype=bool)
        new[at < len(self.keys)] = self.keys[at[at < len(self.keys)]] != keys[at < len(self.keys)]
        keys, begins, lengths = keys[new], begins[new], (ends - begins)[new]
        if not len(keys):
            return
        raw = data[ragged(begins, lengths)].tobytes()
        edges = np.concatenate([[0], np.cumsum(lengths)])
        cuts = edges[np.append(np.arange(0, len(keys), WORDS_AT_ONCE), len(keys))]
        ids = np.concatenate(self._ids([raw[a:b].decode() for a, b in zip(cuts, cuts[1:])]))
        places = np.searchsorted(np.concatenate([[0], np.cumsum(self.widths[ids])]), edges)
        order = np.argsort(np.concatenate([self.keys, keys]), kind="stable")
        self.keys = np.concatenate([self.keys, keys])[order]
        self.starts = np.concatenate([self.starts, len(self.ids) + places[:-1]])[order]
        self.counts = np.concatenate([self.counts, np.diff(places)])[order]
        self.uses = np.concatenate([self.uses, np.zeros(len(keys), dtype=np.int64)])[order]
        self.ids = np.concatenate([self.ids, ids])

    def encode(self, chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and where each text's ids begin."""
        data, offsets = chunk.data, chunk.offsets
        sizes = np.diff(offsets)
        full = np.flatnonzero(sizes)
        whole = np.zeros(len(chunk), dtype=bool)
        whole[full] = WHITE[data[offsets[full + 1] - 1]]
        suspect = np.isin(data, [0x1C, 0x1D, 0x1E, 0x1F, 0xC2, 0xE1, 0xE2, 0xE3])
        for i in np.unique(np.searchsorted(offsets, np.flatnonzero(suspect), side="right") - 1):
            whole[i] |= bool(ODD_SPACE.search(data[offsets[i] : offsets[i + 1]].tobytes().decode()))
        whole[np.searchsorted(offsets, self._special(data), side="right") - 1] = True

        # A text that begins with a word gets a line break before it, which is one id of its own.
        plain = full[~whole[full]]
        marked = plain[~WHITE[data[offsets[plain]]]]
        data = np.insert(data, offsets[marked], ord("\n"))
        shift = np.zeros(len(chunk) + 1, dtype=np.int64)
        shift[marked + 1] = 1
        offsets = offsets + np.cumsum(shift)
        _, ends, first = runs(~WHITE[data], offsets)
        begins = np.concatenate([[0], ends[:-1]]) if len(ends) else ends
        text = np.repeat(np.arange(len(chunk)), np.diff(first))
        begins = np.maximum(begins, offsets[text])
        keep = ~whole[text]
        begins, ends, text = begins[keep], ends[keep], text[keep]

        keys, pick, word = np.unique(Chunk(0, data, offsets).hashes(begins, ends), return_index=True, return_inverse=True)
        if len(self.keys) > KNOWN_WORDS:
            self._forget()
        self._learn(keys, data, begins[pick], ends[pick])
        known = np.searchsorted(self.keys, keys)
        self.uses[known] += 1
        known = known[word]
        counts = self.counts[known]
        pieces = self.ids[ragged(self.starts[known], counts)]
        bounds = np.concatenate([[0], np.cumsum(np.bincount(text, weights=counts, minlength=len(chunk)))]).astype(np.int64)
        drop = np.zeros(len(pieces), dtype=bool)
        drop[bounds[marked]] = True
        totals = np.diff(bounds)
        totals[marked] -= 1
        pieces = pieces[~drop]
        if not whole.any():
            return pieces, np.concatenate([[0], np.cumsum(totals)])
        own = np.split(pieces, np.cumsum(totals)[:-1])
        for i in np.flatnonzero(whole):
            own[i] = self._ids([chunk.data[chunk.offsets[i] : chunk.offsets[i + 1]].tobytes().decode()])[0]
        return np.concatenate(own), np.concatenate([[0], np.cumsum([len(x) for x in own])])


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The encoder of one vocabulary file, read once per Python worker."""
    return Encoder(path)


def encoded(docs: DataFrame, tokenizer: str, end_id: int = END_ID) -> DataFrame:
    """Each document's ids with the end mark, the task that encoded it, and its place among that task's ids."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, at = TaskContext.get().partitionId(), 0
        for batch in batches:
            for chunk in chunks(batch["text"], BATCH_BYTES):
                ids, bounds = encoder(tokenizer).encode(chunk)
                ids = np.insert(ids, bounds[1:], end_id).astype("<u4")
                bounds = bounds + np.arange(len(bounds))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"].slice(chunk.first, len(chunk)),
                        pa.array(np.full(len(chunk), part, dtype=np.int64)),
                        pa.array(at + bounds[:-1]),
                        pa.array(np.diff(bounds)),
                        binaries(ids.astype("<u2") if encoder(tokenizer).widths.size <= 1 << 16 else ids, bounds * (2 if encoder(tokenizer).widths.size <= 1 << 16 else 4)),
                    ],
                    names=["doc_id", "part", "place", "doc_tokens", "ids"],
                )
                at += int(bounds[-1])

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return docs.mapInArrow(encode, "doc_id long, part long, place long, doc_tokens long, ids binary")


def pack(docs: DataFrame, tokenizer: str, length: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Cuts the run of all documents' ids into sequences of ``length`` ids; one row per piece of a document.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. A null or empty text still gives its end mark.
    Repeated rows are packed as often as they occur. ``token_ids`` holds the piece's ids as little-endian unsigned
    32-bit integers. Sequences are numbered from 0 without gaps, and all but the last are full; no rows give no pieces.
    """
    ids = stored(encoded(docs, tokenizer, end_id), "packed-ids")
    totals = ids.groupBy("part").agg(F.sum("doc_tokens").alias("tokens"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("part", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("base"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            begin, count = (batch[c].to_numpy() for c in ("begin", "doc_tokens"))
            first = begin // length
            pieces = (begin + count - 1) // length - first + 1
            row = np.repeat(np.arange(len(begin)), pieces)
            sequence = first[row] + ragged(np.zeros(len(pieces), dtype=np.int64), pieces)
            start = np.maximum(sequence * length, begin[row])
            size = np.minimum((sequence + 1) * length, (begin + count)[row]) - start
            # The stored ids of the rows lie end to end, in the order of the pieces.
            blob = np.frombuffer(b"".join(batch["ids"].to_pylist()), dtype=np.uint8)
            width = len(blob) // int(count.sum())
            ids = blob.view(f"<u{width}").astype("<u4")
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"].take(pa.array(row)),
                    pa.array(start - begin[row]),
                    pa.array(size),
                    binaries(ids, 4 * np.concatenate([[0], np.cumsum(size)])),
                    pa.array(count[row]),
                    pa.array(sequence),
                    pa.array(start - sequence * length),
                ],
                names=["doc_id", "start", "length", "token_ids", "doc_tokens", "sequence_id", "offset"],
            )

    placed = ids.join(F.broadcast(starts), "part")  # one row per task of the first pass
    return placed.select("doc_id", (F.col("base") + F.col("place")).alias("begin"), "doc_tokens", "ids").mapInArrow(cut, PIECES)


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every piece of every document in sequences of 2,048 tokens, with a checksum of its ids."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = pack(read_table(spark, sf_dir, "documents"), tokenizer)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
