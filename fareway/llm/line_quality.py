"""Cleans documents line by line, then rejects those that lose too much.

Every line with a word is judged on its own: how it ends, what it is made of, whether it is navigation or boilerplate, and
whether it stood in the document before. Lines that fail are removed, and a document that keeps too few of its words is
rejected. All counts cover the whole text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareway.llm.text import LOWER, WHITE, Chunk, binaries, chunks, mix, per_text, repeated
from fareway.sources.tables import read_table

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
UPPER = (np.arange(256) >= 65) & (np.arange(256) <= 90)
LETTER = UPPER | ((np.arange(256) >= 97) & (np.arange(256) <= 122)) | (np.arange(256) >= 0xC3)
CONTINUED = (np.arange(256) & 0xC0) == 0x80
BOILERPLATE = re.compile(
    rb"all rights reserved|licen[cs]ed? under|general public license|terms of (use|service)|privacy policy"
    rb"|cookie policy|accept cookies|javascript is (disabled|required)|subscribe to our|click here"
)
#: Latin marks; then those of Greek, Armenian, Hebrew, Arabic and Syriac, of Indic and Southeast Asian scripts, Ethiopic, and East Asian ones.
LINE_ENDS = ".!?…:;\"'”’»)]" "\u037e" "։՜՞" "׃" "؟۔؛܀܁܂" "।॥෴" "။၊។៕៖།༎" "።፧፨፤፥፦" "。！？：；．｡」』）］】》〉｣" "᠃᠉"


@dataclass(frozen=True)
class Rules:
    """Limits of the rules; shares are parts of a line's words or letters, and of a document's words."""

    most_symbols: float = 0.3
    most_capitals: float = 0.6
    most_bars: float = 0.2
    most_repeats: float = 0.5
    most_lost: float = 0.5
    fewest_words: int = 50


COLUMNS = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
    " base_failed boolean, words_left long, kept boolean, text string"
)


def _ends_well(chunk: Chunk, last: np.ndarray) -> np.ndarray:
    """Whether the character that ends at byte ``last`` closes a sentence or a quotation."""
    out = np.zeros(len(last), dtype=bool)
    for mark in LINE_ENDS:
        code = mark.encode()
        same = last >= len(code) - 1
        for back, byte in enumerate(reversed(code)):
            same &= chunk.data[np.maximum(last - back, 0)] == byte
        out |= same
    return out


def clean(chunk: Chunk, rules: Rules) -> dict[str, np.ndarray | pa.Array]:
    """The counts, verdicts and remaining text of each text in a chunk."""
    data, offsets = chunk.data, chunk.offsets
    starts, ends, first = chunk.words()
    n_words = np.diff(first)
    text = np.repeat(np.arange(len(chunk)), n_words)

    # Words in windows of three that occur again in the same text.
    word = chunk.hashes(starts, ends)
    again = np.zeros(len(starts), dtype=bool)
    if len(word) > 2:
        window = mix(mix(mix(word[:-2]) + word[1:-1]) + word[2:]) + text[2:].astype(np.uint64)
        whole = np.flatnonzero(text[:-2] == text[2:])
        twice = whole[repeated(mix(window[whole]))]
        for k in range(3):
            again[twice + k] = True

    # Lines, each up to and with its line break.
    begin = np.unique(np.concatenate([offsets[:-1], np.flatnonzero(data == 10) + 1]))
    begin = begin[begin < len(data)]
    edge = np.append(begin, len(data))
    owner = np.searchsorted(offsets, begin, side="right") - 1
    word_edge = np.searchsorted(starts, edge)
    words = np.diff(word_edge)
    stop = edge[1:] - (data[edge[1:] - 1] == 10) if len(begin) else begin
    full = np.flatnonzero(words)
    earlier = np.zeros(len(begin), dtype=bool)
    keys = mix(chunk.hashes(begin[full], stop[full]) + owner[full].astype(np.uint64))
    earlier[full] = True
    earlier[full[np.unique(keys, return_index=True)[1]]] = False

    fails = earlier | (per_text(again, word_edge) > rules.most_repeats * words)
    fails |= per_text(SYMBOLS[data], edge) > rules.most_symbols * words
    fails |= per_text(data == ord("|"), edge) > rules.most_bars * words
    fails |= per_text(UPPER[data], edge) > rules.most_capitals * np.maximum(per_text(LETTER[data], edge), 1)
    fails[full] |= ~_ends_well(chunk, ends[word_edge[full + 1] - 1] - 1)
    lowered = LOWER[data].tobytes()
    fails[np.searchsorted(begin, [m.start() for m in BOILERPLATE.finditer(lowered)], side="right") - 1] = True
    fails &= words > 0

    of_text = np.searchsorted(owner, np.arange(len(chunk) + 1))
    left = per_text(np.where(fails, 0, words), of_text)
    repeats = per_text(again, first)
    base = (n_words < rules.fewest_words) | (repeats > rules.most_repeats * n_words)
    stay = np.repeat(~fails, np.diff(edge))
    return {
        "n_words": n_words,
        "word_chars": per_text(~WHITE[data] & ~CONTINUED[data], offsets),
        "n_symbols": per_text(SYMBOLS[data], offsets),
        "n_dup_lines": per_text(earlier, of_text),
        "n_repeat_words": repeats,
        "base_failed": base,
        "words_left": left,
        "kept": ~base & (left >= (1 - rules.most_lost) * n_words),
        "text": binaries(data[stay], np.concatenate([[0], np.cumsum(per_text(stay, offsets))])).cast(pa.string()),
    }


def clean_documents(docs: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """One row per document with its counts, verdict and the text that its failing lines leave.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. A null text counts as empty: it has no words, so it
    fails and keeps an empty text. ``base_failed`` marks texts with few words or mostly repeated ones; ``kept`` is false for
    them, and for texts that lose more than ``most_lost`` of their words. Repeated rows stay.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch["text"]):
                columns = {"doc_id": batch["doc_id"].slice(chunk.first, len(chunk)), **clean(chunk, rules)}
                yield pa.RecordBatch.from_pydict(columns)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(judge, COLUMNS)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether it is kept after its failing lines are removed."""
    return clean_documents(read_table(spark, sf_dir, "documents")).drop("text")
