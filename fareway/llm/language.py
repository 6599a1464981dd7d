"""Recognises the language of texts with a small recurrent network over bytes.

A gated recurrent unit reads each stretch of text forwards and another backwards. Together they give every byte a
probability for each language, and a document's probabilities are the mean over its bytes. The network is trained here, by
backpropagation through time on a bounded sample of labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareway.llm.text import LOWER, Chunk, chunks, ragged
from fareway.llm.toxicity import held_out
from fareway.sources.tables import read_table

SAMPLES_PER_LANGUAGE = 400
STRETCH = 64
UNITS = 8
STEPS = 250
BATCH = 256
LATIN = ((np.arange(256) | 32) >= 97) & ((np.arange(256) | 32) <= 122)
UNKNOWN = "und"


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class Network:
    """Two gated recurrent units, one for each direction, and a softmax over languages at every position.

    ``x`` has the input of the three gates (reset, update, candidate) for each byte, ``u`` the weights of the last state.
    The backward unit reads the reversed stretch; both are computed side by side. Stretches are the last axis throughout.
    """

    def __init__(self, languages: int, units: int = UNITS, seed: int = 0):
        rng = np.random.default_rng(seed)
        shape = {"x": (2, 3 * units, 256), "u": (2, 3 * units, units), "out": (languages, 2 * units), "bias": (languages, 1)}
        self.weights = {k: (rng.normal(size=s) * 0.3).astype(np.float32) for k, s in shape.items()}
        self.units = units

    def states(self, data: np.ndarray, keep: list | None = None) -> np.ndarray:
        """States after each byte, as (position, direction, unit, stretch); ``keep`` collects what training needs."""
        x, u, n = self.weights["x"], self.weights["u"], self.units
        h = np.zeros((2, n, data.shape[1]), dtype=np.float32)
        out = np.empty((len(data), *h.shape), dtype=np.float32)
        given = np.empty((2, 3 * n, data.shape[1]), dtype=np.float32)
        for t in range(len(data)):
            np.take(x[0], data[t], axis=1, out=given[0], mode="clip")
            np.take(x[1], data[-1 - t], axis=1, out=given[1], mode="clip")
            past = u @ h
            gates = sigmoid(given[:, : 2 * n] + past[:, : 2 * n])
            reset, update = gates[:, :n], gates[:, n:]
            new = np.tanh(given[:, 2 * n :] + reset * past[:, 2 * n :])
            if keep is not None:
                keep.append((h, reset, update, new, past[:, 2 * n :]))
            h = new + update * (h - new)
            out[t] = h
        return out

    def probabilities(self, data: np.ndarray, keep: list | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Probability of each language at each byte of ``data``, which has a stretch in each column; and the states."""
        h = self.states(data, keep)
        both = np.concatenate([h[:, 0], h[::-1, 1]], axis=1)
        score = self.weights["out"] @ both + self.weights["bias"]
        score = np.exp(score - score.max(axis=1, keepdims=True))
        return score / score.sum(axis=1, keepdims=True), both

    def gradients(self, data: np.ndarray, target: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean cross-entropy over all positions, and its gradient by backpropagation through time."""
        n, u, steps = self.units, self.weights["u"], []
        p, both = self.probabilities(data, steps)
        stretch = np.arange(data.shape[1])
        loss = -np.log(p[:, target, stretch] + 1e-9).mean()
        wrong = p.copy()
        wrong[:, target, stretch] -= 1
        wrong /= len(data) * data.shape[1]
        grad = {k: np.zeros_like(w) for k, w in self.weights.items()}
        grad["out"] = (wrong @ both.transpose(0, 2, 1)).sum(axis=0)
        grad["bias"] = wrong.sum(axis=(0, 2))[:, None]
        back = self.weights["out"].T @ wrong
        own = np.stack([back[:, :n], back[::-1, n:]], axis=1)
        held = (data[:, :, None] == np.arange(256)).astype(np.float32)
        dh = np.zeros_like(own[0])
        for t in reversed(range(len(data))):
            h, reset, update, new, past = steps[t]
            dh = dh + own[t]
            d_new = dh * (1 - update) * (1 - new**2)
            d_update = dh * (h - new) * update * (1 - update)
            d_reset = d_new * past * reset * (1 - reset)
            given = np.concatenate([d_reset, d_update, d_new], axis=1)
            through = np.concatenate([d_reset, d_update, d_new * reset], axis=1)
            grad["x"][0] += given[0] @ held[t]
            grad["x"][1] += given[1] @ held[-1 - t]
            grad["u"] += through @ h.transpose(0, 2, 1)
            dh = dh * update + u.transpose(0, 2, 1) @ through
        return float(loss), grad

    def train(self, data: np.ndarray, target: np.ndarray, steps: int = STEPS, rate: float = 0.03, seed: int = 0) -> float:
        """Adam over random batches of the stretches in the columns of ``data``; returns the last loss."""
        rng, loss = np.random.default_rng(seed), 0.0
        first, second = ({k: np.zeros_like(w) for k, w in self.weights.items()} for _ in range(2))
        for step in range(1, steps + 1):
            pick = rng.integers(0, data.shape[1], BATCH)
            loss, grad = self.gradients(data[:, pick], target[pick])
            for k, g in grad.items():
                first[k] += 0.1 * (g - first[k])
                second[k] += 0.01 * (g**2 - second[k])
                move = first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-7)
                self.weights[k] -= (rate * (1 - step / (steps + 1)) * move).astype(np.float32)
        return loss


def stretches(chunk: Chunk) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A chunk's bytes in columns of ``STRETCH``, each text filled up with blanks; the text of each, and what is text."""
    sizes = np.diff(chunk.offsets)
    count = -(-sizes // STRETCH)
    first = np.cumsum(count) - count
    table = np.full(int(count.sum()) * STRETCH, 32, dtype=np.uint8)
    place = ragged(first * STRETCH, sizes)
    table[place] = LOWER[chunk.data]
    real = np.zeros(len(table), dtype=bool)
    real[place] = True
    return table.reshape(-1, STRETCH).T, np.repeat(np.arange(len(chunk)), count), real.reshape(-1, STRETCH).T


def has_letter(chunk: Chunk) -> np.ndarray:
    """Whether each text holds a letter of any script."""
    out = np.diff(np.concatenate([[0], np.cumsum(LATIN[chunk.data])])[chunk.offsets]) > 0
    for i in np.flatnonzero(~out & (np.diff(chunk.offsets) > 0)):
        out[i] = any(c.isalpha() for c in chunk.data[chunk.offsets[i] : chunk.offsets[i + 1]].tobytes().decode())
    return out


def learn(labelled: DataFrame, per_language: int = SAMPLES_PER_LANGUAGE) -> tuple[Network | None, list[str]]:
    """A network trained on passages of up to ``per_language`` documents of each value of ``lang``."""
    key = F.xxhash64("doc_id")
    room = F.greatest(F.length("text") - 4 * STRETCH, F.lit(1))
    passage = F.substring("text", F.pmod(key, room).cast("int") + 1, F.lit(4 * STRETCH))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("key", "doc_id"))
    texts = labelled.where("lang IS NOT NULL AND trim(text) <> ''").select("doc_id", "lang", key.alias("key"), passage.alias("text"))
    rows = texts.withColumn("place", place).where(F.col("place") <= per_language).select("lang", "text").toArrow()
    if not rows.num_rows:
        return None, []
    names = sorted(set(rows["lang"].to_pylist()))
    number = np.array([names.index(x) for x in rows["lang"].to_pylist()])
    parts = [(chunk.first, *stretches(chunk)) for chunk in chunks(rows["text"])]
    data = np.concatenate([table for _, table, _, _ in parts], axis=1)
    target = np.concatenate([number[first + text] for first, _, text, _ in parts])
    # As many stretches of each language, so that none is preferred.
    even = np.random.default_rng(0)
    pick = np.concatenate([even.choice(np.flatnonzero(target == i), 4 * per_language) for i in range(len(names)) if (target == i).any()])
    network = Network(len(names))
    network.train(data[:, pick], target[pick])
    return network, names


def recognise(docs: DataFrame, network: Network | None, names: list[str]) -> DataFrame:
    """``doc_id, lang_pred, score`` for each row of ``docs`` with ``doc_id`` and ``text``; other columns are ignored.

    The score is the language's mean probability over all bytes. Texts that are null or hold no letter are ``und`` with
    score 0, and so are all texts if there was nothing to learn from. Repeated rows stay.
    """

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch["text"]):
                known = has_letter(chunk) & bool(names)
                total = np.zeros((len(chunk), max(len(names), 1)))
                table, text, real = stretches(chunk)
                for at in range(0, table.shape[1] if names else 0, 1024):
                    part = slice(at, at + 1024)
                    p, _ = network.probabilities(table[:, part])
                    np.add.at(total, text[part], (p * real[:, None, part]).sum(axis=0).T)
                total /= np.maximum(np.diff(chunk.offsets), 1)[:, None]
                best = total.argmax(axis=1)
                languages = np.where(known, np.array(names or [UNKNOWN], dtype=object)[best], UNKNOWN)
                score = np.where(known, np.minimum(total.max(axis=1), 1), 0)
                ids = batch["doc_id"].slice(chunk.first, len(chunk))
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(languages, pa.string()), pa.array(score)], names=["doc_id", "lang_pred", "score"]
                )

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return docs.mapInArrow(label, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = read_table(spark, sf_dir, "documents")
    network, names = learn(docs.where(~held_out("doc_id", 4, 2)))
    found = recognise(docs, network, names)
    return found.select("doc_id", held_out("doc_id", 4, 2).alias("held_out"), "lang_pred", "score")
