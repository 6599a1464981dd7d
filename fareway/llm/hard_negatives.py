"""Hard negatives for contrastive training: other-label vectors that score a little below an anchor's positives.

Scores are exact integer inner products. The components of several candidates, shifted to be no less than 0, lie side by
side in the bits of one 64-bit integer, so that one multiplication per component of an anchor serves them all. Anchors
and candidates are dealt to the cells of a grid, in which each anchor meets each candidate once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareway.llm.store import stored
from fareway.llm.vector_search import NONE, best

GROUP_ROWS = 8192
BLOCK_ANCHORS, BLOCK_CANDIDATES = 256, 3072


def pack(candidates: np.ndarray, bits: int) -> tuple[np.ndarray, int]:
    """Puts ``64 // bits`` candidates into each row of integers; the components are raised by the number returned."""
    fields = 64 // bits
    raised = -int(candidates.min(initial=0))
    rows = -(-len(candidates) // fields)
    parts = np.zeros((fields, rows, candidates.shape[1]), dtype=np.uint64)
    parts.reshape(-1, candidates.shape[1])[: len(candidates)] = candidates + raised
    shifts = np.arange(fields, dtype=np.uint64)[:, None, None] * np.uint64(bits)
    return np.bitwise_or.reduce(parts << shifts, axis=0), raised


def packed_scores(anchors: np.ndarray, packed: np.ndarray, raised: int, bits: int, count: int) -> np.ndarray:
    """Inner products of all anchors with the ``count`` packed candidates, which must be below ``2 ** (bits - 1)``.

    Sums wrap at 64 bits, which the fields of the final sum don't feel: what the raised components add is taken off, half
    a field's range is put on, and each field then holds its own score.
    """
    fields, half = 64 // bits, 1 << (bits - 1)
    ones = np.uint64(sum(1 << (bits * f) for f in range(fields)))
    total = anchors.astype(np.uint64) @ packed.T
    total += (half - raised * anchors.sum(axis=1)).astype(np.uint64)[:, None] * ones
    out = np.empty((len(anchors), fields, packed.shape[0]), dtype=np.int64)
    for f in range(fields):
        field = total >> np.uint64(bits * f)
        out[:, f] = (field & np.uint64((1 << bits) - 1) if bits < 64 else field).astype(np.int64)
    return out.reshape(len(anchors), -1)[:, :count] - half


def matrix(components: pa.ChunkedArray) -> np.ndarray:
    """Lists of integers as rows, padded with 0."""
    lists = components.combine_chunks()
    sizes, values = lists.value_lengths().to_numpy(), lists.flatten().to_numpy()
    out = np.zeros((len(sizes), int(sizes.max(initial=0))), dtype=np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = values
    return out


def whole_vectors(vectors: DataFrame, anchors: Column, scale: float) -> DataFrame:
    """The rows that take part, with components ``floor(scale * x)``, a key of their own and whether they are anchors."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    used = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False))
    return vectors.where(used).select(
        F.monotonically_increasing_id().alias("row"),
        F.col("vec_id").cast("long").alias("vec_id"),
        F.xxhash64("label").alias("label"),
        F.coalesce(anchors, F.lit(False)).alias("asks"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("components"),
    )


def longs(*columns: str) -> str:
    return ", ".join(f"{c} long" for c in columns)


def met(anchors: DataFrame, rows: DataFrame, bits: int, groups: tuple[int, int], choose, columns: list[str]) -> DataFrame:
    """Lets each anchor meet all rows; ``choose`` gets some anchors, a block of candidates by ``vec_id`` and the scores."""
    own = [F.pmod(F.xxhash64("row"), F.lit(n)).cast("int") for n in groups]
    every = [F.explode(F.sequence(F.lit(0), F.lit(n - 1))) for n in groups]
    asked = anchors.withColumn("i", own[0]).withColumn("j", every[1])
    candidates = rows.select("row", "vec_id", "label", "components").withColumn("j", own[1]).withColumn("i", every[0])

    def meet(left: pa.Table, right: pa.Table) -> pa.Table:
        found = [pa.table({c: pa.array([], pa.int64()) for c in columns})]
        right = right.sort_by("vec_id")
        ask, answer = matrix(left["components"]), matrix(right["components"])
        wide = max(ask.shape[1], answer.shape[1])
        ask, answer = (np.pad(x, ((0, 0), (0, wide - x.shape[1]))) for x in (ask, answer))
        for c in range(0, len(answer), BLOCK_CANDIDATES):
            block = right.slice(c, BLOCK_CANDIDATES)
            packed, raised = pack(answer[c : c + BLOCK_CANDIDATES], bits)
            for a in range(0, len(ask), BLOCK_ANCHORS):
                score = packed_scores(ask[a : a + BLOCK_ANCHORS], packed, raised, bits, len(block))
                parts = choose(left.slice(a, BLOCK_ANCHORS), block, score)
                found += [pa.table(dict(zip(columns, part))) for part in parts]
        return pa.concat_tables(found)

    return asked.groupBy("i", "j").cogroup(candidates.groupBy("i", "j")).applyInArrow(meet, longs(*columns))


def mine(
    vectors: DataFrame,
    anchors: Column,
    positives: int = 5,
    negatives: int = 3,
    window: tuple[int, int] = (50, 95),
    scale: float = 256.0,
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` for each row that ``anchors`` picks.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; other columns are ignored. An anchor's positives are the
    ``positives`` best rows of its label. For each of them come the ``negatives`` best rows of other labels with a score
    of ``window`` percent of the positive's, both ends included; none if there are none. Equal scores go to the smaller
    ``vec_id``. Components count as ``floor(scale * x)``; a shorter vector has 0 beyond its end. Rows without ``vec_id``,
    label or vector take no part, nor do vectors that hold null or a number that isn't finite. A row is never matched
    with its own ``vec_id``; repeated rows are anchors and candidates as often as they occur. No rows give no rows.
    """
    spark = vectors.sparkSession
    rows = stored(whole_vectors(vectors, anchors, scale), "integer-vectors")
    norm = F.aggregate("components", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    count, asking, longest = rows.agg(F.count("*"), F.count_if("asks"), F.max(norm)).first()
    # No inner product is above the longest vector's with itself.
    bits = min(64, int((longest or 0) * 1.000001 + 1).bit_length() + 2)
    groups = max(1, -(-asking // GROUP_ROWS)), max(-(-count // GROUP_ROWS), int(spark.conf.get("spark.sql.shuffle.partitions")))


    def same_label(asked: pa.Table, block: pa.Table, score: np.ndarray) -> Iterator[tuple]:
        ids = block["vec_id"].to_numpy()
        other = asked["label"].to_numpy()[:, None] != block["label"].to_numpy()
        score[other | (asked["vec_id"].to_numpy()[:, None] == ids)] = NONE
        top, at = best(score, np.arange(len(ids)), positives)
        row, k = np.nonzero(top != NONE)
        yield asked["row"].to_numpy()[row], ids[at[row, k]], top[row, k]

    def other_label(asked: pa.Table, block: pa.Table, score: np.ndarray) -> Iterator[tuple]:
        ids = block["vec_id"].to_numpy()
        score[asked["label"].to_numpy()[:, None] == block["label"].to_numpy()] = NONE
        score[asked["vec_id"].to_numpy()[:, None] == ids] = NONE
        limits, sizes = matrix(asked["positive_scores"]), asked["positive_scores"].combine_chunks().value_lengths().to_numpy()
        for place in range(limits.shape[1]):
            least, most = (-(-window[0] * limits[:, place] // 100), window[1] * limits[:, place] // 100)
            inside = (score >= least[:, None]) & (score <= most[:, None]) & (sizes > place)[:, None]
            some = np.flatnonzero(inside.any(axis=1))
            top, at = best(np.where(inside[some], score[some], NONE), np.arange(len(ids)), negatives)
            row, k = np.nonzero(top != NONE)
            yield asked["row"].to_numpy()[some[row]], np.full(len(row), place + 1), ids[at[row, k]], top[row, k]

    asked = stored(rows.where("asks").drop("asks"), "anchors")
    order = Window.partitionBy("row").orderBy(F.desc("positive_score"), "positive_id")
    near = met(asked, rows, bits, groups, same_label, ["row", "positive_id", "positive_score"])
    near = near.withColumn("place", F.row_number().over(order)).where(F.col("place") <= positives)
    near = stored(near.join(asked.select("row", F.col("vec_id").alias("anchor_id")), "row"), "positives")

    scores = F.transform(F.sort_array(F.collect_list(F.struct("place", "positive_score"))), lambda x: x["positive_score"])
    asked = stored(asked.join(near.groupBy("row").agg(scores.alias("positive_scores")), "row"), "anchors")
    order = Window.partitionBy("row", "place").orderBy(F.desc("negative_score"), "negative_id")
    far = met(asked, rows, bits, groups, other_label, ["row", "place", "negative_id", "negative_score"])
    far = far.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
    columns = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    return far.join(near, ["row", "place"]).select(columns)
