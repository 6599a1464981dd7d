"""Exact top-k search by inner product, one term at a time.

Vectors are sparse rows of integer weights by term. Queries and candidates are dealt to the cells of a grid, so that each
query meets each candidate in one cell. In a cell, every term's postings are scattered, times the query's weight, into
dense score arrays; the best of each block are selected and merged, first in the cell and then over all cells.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareway.sources.tables import read_table

GROUP_ROWS = 16_384
BLOCK_QUERIES, BLOCK_CANDIDATES = 256, 1024
NONE = np.iinfo(np.int64).min


def weights(vectors: pa.Array, scale: float) -> tuple[np.ndarray, np.ndarray]:
    """``floor(scale * x)`` of each vector, padded with 0, and which rows are vectors of finite numbers."""
    values, offsets = vectors.values, np.array(vectors.offsets)
    sizes = np.where(np.asarray(vectors.is_null()), 0, np.diff(offsets))
    x = np.floor(scale * values.cast(pa.float64()).fill_null(np.nan).to_numpy(zero_copy_only=False))
    matrix = np.zeros((len(vectors), int(sizes.max(initial=0))))
    inside = np.arange(matrix.shape[1]) < sizes[:, None]
    matrix[inside] = x[np.concatenate([np.arange(o, o + n) for o, n in zip(offsets, sizes)]) if len(sizes) else []]
    good = np.isfinite(matrix).all(axis=1) & np.asarray(vectors.is_valid())
    return np.where(good[:, None], matrix, 0).astype(np.int64), good


def scores(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Inner products of all rows of two blocks, added up term by term over the rows that hold the term."""
    out = np.zeros((len(queries), len(candidates)), dtype=np.int64)
    for term in range(min(queries.shape[1], candidates.shape[1])):
        weight, posting = queries[:, term], candidates[:, term]
        rows, held = np.flatnonzero(weight), np.flatnonzero(posting)
        if len(rows) == len(weight) and len(held) == len(posting):
            out += weight[:, None] * posting
        else:
            out[np.ix_(rows, held)] += weight[rows, None] * posting[held]
    return out


def best(score: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Per row the ``k`` highest scores and their ids, ties to the smaller id; ``NONE`` fills short rows.

    ``ids`` are in ascending order along each row or for all rows at once.
    """
    if score.shape[1] > k:
        least = np.partition(score, score.shape[1] - k, axis=1)[:, -k, None]
        above, equal = score > least, score == least
        pick = above | (equal & (np.cumsum(equal, axis=1) <= k - above.sum(axis=1, keepdims=True)))
        at = np.nonzero(pick)[1].reshape(len(score), k)
        score, ids = np.take_along_axis(score, at, axis=1), np.take_along_axis(np.broadcast_to(ids, score.shape), at, axis=1)
    return score, np.broadcast_to(ids, score.shape)


def merged(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray], k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` best of two results for the same queries."""
    score, ids = np.concatenate([a[0], b[0]], axis=1), np.concatenate([a[1], b[1]], axis=1)
    order = np.lexsort((ids, -score), axis=1)[:, :k]
    return np.take_along_axis(score, order, axis=1), np.take_along_axis(ids, order, axis=1)


def search(vectors: DataFrame, queries: Column, k: int = 5, scale: float = 256.0) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` rows with the highest inner product for each row that ``queries`` picks.

    ``vectors`` has ``vec_id`` and ``embedding``. Components count as ``floor(scale * x)``; a shorter vector has 0 beyond
    its end. Null vectors and those that hold null or a number that isn't finite take no part, nor do rows without
    ``vec_id``. A row is no candidate for its own ``vec_id``. Equal scores go to the smaller ``vec_id``.
    """
    spark = vectors.sparkSession
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding", queries.alias("asks"))
    vectors = vectors.where("vec_id IS NOT NULL AND embedding IS NOT NULL")
    rows, asking = vectors.agg(F.count("*"), F.count_if("asks")).first()
    groups = max(-(-rows // GROUP_ROWS), int(spark.conf.get("spark.sql.shuffle.partitions")))
    query_groups = max(1, -(-asking // GROUP_ROWS))

    def dealt(own: str, n: int, others: str, m: int) -> list[Column]:
        return [
            F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int").alias(own),
            F.explode(F.sequence(F.lit(0), F.lit(m - 1))).alias(others),
        ]

    asked = vectors.where("asks").select("vec_id", "embedding", F.lit(0).alias("kind"), *dealt("i", query_groups, "j", groups))
    found = vectors.select("vec_id", "embedding", F.lit(1).alias("kind"), *dealt("j", groups, "i", query_groups))
    cells = asked.unionByName(found).repartition(groups * query_groups, "i", "j").sortWithinPartitions("i", "j", "kind", "vec_id")

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, ids, asks, top = None, [], [], None

        def result() -> Iterator[pa.RecordBatch]:
            if top is not None:
                row, at = np.nonzero(top[0] != NONE)
                columns = [ids[row], top[1][row, at], top[0][row, at]]
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], names=["query_id", "vec_id", "score"])

        for batch in batches:
            where = np.stack([batch[c].to_numpy() for c in ("i", "j", "kind")], axis=1)
            own = batch["vec_id"].to_numpy()
            cuts = np.flatnonzero((where[1:] != where[:-1]).any(axis=1)) + 1
            for at, to in zip([0, *cuts], [*cuts, len(where)]):
                if to == at:
                    continue
                if cell != tuple(where[at, :2]):
                    yield from result()
                    cell, ids, asks, top = tuple(where[at, :2]), np.zeros(0, dtype=np.int64), [], None
                matrix, good = weights(batch["embedding"].slice(at, to - at), scale)
                keep, matrix = own[at:to][good], matrix[good]
                if where[at, 2] == 0:
                    ids = np.concatenate([ids, keep])
                    asks.append(matrix)
                    continue
                if not len(ids):
                    continue
                if len(asks) > 1:
                    wide = max(x.shape[1] for x in asks)
                    asks = [np.concatenate([np.pad(x, ((0, 0), (0, wide - x.shape[1]))) for x in asks])]
                for c in range(0, len(keep), BLOCK_CANDIDATES):
                    block, names = matrix[c : c + BLOCK_CANDIDATES], keep[c : c + BLOCK_CANDIDATES]
                    parts = []
                    for q in range(0, len(ids), BLOCK_QUERIES):
                        score = scores(asks[0][q : q + BLOCK_QUERIES], block)
                        score[ids[q : q + BLOCK_QUERIES, None] == names] = NONE
                        parts.append(best(score, names, k))
                    new = tuple(np.concatenate(x) for x in zip(*parts))
                    top = new if top is None else merged(top, new, k)
        yield from result()

    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        cells.mapInArrow(answer, "query_id long, vec_id long, score long")
        .withColumn("rank", F.row_number().over(best_first))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five vectors with the highest inner product for every vector whose id is divisible by 50, against all."""
    return search(read_table(spark, sf_dir, "embeddings"), F.col("vec_id") % 50 == 0)
