"""Joins documents whose sets of word shingles have a high Jaccard similarity, and groups what is joined.

Two ways of skipping work rest on how sets relate:

- Index lists are skipped by position. Sets are ordered by a hash. If two are similar, their first tokens already share a
  known number of tokens. Tokens that no other set of like size has are dropped, sets left with too few are done, and the others are
  listed under their rarest tokens only, up to the position from which too few would remain. Lists are cut into blocks by
  set size, and blocks of sizes that can't be similar never meet.
- Answers are derived. Sets that share a list meet in the cluster of the list's first set. There only the differences from
  one reference set are compared: the overlap of two sets follows from their overlaps with the reference and from what
  their differences share. Large clusters are compared in pairs of small blocks.

Equal sets are joined beforehand and take part once. No pair of similar sets is lost, and no pairs are written out: a block
returns at most one link per document, to the smallest document it is connected with.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareway.llm.components import components
from fareway.llm.store import stored
from fareway.llm.text import LOWER, Chunk, chunks, mix
from fareway.sources.tables import read_table

SHINGLE_WORDS = 5
PERCENT = 80
BLOCK_SETS = 128


def shingle_sets(chunk: Chunk, words: int) -> list[np.ndarray]:
    """Each text's distinct shingles as sorted hashes, A-Z in lower case; a shorter text is one shingle."""
    lowered = Chunk(chunk.first, LOWER[chunk.data], chunk.offsets)
    starts, ends, first = lowered.words()
    word = lowered.hashes(starts, ends)
    run = np.zeros(max(len(word) - words + 1, 0), dtype=np.uint64)
    for k in range(words):
        run = mix(run + word[k : k + len(run)])
    out = []
    for a, b in zip(first[:-1], first[1:]):
        if 0 < b - a < words:
            short = np.full(1, b - a, dtype=np.uint64)
            for w in word[a:b]:
                short = mix(short + w)
            out.append(short)
        else:
            out.append(np.unique(run[a : max(b - words + 1, a)]))
    return out


def fewest_shared(size: int, percent: int) -> int:
    """The least overlap of a set of this size with any set that is similar to it."""
    return -(-size * percent // 100)


def sets(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """``doc, n, key, check, tokens``: each document's set size, two hashes of the set, and its first tokens."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch["text"]):
                found = shingle_sets(chunk, words)
                size = [len(x) for x in found]
                head = [x[: 2 * (len(x) - fewest_shared(len(x), percent)) + 1].view(np.int64) for x in found]
                key = np.array([x.sum() for x in found], dtype=np.uint64).view(np.int64)
                check = np.array([mix(x).sum() for x in found], dtype=np.uint64).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc"].slice(chunk.first, len(chunk)),
                        pa.array(size, pa.int64()),
                        pa.array(key),
                        pa.array(check),
                        pa.array(head, pa.list_(pa.int64())),
                    ],
                    names=["doc", "n", "key", "check", "tokens"],
                )

    return docs.mapInArrow(find, "doc long, n long, key long, check long, tokens array<long>")


def least_common(size: Column, percent: int) -> Column:
    """How many of its first tokens a set shares at least with any similar set."""
    partner = F.ceil(size * percent / 100)
    return F.floor(partner * (100 - percent) / 100) + 1


def clusters(heads: DataFrame, copies: DataFrame, percent: int) -> DataFrame:
    """``doc, lead``: the clusters in which each set has to be compared, named by their first documents.

    ``copies`` names the documents whose set an earlier one has; they only count towards how rare a token is.
    """
    counts = heads.select(F.explode("tokens").alias("token")).groupBy("token").agg(F.count("*").alias("sets"))
    counts = stored(counts.where("sets > 1"), "shared-tokens")
    tokens = heads.join(copies, "doc", "left_anti").select("doc", "n", F.explode("tokens").alias("token"))
    # Sizes of similar sets are of the same or of neighbouring classes; a set is listed in its own and the next.
    size_class = F.floor(F.log(F.col("n")) / math.log(100 / percent) + 1e-9)
    classes = F.explode(F.array(size_class, size_class + 1)).alias("class")
    of_list = Window.partitionBy("token", "class")
    shared = (
        tokens.join(counts, "token")
        .select("doc", "n", "token", "sets", classes)
        .withColumn("partners", F.count("*").over(of_list) - 1)
        .where("partners > 0")
        .groupBy("doc", "n")
        .agg(F.array_sort(F.collect_set(F.struct("sets", "token"))).alias("t"))
    )
    need = least_common(F.col("n"), percent)
    rarest = F.slice("t", F.lit(1), (F.size("t") - need + 1).cast("int"))
    listed = shared.where(F.size("t") >= need).select("doc", "n", F.explode(rarest).alias("t"))
    listed = listed.select("doc", F.col("t.token").alias("token"), classes)
    listed = stored(listed, "index-lists")
    lists = listed.groupBy("token", "class").agg(F.min("doc").alias("lead"), F.count("*").alias("sets")).where("sets > 1")
    lists = stored(lists.drop("sets"), "index-leads")
    return stored(listed.join(lists, ["token", "class"]).select("doc", "lead").distinct(), "set-clusters")


def compare(cell: pa.Table, percent: int) -> pa.Table:
    """Links among the sets of a block, or between the sets of two blocks, each to the smallest connected document."""
    cell = cell.sort_by("doc")
    doc, side = cell["doc"].to_numpy(), cell["side"].to_numpy()
    own = [np.frombuffer(x, dtype=np.uint64) for x in cell["set"].to_pylist()]
    size = np.array([len(x) for x in own])
    reference = own[0]
    missing = [np.setdiff1d(reference, x, assume_unique=True) for x in own]
    extra = [np.setdiff1d(x, reference, assume_unique=True) for x in own]
    with_it = len(reference) - np.array([len(x) for x in missing])

    # |x & y| = |r| - |r - x| - |r - y| + what their differences from the reference r share.
    tokens = np.concatenate([*missing, *extra])
    owner = np.repeat(np.tile(np.arange(len(own)), 2), [len(x) for x in (*missing, *extra)])
    _, number, count = np.unique(tokens, return_inverse=True, return_counts=True)
    often = count[number] > 1
    column, number = np.unique(number[often], return_inverse=True)
    shared = np.zeros((len(own), len(own)))
    for at in range(0, len(column), 4096):
        part = (number >= at) & (number < at + 4096)
        held = np.zeros((len(own), 4096), dtype=np.float32)
        held[owner[often][part], number[part] - at] = 1
        shared += held @ held.T
    overlap = np.round(with_it[:, None] + with_it - len(reference) + shared).astype(np.int64)
    linked = 100 * overlap >= percent * (size[:, None] + size - overlap)
    if side.min() != side.max():
        linked &= side[:, None] != side
    np.fill_diagonal(linked, True)

    least, last = np.arange(len(own)), None
    while last is None or (least != last).any():
        last = least
        least = np.where(linked, last, len(own)).min(axis=1)
        least = least[least]
    joined = np.flatnonzero(least < np.arange(len(own)))
    return pa.table({"u": doc[joined], "v": doc[least[joined]]})


def links(docs: DataFrame, members: DataFrame, words: int, percent: int) -> DataFrame:
    """``u, v``: links that connect all similar sets of each cluster."""
    sizes = stored(members.groupBy("lead").agg(F.ceil(F.count("*") / BLOCK_SETS).cast("int").alias("blocks")), "cluster-sizes")
    places = members.join(sizes, "lead").select("doc", "lead", "blocks", F.pmod(F.xxhash64("doc"), "blocks").cast("int").alias("block"))
    places = places.groupBy("doc").agg(F.collect_list(F.struct("lead", "blocks", "block")).alias("places"))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch["text"]):
                found = [x.tobytes() for x in shingle_sets(chunk, words)]
                own = batch.slice(chunk.first, len(chunk))
                yield pa.RecordBatch.from_arrays([own["doc"], own["places"], pa.array(found, pa.binary())], names=["doc", "places", "set"])

    place = "array<struct<lead:long,blocks:int,block:int>>"
    full = docs.join(places, "doc").select("doc", "text", "places").mapInArrow(find, f"doc long, places {place}, set binary")
    cells = full.select("doc", "set", F.explode("places").alias("p")).select(
        "doc", "set", "p.lead", F.col("p.block").alias("side"), F.explode(F.sequence(F.lit(0), F.col("p.blocks") - 1)).alias("other")
    )
    pair = F.least("side", "other").alias("a"), F.greatest("side", "other").alias("b")
    return (
        cells.select("doc", "set", "lead", "side", *pair)
        .groupBy("lead", "a", "b")
        .applyInArrow(lambda table: compare(table, percent), "u long, v long")
    )


def similar_groups(docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """``doc_id, n_shingles, component_id``: the size of each document's set and the smallest document it is connected with.

    Two documents are linked if their sets of ``words``-word shingles have a Jaccard similarity of at least ``percent``
    percent (above 50), and connected by chains of links. ``docs`` has ``doc_id`` and ``text``; other columns are ignored. A
    text with fewer words is one shingle. Texts without words, or null, have no shingles and are linked with nothing; nor
    are rows without ``doc_id``. Repeated rows stay.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc"), "text")
    found = stored(sets(docs, words, percent), "shingle-sets")
    whole = ["n", "key", "check"]
    filled = found.where("n > 0 AND doc IS NOT NULL")
    equal = filled.groupBy(*whole).agg(F.min("doc").alias("first"), F.count("*").alias("copies")).where("copies > 1")
    equal = stored(equal.drop("copies"), "equal-sets")
    named = found.select("doc", *whole).join(equal, whole, "left").withColumn("first", F.coalesce("first", "doc"))
    copies = stored(named.where("doc <> first").select("doc"), "copied-sets")
    members = clusters(filled.select("doc", "n", "tokens"), copies, percent)
    groups = components(links(docs, members, words, percent))
    return (
        named.select("doc", "n", "first")
        .join(groups, F.col("first") == F.col("node"), "left")
        .select(F.col("doc").alias("doc_id"), F.col("n").alias("n_shingles"), F.coalesce("component", "first").alias("component_id"))
    )


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups all documents that chains of links with 90% of equal three-word shingles connect."""
    return similar_groups(read_table(spark, sf_dir, "documents"), words=3, percent=90)
