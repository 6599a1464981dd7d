"""Removes passages that another document already holds, with a suffix array over sampled suffixes.

A passage of ``length`` bytes is removed where it also starts in a document with a smaller id. Sorting every suffix of a
corpus would move each byte many times over, so only the suffixes at anchors are sorted. The anchor of a passage is the
start of its smallest hashed token, a token being a run of ``TOKEN`` bytes. It depends on the passage alone, so equal
passages meet at equal anchors. Neighbouring passages mostly share their anchor and travel as one group.

1. Groups are range-partitioned by their leading token at splitters from a sample, and each bucket sorts its own: by the
   leading token first, and only ties by the code of the group's whole text. Equal tokens never lie on both sides of a
   boundary. A group that a smaller document holds as a whole is removed.
2. Groups that agree in the token but not in the whole may still share passages. Such a passage also holds half of its
   other bytes before the token, or more than half after it. Where another document agrees in one of these longer
   contexts too, the passages that hold it are compared one by one in the same way.
3. A text's passages lie in many buckets, and a larger corpus has more of them. Each bucket therefore sends on what it found
   in few rows, one for each share of the texts, and a share joins the spans of each of its texts.
4. The found spans are cut out of the texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareway.llm.store import numbered, short_batches, spread, stored
from fareway.llm.text import Chunk, binaries, chunks, mix, packed, per_text, ragged, unpacked
from fareway.operators.joins import small_side
from fareway.sources.tables import read_table

PASSAGE_BYTES = 50
TOKEN = 20
SAMPLE_TEXTS = 500
BUCKET_GROUPS = 250_000
HELD_GROUPS = 400_000
#: For each so many suffixes there is one share of the texts, so that a task can hold what was found in it.
SHARE_GROUPS = 1_000_000
#: Bytes of each number.
SUFFIX = {"token": 6, "whole": 5, "before": 3, "after": 3, "doc": 8, "start": 4, "early": 2, "late": 2}
SUFFIX_SCHEMA = "bucket int, size long, suffixes binary"
FOUND_SCHEMA = "share int, size long, found binary"
SPAN_SCHEMA = "doc long, sure boolean, passages long, spans binary"
OWN = "_doc"
#: Keys of rows without an id of their own start here.
LAST = 1 << 62


def lowest(values: np.ndarray, window: int) -> np.ndarray:
    """Minimum of every ``window`` neighbouring values."""
    size = 1
    while 2 * size <= window:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[: len(values) - (window - size)], values[window - size :]) if size < window else values


def groups(chunk: Chunk, length: int) -> dict[str, np.ndarray]:
    """Runs of neighbouring passages of a chunk that share an anchor; ``start`` counts from the start of the text.

    The first ``early`` passages of a run hold the context coded in ``before``, and the ``late`` other ones that in ``after``.
    """
    sizes = np.maximum(np.diff(chunk.offsets) - length + 1, 0)
    at = ragged(chunk.offsets[:-1], sizes)
    if not len(at):
        return {k: np.zeros(0, dtype=np.uint64) for k in ("text", *SUFFIX) if k != "doc"}
    place = np.arange(len(chunk.data) - TOKEN + 1)
    codes = chunk.hashes(place, place + TOKEN)
    low = np.uint64(0xFFFFFFFF)
    anchor = (lowest((codes & ~low) | place.astype(np.uint64), length - TOKEN + 1) & low).astype(np.int64)[at]
    first = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
    begin, anchor, count = at[first], anchor[first], np.diff(np.append(first, len(at)))
    text = np.searchsorted(chunk.offsets, begin, side="right") - 1
    whole = mix(chunk.hashes(begin, begin + count - 1 + length) + (anchor - begin).astype(np.uint64))
    token = mix(codes[anchor])  # anchors have small codes; spread again, they fill the same buckets as single passages
    turn = anchor - (length - TOKEN) // 2  # the last passage that holds the context before the token
    early = np.clip(turn - begin + 1, 0, count)
    late = count - early
    before, after = np.zeros((2, len(begin)), dtype=np.uint64)
    has = early > 0
    before[has] = chunk.hashes(turn[has], anchor[has] + TOKEN) >> np.uint64(40)
    has = late > 0
    after[has] = chunk.hashes(anchor[has], turn[has] + 1 + length) >> np.uint64(40)
    found = {"token": token, "whole": whole, "before": before, "after": after, "early": early, "late": late}
    return found | {"text": text, "start": begin - chunk.offsets[text]}


def dealt(found: dict[str, np.ndarray], splitters: np.ndarray) -> Iterator[pa.RecordBatch]:
    """One row per bucket with its suffixes in order of their leading token.

    ``suffixes`` has the lowest bytes of all tokens, then their next ones and so on through all numbers, compressed.
    """
    token = found["token"] >> np.uint64(16)
    order = np.argsort(token)
    token = token[order]
    edges = np.concatenate([[0], np.searchsorted(token, splitters), [len(token)]])
    full = np.flatnonzero(np.diff(edges))
    begin, end = edges[full], edges[full + 1]
    steps = np.diff(token, prepend=np.uint64(0))  # shorter than the tokens
    steps[begin] = token[begin]
    planes, at = np.empty((sum(SUFFIX.values()), len(token)), dtype=np.uint8), 0
    for name, width in SUFFIX.items():
        values = steps if name == "token" else found[name][order]
        if name == "whole":
            values >>= np.uint64(24)
        planes[at : at + width] = values.astype("<u8", copy=False).view(np.uint8).reshape(-1, 8)[:, :width].T
        at += width
    parts = [pa.compress(planes[:, a:b].tobytes(), codec="zstd", asbytes=True) for a, b in zip(begin, end)]
    rows = {"bucket": full.astype(np.int32), "size": end - begin, "suffixes": pa.array(parts, pa.binary())}
    yield pa.RecordBatch.from_pydict(rows)


def dealt_together(parts: Iterator[dict[str, np.ndarray]], splitters: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Deals the suffixes of many chunks at once.

    Every deal makes a row for each bucket, and a larger corpus has more buckets, so a deal for each chunk would make rows
    that hold next to nothing.
    """
    held: list[dict[str, np.ndarray]] = []
    size = 0
    for part in parts:
        held.append(part)
        size += len(part["doc"])
        if size > HELD_GROUPS:
            found = {k: np.concatenate([x[k] for x in held]) for k in SUFFIX}
            held, size = [], 0
            yield from dealt(found, splitters)
    if size:
        yield from dealt({k: np.concatenate([x[k] for x in held]) for k in SUFFIX}, splitters)


def in_several(keys: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Flags the keys that occur in more than one document."""
    order = np.argsort(keys)
    keys, own = keys[order], doc[order]
    new = np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)]
    out = np.zeros(len(keys), dtype=bool)
    if len(keys):
        edges = np.flatnonzero(new)
        out[order] = (np.minimum.reduceat(own, edges) < np.maximum.reduceat(own, edges))[np.cumsum(new) - 1]
    return out


def numbers(planes: np.ndarray) -> np.ndarray:
    """The integers whose lowest bytes are in the first row, their next ones in the second and so on."""
    out = np.zeros((planes.shape[1], 8), dtype=np.uint8)
    out[:, : len(planes)] = planes.T
    return out.view("<u8").ravel()


def by_text(doc: np.ndarray, sure: np.ndarray, start: np.ndarray, count: np.ndarray) -> pa.Table:
    """One row for each text and kind of span; spans that touch become one."""
    order = np.lexsort((start, sure, doc))
    doc, sure, start, count = doc[order], sure[order], start[order], count[order]
    new = np.concatenate([[True], (doc[1:] != doc[:-1]) | (sure[1:] != sure[:-1])])[: len(doc)]
    apart = new.copy()
    apart[1:] |= start[1:] != (start + count)[:-1]
    begin = np.flatnonzero(apart)
    count = per_text(count, np.append(begin, len(doc)))
    doc, sure, start, new = doc[begin], sure[begin], start[begin], new[begin]
    first = np.flatnonzero(new)
    edges = np.append(first, len(doc))
    spans = binaries(np.stack([start, count], axis=1).astype("<u4"), 8 * edges)
    return pa.table({"doc": doc[first], "sure": sure[first], "passages": per_text(count, edges), "spans": spans})


def compared(parts: pa.Table) -> pa.Table:
    """Spans to remove (sure), and groups whose passages are still to be compared, by document.

    ``parts`` has all suffixes of a bucket.
    """
    edges = np.concatenate([[0], np.cumsum(parts["size"].to_numpy())])
    planes = np.empty((sum(SUFFIX.values()), edges[-1]), dtype=np.uint8)
    for part, begin, end in zip(parts["suffixes"], edges, edges[1:]):
        size = len(planes) * int(end - begin)
        own = pa.decompress(part.as_buffer(), decompressed_size=size, codec="zstd")
        planes[:, begin:end] = np.frombuffer(own, dtype=np.uint8).reshape(len(planes), -1)
    token = np.concatenate([[np.uint64(0)], np.cumsum(numbers(planes[: SUFFIX["token"]]), dtype=np.uint64)])
    token = token[1:] - np.repeat(token[edges[:-1]], np.diff(edges))
    order = np.argsort(token)
    token = token[order]
    tied = np.zeros(len(token) + 1, dtype=bool)
    tied[1:-1] = token[1:] == token[:-1]
    tied = np.flatnonzero(tied[1:] | tied[:-1])
    order, token = order[tied], token[tied]
    found, at = {}, SUFFIX["token"]
    for name, width in list(SUFFIX.items())[1:]:
        found[name] = numbers(planes[at : at + width, order])
        at += width
    found["doc"] = found["doc"].view(np.int64)
    order = np.lexsort((found["doc"], found["whole"], token))
    token, found = token[order], {k: x[order] for k, x in found.items()}
    whole, doc = found["whole"], found["doc"]

    new_token = np.concatenate([[True], token[1:] != token[:-1]])[: len(token)]
    new = new_token.copy()
    new[1:] |= whole[1:] != whole[:-1]
    sure = doc > doc[new][np.cumsum(new) - 1] if len(doc) else new
    start, early, late = (found[k].astype(np.int64) for k in ("start", "early", "late"))
    at = np.flatnonzero(sure)
    spans = [(doc[at], sure[at], start[at], (early + late)[at])]
    alike = np.cumsum(new_token).astype(np.uint64) << np.uint64(24)
    for side, begin, count in (("before", start, early), ("after", start + early, late)):
        at = np.flatnonzero(~sure & (count > 0))  # of equal groups, the first document's stands for all
        at = at[in_several(alike[at] | found[side][at], doc[at])]
        spans.append((doc[at], sure[at], begin[at], count[at]))
    return by_text(*map(np.concatenate, zip(*spans)))


def spans_of(value: bytes | None) -> np.ndarray:
    """Start and number of passages of each span."""
    return np.frombuffer(value or b"", dtype="<u4").reshape(-1, 2).astype(np.int64)


def shared_out(found: pa.Table, shares: int) -> pa.Table:
    """The spans of ``compared`` in one row for each share of the texts that has some."""
    spans = found["spans"].to_pylist()
    start, count = spans_of(b"".join(spans)).T
    each = np.array([len(x) // 8 for x in spans], dtype=np.int64)
    doc, sure = np.repeat(found["doc"].to_numpy(), each), np.repeat(found["sure"].to_numpy(), each)
    share = (mix(doc.view(np.uint64)) % np.uint64(shares)).astype(np.int32)
    order = np.argsort(share, kind="stable")
    values = np.stack([doc, start, 2 * count + sure])[:, order]
    full, begin = np.unique(share[order], return_index=True)
    edges = np.append(begin, len(order))
    rows = [packed(values[:, a:b].ravel(), 8) for a, b in zip(edges, edges[1:])]
    return pa.table({"share": full, "size": np.diff(edges), "found": pa.array(rows, pa.binary())})


def gathered(rows: pa.Table) -> pa.Table:
    """What all buckets found in a share of the texts, by text."""
    found = [unpacked(x, 3 * n, 8).reshape(3, n) for x, n in zip(rows["found"].to_pylist(), rows["size"].to_pylist())]
    doc, start, count = np.concatenate(found, axis=1).view(np.int64)
    return by_text(doc, count % 2 == 1, start, count // 2)


def repeats_in(suffixes: DataFrame, size: int) -> DataFrame:
    """The spans that follow from comparing about ``size`` suffixes, by text."""
    shares = 1 + size // SHARE_GROUPS

    def compare(bucket: pa.Table) -> pa.Table:
        return shared_out(compared(bucket), shares)

    found = suffixes.groupBy("bucket").applyInArrow(compare, FOUND_SCHEMA)
    return found.groupBy("share").applyInArrow(gathered, SPAN_SCHEMA)


def suffixes(docs: DataFrame, splitters: np.ndarray, length: int) -> DataFrame:
    """The groups of all passages, by bucket."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, np.ndarray]]:
        for batch in batches:
            ids = batch[OWN].to_numpy()
            for chunk in chunks(batch["text"]):
                own = groups(chunk, length)
                yield own | {"doc": ids[chunk.first + own["text"].astype(np.int64)]}

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return dealt_together(found(batches), splitters)

    return docs.select(OWN, "text").mapInArrow(find, SUFFIX_SCHEMA)


def passages(docs: DataFrame, doubtful: DataFrame, splitters: np.ndarray, length: int) -> DataFrame:
    """Every passage of the doubtful groups as a group of its own, by bucket."""

    def singles(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, np.ndarray]]:
        for batch in batches:
            ids = batch[OWN].to_numpy()
            for chunk in chunks(batch["text"]):
                found = [spans_of(b"".join(x)) for x in batch["spans"].slice(chunk.first, len(chunk)).to_pylist()]
                text = np.repeat(np.arange(len(chunk)), [len(x) for x in found])
                start, count = np.concatenate(found).T
                at = ragged(start, count)
                text = np.repeat(text, count)
                begin = at + chunk.offsets[text]
                code = chunk.hashes(begin, begin + length)
                rest = (code & np.uint64(0xFFFF)) << np.uint64(24)  # what the token leaves out of the code
                none, one = np.zeros(len(at), dtype=np.uint64), np.ones(len(at), dtype=np.int64)
                single = {"token": code, "whole": rest, "before": none, "after": none, "early": none, "late": one}
                yield single | {"doc": ids[chunk.first + text], "start": at}

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return dealt_together(singles(batches), splitters)

    # With all columns, the shuffled texts serve the last step too.
    return docs.join(doubtful, OWN).select(*docs.columns, "spans").mapInArrow(find, SUFFIX_SCHEMA)


def buckets_for(spark: SparkSession, suffixes: int) -> int:
    """How many buckets keep each one small enough for a task's memory."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), suffixes // BUCKET_GROUPS)


def even_splitters(buckets: int) -> np.ndarray:
    """Splitters for the codes of single passages, which are spread evenly over all numbers of 48 bits."""
    return np.array([(i << 48) // buckets for i in range(1, buckets)], dtype=np.uint64)


def sampled_splitters(docs: DataFrame, length: int) -> tuple[np.ndarray, int]:
    """Leading tokens that cut the suffixes into buckets of like size, and about how many suffixes there are.

    Both are from about ``SAMPLE_TEXTS`` texts.
    """
    total = docs.count()
    share = min(1.0, SAMPLE_TEXTS / max(total, 1))
    sample = docs.select("text").sample(fraction=share, seed=1).toArrow()
    tokens = [groups(chunk, length)["token"] >> np.uint64(16) for chunk in chunks(sample["text"])]
    tokens = np.sort(np.concatenate([*tokens, np.zeros(0, dtype=np.uint64)]))
    size = int(len(tokens) / share)
    buckets = buckets_for(docs.sparkSession, size)
    return np.unique(tokens[np.arange(1, buckets) * len(tokens) // buckets]) if len(tokens) else tokens, size


def keyed(docs: DataFrame) -> DataFrame:
    """The texts with a key of their own, which orders them by ``doc_id``, and the ``rest`` of each row.

    Rows whose id is missing or shared come last, in the order in which they are stored.
    """
    rest = F.struct(*[c for c in docs.columns if c != "text"]).alias("rest")
    shared = docs.groupBy(F.col("doc_id").alias("shared")).agg(F.count("*").alias("rows"))
    shared = stored(shared.where("shared IS NULL OR rows > 1"), "shared-ids")
    if shared.isEmpty():
        return docs.select(F.col("doc_id").cast("long").alias(OWN), "text", rest)
    rows = numbered(docs).select("number", "row", F.col("row.doc_id").alias("id"))
    rows = rows.join(small_side(shared), F.col("id").eqNullSafe(F.col("shared")), "left")
    own = F.when(F.col("rows").isNull(), F.col("id").cast("long")).otherwise(F.col("number") + F.lit(LAST))
    rest = F.struct(*[F.col("row")[c].alias(c) for c in docs.columns if c != "text"]).alias("rest")
    return rows.select(own.alias(OWN), F.col("row.text").alias("text"), rest)


def whole_characters(data: np.ndarray, gone: np.ndarray) -> np.ndarray:
    """Marks all bytes of a character if one of them is marked."""
    starts = np.flatnonzero((data & 0xC0) != 0x80)
    return np.repeat(np.logical_or.reduceat(gone, starts), np.diff(np.append(starts, len(data)))) if len(data) else gone


def remove_repeats(docs: DataFrame, length: int = PASSAGE_BYTES, characters: bool = False) -> DataFrame:
    """Adds to each row ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``, the bytes that stay.

    ``docs`` has ``doc_id`` and ``text``; other columns stay, but for those of the names above, which are replaced. Texts
    are compared as UTF-8 bytes and never across rows; null counts as empty. A passage stays in the document with the
    smallest id, and passages that repeat only within one document stay. Rows whose id is missing or shared by several rows
    come last, each on its own; other ids are below 2**62. With ``characters``, a character that a span cuts in two goes as
    a whole, so that what stays is valid text.
    """
    short_batches(docs.sparkSession)
    docs = docs.drop("n_bytes", "n_removed", "n_spans", "kept")
    rows = keyed(docs)
    dealt_out = spread(rows)
    rows = rows if dealt_out is rows else stored(dealt_out, "texts")  # they are read several times
    rows = rows.where(F.col(OWN).isNotNull())  # true of all; with it, both joins below can use one shuffle of the texts
    splitters, size = sampled_splitters(rows, length)
    found = stored(repeats_in(suffixes(rows, splitters, length), size), "repeats")

    def by_doc(spans: DataFrame) -> DataFrame:
        return spans.groupBy(F.col("doc").alias(OWN)).agg(F.collect_list("spans").alias("spans"))

    doubtful = found.where("NOT sure")
    left = doubtful.agg(F.sum("passages")).first()[0] or 0  # a group can hold many passages, so they need buckets of their own
    single = passages(rows, by_doc(doubtful), even_splitters(buckets_for(docs.sparkSession, left)), length)
    spans = by_doc(found.unionByName(repeats_in(single, left)).where("sure"))

    columns = ["text", "rest"]
    fields = [T.StructField(n, T.LongType()) for n in ("n_bytes", "n_removed", "n_spans")] + [T.StructField("kept", T.BinaryType())]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch["text"]):
                own = batch.slice(chunk.first, len(chunk))
                gone = np.zeros(len(chunk.data) + 1, dtype=np.int64)
                for begin, value in zip(chunk.offsets, own["spans"].to_pylist()):
                    if value:
                        start, count = spans_of(b"".join(value)).T
                        np.add.at(gone, begin + start, 1)
                        np.add.at(gone, begin + start + count - 1 + length, -1)
                gone = np.cumsum(gone)[:-1] > 0
                if characters:
                    gone = whole_characters(chunk.data, gone)
                first = gone.copy()
                first[1:] &= ~gone[:-1]
                inner = chunk.offsets[:-1][np.diff(chunk.offsets) > 0]
                first[inner] = gone[inner]
                removed = per_text(gone, chunk.offsets)
                sizes = np.diff(chunk.offsets)
                kept = binaries(chunk.data[~gone], np.concatenate([[0], np.cumsum(sizes - removed)]))
                new = [pa.array(sizes), pa.array(removed), pa.array(per_text(first, chunk.offsets)), kept]
                yield pa.RecordBatch.from_arrays(
                    [*(own[c] for c in columns), *new], names=[*columns, *(f.name for f in fields)]
                )

    joined = rows.join(spans, OWN, "left").select(*rows.columns, "spans")
    kept = joined.mapInArrow(cut, T.StructType([*(rows.schema[c] for c in columns), *fields]))
    own = [F.col("text") if c == "text" else F.col("rest")[c].alias(c) for c in docs.columns]
    return kept.select(*own, *(f.name for f in fields))


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is removed from every document as a repeat of at least 50 bytes, and a checksum of what stays."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return remove_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
