"""Exact deduplication against a lasting index of text digests.

The index is a table of digests and the documents that hold them, bucketed and sorted by digest. A delivery is reduced to
one row per text, a sort-merge anti-join with the index finds the texts that are new, and these are appended.
"""

from __future__ import annotations

import hashlib
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareway.llm.store import stored
from fareway.session import fresh_dir
from fareway.sources.tables import read_table

#: Of a new index. A bucket of a billion texts then holds 80 MB; a larger corpus wants more of them.
BUCKETS = 512


def text_digest(text: str) -> Column:
    """SHA-256 of a text in lower case, where only A-Z change; null counts as empty text."""
    text = F.coalesce(F.col(text), F.lit(""))
    plain = F.octet_length(text) == F.char_length(text)
    lower = F.when(plain, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))
    return F.unhex(F.sha2(lower.cast("binary"), 256))


def open_index(spark: SparkSession, folder: str, buckets: int = BUCKETS) -> str:
    """Name of the index in ``folder``, which is made if it doesn't exist; ``buckets`` stays as it was at first."""
    name = f"text_digests_{hashlib.sha256(folder.encode()).hexdigest()[:16]}"
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} (digest BINARY, doc_id BIGINT) USING parquet"
        f" CLUSTERED BY (digest) SORTED BY (digest) INTO {int(buckets)} BUCKETS LOCATION '{folder}'"
    )
    return name


def add_delivery(docs: DataFrame, index: str) -> DataFrame:
    """Adds the new texts of ``docs`` to an index; says for each row which document holds its text for good.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Returns ``doc_id``, ``keep_id``, ``group_size`` (rows
    of this delivery with the text), ``kept`` and ``digest``. A text that the index knows stays with the document named
    there, which is kept if it is delivered again. Of equal new texts the row with the largest ``doc_id`` stays, one without
    ``doc_id`` only if no other has the text; of repeated rows one is kept. Null and empty texts are equal. No rows add
    nothing and give no rows.
    """
    spark = docs.sparkSession
    rows = stored(
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_digest("text").alias("digest"))
        .withColumn("row", F.monotonically_increasing_id()),
        "digests",
    )
    texts = stored(
        rows.groupBy("digest").agg(F.max(F.struct("doc_id", "row")).alias("own"), F.count("*").alias("group_size")),
        "digest-groups",
    )
    known = spark.table(index).hint("merge")
    fresh = texts.join(known, "digest", "left_anti").select("digest", F.col("own.doc_id").alias("doc_id"))
    found = known.select("digest", F.col("doc_id").alias("known_id"), F.lit(True).alias("known"))
    held = stored(texts.join(found, "digest", "left"), "digest-verdicts")
    fresh.write.insertInto(index)
    keep_id = F.when(F.col("known"), F.col("known_id")).otherwise(F.col("own.doc_id"))
    stays = F.col("known").isNull() | F.coalesce(F.col("known_id") == F.col("own.doc_id"), F.lit(False))
    held = held.select("digest", "group_size", keep_id.alias("keep_id"), F.when(stays, F.col("own.row")).alias("kept_row"))
    kept = F.coalesce(F.col("row") == F.col("kept_row"), F.lit(False))
    return rows.join(held, "digest").select("doc_id", "keep_id", "group_size", kept.alias("kept"), "digest")


def distinct_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents stay when of equal texts, but for the case of A-Z, only the one with the largest id does."""
    index = open_index(spark, fresh_dir(spark, "text-index"), buckets=64)
    found = add_delivery(read_table(spark, sf_dir, "documents"), index)
    return found.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")
