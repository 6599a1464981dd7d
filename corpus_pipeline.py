"""Turns raw documents into packed token sequences for training, in five stages.

Each stage gets the documents that the one before it kept, as ``(spark, docs, sf_dir)``, and its result is written as
Parquet before the next one reads it. All stages but the last return the columns of the documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareway.llm.mixing import cycled_weights, mix, random_key, whole_budgets, word_count
from fareway.llm.packing import pack
from fareway.llm.repeats import remove_repeats
from fareway.llm.shingle_join import similar_groups
from fareway.llm.store import numbered, settled, stored
from fareway.llm.toxicity import score_texts
from fareway.operators.joins import small_side
from fareway.sources.tables import read_table

TOXIC_FROM = 0.5
#: Shorter repeats are mostly ordinary phrases, of which a larger corpus shares more; this is a passage of over 30 words.
PASSAGE_BYTES = 200
#: The mix passes over each source once at least, so that nothing is left out, and this often at most.
MOST_PASSES = 4


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves out documents that most of their nearest labelled examples call toxic."""
    rows = docs.select("doc_id", "text", F.struct(*docs.columns).alias("row"))
    scored = score_texts(rows, read_table(spark, sf_dir, "labels"), extra=("row",))
    return scored.where(F.col("score") < TOXIC_FROM).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the first document of each group that shares 80% of its five-word shingles.

    Rows are compared by a number of their own, so that repeated and missing ids don't matter; rows without an id come
    last. Null texts and others without words are in a group only with rows of the same id and text.
    """
    rows = numbered(docs)

    def first_rows() -> DataFrame:
        texts = rows.select("number", F.col("row.doc_id").alias("id"), F.col("row.text").alias("text"))
        groups = similar_groups(texts.select(F.col("number").alias("doc_id"), "text")).withColumnRenamed("doc_id", "number")
        wordless = ~F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
        named = texts.select("number", "id", F.when(wordless, F.struct("id", "text")).alias("blank")).join(groups, "number")
        group = F.when(F.col("blank").isNull(), F.col("component_id")).alias("group")
        first = F.min(F.struct(F.col("id").isNull(), "id", "number"))["number"].alias("number")
        return named.groupBy(group, "blank").agg(first).select("number")

    return rows.join(settled(spark, first_rows, "first-rows"), "number", "left_semi").select("row.*")


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts out long passages that a document with a smaller id holds, and documents of which nothing is left.

    Rows with a missing or shared id give way to all others. Documents in which nothing repeats stay as they are, null and
    empty ones too.
    """
    rest = F.struct(*[c for c in docs.columns if c != "text"]).alias("row")
    cut = remove_repeats(docs.select(rest, "doc_id", "text"), PASSAGE_BYTES, characters=True)
    text = F.when(F.col("n_removed") > 0, F.col("kept").cast("string")).otherwise(F.col("text"))
    cut = cut.select("row", text.alias("text"), "n_removed").where("n_removed = 0 OR trim(text) <> ''")
    size = F.length("text").cast(docs.schema["n_chars"].dataType)
    new = {"text": F.col("text"), "n_chars": F.when(F.col("n_removed") > 0, size).otherwise(F.col("row.n_chars"))}
    return cut.select(*[(new[c] if c in new else F.col("row")[c]).alias(c) for c in docs.columns])


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats documents so that the sources' shares of all words move towards their weights.

    Every row is taken once at least, those without words exactly once, and rows that share an id each by their own turn.
    """
    rows = numbered(docs).select("number", "row", "row.doc_id", "row.source")
    place = F.struct((random_key() < 0).alias("late"), random_key().alias("key"), "number")  # as mix() orders rows

    def cuts() -> DataFrame:
        sizes = rows.select("number", "doc_id", "source", word_count("row.text").alias("size"))
        sizes = stored(sizes, "mix-sizes")
        sources = cycled_weights(sizes.groupBy("source").agg(F.sum("size").alias("source_size")))
        taken = mix(sizes, whole_budgets(sources, epochs=MOST_PASSES), extra=("number",)).where("size > 0")
        taken = taken.select("source", place.alias("place"), F.round(F.col("taken") / F.col("size")).cast("int").alias("copies"))
        # In its random order a source is taken once more up to some row than from there on.
        return taken.groupBy("source", "copies").agg(F.max("place").alias("last"))

    by_source = settled(spark, cuts, "mix-cuts").groupBy(F.col("source").alias("of"))
    by_source = by_source.agg(F.array_sort(F.collect_list(F.struct("last", "copies"))).alias("cuts"))
    mixed = rows.withColumn("place", place).join(small_side(by_source), F.col("source").eqNullSafe(F.col("of")), "left")
    left = F.filter("cuts", lambda cut: cut["last"] >= F.col("place"))
    copies = F.when(word_count("row.text") > 0, F.get(left, F.lit(0))["copies"]).otherwise(1)
    return mixed.select("row", F.explode(F.sequence(F.lit(1), copies))).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs all documents into sequences of 2,048 tokens."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", drop_repeated_passages),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the table ``documents``; returns the pieces of the packed sequences."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
