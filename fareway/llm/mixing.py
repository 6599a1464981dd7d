"""Mixes sources to target weights: a random order within each source, cut at the source's budget of words.

Each document gets a random key from a hash. Keys fall into ranges; sums over a source's ranges and running sums within
each range give every document its place in the source's random order without sorting a whole source in one task. A
budget above the source's size takes the whole source again, as often as needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareway.llm.store import stored
from fareway.sources.tables import read_table

WEIGHTS = (3.0, 1.0, 2.0)
SHARE = 1.5
MOST_EPOCHS = 2
RANGE_BITS = 10


def word_count(text: str) -> Column:
    """Number of runs of characters that are not ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def cycled_weights(sources: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """Gives the sources ``weights`` in turn, by code point with null last."""
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn.cast("int") + 1))


def budgets(sources: DataFrame, share: float = SHARE, epochs: int = MOST_EPOCHS) -> DataFrame:
    """Adds each source's ``target``: ``share`` of all words, divided by weight, at most ``epochs`` times its own words.

    ``sources`` has one row per source with ``source_size`` and a ``weight`` above 0. What a full source can't take goes
    to the others by weight. In order of room per weight the sources fill one after the other, so the common level
    follows from running sums. This table has a row per source, not per document.
    """
    order = Window.orderBy(F.col("room") / F.col("weight"), F.col("source").asc_nulls_last())
    rest = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    filled = order.rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy(F.lit(0))
    left = share * F.sum("source_size").over(every) - F.coalesce(F.sum("room").over(filled), F.lit(0))
    levels = (
        sources.withColumn("room", epochs * F.col("source_size"))
        .withColumn("level", left / F.sum("weight").over(rest))
        .withColumn("open", F.col("room") > F.col("level") * F.col("weight"))
    )
    level = F.max(F.when(F.col("open") & ~F.col("earlier"), F.col("level"))).over(every)
    earlier = F.coalesce(F.max("open").over(filled), F.lit(False))
    levels = levels.withColumn("earlier", earlier).withColumn("common", level)
    target = F.when(F.col("open") | F.col("earlier"), F.col("common") * F.col("weight")).otherwise(F.col("room"))
    return levels.select("source", "source_size", target.cast("double").alias("target"))


def whole_budgets(sources: DataFrame, share: float = SHARE, epochs: int = MOST_EPOCHS) -> DataFrame:
    """Like ``budgets``, but every source is taken once at least, so that no document is left out.

    A target is a common level times the source's weight, within one to ``epochs`` times the source's own words. ``share``
    is between 1 and ``epochs``. As the level rises, each source's target starts to grow at one point and stops at
    another; running sums over these points give the level at which the targets add up to ``share`` of all words.
    """
    start = F.col("source_size") / F.col("weight")
    ends = (start, F.col("weight")), (epochs * start, -F.col("weight"))
    points = F.array(*(F.struct(at.alias("at"), slope.alias("slope")) for at, slope in ends))
    points = sources.select(F.inline(points)).groupBy("at").agg(F.sum("slope").alias("slope"))
    upto = Window.orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    points = points.select("at", F.sum("slope").over(upto).alias("slope"), F.sum(F.col("slope") * F.col("at")).over(upto).alias("base"))
    wanted = sources.agg(((share - 1) * F.sum("source_size")).alias("wanted"))
    passed = points.join(F.broadcast(wanted), F.col("slope") * F.col("at") - F.col("base") <= F.col("wanted"))  # one row
    rest = F.when(F.col("slope") > 1e-9, (F.col("wanted") + F.col("base")) / F.col("slope")).otherwise(F.col("at"))
    level = passed.agg(F.max_by(rest, "at").alias("level"))
    target = F.least(epochs * F.col("source_size"), F.greatest("source_size", F.col("level") * F.col("weight")))
    return sources.crossJoin(F.broadcast(level)).select("source", "source_size", target.cast("double").alias("target"))


def random_key(seed: int = 0) -> Column:
    """The place of a row in the random order of its source."""
    return F.xxhash64("doc_id", F.lit(seed))


def mix(sizes: DataFrame, targets: DataFrame, seed: int = 0, extra: tuple[str, ...] = ()) -> DataFrame:
    """Adds to each row ``taken``, the words that the mix takes from it, with its source's size and target.

    ``sizes`` has ``doc_id``, ``source`` and ``size``; ``targets`` has a row per source as ``budgets`` returns it. A
    document is taken once for each whole pass over its source, and the last pass stops within a document at the exact
    budget. Null is a source like others. The order depends on ``doc_id`` and ``seed`` alone, so reruns agree; equal rows
    are taken one after the other, in order of the columns named in ``extra``, which stay. No rows give no rows.
    """
    keyed = sizes.select("doc_id", "source", "size", *extra, random_key(seed).alias("key"))
    keyed = keyed.withColumn("range", F.shiftrightunsigned("key", 64 - RANGE_BITS))
    before = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (
        keyed.groupBy("source", "range")
        .agg(F.sum("size").alias("words"))
        .select("source", "range", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("base"))
    )
    of_source = targets.select(F.col("source").alias("s"), "source_size", "target")
    ranges = ranges.join(of_source, F.col("source").eqNullSafe(F.col("s"))).drop("s")
    ranges = ranges.withColumnsRenamed({"source": "s", "range": "r"})
    within = Window.partitionBy("source", "range").orderBy("key", "doc_id", *extra).rowsBetween(Window.unboundedPreceding, 0)
    placed = keyed.withColumn("upto", F.sum("size").over(within)).join(
        ranges, F.col("source").eqNullSafe(F.col("s")) & (F.col("range") == F.col("r"))
    )
    budget = F.round("target").cast("long")
    passes = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(F.lit(0))
    rest = budget - passes * F.col("source_size") - (F.col("base") + F.col("upto") - F.col("size"))
    taken = passes * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest))
    return placed.select("doc_id", "source", "size", *extra, "source_size", "target", taken.cast("long").alias("taken"))


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The words taken from every document when the sources are mixed by weights 3, 1, 2 in turn to 150% of all words."""
    docs = read_table(spark, sf_dir, "documents")
    sizes = stored(docs.select("doc_id", "source", word_count("text").alias("size")), "document-sizes")
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    return mix(sizes, budgets(cycled_weights(sources))).drop("source")
