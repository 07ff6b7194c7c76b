"""Mixing sources to target weights by repeating and thinning whole documents.

The words of all sources are counted, each source gets a target from its
weight, and every document is emitted as often as its source's rate says:
the whole part of the rate for certain, and once more with a probability
equal to the rest, decided by a hash of the document.

A few long documents can throw a source far off its target.  They are drawn
first; the probability for the source's other documents is then set by what
is still missing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MAX_REPEATS = 3
#: A document is long if it holds at least one part in so many of its source's words.
LONG_SHARE = 8
#: Steps in which the draws of a source's other documents are added up.
DRAWS = 8192
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("long")


def source_targets(sizes: DataFrame, weight: Column | None = None, most: float = MAX_REPEATS) -> DataFrame:
    """``source, source_size, target`` from a table with one row per source.

    Targets share the sum of all sizes by ``weight``.  None exceeds ``most``
    times its source's size; what is cut there is shared again by weight among
    the others until none is above.  That end state is a common level per unit
    of weight: sources whose limit lies below the level stop at their limit.
    Without ``weight``, sources in code point order (NULL last) weigh 1, 2, 3,
    1, 2, 3 and so on.  The windows run over one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = weight if weight is not None else (F.row_number().over(by_name) - 1) % 3 + 1
    limited = sizes.select("source", "source_size", weight.cast("double").alias("w")).withColumn(
        "most", F.col("source_size") * F.lit(float(most))
    )
    early = Window.orderBy(F.col("most") / F.col("w"), F.col("source").asc_nulls_last())
    before = early.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy()
    left = F.sum("source_size").over(whole) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    open_weight = F.sum("w").over(early.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    level = limited.withColumn("level", left / open_weight)
    # The level is reached at the first source whose limit is not below it.
    level = level.withColumn("level", F.min(F.when(F.col("level") * F.col("w") <= F.col("most"), F.struct(F.col("most") / F.col("w"), "level"))).over(whole)["level"])
    return level.select("source", "source_size", F.least(F.col("most"), F.coalesce("level", F.lit(0.0)) * F.col("w")).alias("target"))


def with_copies(docs: DataFrame, seed: int = 0, most: float = MAX_REPEATS) -> DataFrame:
    """Add ``size, source_size, target, copies`` to every document.

    A NULL text has size 0; a NULL source is a source of its own.  The draws
    depend on doc_id and ``seed`` alone, so a rerun gives the same mix.
    """
    sized = docs.withColumn("size", word_count(F.col("text")))
    draw = F.pmod(F.xxhash64(F.col("doc_id"), F.lit(seed)), F.lit(1 << 40)) / F.lit(float(1 << 40))
    slim = sized.select("source", "size", draw.alias("draw"))
    targets = source_targets(slim.groupBy("source").agg(F.sum("size").alias("source_size")), most=most)
    targets = targets.withColumn("rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0)))
    targets = targets.withColumn("part", F.col("rate") - F.floor("rate")).withColumnRenamed("source", "_source")
    same_source = F.col("source").eqNullSafe(F.col("_source"))
    long = F.col("size") * LONG_SHARE >= F.col("source_size")

    # Words by source and draw: a running sum over at most DRAWS rows a source shows where to stop.
    step = F.when(long, F.lit(-1)).otherwise(F.floor(F.col("draw") * DRAWS)).alias("step")
    steps = slim.join(targets, same_source).groupBy("_source", "part", "source_size", step).agg(
        F.sum(F.when(~long | (F.col("draw") < F.col("part")), F.col("size")).otherwise(F.lit(0))).alias("words")
    )
    upto = Window.partitionBy("_source").orderBy("step").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    steps = steps.withColumn("so_far", F.sum("words").over(upto)).withColumn(
        "miss", F.abs(F.col("so_far") - F.col("part") * F.col("source_size"))
    )
    # Before the first step nothing but long documents is taken; that choice has a row only if there are any.
    first = Window.partitionBy("_source").orderBy("step")
    none = F.when((F.row_number().over(first) == 1) & (F.col("step") >= 0), F.col("part") * F.col("source_size"))
    steps = steps.withColumn("none", none)
    stops = steps.groupBy(F.col("_source").alias("_stop_source")).agg(
        F.min(F.struct("miss", "step")).alias("best"), F.max("none").alias("none")
    ).select("_stop_source", F.when(F.col("none") <= F.col("best.miss"), F.lit(-1)).otherwise(F.col("best.step")).alias("stop"))
    targets = targets.join(stops, F.col("_source").eqNullSafe(F.col("_stop_source")), "left").drop("_stop_source")

    extra = F.when(long, F.col("_draw") < F.col("part")).otherwise(F.floor(F.col("_draw") * DRAWS) <= F.col("stop"))
    extra = (F.col("part") > 0) & extra
    joined = sized.withColumn("_draw", draw).join(targets, same_source)
    copies = (F.floor("rate") + extra.cast("long")).cast("long")
    return joined.withColumn("copies", copies).drop("_source", "_draw", "rate", "part", "stop")


def mixed_documents(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The mix itself: each document as many times as it is taken, in its own columns."""
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row")
    taken = with_copies(docs.select("doc_id", "text", "source", row), seed).where("copies > 0")
    return taken.select("_row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("_row.*")
