"""Mixing sources to target weights by weighted sampling without replacement.

The mix holds ``MIX_SHARE`` of the corpus's words. Each source's target follows its weight, but never
exceeds ``MAX_EPOCHS`` times its size; what a full source cannot take goes to the others by weight.

A source is taken whole as often as its target allows. What is left of the target is drawn from it once
more by Efraimidis-Spirakis keys: each document gets an exponential number divided by its quality weight,
and documents are taken in that order until their sizes reach the budget. The exponential comes from a
hash of the id and text, so reruns agree.

The order is found without sorting a whole source: sizes are first summed in narrow ranges of the key, and
only the range in which the budget ends is ordered row by row.

Null and empty texts have size zero and are taken zero times. A null source is a source of its own, named
last. Documents with equal keys (repeated rows) are taken in one step, together or not at all. If no source
has a word, every target is zero.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flakeline.session import materialize

SOURCE_WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.5
MAX_EPOCHS = 2
_RANGES = 1 << 14


def word_count(text: Column) -> Column:
    """Words between white space; zero for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def text_quality(text: Column) -> Column:
    """A weight from 0.1 to 1: lower, the more of the text is symbols rather than words."""
    symbols = F.regexp_count(text, F.lit(r"[#*$%&|<>]"))
    return F.greatest(F.lit(0.1), 1 - 10.0 * F.coalesce(symbols, F.lit(0)) / F.greatest(F.length(text), F.lit(1)))


def source_targets(sizes: DataFrame) -> DataFrame:
    """Add ``target`` to a table with one row per ``source`` and its ``source_size``.

    Sources fill up in the order of size to weight, so the shared level is the first one at which every
    source that is not yet full stays below its limit. The table has one row per source: its windows are
    as small as the list of sources.
    """
    named = Window.orderBy(F.col("source").asc_nulls_last())
    weights = F.array(*[F.lit(float(w)) for w in SOURCE_WEIGHTS])
    limit = F.col("source_size") * float(MAX_EPOCHS)
    weighed = sizes.withColumn("weight", F.get(weights, (F.row_number().over(named) - 1) % len(SOURCE_WEIGHTS)))
    fills = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    everything = fills.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = F.coalesce(F.sum(limit).over(fills.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(fills.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everything) * MIX_SHARE - before) / rest
    levels = weighed.withColumn("level", level).withColumn("limit", limit)
    fits = F.first(F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.col("level")), ignorenulls=True).over(everything)
    return levels.select("source", "source_size",
                         F.least("limit", F.coalesce(fits * F.col("weight"), "limit")).alias("target"))


def mix(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source") -> DataFrame:
    """One row per document: doc_id, source, size, source_size, target and ``taken``, its words in the mix."""
    text, unit = F.col(text_column), 1 << 52
    uniform = (F.pmod(F.xxhash64(F.col(id_column), text), F.lit(unit)) + 0.5) / unit
    sized = materialize(docs.select(
        F.col(id_column).alias("doc_id"), F.col(source_column).alias("source"), word_count(text).alias("size"),
        (-F.log(uniform) / text_quality(text)).alias("key")), "sized")
    targets = materialize(source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")))
                          .withColumn("epochs", F.floor(F.col("target") / F.greatest("source_size", F.lit(1))))
                          .withColumn("budget", F.col("target") - F.col("epochs") * F.col("source_size")), "targets")
    # exp(-key) spreads the keys evenly over the ranges.
    ranged = sized.withColumn("range", F.floor((1 - F.exp(-F.col("key"))) * _RANGES))
    ahead = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    same_source = F.col("r.source").eqNullSafe(F.col("t.source"))
    last = (ranged.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
            .withColumn("before", F.coalesce(F.sum("range_size").over(ahead), F.lit(0)))
            .alias("r").join(targets.alias("t"), same_source)
            .where("before < budget and before + range_size >= budget")
            .select("r.source", "range", "before", "budget"))
    running = Window.partitionBy("source").orderBy("key")
    cut = (ranged.alias("r").join(last.alias("t"), same_source & (F.col("r.range") == F.col("t.range")))
           .select("r.source", "key", "size", "before", "budget")
           .withColumn("reached", F.col("before") + F.sum("size").over(running))
           # The document that crosses the budget is taken if that comes nearer to it.
           .where("reached - budget <= budget - (reached - size)")
           .groupBy("source").agg(F.max("key").alias("last_key"), F.first("before").alias("before")))
    edges = materialize(targets.alias("t").join(last.alias("r"), same_source, "left")
                        .join(cut.alias("c"), F.col("t.source").eqNullSafe(F.col("c.source")), "left")
                        .select("t.source", "source_size", "target", "epochs", F.col("r.range").alias("last_range"), "last_key"), "mix-edges")
    drawn = (F.col("range") < F.col("last_range")) | (F.col("key") <= F.col("last_key"))
    return (ranged.alias("r").join(edges.alias("t"), same_source)
            .select("doc_id", "r.source", "size", "source_size", "target",
                    (F.col("size") * (F.col("epochs") + F.when(drawn, 1).otherwise(0))).cast("long").alias("taken")))
