"""Connected components of a link table, as DataFrame joins that need no driver-side state."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flakeline.session import discard, materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Map every linked node to the smallest node it can reach, itself included.

    ``links`` has the long columns ``a`` and ``b``; repeated, reversed and self links are fine, and
    rows with a null end are ignored. Returns ``node`` and ``component``; a node that only links to
    itself, or to nothing, has no row.

    Each round hangs every node's larger neighbours, then its smaller ones, on the smallest
    neighbour, until only stars are left. The number of rounds grows with the logarithm of the
    longest chain. Every round is written out, so a lost executor costs at most one round.
    """
    edges = materialize(links.where("a != b")
                        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .distinct(), "links")
    state = None
    while True:
        found = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if found == state or not found[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = found
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), "a").alias("low"))
        large = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        done, edges = edges, materialize(small.union(lowest).distinct(), "links")
        discard(done)
