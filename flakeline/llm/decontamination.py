"""Benchmark passages in training texts, found by winnowing.

A text's fingerprints are the smallest k-gram hash of every window of consecutive k-grams. Whatever
``SPAN_WORDS`` = 10 words a document shares with a benchmark item, both have a common fingerprint at
the same place in them. Fingerprints are joined, and each hit is extended over the two texts, so that
exactly the document words in shared spans of at least that length count as hit. An item with fewer
words has to occur whole; fingerprints for its length are added only if the benchmark has such items.

Null and empty texts have no words: such documents are clean, such items never occur. Items with the
same id count as one; a missing item id is written as an empty text. Repeated documents are all judged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flakeline.llm.text_arrays import ALPHANUMERIC, FOLD, SpanIds, lists, runs, smallest_places, text_blocks, windows
from flakeline.session import materialize

SPAN_WORDS = 10

PRINTS = "array<struct<span:int,print:long,at:int>>"


def word_ids(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Identifiers of all words of a block, upper case folded, and where each text's words begin."""
    folded = FOLD[data]
    starts, ends = runs(ALPHANUMERIC[folded], offsets)
    return SpanIds(folded)(starts, ends), np.searchsorted(starts, offsets)


def _winnow(ids: np.ndarray, first: np.ndarray, span: int) -> np.ndarray:
    """Places of the fingerprints that every ``span`` consecutive words of one text have in common."""
    k = (span + 1) // 2
    places = smallest_places(windows(ids, k), span - k + 1)
    whole = np.ones(len(places), bool)  # windows that do not reach into the next text
    for back in range(1, span):
        border = first[1:-1] - back
        whole[border[(border >= 0) & (border < len(places))]] = False
    # A text shorter than the span lies wholly within the borders marked above.
    return np.unique(places[whole])


def fingerprints(text: Column, spans: list[int]) -> Column:
    """The fingerprints of each text for each span length: the length, the hash and the word's number."""

    def winnow(texts: pa.Array) -> pa.Array:
        parts = []
        for block in text_blocks(texts):
            ids, first = word_ids(*block)
            found = {s: _winnow(ids, first, s) for s in spans}
            at = np.concatenate([np.zeros(0, np.int64), *found.values()])
            span = np.repeat(np.array(spans, np.int32), [len(f) for f in found.values()])
            prints = np.concatenate([np.zeros(0, np.uint64), *(windows(ids, (s + 1) // 2)[f] for s, f in found.items())])
            order = np.argsort(at, kind="stable")
            text_of = np.searchsorted(first, at[order], "right") - 1
            parts.append(lists(np.bincount(text_of, minlength=len(first) - 1), span=span[order],
                               print=prints[order].view(np.int64), at=(at[order] - first[text_of]).astype(np.int32)))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.struct([("span", pa.int32()), ("print", pa.int64()), ("at", pa.int32())])))

    return F.arrow_udf(winnow, PRINTS)(text)


def _extend(texts: pa.Array, candidates: pa.Array) -> pa.Array:
    """Compare each text with its candidate items along the diagonals on which fingerprints met."""
    n_words, n_hit, items = [], [], []
    row = 0
    for data, offsets in text_blocks(texts):
        ids, first = word_ids(data, offsets)
        for a, b in zip(first[:-1], first[1:]):
            own, hit, found = ids[a:b], np.zeros(b - a, bool), set()
            for item in candidates[row].as_py() or ():
                other = np.concatenate([word_ids(*block)[0] for block in text_blocks(pa.array([item["text"]]))])
                need = min(SPAN_WORDS, len(other))
                for shift in item["shifts"]:
                    low, high = max(shift, 0), min(len(own), shift + len(other))
                    same = np.concatenate([[False], own[low:high] == other[low - shift:high - shift], [False]])
                    edges = np.flatnonzero(same[1:] != same[:-1])
                    for start, end in zip(edges[::2], edges[1::2]):
                        if end - start >= need:
                            hit[low + start:low + end] = True
                            found.add(item["item_id"] or "")
            n_words.append(len(own))
            n_hit.append(int(hit.sum()))
            items.append(sorted(found))
            row += 1
    return pa.StructArray.from_arrays([pa.array(n_words, pa.int64()), pa.array(n_hit, pa.int64()), pa.array(items, pa.list_(pa.string()))],
                                      names=["n_words", "n_hit", "items"])


def _candidates(docs: DataFrame, items: DataFrame) -> DataFrame:
    """For each document key, the items that share a fingerprint with it, and on which diagonals."""
    items = items.where("n_words > 0").withColumn("item", F.xxhash64("item_id", "text"))
    spans = sorted(r[0] for r in items.select(F.least("n_words", F.lit(SPAN_WORDS)).cast("int")).distinct().collect())
    if not spans:
        spans = [SPAN_WORDS]
    known = materialize(items.select("item", "n_words", F.inline(fingerprints(F.col("text"), spans)))
                        .where(F.col("span") == F.least("n_words", F.lit(SPAN_WORDS)))
                        .select("span", "print", "item", F.col("at").alias("item_at")).distinct(), "benchmark-prints")
    met = (docs.select("key", F.inline(fingerprints(F.col("text"), spans)))
           .join(known, ["span", "print"])
           .groupBy("key", "item").agg(F.collect_set(F.col("at") - F.col("item_at")).alias("shifts")))
    texts = items.select("item", F.col("item_id").cast("string").alias("item_id"), "text").distinct()
    return met.join(texts, "item").groupBy("key").agg(F.collect_list(F.struct("item_id", "text", "shifts")).alias("candidates"))


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
               item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """All columns of ``docs`` in the struct ``doc``, and the struct ``leak``: n_words, n_hit, items."""
    keyed = docs.select(F.struct("*").alias("doc"), F.col(text_column).alias("text"),
                        F.xxhash64(F.col(id_column), F.col(text_column)).alias("key"))
    items = benchmark.select(F.col(item_column).alias("item_id"), F.col(item_text_column).alias("text"))
    items = items.withColumn("n_words", F.regexp_count("text", F.lit(r"[0-9A-Za-z[^\x00-\x7F]]+")))
    met = materialize(_candidates(keyed, items), "benchmark-candidates")
    return (keyed.join(met, "key", "left")
            .select("doc", F.arrow_udf(_extend, "struct<n_words:long,n_hit:long,items:array<string>>")("text", "candidates").alias("leak")))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **columns: str) -> DataFrame:
    """The documents without any benchmark passage; their columns are unchanged."""
    return find_leaks(docs, benchmark, **columns).where("leak.n_hit = 0").select("doc.*")
