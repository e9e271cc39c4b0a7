"""Draw the documents of a corpus that look most like a target text collection.

Words and runs of words are hashed into a fixed number of buckets. A bucket's gain is the log ratio of
its share in the target to its share in the corpus, and a document's weight the sum of the gains of its
features. Adding Gumbel noise to the weights and taking the highest scores draws documents without
replacement, each with a chance in proportion to its importance.

The scores are written out, and the lowest one drawn is found by halving intervals of scores, then of
ids among equal scores: each job counts exactly how many documents lie above a few thresholds. Nothing is
sorted but the drawn documents, for their ranks.

Null texts and texts without words have no features and weight 0. Documents with fewer than
``LEAST_WORDS`` words are never drawn. Repeated documents are all judged; of equal rows at the border as
many are drawn as are missing. An empty corpus gives no rows, an empty target favours rare features.
Weights, scores and gains are whole thousandths. The longest text costs about 15 bytes of memory a byte.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flakeline.llm.text_arrays import ALPHANUMERIC, FOLD, per_text, runs, text_blocks
from flakeline.operators.numbering import number_rows
from flakeline.session import materialize

BUCKETS = 10_000
LONGEST_RUN = 1
LEAST_WORDS = 20
PERCENT = 10
SEED = "2024"

_FEATURES = "struct<n_words:long,n_features:long,weight:long>"
#: Bytes up to which words go through the checksum together, one byte of each at a time.
_SHORT = 64
#: Intervals into which one counting job cuts the range of a threshold.
_INTERVALS = 16


def _crc_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = (table >> 1) ^ np.where(table & 1, np.uint32(0xEDB88320), np.uint32(0))
    return table


_CRC = _crc_table()


def _next_byte(crc: np.ndarray, byte: np.ndarray | int) -> np.ndarray:
    state = ~crc
    return ~(_CRC[(state ^ byte) & 0xFF] ^ (state >> 8))


def extend_crc(crc: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """CRC-32 of strings that continue with a span of ``data`` each, from their CRC-32 so far."""
    sizes = ends - starts
    order = np.argsort(np.minimum(sizes, _SHORT + 1).astype(np.uint8), kind="stable")
    crc, starts, sizes = crc[order], starts[order], sizes[order]
    long = int(np.searchsorted(sizes > _SHORT, True))
    for step in range(int(sizes[:long].max(initial=0))):
        still = int(np.searchsorted(sizes[:long], step, "right"))
        crc[still:long] = _next_byte(crc[still:long], data[starts[still:long] + step])
    for i in range(long, len(crc)):
        crc[i] = zlib.crc32(data[starts[i]:starts[i] + sizes[i]], int(crc[i]))
    out = np.empty_like(crc)
    out[order] = crc
    return out


def text_features(data: np.ndarray, offsets: np.ndarray, buckets: int, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For runs of 1 to ``longest`` words, the buckets of all runs of a block and where each text's begin."""
    folded = FOLD[data]
    starts, ends = runs(ALPHANUMERIC[folded], offsets)
    first = np.searchsorted(starts, offsets)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    crc = np.zeros(len(starts), np.uint32)
    for size in range(longest):
        if size:
            crc = _next_byte(crc[:len(starts) - size], 0x20)
        crc = extend_crc(crc, folded, starts[size:], ends[size:])
        whole = text[:len(crc)] == text[size:]
        yield crc[whole] % buckets, np.searchsorted(text[:len(crc)][whole], np.arange(len(offsets)))


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS, longest: int = LONGEST_RUN) -> np.ndarray:
    """How many features of all texts (one column) fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for block in text_blocks(batch.column(0)):
                for found, _ in text_features(*block, buckets, longest):
                    total += np.bincount(found, minlength=buckets)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(buckets)), pa.array(total)], names=["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    for row in texts.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row.bucket] = row.n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """The log ratio of each bucket's smoothed shares in thousandths, rounded down."""
    buckets = len(corpus)
    in_corpus, in_target = float(corpus.sum() + buckets), float(target.sum() + buckets)
    return np.array([math.floor(1000 * math.log((t + 1.0) * in_corpus / ((s + 1.0) * in_target)))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def importance(text: Column, gains: np.ndarray, longest: int = LONGEST_RUN) -> Column:
    """Each text's number of words, number of features and weight."""

    def weigh(texts: pa.Array) -> pa.Array:
        columns: list[list[np.ndarray]] = [[], [], []]
        for data, offsets in text_blocks(texts):
            parts = [(np.diff(first), per_text(gains[found], first)) for found, first in text_features(data, offsets, len(gains), longest)]
            for column, values in zip(columns, (parts[0][0], sum(n for n, _ in parts), sum(w for _, w in parts))):
                column.append(values)
        arrays = [pa.array(np.concatenate([np.zeros(0, np.int64), *c])) for c in columns]
        return pa.StructArray.from_arrays(arrays, names=["n_words", "n_features", "weight"])

    return F.arrow_udf(weigh, _FEATURES)(text)


def gumbel_noise(key: Column, seed: str = SEED) -> Column:
    """Noise in thousandths, fixed by the seed and a document's id."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256), 1, 8)
    uniform = (F.conv(digits, 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(uniform)))


def _threshold(rows: DataFrame, column: str, wanted: int) -> tuple[int, int, int]:
    """The smallest value with at least ``wanted`` rows up to it, the rows below it and the rows at it."""
    low, high, total = rows.agg(F.min(column), F.max(column), F.count("*")).first()
    below, upto = 0, total
    while low < high:  # the value sought lies in [low, high]; ``below`` rows lie under it, ``upto`` up to high
        cuts = sorted({low + (high - low) * i // _INTERVALS for i in range(_INTERVALS)})
        counts = rows.agg(*[F.count_if(F.col(column) <= c) for c in cuts]).first()
        place = next((i for i, n in enumerate(counts) if n >= wanted), len(cuts))
        if place:
            low, below = cuts[place - 1] + 1, counts[place - 1]
        if place < len(cuts):
            high, upto = cuts[place], counts[place]
    return low, below, upto - below


def _drawn(rows: DataFrame, order: list[str], wanted: int) -> Column:
    """A condition that holds for the first ``wanted`` rows in the order of whole-number columns."""
    drawn, tied = F.lit(False), F.lit(True)
    for column in order:
        if wanted <= 0:
            break
        value, below, at = _threshold(rows.where(tied), column, wanted)
        drawn = drawn | (tied & (F.col(column) < value))
        tied = tied & (F.col(column) == value)
        wanted -= below
        if wanted == at:
            return drawn | tied
    return drawn


def resample(docs: DataFrame, target: DataFrame, id_column: str = "doc_id", text_column: str = "text",
             target_column: str = "text", percent: int = PERCENT, least_words: int = LEAST_WORDS,
             longest: int = LONGEST_RUN, buckets: int = BUCKETS, seed: str = SEED) -> DataFrame:
    """Every document's id, words, features, weight and score, and its rank if it was drawn.

    ``percent`` of the documents with at least ``least_words`` words are drawn, rounded down. Ids are
    whole numbers; equal scores go to the smaller id, a missing id counts as the smallest.
    """
    gains = bucket_gains(bucket_counts(docs.select(text_column), buckets, longest),
                         bucket_counts(target.select(target_column), buckets, longest))
    scored = docs.select(F.col(id_column).alias("id"), importance(F.col(text_column), gains, longest).alias("found"))
    scored = materialize(scored.select("id", "found.*", (F.col("found.weight") + gumbel_noise(F.col("id"), seed)).alias("score"))
                         .withColumns({"falling": -F.col("score"), "place": F.coalesce("id", F.lit(-2 ** 62)),
                                       "copy": F.monotonically_increasing_id()}), "importance")
    eligible = scored.where(F.col("n_words") >= least_words)
    order = ["falling", "place", "copy"]
    drawn = (F.col("n_words") >= least_words) & _drawn(eligible, order, percent * eligible.count() // 100)
    ranked = number_rows(scored.where(drawn), order, "rank")
    return ranked.unionByName(scored.where(~drawn).withColumn("rank", F.lit(None).cast("long"))).drop(*order)
