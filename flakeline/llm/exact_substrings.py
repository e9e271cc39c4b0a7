"""Removal of long repeated passages: every byte covered by a 400-byte string that starts elsewhere too.

This is suffix sorting by bucket-pointer refinement, reduced to what can repeat. Suffixes start in buckets
by their first 32 bytes, and a bucket identifier for twice the length joins the identifiers at two offsets;
each level reuses the one before. A bucket with one member is finished: its strings are unique.

Every 400-byte window is filed under its anchor, the start of the smallest 32-byte identifier in it, so
equal windows have equal anchors at the same place. Only anchors, about one in 180 bytes, are compared
across the corpus first. Where an anchor's bucket is shared, its windows are refined in ranges: a range is
settled if the string around all its windows repeats (all are repeats) or the string common to all of them
does not (none is). Open ranges are refined to single windows.

Documents are compared as UTF-8 bytes, and matches never cross them. Null and empty texts have nothing to
remove. Rows that repeat both id and text are separate copies, so each loses its long passages.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flakeline.llm.text_arrays import BYTE_IDS, join_ids, lists, smallest_places, text_blocks
from flakeline.session import materialize

LENGTH = 400
_GRAM = 32
_RANGE = 32

class _Buckets:
    """Identifiers of strings of 32 to 1024 bytes at every offset, doubled level by level."""

    def __init__(self, data: np.ndarray):
        ids = BYTE_IDS[data]
        size = 1
        while size < _GRAM:
            ids = join_ids(ids[:-size], ids[size:]) if len(ids) > size else ids[:0]
            size *= 2
        self.levels = [ids]

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Each string's identifier: two overlapping buckets of the longest level that fits, and its length."""
        out = np.zeros(len(starts), np.uint64)
        lengths = ends - starts
        level = np.log2(np.maximum(lengths, _GRAM) // _GRAM).astype(int)
        for i in np.unique(level):
            while len(self.levels) <= i:
                ids, step = self.levels[-1], _GRAM << len(self.levels) - 1
                self.levels.append(join_ids(ids[:-step], ids[step:]))
            own, size = level == i, _GRAM << int(i)
            ids = self.levels[i]
            out[own] = join_ids(join_ids(ids[starts[own]], ids[ends[own] - size]), lengths[own].astype(np.uint64))
        return out


def _find_anchors(texts: pa.Array) -> pa.Array:
    """Each text's anchors with their buckets and the range of windows filed under them."""
    parts = []
    for data, offsets in text_blocks(texts):
        buckets = _Buckets(data)
        anchor_of = smallest_places(buckets.levels[0], LENGTH - _GRAM + 1)
        counts = np.maximum(np.diff(offsets) - LENGTH + 1, 0)
        text_of = np.repeat(np.arange(len(counts)), counts)
        windows = np.arange(len(text_of)) + (offsets[:-1] - np.cumsum(counts) + counts)[text_of]
        anchors = anchor_of[windows]
        first = np.flatnonzero(np.diff(anchors, prepend=-1))
        low, high = windows[first], windows[np.append(first, len(windows))[1:] - 1]
        anchor, text = anchors[first], text_of[first]
        whole = join_ids(buckets(low, high + LENGTH), (anchor - low).astype(np.uint64))
        base = offsets[text]
        parts.append(lists(np.bincount(text, minlength=len(offsets) - 1), bucket=buckets.levels[0][anchor].view(np.int64), whole=whole.view(np.int64),
                           anchor=(anchor - base).astype(np.int32), low=(low - base).astype(np.int32), high=(high - base).astype(np.int32)))
    kinds = [("bucket", pa.int64()), ("whole", pa.int64()), *((n, pa.int32()) for n in ("anchor", "low", "high"))]
    return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.struct(kinds)))


def _refine(width: int):
    """Cut open ranges of windows by their distance to the anchor, in steps of ``width``."""

    def cut(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        parts, row = [], 0
        for data, offsets in text_blocks(texts):
            n = len(offsets) - 1
            own = ranges[row:row + n]
            row += n
            text = np.repeat(np.arange(n), own.value_lengths().to_numpy(zero_copy_only=False))
            anchor, low, high = (f.to_numpy(zero_copy_only=False).astype(np.int64) + offsets[text] for f in own.flatten().flatten())
            near, far = (anchor - high) // width, (anchor - low) // width
            pieces = far - near + 1
            which = np.repeat(np.arange(len(anchor)), pieces)
            step = near[which] + np.arange(len(which)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            anchor, text = anchor[which], text[which]
            first, last = anchor - (step + 1) * width + 1, anchor - step * width  # starts of the piece's windows
            buckets = _Buckets(data)
            start, end = np.maximum(first, offsets[text]), np.minimum(last + LENGTH, offsets[text + 1])
            place = join_ids((anchor - start).astype(np.uint64), step.astype(np.uint64))
            around = join_ids(buckets(start, end), place)
            inside = join_ids(buckets(last, first + LENGTH), step.astype(np.uint64)) if width > 1 else around
            base = offsets[text]
            parts.append(lists(np.bincount(text, minlength=n), around=around.view(np.int64), inside=inside.view(np.int64), anchor=(anchor - base).astype(np.int32),
                               low=(np.maximum(first, low[which]) - base).astype(np.int32), high=(np.minimum(last, high[which]) - base).astype(np.int32)))
        return pa.concat_arrays(parts)

    return F.arrow_udf(cut, "array<struct<around:long,inside:long,anchor:int,low:int,high:int>>")


def _repeated(rows: DataFrame, column: str) -> DataFrame:
    """The values of a column that occur at least twice."""
    return rows.groupBy(column).agg(F.count("*").alias("n")).where("n > 1").select(column)


def _settle(pieces: DataFrame, common: str, around: str, name: str) -> tuple[DataFrame, DataFrame]:
    """Split ranges into settled ones, whose surrounding string repeats, and open ones.

    Ranges whose ``common`` string is unique are gone. An open range may still match part of a settled one,
    so one of each set of equal settled ranges stays among the open ones if they have the same bucket.
    """
    place = F.struct("key", "anchor", "low")
    known = pieces.groupBy(around).agg(F.count("*").alias("n"), F.min(place).alias("witness")).where("n > 1")
    shared = materialize(
        pieces.join(_repeated(pieces, common), common, "left_semi").join(known, around, "left")
        .select("key", "anchor", "low", "high", F.col(common).alias("common"), F.col("n").isNotNull().alias("settled"),
                F.coalesce(F.col("witness") == place, F.lit(True)).alias("open")), name)
    unsettled = shared.where("not settled").select("common").distinct()
    return shared.where("settled"), shared.where("open").join(unsettled, "common", "left_semi")


def _by_document(pieces: DataFrame, name: str) -> DataFrame:
    return pieces.groupBy("key").agg(F.collect_set(F.struct("anchor", "low", "high")).alias(name))


def _remove(texts: pa.Array, ranges: pa.Array) -> pa.Array:
    """The bytes that stay, how many go, and in how many runs."""
    kept, removed, spans = [], [], []
    row = 0
    for data, offsets in text_blocks(texts):
        for a, b in zip(offsets[:-1], offsets[1:]):
            edges = np.zeros(b - a + 1, np.int32)
            _, low, high = ranges[row].values.flatten() if ranges[row].is_valid else ([], [], [])
            np.add.at(edges, np.asarray(low, int), 1)
            np.add.at(edges, np.asarray(high, int) + LENGTH, -1)
            gone = np.cumsum(edges[:-1]) > 0
            kept.append(data[a:b][~gone].tobytes())
            removed.append(int(gone.sum()))
            spans.append(int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum()))
            row += 1
    return pa.StructArray.from_arrays([pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64())],
                                      names=["kept", "n_removed", "n_spans"])


def _digest(texts: pa.Array, ranges: pa.Array) -> pa.Array:
    kept, removed, spans = _remove(texts, ranges).flatten()
    digests = pa.array([hashlib.sha256(k.as_buffer()).hexdigest() for k in kept], pa.string())
    return pa.StructArray.from_arrays([digests, removed, spans], names=["kept_sha256", "n_removed", "n_spans"])


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", digest: bool = False) -> DataFrame:
    """For each text with a repeated passage: ``key``, n_removed, n_spans and ``kept``, the bytes that stay.

    ``key`` is the hash of id and text. With ``digest``, the SHA-256 ``kept_sha256`` replaces the bytes.
    """
    texts = docs.select(F.xxhash64(id_column, text_column).alias("key"), F.col(text_column).alias("text"))
    found = F.arrow_udf(_find_anchors, "array<struct<bucket:long,whole:long,anchor:int,low:int,high:int>>")
    anchors = materialize(texts.select("key", F.inline(found("text"))), "anchors")
    settled, pending = _settle(anchors, "bucket", "whole", "shared-anchors")
    candidates = settled.select("key").union(pending.select("key")).distinct()
    texts = materialize(texts.join(candidates, "key", "left_semi").dropDuplicates(["key"]), "repeating-texts")
    for width in (_RANGE, 1):
        pieces = (texts.join(_by_document(pending, "ranges"), "key")
                  .select("key", F.inline(_refine(width)("text", "ranges"))))
        more, pending = _settle(materialize(pieces, "pieces"), "inside", "around", "shared-pieces")
        settled = settled.union(more)
    result = F.arrow_udf(_digest, "struct<kept_sha256:string,n_removed:long,n_spans:long>") if digest else \
        F.arrow_udf(_remove, "struct<kept:binary,n_removed:long,n_spans:long>")
    return (texts.join(_by_document(settled, "ranges"), "key")
            .select("key", result("text", "ranges").alias("r")).select("key", "r.*"))


def removal_report(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: doc_id, n_bytes, n_removed, n_spans and the SHA-256 of what stays."""
    text = F.encode(F.coalesce(F.col(text_column), F.lit("")), "UTF-8")
    whole = docs.select(F.col(id_column).alias("doc_id"), F.xxhash64(id_column, text_column).alias("key"),
                        F.octet_length(text).cast("long").alias("n_bytes"), F.sha2(text, 256).alias("whole_sha256"))
    changed = remove_repeats(docs, id_column, text_column, digest=True)
    return whole.join(changed, "key", "left").select(
        "doc_id", "n_bytes", F.coalesce("n_removed", F.lit(0)).alias("n_removed"), F.coalesce("n_spans", F.lit(0)).alias("n_spans"),
        F.coalesce("kept_sha256", "whole_sha256").alias("kept_sha256"))
