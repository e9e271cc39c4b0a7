"""Near-duplicate documents by SimHash.

A fingerprint has 64 bits, one for each bit that is set in over half of the text's word-shingle
hashes. Two fingerprints link if they differ in at most ``MAX_BITS`` = 3 bits. Such a pair differs in
at most three of its eight bytes, so it shares at least five bytes at their positions.

The inverted index has 14 lists per fingerprint, each keyed by the bytes at four positions. The 14
position sets (those whose numbers xor to zero) are chosen so that any five positions contain one:
a linked pair always meets. Pairs that meet are filtered by their tally of shared bytes and then
verified bit by bit. Fingerprints are indexed once, however many documents carry them, and a list
yields one link per fingerprint, not one per pair.

Null and empty texts have no words: fingerprint zero, linked like any other. Repeated rows share a
fingerprint and so a group. Rows without an id get a group, but never give it its name unless no
member has an id.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flakeline.llm.components import connected_components
from flakeline.llm.text_arrays import text_blocks
from flakeline.session import materialize

SHINGLE_WORDS = 3
MAX_BITS = 3
SHARED_BYTES = 8 - MAX_BITS
HASH_SEED = 42

POSITION_SETS = [p for p in combinations(range(8), 4) if p[0] ^ p[1] ^ p[2] ^ p[3] == 0]

_PAIRS_AT_ONCE = 1 << 20


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    joined = memoryview(b" ".join(words))
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate([[0], ends[:-1]])[:len(words) - size + 1]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[s:e], HASH_SEED)
                          for s, e in zip(starts.tolist(), (ends[size - 1:] - 1).tolist())), "<u8", len(starts))
    bits = np.zeros(64, np.int64)
    for i in range(0, len(hashes), _PAIRS_AT_ONCE):
        part = np.unpackbits(hashes[i:i + _PAIRS_AT_ONCE].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        bits += part.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * bits > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The SimHash of each whole text, as a long with the same 64 bits."""

    def fingerprints(texts: pa.Array) -> pa.Array:
        found = [_fingerprint(data[a:b].tobytes(), shingle_words)
                 for data, offsets in text_blocks(texts) for a, b in zip(offsets[:-1], offsets[1:])]
        return pa.array(np.array(found, np.uint64).view(np.int64))

    return F.arrow_udf(fingerprints, "long")(text)


def _close(some: np.ndarray, others: np.ndarray, max_bits: int) -> np.ndarray:
    """Which of ``others`` differ from any of ``some`` in few enough bits."""
    differ = some[:, None] ^ others[None, :]
    used = differ | (differ >> np.uint64(4))
    used |= used >> np.uint64(2)
    used |= used >> np.uint64(1)
    shared = 8 - np.bitwise_count(used & np.uint64(0x0101010101010101))
    return ((shared >= 8 - max_bits) & (np.bitwise_count(differ) <= max_bits)).any(axis=0)


def _local_groups(values: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Link each fingerprint of one list to the seed of its group within the list."""
    rest, members, seeds = np.unique(values), [], []
    while len(rest) > 1:
        seed, rest = rest[0], rest[1:]
        frontier = np.array([seed])
        while len(frontier) and len(rest):
            step = max(1, _PAIRS_AT_ONCE // len(rest))
            near = _close(frontier[:step], rest, max_bits)
            found, rest = rest[near], rest[~near]
            members.append(found)
            seeds.append(np.full(len(found), seed))
            frontier = np.concatenate([frontier[step:], found])
    empty = np.zeros(0, np.uint64)
    return np.concatenate([empty, *members]), np.concatenate([empty, *seeds])


def fingerprint_links(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect all distinct values of column ``fingerprint`` within ``max_bits``."""
    if not 0 <= max_bits <= 3:
        raise ValueError("the position lists guarantee a meeting for at most three differing bits")

    def link(lists: pa.Array) -> pa.Array:
        out = []
        for values in lists:
            members, seeds = _local_groups(values.values.to_numpy(zero_copy_only=False).view(np.uint64), max_bits)
            out.append([{"a": a, "b": b} for a, b in zip(members.view(np.int64).tolist(), seeds.view(np.int64).tolist())])
        return pa.array(out, pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())])))

    value = F.col("fingerprint")
    keys = []
    for i, positions in enumerate(POSITION_SETS):
        mask = sum(0xFF << 8 * p for p in positions)
        mask -= (mask >> 63) << 64
        keys.append(F.struct(F.lit(i).alias("positions"), value.bitwiseAND(F.lit(mask)).alias("bytes")))
    index = (fingerprints.select("fingerprint").distinct()
             .select("fingerprint", F.inline(F.array(*keys)))
             .groupBy("positions", "bytes").agg(F.collect_list("fingerprint").alias("list"))
             .where(F.size("list") > 1))
    return index.select(F.inline(F.arrow_udf(link, "array<struct<a:long,b:long>>")("list")))


def near_duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                          shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document: doc_id, fingerprint (long) and component_id, the group's smallest id."""
    marked = materialize(docs.select(F.col(id_column).alias("doc_id"),
                                     fingerprint(F.col(text_column), shingle_words).alias("fingerprint")), "simhash")
    linked = connected_components(fingerprint_links(marked, max_bits))
    first = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    grouped = materialize(first.join(linked, first["fingerprint"] == linked["node"], "left")
                          .select("fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("group")), "simhash-groups")
    names = grouped.groupBy("group").agg(F.min("first_id").alias("component_id"))
    return marked.join(grouped.join(names, "group").select("fingerprint", "component_id"), "fingerprint") \
        .select("doc_id", "fingerprint", "component_id")


def keep_one_per_group(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                       shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The document with the smallest id of each group, one of them if several share it; columns are unchanged.

    Rows are told apart by a key of their own, so repeated rows, rows without an id and different texts
    under one id are handled like any others. A row without an id stays only if its group has no id.
    """
    rows = materialize(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), "numbered-documents")
    groups = near_duplicate_groups(rows.select("row", F.col("doc")[text_column].alias("text")), "row", "text", shingle_words, max_bits)
    doc_id = F.col("doc")[id_column]
    ranked = rows.select("row", F.struct(doc_id.isNull(), doc_id, "row").alias("rank"))
    kept = (groups.select(F.col("doc_id").alias("row"), "component_id").join(ranked, "row")
            .groupBy("component_id").agg(F.min("rank")["row"].alias("row")))
    return rows.join(kept, "row", "left_semi").select("doc.*")
