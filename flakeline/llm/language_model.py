"""Language-model scores: prediction by partial matching over bytes, and a word-frequency baseline.

The model counts every string of up to ``ORDER`` bytes and the byte that follows. A byte's probability
mixes its share among the bytes that followed the longest context with its probability after the next
shorter context; that one weighs more, the more different bytes followed (Witten-Bell smoothing).

The baseline scores each word by its smoothed frequency in the training texts. Words are gathered within
batches of texts, so counts travel once per batch and distinct word instead of once per occurrence. The
model's byte strings travel in the same way, and no count is left out at any corpus size.

Null and empty texts score 0 under the model and one end token under the baseline. Rows without an id are
never trained on. Repeated rows are scored, and counted, each time. An empty table gives no rows.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flakeline.llm.text_arrays import FOLD, NOT_SPACE, SpanIds, per_text, runs, text_blocks
from flakeline.session import discard, materialize

ORDER = 4
SMOOTHING = 0.1
_END = np.uint64(1)
_SPREAD = np.uint64(0x9E3779B97F4A7C15)
_BATCH_BYTES = 10 << 20  # of text whose words and byte strings are gathered together

_BATCH = ("batch long, doc_id array<long>, held_out array<boolean>, text array<string>, "
          "words array<long>, word_uses array<long>, grams array<long>, gram_uses array<long>")
# Given, not inferred: a batch may hold nothing but null texts.
_BATCH_TYPES = pa.schema([("batch", pa.int64()), ("doc_id", pa.list_(pa.int64())), ("held_out", pa.list_(pa.bool_())), ("text", pa.list_(pa.string())),
                          *[(name, pa.list_(pa.int64())) for name in ("words", "word_uses", "grams", "gram_uses")]])
_SCORES = ("doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def _grams(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Each byte with the ``ORDER`` bytes before it as one number; zeros before a text's start."""
    grams = data.astype(np.int64)
    starts = offsets[:-1][np.diff(offsets) > 0]
    for back in range(1, ORDER + 1):
        earlier = np.zeros(len(data), np.int64)
        earlier[back:] = data[:-back]
        for near in range(back):
            at = starts + near
            earlier[at[at < len(data)]] = 0
        grams |= earlier << 8 * back
    return grams


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Identifiers of all words, an end token after each text's, and the number of them per text."""
    folded = FOLD[data]
    starts, ends = runs(NOT_SPACE[folded], offsets)
    first = np.searchsorted(starts, offsets)
    return np.insert(SpanIds(folded)(starts, ends), first[1:], _END).view(np.int64), np.diff(first) + 1


def _tally(keys: np.ndarray, uses: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    keys, place = np.unique(keys, return_inverse=True)
    return keys, np.bincount(place, uses, len(keys)).astype(np.int64)


def _tally_grams(grams: np.ndarray, trained: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct grams and how often each occurs in training; the mark travels in the lowest bit, so that one plain sort does."""
    marked = np.sort(grams << 1 | trained)
    first = np.flatnonzero(np.diff(marked >> 1, prepend=-1))
    return marked[first] >> 1, np.add.reduceat(marked & 1, first) if len(first) else marked


def _finder(keys: np.ndarray, values: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """A function that gives the value of each wanted key, all of which are among ``keys``.

    A table of hashes finds most of them at once; keys that share a place in it are searched for.
    """
    order = np.argsort(keys)
    keys, values = keys[order], values[order]
    shift = np.uint64(60 - len(keys).bit_length())  # eight to sixteen places a key

    def places(wanted: np.ndarray) -> np.ndarray:
        return wanted.view(np.uint64) * _SPREAD >> shift

    table = np.zeros(1 << 64 - int(shift), np.int32)
    table[places(keys)] = np.arange(len(keys), dtype=np.int32)

    def find(wanted: np.ndarray) -> np.ndarray:
        if not len(wanted):
            return values[:0]
        at = table[places(wanted)]
        others = np.flatnonzero(keys[at] != wanted)
        at[others] = np.searchsorted(keys, wanted[others])
        return values[at]

    return find


def _gather(batch: pa.RecordBatch) -> dict:
    """One batch of texts (doc_id, text, held_out) with its distinct words and grams and their uses in training."""
    nothing = np.zeros(0, np.int64)
    words, grams, done = (nothing, nothing), (nothing, nothing), 0
    trained = ~batch.column(2).to_numpy(zero_copy_only=False).astype(bool)
    for data, offsets in text_blocks(batch.column(1)):
        own = trained[done:done + len(offsets) - 1]
        done += len(own)
        ids, n_tokens = _words(data, offsets)
        words = _tally(np.concatenate([words[0], ids]), np.concatenate([words[1], np.repeat(own, n_tokens)]))
        found = _tally_grams(_grams(data, offsets), np.repeat(own, np.diff(offsets)))
        grams = _tally(np.concatenate([grams[0], found[0]]), np.concatenate([grams[1], found[1]]))
    return {"batch": uuid.uuid4().int >> 65, "doc_id": batch.column(0).to_pylist(), "held_out": batch.column(2).to_pylist(),
            "text": batch.column(1).to_pylist(), "words": words[0], "word_uses": words[1], "grams": grams[0], "gram_uses": grams[1]}


def gram_probabilities(counts: DataFrame) -> DataFrame:
    """The probability of each gram's last byte after the others, from the table (key, n) of all grams."""
    known = None
    for order in range(ORDER + 1):
        edges = counts.groupBy(F.col("key").bitwiseAND(F.lit((1 << 8 * (order + 1)) - 1)).alias("key")).agg(F.sum("n").alias("n"))
        context = Window.partitionBy(F.shiftright("key", 8))
        edges = edges.select("key", "n", F.sum("n").over(context).alias("all"), F.count_if(F.col("n") > 0).over(context).alias("different"))
        if known is None:
            edges = edges.withColumn("shorter", F.lit(1 / 256))
        else:
            suffix = known.select(F.col("key").alias("suffix"), F.col("p").alias("shorter"))
            edges = edges.join(suffix, F.col("key").bitwiseAND(F.lit((1 << 8 * order) - 1)) == F.col("suffix"))
        mixed = (F.col("n") + F.col("different") * F.col("shorter")) / (F.col("all") + F.col("different"))
        chances = edges.select("key", F.when(F.col("all") > 0, mixed).otherwise(F.col("shorter")).alias("p"))
        shorter, known = known, materialize(chances, "byte-probabilities")
        if shorter:
            discard(shorter)
    return known


def score_texts(docs: DataFrame, held_out: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Train on the rows where the SQL condition ``held_out`` is false, and score every row.

    Returns doc_id, held_out, n_tokens, n_known (tokens seen in training), train_tokens, base_score and
    score, both scores as log10 probabilities of the whole text.
    """
    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"),
                       F.coalesce(F.expr(held_out), F.lit(True)).alias("held_out"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = max(1, -(-batch.column(1).nbytes // _BATCH_BYTES))
            step = max(1, -(-batch.num_rows // parts))
            for first in range(0, batch.num_rows, step):
                yield pa.RecordBatch.from_pydict({k: [v] for k, v in _gather(batch.slice(first, step)).items()}, _BATCH_TYPES)

    texts = materialize(rows.mapInArrow(read, _BATCH), "gathered-texts", "zstd")

    def entries(keys: str, uses: str) -> DataFrame:
        return texts.select("batch", F.inline(F.arrays_zip(F.col(keys).alias("key"), F.col(uses).alias("uses"))).alias("key", "uses"))

    words, grams = entries("words", "word_uses"), entries("grams", "gram_uses")
    totals = materialize(words.groupBy("key").agg(F.sum("uses").alias("n")), "word-counts")
    n, distinct = totals.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    counts = materialize(grams.groupBy("key").agg(F.sum("uses").alias("n")), "byte-counts")
    chances = gram_probabilities(counts)
    # A word that only one batch trains on needs no count from elsewhere. The table is written before it is dealt by batch:
    # equal values lie together here and take little room, and the joins' shuffle files go.
    of_words = (words.join(totals, "key").where("n != uses")
                .select(F.col("batch").alias("of_batch"), F.lit(False).alias("gram"), "key", F.col("n").cast("double").alias("value")))
    of_grams = grams.join(chances, "key").select("batch", F.lit(True), "key", F.log10("p"))
    known = materialize(of_words.union(of_grams), "batch-values", "zstd")
    discard(totals, counts, chances)

    def score(key: tuple, own: pa.Table, found: pa.Table) -> pa.Table:
        is_gram, keys, values = (found[c].to_numpy() for c in ("gram", "key", "value"))

        blocks = [(*block, *_words(*block)) for block in text_blocks(own["text"].combine_chunks().flatten())]
        trained = ~own["held_out"].combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(bool)
        words, uses = _tally(np.concatenate([ids for *_, ids, _ in blocks]), np.repeat(trained, np.concatenate([n for *_, n in blocks])))
        uses[np.searchsorted(words, keys[~is_gram])] = values[~is_gram]
        uses_of, chance_of = _finder(words, uses), _finder(keys[is_gram], values[is_gram])
        lengths, n_known, base, scores = [], [], [], []
        for data, offsets, ids, n_tokens in blocks:
            uses, ends = uses_of(ids), np.concatenate([[0], np.cumsum(n_tokens)])
            lengths.append(n_tokens)
            n_known.append(per_text(uses > 0, ends))
            base.append(np.add.reduceat(np.log10((uses + SMOOTHING) / (n + SMOOTHING * (distinct + 1))), ends[:-1]))
            sums = np.concatenate([[0.0], np.cumsum(chance_of(_grams(data, offsets)))]) if len(data) else np.zeros(1)
            scores.append(np.diff(sums[offsets]))
        row, lengths = own.select(["doc_id", "held_out"]).to_pydict(), np.concatenate(lengths)
        return pa.table({
            "doc_id": pa.array(row["doc_id"][0], pa.int64()), "held_out": row["held_out"][0], "n_tokens": lengths,
            "n_known": np.concatenate(n_known), "train_tokens": pa.array([n] * len(lengths), pa.int64()),
            "base_score": np.concatenate(base), "score": np.concatenate(scores)})

    own = texts.select("batch", "doc_id", "held_out", "text")
    return own.groupBy("batch").cogroup(known.groupBy("of_batch")).applyInArrow(score, _SCORES)
