"""Language of a text, word by word, with character n-grams for words that no language knows.

A model holds, for every language, the share (as log10) of each word among the language's words, and
of each character n-gram among its n-grams of that length. A text's word counts by its shares. A word
that is unknown in all languages counts by its n-grams, from the longest length down to the first one
at which any is known; the mean over those stands for the word. What one language lacks but another
knows gets the same low share everywhere. The language with the largest sum wins, ties go to the first
in code-point order, and the score is its probability against the other languages.

Models are fitted on about ``TEXTS_PER_LANGUAGE`` texts of each language, chosen by a hash of the text,
each different text once. They keep at most the ``WORDS`` and ``GRAMS`` most frequent entries, so that their
size does not grow with the corpus. Rarer words count by their n-grams.

Upper and lower case are the same. A null text and one without letters have no language
(``UNDETERMINED``, score 0); so has every text if nothing was labelled. Rows without a language are not
learned from. Long texts are read in pieces, so they cost memory only for their distinct words.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flakeline.session import materialize

UNDETERMINED = "und"
TEXTS_PER_LANGUAGE = 5_000
WORDS = 100_000
GRAMS = 100_000
LONGEST_GRAM = 5

_WORD = regex.compile(r"\p{L}[\p{L}\p{M}]*")
_BREAK = regex.compile(r"[^\p{L}\p{M}]")
_PIECE = 1 << 20
_STEPS = 1 << 40


def count_words(text: str) -> Counter[str]:
    """The lower-cased words of a text with their numbers."""
    counts: Counter[str] = Counter()
    start = 0
    while start < len(text):
        gap = _BREAK.search(text, start + _PIECE)
        end = gap.start() if gap else len(text)
        counts.update(_WORD.findall(text[start:end].lower()))
        start = end
    return counts


def grams(word: str, size: int) -> list[str]:
    """The n-grams of a word; those longer than one character also cover its two borders."""
    padded = f" {word} " if size > 1 else word
    return [padded[i:i + size] for i in range(len(padded) - size + 1)]


@dataclass
class LanguageModel:
    """Log shares: one row of ``shares`` for each known word or n-gram, one column for each language."""

    languages: list[str]
    words: dict[str, int]
    grams: dict[str, int]
    shares: np.ndarray

    def unknown_word(self, word: str) -> np.ndarray:
        for size in range(LONGEST_GRAM, 0, -1):
            known = [self.grams[g] for g in grams(word, size) if g in self.grams]
            if known:
                return self.shares[known].mean(axis=0)
        return np.zeros(len(self.languages))

    def texts(self, texts: pa.Array) -> pa.Array:
        """The language and score of each text."""
        unknown = lru_cache(1 << 16)(self.unknown_word)
        found, scores = [], []
        for text in texts:
            counts = count_words(text.as_py() or "")
            if not counts or not self.languages:
                found.append(UNDETERMINED)
                scores.append(0.0)
                continue
            rows = {self.words[w]: n for w, n in counts.items() if w in self.words}
            sums = np.fromiter(rows.values(), float, len(rows)) @ self.shares[list(rows)]
            for word, n in counts.items():
                if word not in self.words:
                    sums = sums + n * unknown(word)
            best = int(np.argmax(sums))
            found.append(self.languages[best])
            scores.append(float(1 / np.power(10.0, sums - sums[best]).sum()))
        return pa.StructArray.from_arrays([pa.array(found, pa.string()), pa.array(scores, pa.float64())], names=["lang", "score"])


def _tables(batches: Iterator[pa.RecordBatch], count) -> Iterator[pa.RecordBatch]:
    """Rows (lang, size, entry, n) from ``count``, which adds a batch's entries to a counter."""
    for batch in batches:
        found: Counter[tuple[str, int, str]] = Counter()
        count(batch, found)
        lang, size, entry = zip(*found) if found else ((), (), ())
        yield pa.RecordBatch.from_arrays(
            [pa.array(lang, pa.string()), pa.array(size, pa.int32()), pa.array(entry, pa.string()), pa.array(found.values(), pa.int64())],
            names=["lang", "size", "entry", "n"])


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def count(batch: pa.RecordBatch, found: Counter) -> None:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
            for word, n in count_words(text.as_py()).items():
                found[lang, 0, word] += n

    return _tables(batches, count)


def _gram_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def count(batch: pa.RecordBatch, found: Counter) -> None:
        for lang, word, n in zip(*(batch.column(c).to_pylist() for c in ("lang", "entry", "n"))):
            for size in range(1, LONGEST_GRAM + 1):
                for gram in grams(word, size):
                    found[lang, size, gram] += n

    return _tables(batches, count)


def _sample(labelled: DataFrame, per_language: int) -> DataFrame:
    """About ``per_language`` texts of each language or fewer, every different text once."""
    sizes = materialize(labelled.groupBy("lang").count(), "language-sizes")
    chosen = F.pmod(F.xxhash64("text"), F.lit(_STEPS)) < F.lit(per_language) / F.col("count") * _STEPS
    return labelled.join(sizes, "lang").where(chosen).select("lang", "text").distinct()


def fit(labelled: DataFrame, per_language: int = TEXTS_PER_LANGUAGE, max_words: int = WORDS, max_grams: int = GRAMS) -> LanguageModel:
    """Learn from the columns ``text`` and ``lang``; other columns are ignored."""
    labelled = labelled.select("lang", "text").where("lang is not null and text is not null")
    schema = "lang string, size int, entry string, n long"
    total = ["lang", "size", "entry"]
    words = materialize(_sample(labelled, per_language).mapInArrow(_word_counts, schema)
                        .groupBy(*total).agg(F.sum("n").alias("n")), "language-words")
    entries = materialize(words.unionByName(words.mapInArrow(_gram_counts, schema).groupBy(*total).agg(F.sum("n").alias("n"))),
                          "language-entries")
    sums = materialize(entries.groupBy("lang", "size").agg(F.sum("n").alias("all")), "language-totals")
    shares = entries.join(sums, ["lang", "size"]).select(*total, F.log10(F.col("n") / F.col("all")).alias("share"))
    known = [_most_frequent(shares.where(part), most) for part, most in (("size = 0", max_words), ("size > 0", max_grams))]

    languages = sorted({lang for part in known for lang, _, _ in part})
    column = {lang: i for i, lang in enumerate(languages)}
    places: list[dict[str, int]] = [{}, {}]
    start = 0
    for place, part in zip(places, known):
        for _, entry, _ in part:
            place.setdefault(entry, start + len(place))
        start += len(place)
    lowest = min((share for part in known for _, _, share in part), default=0.0)
    table = np.full((start, len(languages)), lowest - 1)
    for place, part in zip(places, known):
        for lang, entry, share in part:
            table[place[entry], column[lang]] = share
    return LanguageModel(languages, *places, table)


def _most_frequent(shares: DataFrame, most: int) -> list[tuple[str, str, float]]:
    """The entries with the largest shares, down to the last hundredth that leaves no more than ``most``."""
    level = F.floor(-100 * F.col("share"))
    deepest, total = -1, 0
    for row in sorted(shares.groupBy(level.alias("level")).count().collect()):
        total += row["count"]
        if total > most:
            break
        deepest = row["level"]
    table = shares.where(level <= deepest).select("lang", "entry", "share").toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def identify(text: Column, model: Broadcast[LanguageModel]) -> Column:
    """The language of each text as a struct of ``lang`` and ``score`` (0 to 1)."""

    def predict(texts: pa.Array) -> pa.Array:
        return model.value.texts(texts)

    return F.arrow_udf(predict, "struct<lang:string,score:double>")(text)
