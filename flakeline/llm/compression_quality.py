"""Text quality from compression: does a text look more like good text or like bad text?

Two zstandard dictionaries are filled with labelled good and bad text. A text is compressed with
each, in blocks, since a dictionary only helps near the start of what is compressed. The difference of
the two total sizes, divided by the text's own length, is small or negative for text that the bad
dictionary explains. A logistic curve fitted on other labelled texts turns that
difference, and how well the text compresses at all, into the probability of a good label.

Null and empty texts have a difference of zero and get the curve's value there. Without texts of both
labels there is nothing to tell apart: every score is then 1, 0 or one half.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flakeline.llm.samples import hashed_sample
from flakeline.llm.text_arrays import text_blocks

#: Labelled texts of each kind that are read for fitting, about, and the bytes of each dictionary.
FIT_TEXTS = 3000
DICTIONARY_BYTES = 1 << 17
LEVEL = 1
#: Bytes that are compressed with a dictionary at a time.
BLOCK = 1 << 14


def _sizes(text: bytes, compressors: list[zstandard.ZstdCompressor]) -> list[float]:
    n = max(len(text), 1)
    with_good, with_bad, alone = compressors
    blocks = [text[i:i + BLOCK] for i in range(0, n, BLOCK)]
    good, bad = (sum(len(c.compress(b)) for b in blocks) for c in (with_good, with_bad))
    plain = len(alone.compress(text))
    return [1.0, (bad - good) / n, plain / n, (bad - good) / max(plain, 1), float(np.log(n))]


@dataclass(frozen=True)
class CompressionClassifier:
    """A fitted classifier; small enough to travel with each task."""

    good: bytes
    bad: bytes
    weights: tuple[float, ...]

    def compressors(self) -> list[zstandard.ZstdCompressor]:
        out = []
        for content in (self.good, self.bad, b""):
            extra = {}
            if content:
                extra["dict_data"] = zstandard.ZstdCompressionDict(content)
                extra["dict_data"].precompute_compress(level=LEVEL)
            out.append(zstandard.ZstdCompressor(level=LEVEL, write_content_size=False, **extra))
        return out

    def score(self, text: Column) -> Column:
        """The probability of a good label for each whole text."""

        def scores(texts: pa.Array) -> pa.Array:
            compressors = self.compressors()
            rows = [_sizes(data[a:b].tobytes(), compressors)
                    for data, offsets in text_blocks(texts) for a, b in zip(offsets[:-1], offsets[1:])]
            return pa.array(_sigmoid(np.array(rows).reshape(-1, len(self.weights)) @ np.array(self.weights)))

        return F.arrow_udf(scores, "double")(text)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1e-3) -> np.ndarray:
    """Newton's method; the small penalty keeps separable data finite."""
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = _sigmoid(x @ w)
        gradient = x.T @ (p - y) + penalty * w
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty * np.eye(len(w)), gradient)
        w -= step
        if np.abs(step).max() < 1e-8:
            break
    return w


def _dictionary(texts: list[bytes]) -> bytes:
    """The passages of the texts that help compression most; all of a few short texts."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, texts).as_bytes()
    except zstandard.ZstdError:  # too little text to choose from
        return b"\n".join(texts)


def fit(labelled: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "label",
        texts: int = FIT_TEXTS) -> CompressionClassifier:
    """Fit on about ``texts`` rows of each label (0 or 1)."""
    rows = {}
    for label in (1, 0):
        kind = labelled.where(F.col(label_column) == label).select(F.col(id_column).alias("i"), F.col(text_column).alias("t"))
        picked = hashed_sample(kind.where("t != ''"), texts, "i", "t").orderBy("i", "t")
        rows[label] = ([r["t"].encode() for r in picked.collect()], kind.count())
    (good, n_good), (bad, n_bad) = rows[1], rows[0]
    if not good or not bad:
        known = 30.0 if good else -30.0 if bad else 0.0
        return CompressionClassifier(b"", b"", (known, 0.0, 0.0, 0.0, 0.0))
    halves = _dictionary(good[::2]), _dictionary(bad[::2])
    compressors = CompressionClassifier(*halves, ()).compressors()
    held = good[1::2] or good, bad[1::2] or bad
    x = np.array([_sizes(t, compressors) for t in [*held[0], *held[1]]])
    y = np.array([1.0] * len(held[0]) + [0.0] * len(held[1]))
    weights = _fit_logistic(x, y)
    # The sample holds other shares of the labels than the table does.
    weights[0] += np.log(n_good / n_bad) - np.log(len(held[0]) / len(held[1]))
    return CompressionClassifier(*halves, tuple(weights.tolist()))
