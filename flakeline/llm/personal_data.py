"""Personal data in text: fixed patterns, plus spans that a linear-chain conditional random field finds.

The patterns (e-mail, IPv4, payment card, phone) are authoritative: their spans are always reported.
They give up where a match fails its check, for instance when a phone number runs straight into a card
number. The random field tags words by their shapes and their neighbours' shapes and adds the spans it
finds beside those of the patterns. It is trained from a small labelled table.

Only words with a digit or an ``@`` can carry a label, so the chain falls into independent runs of such
words; decoding just those runs gives the same best path as decoding whole texts.

Null and empty texts have no spans. Positions are code points, ends exclusive.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flakeline.llm.samples import hashed_sample

KINDS = ("email", "ip", "card", "phone")

#: Labelled texts that training reads, about.
FIT_TEXTS = 1000
_STEPS = 120
_TRAINING_WORDS = 12  # longer runs are trained on in parts
_LABELS = 1 + 2 * len(KINDS)  # outside; for each kind: begins, continues

_MAIL_HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_MAIL_CHARACTERS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

#: Words with a digit or "@", and those that follow one another without another word between them.
_RUN = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+(?:\s++[^\s0-9@]*+[0-9@]\S*+)*+")
_WORD = re.compile(r"\S+")

Span = tuple[str, int, int]


def passes_luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(int(d) for d in digits[-1::-2])) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    free = 0
    for host in _MAIL_HOST.finditer(text):
        start = host.start()
        while start > free and text[start - 1] in _MAIL_CHARACTERS:
            start -= 1
        if start < host.start():
            free = host.end()
            yield "email", start, free


def pattern_spans(text: str) -> list[Span]:
    """The spans of the fixed patterns, by kind and start."""
    found = list(_emails(text)) if "@" in text else []
    for m in _IP.finditer(text):
        if all(len(p) < 4 and int(p) < 256 or int(p.lstrip("0")[:4] or 0) < 256 for p in m[0].split(".")):
            found.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and passes_luhn(digits):
            found.append(("card", *m.span()))
    if "+" in text:
        found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= sum(c.isdigit() for c in m[0]) <= 15]
    return found


def _shape(word: str) -> str:
    """Letters as a, digits as their count, other characters as they are."""
    out = re.sub(r"[^\W\d_]+", "a", word.rstrip(".,;:!?"))
    return re.sub(r"[0-9]+", lambda m: f"<{min(len(m[0]), 20)}>", out)[:40]


def _features(words: list[str]) -> list[tuple[str, ...]]:
    shapes = ["", *map(_shape, words), ""]
    loose = [re.sub(r"<[0-9]+>", "9", s) for s in shapes]
    return [("s" + shapes[i], "l" + loose[i], "p" + shapes[i - 1], "n" + shapes[i + 1], "f" + loose[i][:1],
             f"d{min(sum(c.isdigit() for c in words[i - 1]), 20)}") for i in range(1, len(shapes) - 1)]


def _runs(text: str) -> Iterator[tuple[list[str], list[tuple[int, int]]]]:
    for run in _RUN.finditer(text):
        places = [m.span() for m in _WORD.finditer(text, *run.span())]
        yield [text[a:b] for a, b in places], places


def _labels(places: list[tuple[int, int]], spans: list[Span]) -> list[int]:
    labels = [0] * len(places)
    for kind, start, end in spans:
        inside = [i for i, (a, b) in enumerate(places) if a < end and b > start]
        for n, i in enumerate(inside):
            labels[i] = 1 + 2 * KINDS.index(kind) + (n > 0)
    return labels


def _batches(lengths: np.ndarray) -> Iterator[np.ndarray]:
    """Runs of like length together, so that padding stays below half of a batch."""
    order = np.argsort(lengths, kind="stable")
    size = np.ceil(np.log2(np.maximum(lengths[order], 1)))
    for part in np.split(order, np.flatnonzero(np.diff(size)) + 1):
        yield from np.array_split(part, max(1, int(len(part) * lengths[part].max() / 1e6)))


@dataclass(frozen=True)
class ShapeTagger:
    """A trained random field: weights by feature and label, and by pair of labels."""

    features: dict[str, int]
    emission: np.ndarray
    transition: np.ndarray

    def _scores(self, runs: list[list[str]], which: np.ndarray) -> np.ndarray:
        longest = max(len(runs[i]) for i in which)
        ids = np.full((len(which), longest, 6), len(self.features))
        for row, i in enumerate(which):
            ids[row, :len(runs[i])] = [[self.features.get(f, len(self.features)) for f in fs] for fs in _features(runs[i])]
        return self.emission[ids].sum(axis=2)

    def decode(self, runs: list[list[str]]) -> list[list[int]]:
        """The best labels of each run of words, by Viterbi over batches."""
        out: list[list[int]] = [[] for _ in runs]
        lengths = np.array([len(r) for r in runs])
        for which in _batches(lengths) if runs else ():
            scores = self._scores(runs, which)
            n, steps, _ = scores.shape
            best, back = scores[:, 0] + self.transition[0], np.zeros(scores.shape, np.int64)
            ends = [best]
            for t in range(1, steps):
                paths = best[:, :, None] + self.transition
                back[:, t] = paths.argmax(axis=1)
                best = paths.max(axis=1) + scores[:, t]
                ends.append(best)
            labels = np.zeros((n, steps), np.int64)
            last = lengths[which] - 1
            final = np.stack(ends, axis=1)[np.arange(n), last].argmax(axis=1)
            for t in range(steps - 1, -1, -1):
                after = back[np.arange(n), t + 1, labels[:, t + 1]] if t + 1 < steps else final
                labels[:, t] = np.where(t == last, final, after)
            for row, i in enumerate(which):
                out[i] = labels[row, :lengths[i]].tolist()
        return out


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis=axis))


def _gradient(scores: np.ndarray, transition: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expected labels and label pairs under the model, by the forward-backward algorithm."""
    n, steps, labels = scores.shape
    forward, backward = np.zeros_like(scores), np.zeros_like(scores)
    forward[:, 0] = scores[:, 0] + transition[0]
    for t in range(1, steps):
        forward[:, t] = _log_sum(forward[:, t - 1][:, :, None] + transition, 1) + scores[:, t]
    for t in range(steps - 2, -1, -1):
        onward = _log_sum(transition[None] + (scores[:, t + 1] + backward[:, t + 1])[:, None, :], 2)
        backward[:, t] = np.where(inside[:, t + 1, None], onward, 0)
    total = _log_sum(forward[:, 0] + backward[:, 0], 1)
    single = np.exp(forward + backward - total[:, None, None]) * inside[:, :, None]
    pairs = np.zeros_like(transition)
    pairs[0] += single[:, 0].sum(axis=0)
    for t in range(1, steps):
        joint = forward[:, t - 1][:, :, None] + transition + (scores[:, t] + backward[:, t])[:, None, :]
        pairs += (np.exp(joint - total[:, None, None]) * inside[:, t, None, None]).sum(axis=0)
    return single, pairs


def train(labelled: list[tuple[str, list[Span]]], penalty: float = 1e-3) -> ShapeTagger:
    """Fit the weights by maximum likelihood on texts with their known spans."""
    runs, labels = [], []
    for text, spans in labelled:
        for words, places in _runs(text):
            for i in range(0, len(words), _TRAINING_WORDS):
                runs.append(words[i:i + _TRAINING_WORDS])
                labels.append(_labels(places[i:i + _TRAINING_WORDS], spans))
    names = sorted({f for r in runs for fs in _features(r) for f in fs})
    tagger = ShapeTagger({f: i for i, f in enumerate(names)}, np.zeros((len(names) + 1, _LABELS)), np.zeros((_LABELS, _LABELS)))
    if not runs:
        return tagger
    longest = max(map(len, runs))
    ids = np.full((len(runs), longest, 6), len(names))
    known, inside = np.zeros((len(runs), longest, _LABELS)), np.zeros((len(runs), longest), bool)
    observed = np.zeros((_LABELS, _LABELS))
    for i, (run, own) in enumerate(zip(runs, labels)):
        ids[i, :len(run)] = [[tagger.features[f] for f in fs] for fs in _features(run)]
        known[i, np.arange(len(run)), own] = 1
        inside[i, :len(run)] = True
        np.add.at(observed, ([0, *own[:-1]], own), 1)
    weights = [tagger.emission, tagger.transition]
    squares = [np.full_like(w, 1e-8) for w in weights]
    for _ in range(_STEPS):
        expected, pairs = _gradient(weights[0][ids].sum(axis=2), weights[1], inside)
        emission = np.zeros_like(weights[0])
        np.add.at(emission, ids[inside], (known - expected)[inside][:, None, :])
        for weight, square, slope in zip(weights, squares, (emission, observed - pairs)):
            slope = slope - penalty * weight
            square += slope ** 2
            weight += 0.5 * slope / np.sqrt(square)
        weights[0][-1] = 0
    return tagger


def _added_spans(text: str, known: list[Span], runs: list, labels: list[list[int]]) -> list[Span]:
    """The tagger's spans that touch no known span, without punctuation at their ends."""
    added = []
    for (_, places), own in zip(runs, labels):
        i = 0
        while i < len(own):
            first, label = i, own[i]
            i += 1
            if not label:
                continue
            kind = (label - 1) // 2
            while i < len(own) and own[i] == 2 * kind + 2:
                i += 1
            start, end = places[first][0], places[i - 1][1]
            end = start + len(text[start:end].rstrip(".,;:!?"))
            if end > start and all(end <= a or start >= b for _, a, b in known):
                added.append((KINDS[kind], start, end))
    return added


def _written(spans: list[Span]) -> str:
    return ",".join(f"{k}:{a}:{b}" for k, a, b in sorted(spans, key=lambda s: (KINDS.index(s[0]), *s[1:])))


def find_personal_data(text: Column, tagger: ShapeTagger) -> Column:
    """A struct of two texts, ``patterns`` and ``all``: spans as kind:start:end, joined by commas."""

    def find(texts: pa.Array) -> pa.Array:
        known, everything = [], []
        for i in range(0, len(texts), 500):
            part = [t or "" for t in texts[i:i + 500].to_pylist()]
            spans = [pattern_spans(t) for t in part]
            runs = [list(_runs(t)) for t in part]
            labels = iter(tagger.decode([words for own in runs for words, _ in own]))
            for t, base, own in zip(part, spans, runs):
                added = _added_spans(t, base, own, [next(labels) for _ in own])
                known.append(_written(base))
                everything.append(_written(base + added))
        return pa.StructArray.from_arrays([pa.array(known, pa.string()), pa.array(everything, pa.string())], names=["patterns", "all"])

    return F.arrow_udf(find, "struct<patterns:string,all:string>")(text)


def train_from_patterns(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", texts: int = FIT_TEXTS) -> ShapeTagger:
    """Train on about ``texts`` of the texts that hold a digit, labelled by the patterns."""
    numbers = docs.select(F.col(id_column).alias("i"), F.col(text_column).alias("t")).where(F.col("t").rlike("[0-9@]"))
    sample = hashed_sample(numbers, texts, "i", "t").collect()
    return train([(r["t"], pattern_spans(r["t"])) for r in sample])
