"""Importance resampling against a plain Python version, on texts made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib

import pytest

from flakeline.llm import importance_resampling as R

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, score string, id int"


def features(text, longest):
    words = WORD.findall((text or "").encode().translate(bytes(R.FOLD)))
    return words, [b" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def expected(docs, target, longest, buckets, percent, least):
    def count(texts):
        counts = [0] * buckets
        for text in texts:
            for f in features(text, longest)[1]:
                counts[zlib.crc32(f) % buckets] += 1
        return counts

    s, t = count(d[1] for d in docs), count(target)
    gain = [math.floor(1000 * math.log((t[b] + 1) * (sum(s) + buckets) / ((s[b] + 1) * (sum(t) + buckets)))) for b in range(buckets)]
    rows = []
    for doc_id, text, *_ in docs:
        words, found = features(text, longest)
        h = int(hashlib.sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[zlib.crc32(f) % buckets] for f in found)
        rows.append([doc_id, len(words), len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32))), None])
    able = sorted((r for r in rows if r[1] >= least), key=lambda r: (-r[4], -2 ** 62 if r[0] is None else r[0]))
    for rank, row in enumerate(able[:percent * len(able) // 100], 1):
        row[5] = rank
    return sorted((tuple(r) for r in rows), key=str)


@pytest.fixture(scope="module")
def docs():
    rng = random.Random(3)
    vocabulary = [f"{a}{b}" for a in ("ri", "Stö", "no", "ka", "7", "x" * 70) for b in ("ver", "ne", "RTH", "é", "1")]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(0, 60))) for _ in range(120)]
    texts += [None, "", " .,;\n", "w" * 3000, "a-b_c  d\te" * 2000, *texts[:5] * 3]
    rows = [(i, t, "clash", 1) for i, t in enumerate(texts)]
    return [*rows, rows[7], rows[7], (None, texts[9], None, None)]


@pytest.mark.parametrize("longest,buckets,percent,least", [(1, 10_000, 10, 20), (3, 50, 60, 1), (2, 1, 100, 0)])
def test_resampling_matches_plain_python(spark, docs, longest, buckets, percent, least):
    target = ["river stone NORTH", None, "kané 71 river", ""]
    got = R.resample(spark.createDataFrame(docs, SCHEMA), spark.createDataFrame([(t,) for t in target], "text string"),
                     longest=longest, buckets=buckets, percent=percent, least_words=least)
    rows = sorted((tuple(r) for r in got.select("id", "n_words", "n_features", "weight", "score", "rank").collect()), key=str)
    assert rows == expected(docs, target, longest, buckets, percent, least)


def test_equal_rows_at_the_border_fill_the_draw(spark):
    docs = spark.createDataFrame([(4, "one two three", "", 0)] * 10, SCHEMA)
    ranks = [r["rank"] for r in R.resample(docs, docs.limit(0), percent=35, least_words=1).collect()]
    assert sorted(r for r in ranks if r) == [1, 2, 3] and len(ranks) == 10


def test_empty_corpus(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert R.resample(empty, empty).collect() == []
