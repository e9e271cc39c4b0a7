"""Language identification on texts of languages made up for the tests."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from flakeline.llm import language_id as L

ENDINGS = {"aa": ["ish", "ous", "ily"], "bb": ["ción", "dad", "oso"], "cc": ["ость", "ние", "ый"]}
STEMS = {"aa": "brith clawn drend plosh", "bb": "torba quelo ñand mirra", "cc": "прав добр зелен мудр"}


def text(lang, rng, n):
    return " ".join(rng.choice(STEMS[lang].split()) + rng.choice(ENDINGS[lang]) * rng.randint(1, 2) for _ in range(n))


@pytest.fixture(scope="module")
def labelled():
    rng = random.Random(2)
    rows = [(text(lang, rng, rng.randint(3, 30)), lang, "clash") for lang in ENDINGS for _ in range(60)]
    return [*rows, *rows[:20], (None, "aa", None), ("loose words", None, None), ("", "bb", None)]


@pytest.fixture(scope="module")
def model(spark, labelled):
    return L.fit(spark.createDataFrame(labelled, "text string, lang string, entry string"))


def predict(spark, model, texts):
    df = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    found = L.identify(F.col("text"), spark.sparkContext.broadcast(model))
    return [tuple(r.found) for r in df.select("i", found.alias("found")).orderBy("i").collect()]


def test_shares_are_log_frequencies_of_distinct_texts(model, labelled):
    words = [w for t in {t for t, lang, _ in labelled if lang == "bb" and t} for w in t.split()]
    for word in set(words):
        share = model.shares[model.words[word], model.languages.index("bb")]
        assert math.isclose(share, math.log10(words.count(word) / len(words)))


def test_unseen_texts_and_unseen_words(spark, model):
    rng = random.Random(9)
    texts = [(lang, text(lang, rng, 4)) for lang in ENDINGS for _ in range(50)]
    texts += [("aa", "Zzplishous"), ("bb", "ÑANDACIÓN"), ("cc", "Щедрость")]
    got = predict(spark, model, [t for _, t in texts])
    assert [lang for lang, _ in got] == [lang for lang, _ in texts]
    assert all(1 / 3 < score <= 1 for _, score in got)


def test_unknown_word_takes_its_longest_known_grams(model):
    known = [g for g in L.grams("clawnxx", 5) if g in model.grams]
    assert known and (model.unknown_word("clawnxx") == model.shares[[model.grams[g] for g in known]].mean(axis=0)).all()


def test_texts_without_a_language(spark, model):
    assert predict(spark, model, [None, "", " 12, 34 ² \n"]) == [("und", 0.0)] * 3
    nothing = L.fit(spark.createDataFrame([], "text string, lang string"))
    assert predict(spark, nothing, ["brithish", None]) == [("und", 0.0)] * 2


def test_long_texts_are_judged_whole(spark, model, monkeypatch):
    rng = random.Random(4)
    mixed = text("aa", rng, 200) + " " + text("bb", rng, 900)
    whole = L.count_words(mixed)
    monkeypatch.setattr(L, "_PIECE", 50)
    assert L.count_words(mixed) == whole
    assert predict(spark, model, [mixed, text("cc", rng, 200_000)]) == [("bb", 1.0), ("cc", 1.0)]


def test_vocabulary_is_bounded(spark, labelled):
    small = L.fit(spark.createDataFrame(labelled, "text string, lang string, entry string"), max_words=7, max_grams=30)
    assert len(small.words) <= 7 and len(small.grams) <= 30 and len(small.languages) == 3
