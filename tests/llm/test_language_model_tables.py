"""What the language model leaves on disk, and how it finds values by key."""

from __future__ import annotations

import numpy as np

from flakeline.llm import language_model
from flakeline.session import shared_dir
from flakeline.sources.files import folder_names


def test_only_the_tables_that_the_scores_are_read_from_stay(spark):
    folder = f"{shared_dir(spark)}/flakeline"
    before = set(folder_names(spark, folder))
    docs = spark.createDataFrame([(i, f"word{i % 3} and word{i}") for i in range(20)], "doc_id long, text string")
    scores = language_model.score_texts(docs, "doc_id % 5 = 0")
    left = {name.rpartition("-")[0] for name in set(folder_names(spark, folder)) - before}
    assert left == {"gathered-texts", "batch-values"} and scores.count() == 20


def test_words_are_counted_over_all_batches(spark, monkeypatch):
    monkeypatch.setattr(language_model, "_BATCH_BYTES", 1)
    docs = spark.createDataFrame([(0, "one two none"), (1, "one one two"), (2, "one three"), (3, None)], "doc_id long, text string").coalesce(1)
    found = {r.doc_id: r for r in language_model.score_texts(docs, "doc_id = 0").collect()}
    total, distinct = 8, 4  # one (3), two, three and the end of three texts

    def score(*uses: int) -> float:
        return sum(np.log10((n + 0.1) / (total + 0.1 * (distinct + 1))) for n in uses)

    expected = {0: score(3, 1, 0, 3), 1: score(3, 3, 1, 3), 2: score(3, 1, 3), 3: score(3)}
    assert {r.train_tokens for r in found.values()} == {total}
    assert all(abs(found[i].base_score - value) < 1e-9 for i, value in expected.items())
    assert [found[i].n_known for i in range(4)] == [3, 4, 3, 1]


def test_keys_that_share_a_hash_place_are_told_apart():
    keys = np.random.default_rng(5).permutation(np.arange(-50_000, 50_000, dtype=np.int64) * 977)
    find = language_model._finder(keys, keys * 2)
    assert (find(keys[::-1]) == keys[::-1] * 2).all() and len(find(keys[:0])) == 0
