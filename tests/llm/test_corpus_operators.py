"""Corpus operators against plain Python versions, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from flakeline.llm import (
    components, compression_quality, decontamination, exact_substrings, language_model, line_dedup,
    mixing, personal_data, quality_rules, simhash, warc,
)

WORDS = "river stone cloud Über café market signal paper north quiet engine 42 lamp".split()
SCHEMA = "doc_id long, text string, source string, key string, n_words int"


def prose(rng, n):
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "s", "ing", "er"]) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(7)
    passage, line = prose(rng, 90), prose(rng, 30)
    texts = [prose(rng, rng.randint(5, 200)) for _ in range(25)]
    texts += [None, "", " \n\t", "a" * 1500, prose(rng, 4000), passage, passage, prose(rng, 9) + " " + passage + " end",
              line + "\n" + prose(rng, 20), line + " more\n" + prose(rng, 25), texts[0], texts[0] + " x"]
    out = [(i, t, f"s{i % 4}" if i % 7 else None, "clash", 1) for i, t in enumerate(texts)]
    return out + [out[3], out[3], (None, "no id " + passage, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def found(df, *columns):
    return sorted((tuple(r[c] for c in columns) for r in df.collect()), key=str)


def test_repeated_passages_match_all_substrings(docs, rows, empty):
    texts = [(i, (t or "").encode()) for i, t, *_ in rows]
    seen = Counter(t[i:i + 400] for _, t in texts for i in range(len(t) - 399))
    expected = []
    for doc_id, t in texts:
        gone = bytearray(len(t))
        for i in range(len(t) - 399):
            if seen[t[i:i + 400]] > 1:
                gone[i:i + 400] = b"\1" * 400
        kept = bytes(b for b, g in zip(t, gone) if not g)
        expected.append((doc_id, len(t), sum(gone), len(re.findall(b"\1+", gone)), hashlib.sha256(kept).hexdigest()))
    report = exact_substrings.removal_report(docs)
    assert found(report, "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256") == sorted(expected, key=str)
    assert exact_substrings.removal_report(empty).count() == 0


def test_similar_lines_keep_their_first_place(docs, rows, empty):
    report = {r.doc_id: r for r in line_dedup.line_report(docs).collect()}
    assert report[33].n_dropped == 0 and report[34].dropped == [0]
    assert report[6].n_dropped == 0
    assert report[31].dropped == [0]  # the passage came with a smaller id, or without one
    kept = line_dedup.drop_repeated_lines(docs)
    assert kept.columns == docs.columns
    assert kept.where("doc_id = 34").first().text == rows[34][1].split("\n")[1]
    assert line_dedup.line_report(empty).count() == 0


def test_lines_without_spaces_and_short_lines_are_compared(spark):
    rng = random.Random(11)
    unspaced = "".join(chr(rng.randrange(0x4E00, 0x9FA0)) for _ in range(120))
    short = [[" ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(10))] for _ in range(20)]
    pairs = [(unspaced, "x" + unspaced), ("abc", "abd")] + [(t, t[:30] + "#" + t[31:]) for (t,) in short]
    texts = [(2 * i + j, t) for i, pair in enumerate(pairs) for j, t in enumerate(pair)]
    report = line_dedup.line_report(spark.createDataFrame(texts, "doc_id long, text string"))
    assert found(report.where("n_dropped > 0"), "doc_id") == sorted([(2 * i + 1,) for i in range(len(pairs)) if i != 1], key=str)


def test_pairs_at_exactly_the_similarity_are_not_ruled_out(spark):
    # 28 shingles that all occur in a line of 35.
    line = "".join(chr(0x4E00 + i) for i in range(39))
    lines = spark.createDataFrame([(1, line[:32], 28), (2, line, 35)], "hash long, line string, size int")
    sketched = line_dedup._sketched(lines)
    pairs = sketched.alias("x").join(sketched.alias("y"), (F.col("x.hash") < F.col("y.hash")) & line_dedup._may_be_similar("x", "y"))
    assert pairs.count() == 1


def test_patterns_and_added_spans(docs, empty):
    text = "Mail ann.b@mail.example.com, call +1 (555) 010-9999; host 10.0.0.256 or 10.0.0.25. Card 4111 1111 1111 1111."
    spans = personal_data.pattern_spans(text)
    assert [(k, text[a:b]) for k, a, b in spans] == [
        ("email", "ann.b@mail.example.com"), ("ip", "10.0.0.25"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999")]
    numbers = [f"call +1 (555) 010-{i:04d} now" for i in range(1000, 1060)]
    tagger = personal_data.train([(t, personal_data.pattern_spans(t)) for t in numbers])
    assert tagger.decode([["+1", "(555)", "010-7777"]]) == [[7, 8, 8]]
    for table in (docs, empty):
        assert table.select(personal_data.find_personal_data(table.text, tagger)).count() == table.count()


def test_benchmark_words_match_all_windows(spark, docs, rows, empty):
    passage = rows[30][1].split()
    items = [(1, " ".join(passage[5:40])), (2, "lamp, LAMP stone"), (3, None), (4, ""), (5, "of no use at all here")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")

    def words(t):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))

    windows = {}
    for i, t in items:
        w = words(t)
        for k in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[k:k + 10]), set()).add(str(i))
    expected = []
    for doc_id, t, *_ in rows:
        w, hit, ids = words(t), set(), set()
        for window, names in windows.items():
            for k in range(len(w) - len(window) + 1):
                if tuple(w[k:k + len(window)]) == window:
                    hit.update(range(k, k + len(window)))
                    ids |= names
        expected.append((doc_id, len(w), len(hit), sorted(ids)))
    leaks = decontamination.find_leaks(docs, benchmark).select("doc.doc_id", "leak.*")
    assert found(leaks, "doc_id", "n_words", "n_hit", "items") == sorted(expected, key=str)
    assert decontamination.drop_contaminated(docs, benchmark).columns == docs.columns
    assert decontamination.find_leaks(docs, benchmark.limit(0)).where("leak.n_hit > 0").count() == 0
    assert decontamination.find_leaks(empty, benchmark).count() == 0


def test_rule_ledger_and_ablation(docs, rows, empty):
    ledger = quality_rules.rule_ledger(docs)
    sizes = [(i, len((t or "").split())) for i, t, *_ in rows]
    assert found(ledger, "doc_id", "n_words") == sorted(sizes, key=str)
    kept = quality_rules.keep_good_documents(docs)
    assert kept.columns == docs.columns
    assert kept.count() == ledger.where(quality_rules.passes(ledger.failed, "v1")).count()
    few = next(r for r in quality_rules.ablation(ledger, "base").collect() if r.rule == "few_words")
    assert few.failing == sum(n < 20 for _, n in sizes)
    assert quality_rules.rule_ledger(empty).count() == 0


def test_language_model_scores(docs, rows, empty):
    scored = language_model.score_texts(docs, "doc_id % 5 = 0").collect()
    tokens = [(i, i is None or i % 5 == 0, [*re.sub("[A-Z]", lambda m: m[0].lower(), t or "").split(), None]) for i, t, *_ in rows]
    counts = Counter(w for _, held, ws in tokens if not held for w in ws)
    total, distinct = sum(counts.values()), len(counts)
    base = {i: sum(math.log10((counts[w] + .1) / (total + .1 * (distinct + 1))) for w in ws) for i, _, ws in tokens}
    assert len(scored) == len(rows)
    assert all(r.base_score == pytest.approx(base[r.doc_id]) and r.train_tokens == total for r in scored)
    texts = {i: len((t or "").encode()) for i, t, *_ in rows}
    held = [r for r in scored if r.held_out]
    assert -sum(r.score for r in held) < 0.6 * sum(texts[r.doc_id] for r in held) * math.log10(256)
    assert language_model.score_texts(empty, "doc_id % 5 = 0").count() == 0


def test_byte_model_uses_every_context(spark):
    # A rare phrase, seen once beside much other text, must still be predicted from its own contexts.
    rng = random.Random(4)
    texts = [(i, prose(rng, 3000)) for i in range(1, 30)] + [(31, "zqxjkvwy"), (0, "zqxjkvwy"), (100, "yzwqvxkj")]
    scored = {r.doc_id: r for r in language_model.score_texts(spark.createDataFrame(texts, "doc_id long, text string"), "doc_id in (0, 100)").collect()}
    seen = Counter()
    for i, t in texts:
        data = b"\0" * 4 + t.encode()
        seen.update(data[k - c:k + 1] for k in range(4, len(data)) for c in range(5) if i not in (0, 100))
    after = {}
    for gram, n in seen.items():
        total, different = after.get(gram[:-1], (0, 0))
        after[gram[:-1]] = total + n, different + 1

    def log_chance(t):
        data, total = b"\0" * 4 + t.encode(), 0.0
        for k in range(4, len(data)):
            p = 1 / 256
            for c in range(5):
                n, different = after.get(data[k - c:k], (0, 0))
                p = (seen[data[k - c:k + 1]] + different * p) / (n + different) if n else p
            total += math.log10(p)
        return total

    assert all(scored[i].score == pytest.approx(log_chance(t)) for i, t in texts)
    assert scored[0].score > scored[100].score + 5


def test_fingerprint_groups_match_all_pairs(docs, empty):
    groups = simhash.near_duplicate_groups(docs).collect()
    parent = {r.fingerprint: r.fingerprint for r in groups}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a in list(parent):
        for b in list(parent):
            if ((a ^ b) & (1 << 64) - 1).bit_count() <= 3:
                parent[root(a)] = root(b)
    smallest = {}
    for r in groups:
        if r.doc_id is not None:
            smallest[root(r.fingerprint)] = min(r.doc_id, smallest.get(root(r.fingerprint), r.doc_id))
    assert all(r.component_id == smallest.get(root(r.fingerprint)) for r in groups)
    assert simhash.keep_one_per_group(docs).columns == docs.columns
    assert simhash.near_duplicate_groups(empty).count() == 0


def test_one_row_of_each_group_stays(spark):
    rng = random.Random(2)
    twice, unnamed, copied, other = (prose(rng, 60) for _ in range(4))
    texts = [(1, twice), (1, twice), (None, unnamed), (None, unnamed), (3, copied), (5, copied), (None, copied), (5, other)]
    kept = simhash.keep_one_per_group(spark.createDataFrame(texts, "doc_id long, text string"))
    assert found(kept, "doc_id", "text") == sorted([(1, twice), (None, unnamed), (3, copied), (5, other)], key=str)


def test_mix_meets_targets(docs, rows, empty):
    mixed = mixing.mix(docs).collect()
    assert len(mixed) == len(rows)
    assert all(0 <= r.taken <= 2 * r.size for r in mixed)
    targets = {r.source: (r.target, r.source_size) for r in mixed}
    assert sum(t for t, _ in targets.values()) == pytest.approx(1.5 * sum(s for _, s in targets.values()))
    assert sorted(mixed, key=str) == sorted(mixing.mix(docs).collect(), key=str)
    assert mixing.mix(empty).count() == 0


def test_archives_round_trip(spark):
    same = "<p>é</p>" * 300
    rows = [(1, "http://a.example/", same), (2, None, same), (3, "http://b.example/x\ny", "small"), (4, "u", None), (5, "u", "z" * 5000), (None, "u", same)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    archives = warc.write_archives(pages, warc.new_archive_folder(spark))
    chunks = warc.read_chunks(archives, chunk_bytes=1024).collect()
    assert {r.page_id: (r.record_type, r.refers_to) for r in chunks if r.last} == {
        1: ("revisit", 2), 2: ("response", None), 3: ("response", None), 4: ("response", None), 5: ("response", None), None: ("revisit", 2)}
    assert b"".join(r.data for r in sorted((r for r in chunks if r.page_id == 5), key=lambda r: r.chunk)) == b"z" * 5000
    assert all(r.payload_digest == hashlib.sha1(same.encode()).hexdigest() for r in chunks if r.page_id in (1, None))
    assert warc.read_chunks(warc.write_archives(pages.limit(0), warc.new_archive_folder(spark))).count() == 0


def test_classifier_tells_held_out_texts_apart(spark, docs):
    rng = random.Random(3)
    made = [(i, prose(rng, 80) if i % 2 else " ".join(rng.choice("#$%") * 3 + str(rng.random()) for _ in range(40)), i % 2) for i in range(300)]
    labelled = spark.createDataFrame(made, "doc_id long, text string, label int")
    model = compression_quality.fit(labelled.where("doc_id < 200"))
    scored = labelled.where("doc_id >= 200").select("label", model.score(labelled.text).alias("score")).collect()
    assert sum((r.score > 0.5) == bool(r.label) for r in scored) >= 95
    assert all(0 <= r.s <= 1 for r in docs.select(model.score(docs.text).alias("s")).collect())


def test_long_texts_are_judged_by_all_their_parts(spark):
    # Good and bad phrases are made up for the test.
    rng = random.Random(5)
    good, bad = ([" ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(8)) for _ in range(1000)] for _ in range(2))
    model = compression_quality.CompressionClassifier(". ".join(good).encode(), ". ".join(bad).encode(), (0.0, 1000.0, 0.0, 0.0, 0.0))
    texts = [(i, ". ".join(rng.choices(first, k=900) + rng.choices(rest, k=18_000))) for i, (first, rest) in enumerate([(good, bad), (bad, good)])]
    scored = spark.createDataFrame(texts, "label int, text string").select("label", model.score(F.col("text")).alias("score")).collect()
    assert all((r.score > 0.5) == bool(r.label) for r in scored)


def test_components_of_chains_and_hubs(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 200)] + [(7, 7), (500, 500)]
    found_links = components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in found_links} == {**{i: 1 for i in range(2, 41)}, **{i: 100 for i in range(101, 200)}}
