"""Recall of similar lines, measured against a comparison of every line with every other one."""

from __future__ import annotations

import random

from flakeline.llm import line_dedup


def shingle_set(line: str) -> set[str]:
    return {line[i:i + 5] for i in range(max(1, len(line) - 4))}


def test_groups_equal_those_of_all_pairs(spark):
    rng = random.Random(7)
    letters = "abcdefghijklmnopqrstuvwxyz    é漢😀"
    lines = []
    for _ in range(150):
        line = "".join(rng.choice(letters) for _ in range(rng.randint(30, 400))).strip()
        lines.append(line)
        for _ in range(rng.randint(0, 3)):
            at = rng.randrange(len(line))
            lines.append(line[:at] + "#" * rng.randint(1, len(line) // 25 + 1) + line[at:])
    rng.shuffle(lines)
    sets = [shingle_set(line) for line in lines]
    linked = [(i, j) for j in range(len(lines)) for i in range(j)
              if 5 * len(sets[i] & sets[j]) >= 4 * len(sets[i] | sets[j])]
    table = spark.createDataFrame(list(enumerate(lines)), "hash long, line string")
    group = {r.node: r.component for r in line_dedup.similar_line_groups(table).collect()}
    found = [(i, j) for i, j in linked if group.get(i, i) == group.get(j, j)]
    assert len(linked) > 150 and len(found) >= 0.97 * len(linked)

    parent = list(range(len(lines)))
    for i, j in linked:
        low, high = sorted((parent[i], parent[j]))
        parent = [low if p == high else p for p in parent]
    assert all(parent[node] == parent[component] for node, component in group.items())


def test_large_bands_are_compared_in_blocks(spark, monkeypatch):
    rng = random.Random(3)
    common = "".join(rng.choice("abcdefgh ") for _ in range(120))
    lines = [common + "".join(rng.choice("ijklmnop ") for _ in range(60)) for _ in range(40)]
    lines += [line + "!" for line in lines]
    table = spark.createDataFrame(list(enumerate(lines)), "hash long, line string")

    def groups():
        return sorted((r.node, r.component) for r in line_dedup.similar_line_groups(table).collect())

    whole = groups()
    monkeypatch.setattr(line_dedup, "_BLOCK_LINES", 7)
    assert groups() == whole == [(i, i - 40) for i in range(40, 80)]


def test_lines_that_share_much_but_not_enough_are_ruled_out_before_their_texts_are_compared(spark, monkeypatch):
    rng = random.Random(5)
    letters = "abcdefghijklmnopqrstuvwxyz "
    common = "".join(rng.choice(letters) for _ in range(280))
    lines = [common + "".join(rng.choice(letters) for _ in range(100)) for _ in range(120)]
    compared = []
    similar = line_dedup._similar

    def counted(pairs, texts):
        compared.append(pairs.count())
        return similar(pairs, texts)

    monkeypatch.setattr(line_dedup, "_similar", counted)
    groups = line_dedup.similar_line_groups(spark.createDataFrame(list(enumerate(lines)), "hash long, line string"))
    assert groups.count() == 0 and sum(compared) < 10 * len(lines)


def test_variants_of_one_line_are_joined_before_pairs_are_formed(spark, monkeypatch):
    rng = random.Random(9)
    letters = "abcdefghijklmnopqrstuvwxyz "
    original = "".join(rng.choice(letters) for _ in range(300))

    def variant():
        line = original
        for _ in range(4):
            at = rng.randrange(len(line))
            line = line[:at] + rng.choice("0123456789") + line[at + 1:]
        return line

    lines = [variant() for _ in range(150)] + [original]
    formed = []
    across = line_dedup._pairs_across

    def counted(open_bands):
        pairs = across(open_bands)
        formed.append(pairs.count())
        return pairs

    monkeypatch.setattr(line_dedup, "_pairs_across", counted)
    groups = line_dedup.similar_line_groups(spark.createDataFrame(list(enumerate(lines)), "hash long, line string"))
    assert sorted((r.node, r.component) for r in groups.collect()) == [(i, 0) for i in range(1, len(lines))]
    assert sum(formed) < len(lines)
