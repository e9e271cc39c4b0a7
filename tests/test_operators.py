"""Generic operators against brute-force answers on small, odd inputs."""

from __future__ import annotations

import itertools
import math
import random

import pandas as pd
from pyspark.sql import functions as F

from flakeline.operators.dedupe import keep_first
from flakeline.operators.history import versions
from flakeline.operators.numbering import (
    lookup_dimension,
    lookup_dimensions,
    number_by_position,
    number_rows,
)
from flakeline.operators.profiling import duplicate_report, profile_columns, sample_exact
from flakeline.operators.sequence import running_totals
from flakeline.plans.clean import clean_orders
from flakeline.plans.learning import frequent_product_sets
from tests.builders import export_rows


def test_number_rows_is_dense_and_ordered(spark):
    values = [f"v{i:03d}" for i in random.Random(3).sample(range(500), 200)]
    df = spark.createDataFrame([(v,) for v in values], "name string").repartition(7)
    out = number_rows(df, ["name"], "id").collect()
    got = sorted((r.id, r.name) for r in out)
    assert got == list(enumerate(sorted(values), start=1))


def test_number_rows_within_groups(spark):
    rows = [("a", i) for i in range(30)] + [("b", i) for i in range(5)]
    df = spark.createDataFrame(rows, "g string, x long").repartition(4)
    out = number_rows(df, ["x"], "id", within=["g"]).collect()
    assert all(r.id == r.x + 1 for r in out)


def test_number_by_position_with_ties_and_small_buckets(spark):
    rows = [(pos, parent) for pos in random.Random(5).sample(range(10_000), 300)
            for parent in (2, 1)]
    df = spark.createDataFrame(rows, "pos long, parent long").repartition(5)
    out = number_by_position(df, "pos", "id", tie_break=["parent"], bucket_bits=6).collect()
    expected = {key: i for i, key in enumerate(sorted(rows), start=1)}
    assert {(r.pos, r.parent): r.id for r in out} == expected


def test_lookup_is_code_point_order_with_nan_member(spark):
    df = spark.createDataFrame([("b",), ("Nan",), ("B",), ("á",), ("b",), ("A",)], "v string")
    out = lookup_dimension(df, "v").orderBy("value_id").collect()
    assert [r.value_name for r in out] == sorted({"b", "Nan", "B", "á", "A"})
    both = lookup_dimensions(df.withColumn("w", F.upper("v")), ["v", "w"])
    assert both.where("source = 'w'").count() == len({"B", "NAN", "Á", "A"})


def test_keep_first_takes_smallest_position(spark):
    df = spark.createDataFrame([(1, 5, "late"), (1, 2, "first"), (2, 9, "only"), (1, 3, "mid")],
                               "k long, _seq long, v string").repartition(3)
    got = {r.k: r.v for r in keep_first(df, ["k"]).collect()}
    assert got == {1: "first", 2: "only"}
    last = {r.k: r.v for r in keep_first(df, ["k"], last=True).collect()}
    assert last == {1: "late", 2: "only"}


def test_first_copy_outlier_drops_the_item(spark):
    rows = [
        {"order_item_id": 7, "benefit_per_order": -500.0, "order_item_total": 100.0},
        {"order_item_id": 7, "benefit_per_order": 5.0, "order_item_total": 100.0},
        {"order_item_id": 8, "customer_id": None},
        {"order_item_id": 9, "market": " latam\t", "type": None},
    ]
    clean = clean_orders(export_rows(spark, rows)).collect()
    assert [r.order_item_id for r in clean] == [9]
    assert clean[0].market == "Latam" and clean[0].type == "Nan"


def test_running_totals_match_brute_force(spark):
    rnd = random.Random(11)
    rows = [(c, t, i, rnd.choice([None, 1.5, 2.0, 10.0]))
            for i, (c, t) in enumerate((rnd.choice(["hot"] * 8 + ["x", "y"]), rnd.randrange(50))
                                       for _ in range(300))]
    df = spark.createDataFrame(rows, "c string, t long, i long, v double").repartition(6)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        out = running_totals(df, ["c"], ["t", "i"], "v", "n", "s").collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    pdf = pd.DataFrame(rows, columns=["c", "t", "i", "v"]).sort_values(["c", "t", "i"])
    pdf["n"] = pdf.groupby("c").cumcount() + 1
    pdf["s"] = pdf.groupby("c")["v"].transform(lambda s: s.fillna(0).cumsum().where(s.notna().cummax()))
    expected = {r.i: (r.n, r.s) for r in pdf.itertuples()}
    for r in out:
        n, s = expected[r.i]
        assert r.n == n
        assert (r.s is None and (s is None or math.isnan(s))) or math.isclose(r.s, s)


def test_sample_exact(spark):
    df = spark.range(1000).withColumnRenamed("id", "_seq").withColumn("x", F.col("_seq") * 2)
    a = [r._seq for r in sample_exact(df, 100, seed=7).collect()]
    b = [r._seq for r in sample_exact(df.repartition(5), 100, seed=7).collect()]
    assert len(a) == 100 == len(set(a)) and sorted(a) == sorted(b)
    assert sample_exact(df.limit(30), 100, seed=7).count() == 30


def test_profile_columns_match_pandas(spark):
    rows = [(1.0, "a"), (float("nan"), None), (float("nan"), "a"), (-0.0, "b"), (0.0, "b"),
            (None, "")]
    df = spark.createDataFrame(rows, "x double, s string")
    got = {r.column_name: (r.row_count, r.null_count, r.distinct_count)
           for r in profile_columns(df).collect()}
    assert got["x"] == (6, 1, 3)
    assert got["s"] == (6, 1, 3)


def test_duplicate_report(spark):
    rows = [(1, "a", 0), (1, "a", 1), (2, "b", 2), (1, "c", 3), (None, "z", 4), (None, "z", 5)]
    df = spark.createDataFrame(rows, "k long, v string, _seq long")
    got = [tuple(r) for r in duplicate_report(df, "k").select(
        "k", "copies", "versions", "first_seq", "last_seq").collect()]
    assert got == [(1, 3, 2, 0, 3)]


def test_versions_start_on_change(spark):
    rows = [(1, 1, "a", 0), (1, 2, "a", 1), (1, 3, "b", 2), (1, 4, "a", 3), (2, 1, None, 4),
            (2, 2, None, 5)]
    df = spark.createDataFrame(rows, "cust long, t long, addr string, _seq long")
    got = sorted(tuple(r) for r in versions(df, "cust", ["addr"], "t").select(
        "cust", "version", "addr", "valid_from", "valid_to", "is_current").collect())
    assert got == [(1, 1, "a", 1, 3, False), (1, 2, "b", 3, 4, False), (1, 3, "a", 4, None, True),
                   (2, 1, None, 1, None, True)]


def test_frequent_sets_match_brute_force(spark):
    rnd = random.Random(2)
    items = [(o, p) for o in range(60) for p in rnd.sample(range(6), rnd.randrange(1, 4))]
    df = spark.createDataFrame(items, "order_id long, product_id long")
    got = {tuple(r["items"]): r.freq for r in frequent_product_sets(df, 0.1).collect()}
    baskets = [{p for o2, p in items if o2 == o} for o in range(60)]
    need = math.ceil(0.1 * len(baskets))
    expected = {}
    for size in range(1, 7):
        for combo in itertools.combinations(range(6), size):
            freq = sum(1 for b in baskets if set(combo) <= b)
            if freq >= need:
                expected[combo] = freq
    assert got == expected


def test_versions_of_a_hot_entity_across_partitions(spark):
    rnd = random.Random(4)
    rows, addr = [], {}
    for i in range(600):
        cust = "hot" if i % 5 else rnd.choice(["a", "b"])
        if rnd.random() < 0.15:
            addr[cust] = rnd.choice(["x", "y", None])
        rows.append((cust, rnd.randrange(10_000), i, addr.get(cust, "x")))
    df = spark.createDataFrame(rows, "cust string, t long, _seq long, addr string")
    # Keep all eight range partitions so the hot entity really is split across tasks.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = sorted(tuple(r) for r in versions(df.repartition(8), "cust", ["addr"], "t").select(
            "cust", "version", "addr", "valid_from", "valid_to", "is_current").collect())
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    expected = []
    for cust in sorted({r[0] for r in rows}):
        ordered = sorted((r for r in rows if r[0] == cust), key=lambda r: (r[1], r[2]))
        starts = [r for k, r in enumerate(ordered) if k == 0 or r[3] != ordered[k - 1][3]]
        for v, r in enumerate(starts, start=1):
            nxt = starts[v][1] if v < len(starts) else None
            expected.append((cust, v, r[3], r[1], nxt, nxt is None))
    assert got == sorted(expected)
