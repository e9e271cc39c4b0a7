"""Column functions on small, hand-made rows (including odd ones)."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from flakeline.functions.measures import filter_outliers, with_profit_ratio
from flakeline.functions.text import normalize_header, normalize_headers, normalize_text
from flakeline.functions.timestamps import parse_export_timestamp, parse_timestamps, rebase_to_anchor


def test_headers_are_snake_case(spark):
    df = spark.createDataFrame([(1, 2)], "`Order Date (DateOrders)` long, `Order Item Id` long")
    assert normalize_headers(df).columns == ["order_date_dateorders", "order_item_id"]
    assert normalize_header(normalize_header("Order Date (DateOrders)")) == "order_date_dateorders"


def test_header_collision_fails(spark):
    df = spark.createDataFrame([(1, 2)], "`Order ID` long, `order id` long")
    with pytest.raises(ValueError):
        normalize_headers(df)


def python_rule(value):
    return "Nan" if value is None else value.strip().title()


@pytest.mark.parametrize("value", [
    "PENDING_PAYMENT", "men's gear", "4-NOT SPECIFIED", "\t standard class ", None, "",
    "ÉCOLE ßtraße", "a1b2 c3D", "x y", "\x1cpadded\x1f", "SAME DAY", "nan",
])
def test_title_case_matches_python(spark, value):
    got = spark.createDataFrame([(value,)], "s string").select(
        normalize_text(F.col("s"))).first()[0]
    assert got == python_rule(value)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet=st.characters(min_codepoint=32, max_codepoint=255),
                        max_size=12), min_size=1, max_size=20))
def test_title_case_property_latin1(spark, values):
    rows = spark.createDataFrame([(v,) for v in values], "s string").select(
        normalize_text(F.col("s")).alias("n")).collect()
    assert [r.n for r in rows] == [python_rule(v) for v in values]


def test_title_case_is_idempotent(spark):
    df = spark.createDataFrame([("  PENDING_payment ",), ("men's GEAR",)], "s string")
    once = df.select(normalize_text(F.col("s")).alias("s"))
    twice = once.select(normalize_text(F.col("s")).alias("s"))
    assert once.collect() == twice.collect()


def test_timestamps(spark):
    cases = {
        "1/1/2021 3:31": dt.datetime(2021, 1, 1, 3, 31),
        "12/31/2023 23:59": dt.datetime(2023, 12, 31, 23, 59),
        "2024-03-10 02:30:00": dt.datetime(2024, 3, 10, 2, 30),
        "2/30/2024 1:00": None, "1/1/2021 24:00": None, "2024-13-01 00:00:00": None,
        "2024-01-01 10:00:60": None, "NA": None, "": None, "1/1/21 3:31": None,
        " 1/1/2021 3:31": None,
    }
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "s string")
    got = {r.s: r.t for r in df.select("s", parse_export_timestamp(F.col("s")).alias("t"))
           .collect()}
    for text, expected in cases.items():
        assert got[text] == expected, text
    assert got[None] is None


def test_rebase_keeps_gap_and_nulls(spark):
    df = spark.createDataFrame([
        (dt.datetime(2022, 5, 1, 10, 0), dt.datetime(2022, 5, 3, 12, 30, 5)),
        (dt.datetime(2022, 5, 1, 10, 0), dt.datetime(2022, 4, 30, 9, 0)),
        (None, dt.datetime(2022, 4, 30, 9, 0)),
    ], "a timestamp_ntz, b timestamp_ntz")
    out = rebase_to_anchor(df, "a", "b", dt.date(2024, 7, 15)).collect()
    midnight = dt.datetime(2024, 7, 15)
    assert [r.a for r in out] == [midnight] * 3
    assert out[0].b == midnight + dt.timedelta(days=2, hours=2, minutes=30, seconds=5)
    assert out[1].b == midnight - dt.timedelta(days=1, hours=1)
    assert out[2].b is None


def test_profit_ratio_and_outliers(spark):
    rows = [(1, -100.0, 100.0), (2, None, 0.0), (3, 5.0, None), (4, float("nan"), 10.0),
            (5, -200.0, 100.0), (6, 30.0, 10.0), (7, float("nan"), 0.0)]
    df = spark.createDataFrame(rows, "id long, benefit_per_order double, order_item_total double")
    ratios = {r.id: r.profit_ratio_calc for r in with_profit_ratio(df).collect()}
    assert ratios[1] == -1.0 and ratios[2] == 0.0 and ratios[3] is None and ratios[4] is None
    assert ratios[5] == -2.0 and ratios[6] == 3.0 and ratios[7] == 0.0
    kept = sorted(r.id for r in filter_outliers(with_profit_ratio(df)).collect())
    assert kept == [1, 2, 6, 7]
    assert not any(math.isnan(v) for v in [ratios[1], ratios[2]])


def test_csv_export_latin1_quotes_and_tokens(spark, tmp_path):
    from flakeline.model import EXPORT_COLUMNS
    from flakeline.sources.export import read_csv_export

    # Made-up rows: two orders with accented text, a doubled quote, tokens and padding.
    headers = [n.replace("_", " ").title() for n, _ in EXPORT_COLUMNS]
    def row(**values):
        out = []
        for name, dtype in EXPORT_COLUMNS:
            v = values.get(name, "1" if dtype.typeName() in ("long", "double") else "x")
            out.append(v)
        return ",".join(out)
    lines = [",".join(headers),
             row(order_id="7", customer_fname='"José ""Pepe"""', market="  LATAM",
                 order_zipcode="NA", benefit_per_order="NaN", order_region=""),
             row(order_id="8", customer_fname="Zoë", market="N/A", sales="")]
    path = tmp_path / "export.csv"
    path.write_bytes(("\n".join(lines) + "\n").encode("latin-1"))
    rows = read_csv_export(spark, str(path)).orderBy("_seq").collect()
    assert [r._seq for r in rows] == [0, 1]
    assert rows[0].customer_fname == 'José "Pepe"' and rows[1].customer_fname == "Zoë"
    assert rows[0].market == "  LATAM" and rows[1].market is None
    assert rows[0].order_zipcode is None and rows[0].order_region is None
    assert math.isnan(rows[0].benefit_per_order) and rows[1].sales is None
    assert rows[0].order_id == 7


def test_given_date_formats_and_strict_parsing(spark):
    df = spark.createDataFrame([("3/31/2024 2:30:05",), ("2024.03.31",), ("soon",), (None,)], "t string")
    formats = ["M/d/yyyy H:mm:ss", "yyyy.MM.dd"]
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Madrid")  # 2:30 does not exist there on this day
    try:
        times = [r.t for r in parse_timestamps(df, ["t"], formats).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert times == [dt.datetime(2024, 3, 31, 2, 30, 5), dt.datetime(2024, 3, 31), None, None]
    assert parse_timestamps(df.where("t is null"), ["t"], strict=True).count() == 1
    with pytest.raises(Exception, match="no readable time: soon"):
        parse_timestamps(df, ["t"], formats, strict=True).collect()
