"""CSV exports with line breaks, quotes and splits anywhere; all content is made up."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from flakeline.model import EXPORT_COLUMNS
from flakeline.sources.export import csv_records, prepare_export, read_csv_export, write_csv_export
from tests.builders import export_rows

TEXTS = ["plain", "two\nlines", 'a "quoted" word', '"', '\n"\n\n', "\n", "é, ñ; ü", 'ends with break\n', ' "a\r\nb" ', "x" * 300, "NA"]


@pytest.fixture
def small_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    spark.conf.unset("spark.sql.files.openCostInBytes")


@pytest.mark.parametrize("texts", [TEXTS, ["one line", 'a "b" c']])
def test_round_trip_keeps_texts_and_order(spark, tmp_path, small_splits, texts):
    rows = [{"order_item_id": i, "product_description": texts[i % len(texts)], "customer_street": texts[i * 3 % len(texts)]} for i in range(60)]
    raw = export_rows(spark, rows)
    write_csv_export(raw.drop("_seq").coalesce(1), str(tmp_path / "csv"))
    assert spark.read.text(str(tmp_path / "csv")).select(F.col("_metadata.file_block_start")).distinct().count() > 1
    got = read_csv_export(spark, str(tmp_path / "csv"))
    columns = [n for n, _ in EXPORT_COLUMNS] + ["_seq"]
    expected = prepare_export(raw).select(columns)
    assert sorted(map(tuple, got.select(columns).collect()), key=lambda r: r[-1]) == sorted(map(tuple, expected.collect()), key=lambda r: r[-1])


def test_records_of_several_files_and_an_open_quote(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes('h,k\r\n1,"x\r\ny"\r\n\r\n2,z\r\n'.encode("latin-1"))
    (tmp_path / "b.csv").write_bytes('h,k\n3,"é\n4,never closed\n'.encode("latin-1"))
    got = csv_records(spark, str(tmp_path), "ISO-8859-1").orderBy("_seq").collect()
    assert [(r._seq, r.record) for r in got] == list(enumerate(['1,"x\r\ny"', "2,z", '3,"é', "4,never closed"]))
    assert csv_records(spark, str(tmp_path / "b.csv"), "ISO-8859-1").where(F.col("record").startswith("h")).count() == 0
