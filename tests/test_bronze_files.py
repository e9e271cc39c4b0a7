"""How a full export gets into Bronze's months."""

from __future__ import annotations

from pyspark.sql import functions as F

from flakeline.sources import bronze


def test_a_full_export_is_written_where_it_is_read(spark, tmp_path):
    time = F.concat((F.col("id") % 3 + 1).cast("string"), F.lit("/15/2017 10:30"))
    rows = spark.range(0, 600, 1, 4).select(F.col("id").alias("_seq"), time.alias("order_date_dateorders"), F.spark_partition_id().alias("part"))
    bronze.write_full(rows, str(tmp_path / "full"))
    landed = spark.read.parquet(str(tmp_path / "full")).withColumn("file", F.col("_metadata.file_path"))
    files = landed.groupBy("file").agg(F.countDistinct("part").alias("parts"), F.count("*").alias("n")).collect()
    assert len(files) == 4 * 3 and all(f.parts == 1 for f in files) and sum(f.n for f in files) == 600
    assert landed.select("year", "month").distinct().count() == 3
