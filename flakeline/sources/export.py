"""Reading the raw order-item export.

Rows keep their file position as ``_seq`` (0-based, no gaps): "the first copy of an item" means
the earliest row in the file, so the position is attached at the scan, before any shuffle, and is
carried through Bronze. For Parquet the position is the scan's ``_metadata.row_index``; with
several files, files are taken in path order and each gets the row count of the earlier ones as
offset. CSV has no row index, so lines are ordered by (file, split start, position in split), and
those of one record, if it has line breaks within quotes, are put together first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flakeline.functions.text import MISSING_TOKENS, normalize_headers, null_missing_tokens
from flakeline.model import EXPORT_COLUMNS
from flakeline.operators.numbering import number_by_position, number_rows
from flakeline.session import materialize

SEQ = "_seq"


def conform_export_types(df: DataFrame,
                         declared: list[tuple[str, T.DataType]] = EXPORT_COLUMNS) -> DataFrame:
    """Cast the declared export columns that are present to their declared types."""
    types = {n: t for n, t in declared}
    return df.select(*[
        F.col(f"`{c}`").cast(types[c]).alias(c) if c in types else F.col(f"`{c}`")
        for c in df.columns
    ])


def with_file_position(df: DataFrame) -> DataFrame:
    """Attach ``_seq``, the 0-based row position across the files of a Parquet scan."""
    tagged = df.select("*", F.col("_metadata.row_index").alias("_row_index"),
                       F.col("_metadata.file_path").alias("_file_path"))
    if len(df.inputFiles()) <= 1:
        return tagged.withColumn(SEQ, F.col("_row_index")).drop("_row_index", "_file_path")
    return number_across_files(tagged)


def number_across_files(tagged: DataFrame) -> DataFrame:
    """Turn ``_row_index`` and ``_file_path`` into ``_seq``, which goes on from file to file."""
    # One row per file: bounded by the file listing the driver already holds.
    sizes = tagged.groupBy("_file_path").agg((F.max("_row_index") + 1).alias("_rows"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(F.sum("_rows").over(Window.orderBy("_file_path")
                                        .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    # Sent to every task, so that the rows stay where they are read.
    return (tagged.join(F.broadcast(offsets.select("_file_path", "_offset")), "_file_path")
            .withColumn(SEQ, (F.col("_offset") + F.col("_row_index")).cast("long"))
            .drop("_row_index", "_file_path", "_offset"))


def read_parquet_export(spark: SparkSession, path: str,
                        tokens: tuple[str, ...] | None = MISSING_TOKENS,
                        declared: list[tuple[str, T.DataType]] = EXPORT_COLUMNS) -> DataFrame:
    """Read a Parquet export: normalised headers, declared types, missing tokens as null, ``_seq``.

    ``tokens=None`` keeps the text exactly as stored.
    """
    return prepare_export(with_file_position(spark.read.parquet(path)), tokens, declared)


def prepare_export(raw: DataFrame, tokens: tuple[str, ...] | None = MISSING_TOKENS,
                   declared: list[tuple[str, T.DataType]] = EXPORT_COLUMNS) -> DataFrame:
    """Normalised headers, declared types and missing tokens as null, for rows as stored."""
    df = conform_export_types(normalize_headers(raw), declared)
    if tokens is not None:
        df = null_missing_tokens(df, tokens)
    return df


def read_csv_export(spark: SparkSession, path: str, encoding: str = "ISO-8859-1",
                    tokens: tuple[str, ...] = MISSING_TOKENS,
                    declared: list[tuple[str, T.DataType]] = EXPORT_COLUMNS) -> DataFrame:
    """Read a CSV export with a header row; same result shape as :func:`read_parquet_export`.

    Every field is read as text, headers are normalised, and ``_seq`` numbers rows in file order
    (file, split start, position in split). Text columns turn missing tokens into null; numeric
    columns do too and are then cast, so ``NaN`` stays a number and an id that is not an integer
    fails the load (ANSI cast). Surrounding white space is kept byte for byte, and so are line breaks
    within quotes. The encoding must write line breaks and quotes as ASCII does.
    """
    options = {"escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    names = spark.read.options(**options).option("header", True).option("encoding", encoding).csv(path).columns
    fields = T.StructType([T.StructField(f"c{i}", T.StringType()) for i in range(len(names))])
    records = csv_records(spark, path, encoding)
    parsed = records.select(F.from_csv("record", fields.simpleString().removeprefix("struct<").removesuffix(">").replace(":", " "),
                                       options).alias("row"), SEQ)
    rows = normalize_headers(parsed.select("row.*", SEQ).toDF(*names, SEQ))
    types = dict(declared)
    numeric_tokens = [t for t in tokens if t not in ("NaN", "nan")]

    def typed(c: str) -> F.Column:
        col = F.col(f"`{c}`")
        if c not in types:
            return col
        if isinstance(types[c], T.StringType):
            return F.when(col.isin(*tokens), F.lit(None).cast("string")).otherwise(col).alias(c)
        return (F.when(col.isin(*numeric_tokens), F.lit(None)).otherwise(col)
                .cast(types[c]).alias(c))

    return rows.select(*[typed(c) for c in rows.columns])


def csv_records(spark: SparkSession, path: str, encoding: str) -> DataFrame:
    """The records of CSV files without their header rows: ``record`` and its position ``_seq``.

    Files are read in splits, line by line. A record goes on over a line break if a quote is open there,
    that is from a line with an odd number of quotes to the next such line. These lines are paired and
    only records of several lines are put together. An opening quote that is never closed ends with its
    line, and empty lines between records are no records. Rows keep their tasks if a file has neither.

    Within a split, lines get consecutive ids from the scan; a table with one row per split
    (bounded by the split count) gives each split its offset.
    """
    text = F.decode(F.col("value").cast("binary"), encoding)
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.regexp_replace(text, r"\r$", "").alias("record"), text.endswith("\r").alias("_cr"), F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"), F.monotonically_increasing_id().alias("_pos"))
    splits = lines.groupBy("_file", "_block").agg(F.count(F.lit(1)).alias("_rows"), F.min("_pos").alias("_first"))
    earlier = Window.orderBy("_file", "_block").rowsBetween(Window.unboundedPreceding, -1)
    in_file = Window.partitionBy("_file").orderBy("_block")
    # Each file's header is its first line, so the lines after it count one less.
    splits = materialize(splits.select(
        "_file", "_block", "_first", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_offset"),
        (F.row_number().over(in_file) == 1).alias("_head"), F.dense_rank().over(Window.orderBy("_file")).alias("_files")), "csv-splits")
    numbered = (lines.join(splits, ["_file", "_block"]).where(~F.col("_head") | (F.col("_pos") > F.col("_first")))
                .select("record", "_cr", "_file", (F.col("_offset") + F.col("_pos") - F.col("_first") - F.col("_files")).alias(SEQ)))
    odd = F.regexp_count("record", F.lit('"')) % 2 == 1
    special = materialize(numbered.select("_file", SEQ, odd.alias("_odd")).where(odd | (F.col("record") == "")), "open-quotes")
    if special.isEmpty():
        return numbered.select("record", SEQ)
    pair = F.floor((F.col("_n") + 1) / 2)
    spans = (number_rows(special.where("_odd").drop("_odd"), [SEQ], "_n", within=["_file"]).groupBy("_file", pair).agg(F.min(SEQ).alias("_start"), F.max(SEQ).alias("_end"))
             .where("_start < _end"))
    parts = materialize(spans.select("_start", F.explode(F.sequence("_start", "_end")).alias(SEQ)), "record-lines")
    placed = numbered.join(parts, SEQ, "left")
    several = placed.where("_start is not null").groupBy(F.col("_start").alias(SEQ)).agg(F.array_sort(F.collect_list(
        F.struct(F.col(SEQ), F.concat("record", F.when(F.col("_cr"), "\r\n").otherwise("\n")).alias("line")))).alias("lines"))
    joined = several.select(F.regexp_replace(F.array_join("lines.line", ""), r"\r?\n$", "").alias("record"), SEQ)
    records = placed.where("_start is null and record != ''").select("record", SEQ).unionByName(joined)
    return number_by_position(records.withColumnRenamed(SEQ, "_line"), "_line", SEQ).select("record", (F.col(SEQ) - 1).alias(SEQ))


def write_csv_export(df: DataFrame, path: str, encoding: str = "ISO-8859-1") -> None:
    """Write rows as a CSV export: raw-style headers, one header row per file, text kept exact."""
    headers = [c.replace("_", " ").title() for c in df.columns]
    (df.toDF(*headers).write.option("header", True).option("encoding", encoding)
     .option("escape", '"').option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).csv(path))
