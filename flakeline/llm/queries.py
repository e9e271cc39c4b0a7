"""The operators applied to whole tables: each function takes (spark, data_dir).

``data_dir`` holds the Parquet tables ``documents``, ``benchmark``, ``pages``, ``labels`` and ``embeddings``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flakeline.llm import (
    compression_quality, decontamination, exact_substrings, importance_resampling, language_id, language_model, line_dedup, mixing,
    quality_rules, simhash, warc, whitening,
)
from flakeline.llm import personal_data as pii


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def quality_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality measurements, failed rules and verdict under the current policy."""
    ledger = quality_rules.rule_ledger(_table(spark, data_dir, "documents"))
    return ledger.select(
        "*",
        (~quality_rules.passes(F.col("failed"), "base")).alias("base_failed"),
        quality_rules.passes(F.col("failed"), "v1").alias("kept"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the smallest id of its near-duplicate group."""
    groups = simhash.near_duplicate_groups(_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def compression_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality; labels of a quarter of the ids are held out for testing."""
    docs = _table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    labels = _table(spark, data_dir, "labels").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    model = compression_quality.fit(docs.select("doc_id", "text").join(labels, "doc_id"))
    return (docs.select("doc_id", held_out.alias("held_out"), model.score(F.col("text")).alias("score"))
            .withColumn("predicted", F.when(F.col("score") >= 0.7, 1).otherwise(0)))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate the personal data of every document."""
    docs = _table(spark, data_dir, "documents")
    tagger = pii.train_from_patterns(docs)
    found = docs.select("doc_id", pii.find_personal_data(F.col("text"), tagger).alias("found"))
    counts = [F.regexp_count("found.patterns", F.lit(f"{kind}:")).cast("long").alias(f"n_{kind}") for kind in pii.KINDS]
    return found.select("doc_id", *counts, F.sha2("found.patterns", 256).alias("base_sha256"), F.col("found.all").alias("spans"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is text of benchmark items, and of how many items."""
    leaks = decontamination.find_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return leaks.select(
        "doc.doc_id", "leak.n_words", "leak.n_hit", F.size("leak.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("leak.items", ","), 256).alias("items_sha256"), (F.col("leak.n_hit") > 0).alias("contaminated"))


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, read the archives back and report each record's payload."""
    archives = warc.write_archives(_table(spark, data_dir, "pages"), warc.new_archive_folder(spark))
    return (warc.read_chunks(archives, with_data=False).where("last")
            .select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix of the sources by their weights takes."""
    return mixing.mix(_table(spark, data_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken")


def line_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which lines of every document repeat, exactly or nearly, a line that comes earlier in the corpus."""
    return line_dedup.line_report(_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document loses when all strings of 400 bytes that occur twice are removed."""
    return exact_substrings.removal_report(_table(spark, data_dir, "documents"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a byte model and a word model; a tenth of the ids is held out."""
    return language_model.score_texts(_table(spark, data_dir, "documents"), "crc32(cast(doc_id as string)) % 10 = 0")


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language from its text; a fifth of the ids is held out for testing."""
    docs = _table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = spark.sparkContext.broadcast(language_id.fit(docs.where(~held_out)))
    found = docs.select("doc_id", held_out.alias("held_out"), language_id.identify(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The leading white components of every embedding, in steps of a 64th around a common offset."""
    steps = F.transform("embedding", lambda c: F.floor(64 * c.cast("double")) + 1_000_000)
    table = _table(spark, data_dir, "embeddings").where(whitening.usable(F.col("embedding"))).select("vec_id", steps.alias("steps"))
    model, used = whitening.fit(table.select("steps"))
    gaps = F.zip_with("steps", F.lit(model.sums or [0]), lambda x, s: (model.rows * x - s).cast("decimal(19,0)"))
    deviation = F.aggregate(gaps, F.lit(0).cast("decimal(38,0)"), lambda total, gap: (total + gap * gap).cast("decimal(38,0)"))
    white = whitening.whiten(table.withColumn("deviation", deviation.cast("long")), "steps", model)
    return white.select(
        "row.vec_id", "component", F.lit(model.rows).cast("long").alias("n"), "row.deviation", "whitened", "explained",
        F.lit(model.identity_error(used)).alias("identity_error"))


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a tenth of the documents, those with words like the benchmark's more likely."""
    drawn = importance_resampling.resample(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return drawn.select(F.col("id").alias("doc_id"), "n_features", "weight", "score", "rank")
