"""Ready-made corpus jobs over a folder of tables: ``(spark, folder)`` to a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm import byte_pairs, decontamination, html_main_text, near_duplicates, periodic_runs, quality_classifier, quality_rules
from starload.llm import repeated_passages, sharding, source_mixing, token_alignment, toxicity, url_filter
from starload.llm.vocabularies import read_vocabulary
from starload.sources.tables import read_table

SHARDS = 16
TOXIC_SCORE = 0.3
URL_RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]


def _fold(folds: int) -> Column:
    """A stable fold of each document, for holding labels out of training."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds))


def _predictions(scores: DataFrame, held_out: Column, threshold: float) -> DataFrame:
    return scores.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """List the benchmark passages that stand in documents."""
    return decontamination.find_leaks(spark, read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Put every document into one of 16 equal shards."""
    return sharding.shard_manifest(read_table(spark, folder, "documents"), [1.0] * SHARDS)


def classify_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's quality; a third of the labels stay unseen."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    seen = labels.where(_fold(3) != 1).select("doc_id", F.col("quality").alias("label"))
    weights = quality_classifier.train_quality(docs, seen)
    return _predictions(quality_classifier.score_quality(docs, weights), _fold(3) == 1, 0.5)


def classify_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's toxicity; a quarter of the labels stay unseen."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    seen = labels.where(_fold(4) != 2).select("doc_id", F.col("toxic").alias("label"))
    model = toxicity.train_toxicity(docs, seen)
    return _predictions(toxicity.score_toxicity(docs, model), _fold(4) == 2, TOXIC_SCORE)


def judge_document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Keep or reject every document by its profile."""
    return quality_rules.judge_quality(spark, read_table(spark, folder, "documents"))


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents that share 85 % of their three-word shingles."""
    plan = near_duplicates.NearDuplicatePlan(words=3, percent=85)
    return near_duplicates.near_duplicates(spark, read_table(spark, folder, "documents"), plan)


def filter_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return url_filter.judge_urls(read_table(spark, folder, "pages"), url_filter.url_rules(spark, URL_RULES))


def mix_document_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Repeat documents so that small sources gain weight; ``copy`` numbers the copies."""
    return source_mixing.mix_sources(read_table(spark, folder, "documents"), copy_column="copy")


def extract_page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of every page."""
    return html_main_text.extract_main_text(spark, read_table(spark, folder, "pages"))


def remove_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 50-byte passages that a document of smaller id already holds."""
    return repeated_passages.remove_repeated_passages(spark, read_table(spark, folder, "documents")).drop("kept_text")


def align_tokenizers(spark: SparkSession, folder: str) -> DataFrame:
    """Align a byte-level and a piece tokenizer over every document. Texts of groups are
    given by their digest; a document without tokens has an empty one."""
    docs, pieces = read_table(spark, folder, "documents"), read_vocabulary("piece_bpe_32k.model")
    aligned = token_alignment.align_tokens(docs, read_vocabulary("byte_bpe_50k.json"), pieces)
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    counted = token_alignment.count_links(spark, aligned.select("*", digest).drop("groups"), token_alignment.vocabulary_size(pieces))
    return counted.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def encode_and_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document with a word vocabulary and decode it again; ids and text
    are given by their digests."""
    vocabulary = read_vocabulary("word_bpe_49k.json")
    decoded = byte_pairs.decode_ids(byte_pairs.encode_texts(read_table(spark, folder, "documents"), vocabulary), vocabulary)
    return decoded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def summarize_periodic_runs(docs: DataFrame) -> DataFrame:
    """Every document's longest periodic run, and digests of all its runs and of the
    text with each run collapsed to its first period."""
    found = periodic_runs.periodic_runs(docs)
    # The longest run; among equal ones, the first, then the one of the shortest period.
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("length"), r["start"].alias("start"), r["period"].alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select("*", longest.alias("longest"), F.concat_ws("", lines).alias("lines")).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), "longest.start", (-F.col("longest.length")).alias("length"), "longest.period",
        F.expr("(1000 * -longest.length) div longest.period").alias("exponent_milli"),
        F.sha2("lines", 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
