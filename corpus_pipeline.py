"""Clean a document corpus for training: five stages, each written before the next.

Each stage takes (spark, docs, folder) and returns a DataFrame; ``folder`` holds
the tables ``labels`` and ``benchmark``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starload.llm.decontamination import drop_contaminated
from starload.llm.near_duplicates import drop_near_duplicates
from starload.llm.sharding import assign_shards
from starload.llm.source_mixing import mix_sources
from starload.llm.toxicity import drop_toxic, train_toxicity
from starload.session import materialize
from starload.sources.tables import read_table

SHARDS = 16
TOXIC_SCORE = 0.3


def remove_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that a classifier trained on ``labels`` finds toxic."""
    labels = read_table(spark, folder, "labels").selectExpr("doc_id", "toxic AS label")
    model = train_toxicity(docs, labels)
    return drop_toxic(docs, model, TOXIC_SCORE)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles."""
    return drop_near_duplicates(spark, docs)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of ``benchmark``."""
    return drop_contaminated(spark, docs, read_table(spark, folder, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that small sources gain weight."""
    return mix_sources(docs)


def shard(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add each document's shard."""
    return assign_shards(docs, [1.0] * SHARDS)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("source_mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents``; each is written and read back."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), spark, name)
    return docs
