"""Rendezvous (highest-random-weight) sharding of records by a stable key.

Every shard draws a pseudo-random score for a key; the key goes to the shard
with the best score. Adding a shard only takes records into the new shard,
because the scores of the others do not change. A shard of weight 2 receives
twice the records of a shard of weight 1.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard (0 to ``len(weights) - 1``) of ``key``.

    A null key is a key like any other: all null keys share one shard. Equal
    scores, which 53 random bits make very unlikely, go to the higher shard.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a positive weight")
    scores = []
    for shard, weight in enumerate(weights):
        bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11)
        uniform = (bits.cast("double") + F.lit(0.5)) * F.lit(2.0**-53)
        scores.append(F.struct((F.lit(-float(weight)) / F.log(uniform)).alias("score"), F.lit(shard).alias("shard")))
    return (F.greatest(*scores) if len(scores) > 1 else scores[0])["shard"]


def number_within_shards(df: DataFrame, shard: str, order: Sequence[str], slot: str = "slot", buckets: int = 1024) -> DataFrame:
    """Add ``slot``: a gapless number from 0 for the rows of each shard.

    Rows of a shard are dealt to ``buckets`` hash buckets that are numbered
    side by side; each bucket then starts where the bucket before it ends. So
    no task holds a whole shard. ``order`` names the columns that fix a row's
    bucket and its place in it; rows equal in all of them are interchangeable.
    Keep ``df`` narrow: it is shuffled once.
    """
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in order], F.lit("slot")), F.lit(buckets)).cast("int")
    dealt = df.withColumn("__bucket", bucket)
    before = Window.partitionBy(shard).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    # At most shards x buckets rows, whatever the size of the input.
    starts = (
        dealt.groupBy(shard, "__bucket").agg(F.count(F.lit(1)).alias("__n"))
        .select(shard, "__bucket", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__start"))
    )
    place = F.row_number().over(Window.partitionBy(shard, "__bucket").orderBy(*order)) - 1
    return (
        dealt.withColumn("__place", place)
        .join(F.broadcast(starts), [shard, "__bucket"])
        .withColumn(slot, (F.col("__start") + F.col("__place")).cast("long"))
        .drop("__bucket", "__place", "__start")
    )


def assign_shards(docs: DataFrame, weights: Sequence[float], key: str = "doc_id", column: str = "shard") -> DataFrame:
    """``docs`` with the shard of each row, in place: no row moves between tasks.

    An existing column of the same name is replaced. Repeated keys share a
    shard; empty tables stay empty.
    """
    return docs.withColumn(column, rendezvous_shard(F.col(key), weights))


def shard_manifest(docs: DataFrame, weights: Sequence[float], next_weight: float = 1.0) -> DataFrame:
    """One row per document: its size, checksum, shard, slot in the shard, and
    the shard it would have if one more shard of ``next_weight`` were added.

    ``size`` is the UTF-8 length plus one byte for the record's end. A null
    text has no bytes: size 1, checksum 0.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    records = docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).cast("long").alias("text_crc32"),
        F.lit("key").alias("law"),
        rendezvous_shard(F.col("doc_id"), weights).alias("shard"),
        rendezvous_shard(F.col("doc_id"), [*weights, next_weight]).alias("grown_shard"),
    )
    numbered = number_within_shards(records, "shard", ["doc_id", "size", "text_crc32"])
    return numbered.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
