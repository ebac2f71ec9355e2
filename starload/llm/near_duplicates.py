"""Near-duplicate documents by MinHash with tensored banding.

A document is its set of word shingles. Two small collections of hash bands are
computed, and every pair of a band of the first and one of the second forms the
key of a table: 15 and 15 bands give 225 tables for the minhashes of 30 bands.
Documents that share a table key are candidates; whether two are linked is then
decided on their full sets.

Documents with equal sets are one class, which takes part once. Within a table
key, all classes are compared with the smallest one first. Only classes that are
not yet in one component after that are compared with each other, unless a link
is already ruled out by their distances from the first class or by their parity
bitmaps, which bound the number of shingles that only one of two sets has. Both
bounds are exact, so no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm.components import connected_components
from starload.llm.textbytes import SpanHasher, mix, text_blocks, word_spans
from starload.operators.relational import broadcast_if_small
from starload.session import materialize

# Id lists up to this many rows (8 bytes each) travel to every task; longer ones are shuffled.
BROADCAST_IDS = 1_000_000

# Longs in a parity bitmap: 1,024 bits separate sets that differ in up to some 500 shingles.
PARITY_WORDS = 16


@dataclass(frozen=True)
class NearDuplicatePlan:
    """Shingles of ``words`` words; documents are linked if 100 x shared shingles
    is at least ``percent`` x all shingles of both. At a similarity of 0.8, the
    chance that no table key is shared is 1 in 1,300; at 0.85, 1 in 32,000."""

    words: int = 5
    percent: int = 80
    bands: int = 15
    rows: int = 4


def shingle_sets(offsets: np.ndarray, data: np.ndarray, words: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each row. A text with fewer words than a
    shingle is one shingle; a text without words has none. Only A-Z are lowered."""
    starts, ends, firsts = word_spans(offsets, data)
    hashes = SpanHasher(data, lower=True)(starts, ends)
    rolled = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
    factors = mix(np.arange(1, words + 1, dtype=np.uint64)) | np.uint64(1)
    for k in range(words):
        rolled += hashes[k : k + len(rolled)] * factors[k]
    rolled = mix(rolled)
    out = []
    for a, b in zip(firsts, firsts[1:]):
        if b - a >= words:
            out.append(np.unique(rolled[a : b - words + 1]))
        elif b > a:
            out.append(mix((hashes[a:b] * factors[: b - a]).sum(keepdims=True) + np.uint64(b - a)))
        else:
            out.append(hashes[:0])
    return out


def _lists(table: np.ndarray) -> pa.ListArray:
    """One list of longs per row."""
    return pa.ListArray.from_arrays(pa.array(np.arange(len(table) + 1) * table.shape[1], pa.int32()), pa.array(table.view(np.int64).ravel()))


def _signatures(plan: NearDuplicatePlan):
    count = 2 * plan.bands * plan.rows
    seeds = mix(np.arange(1, count + 1, dtype=np.uint64))
    factors = mix(np.arange(count + 1, 2 * count + 1, dtype=np.uint64)) | np.uint64(1)
    names = ["doc_id", "n_shingles", "set_low", "set_high", "bands", "parity"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, offsets, data in text_blocks(batch.column("text")):
                sets = shingle_sets(offsets, data, plan.words)
                sizes = np.array([len(s) for s in sets])
                filled = np.flatnonzero(sizes)
                bands = np.zeros((len(sets), 2 * plan.bands), np.uint64)
                low, high = np.zeros(len(sets), np.uint64), np.zeros(len(sets), np.uint64)
                parity = np.zeros((len(sets), PARITY_WORDS), np.uint64)
                if len(filled):
                    x = np.concatenate([sets[i] for i in filled])
                    begins = np.concatenate(([0], np.cumsum(sizes[filled])[:-1]))
                    low[filled] = np.add.reduceat(mix(x), begins)
                    high[filled] = np.add.reduceat(mix(x ^ np.uint64(0x5555)), begins)
                    word, bit = (x >> np.uint64(6)) % np.uint64(PARITY_WORDS), np.uint64(1) << (x & np.uint64(63))
                    for k in range(PARITY_WORDS):
                        parity[filled, k] = np.bitwise_xor.reduceat(np.where(word == k, bit, np.uint64(0)), begins)
                    for k in range(count):
                        least = np.minimum.reduceat((x ^ seeds[k]) * factors[k], begins)
                        band = k // plan.rows
                        bands[filled, band] = mix(bands[filled, band] * np.uint64(31) + least + np.uint64(band))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(row, len(sets)), pa.array(sizes, pa.int64()), pa.array(low.view(np.int64)), pa.array(high.view(np.int64)),
                        _lists(bands), _lists(parity),
                    ],
                    names,
                )

    return run


def _full_sets(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, offsets, data in text_blocks(batch.column("text")):
                sets = shingle_sets(offsets, data, words)
                values = np.concatenate(sets).view(np.int64)
                ends = np.concatenate(([0], np.cumsum([len(s) for s in sets])))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(row, len(sets)), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values))], ["id", "shingles"]
                )

    return run


def _table_keys(classes: DataFrame, plan: NearDuplicatePlan) -> DataFrame:
    """``key, id, size`` of every class in every table that it may share.

    A table key can only be shared if both of its bands are, so bands that one
    class has alone are left out before the bands are paired."""
    bands = classes.select("id", "size", F.posexplode("bands").alias("place", "band"))
    shared = bands.groupBy("band").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high").select("band")
    bands = bands.join(shared, "band", "left_semi").groupBy("id", "size").agg(
        F.collect_list(F.when(F.col("place") < plan.bands, F.col("band"))).alias("left"), F.collect_list(F.when(F.col("place") >= plan.bands, F.col("band"))).alias("right")
    )  # at most 2 x bands values a class
    pairs = bands.select("id", "size", "right", F.explode("left").alias("l")).select("id", "size", "l", F.explode("right").alias("r"))
    return pairs.select(F.xxhash64("l", "r").alias("key"), "id", "size")


def _compared(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Each pair (``a``, ``b``) with the distance of its full sets (1 - similarity)
    and whether they are similar enough to be ``linked``."""
    side = lambda name: sets.select(F.col("id").alias(name), F.col("shingles").alias(f"{name}_set"))
    both = pairs.join(side("a"), "a").join(side("b"), "b")
    counted = both.select("a", "b", F.size(F.array_intersect("a_set", "b_set")).alias("common"), (F.size("a_set") + F.size("b_set")).alias("sizes"))
    union = F.col("sizes") - F.col("common")
    return counted.select("a", "b", (1 - F.col("common") / union).alias("distance"), (100 * F.col("common") >= percent * union).alias("linked"))


def _sets_of(spark: SparkSession, docs: DataFrame, pairs: DataFrame, plan: NearDuplicatePlan) -> DataFrame:
    ids = materialize(pairs.select(F.col("a").alias("doc_id")).unionAll(pairs.select(F.col("b").alias("doc_id"))).distinct(), spark, "candidates")
    texts = docs.select(F.col("doc_id").cast("long"), "text").join(broadcast_if_small(ids, BROADCAST_IDS), "doc_id", "left_semi")
    return materialize(texts.mapInArrow(_full_sets(plan.words), "id long, shingles array<long>"), spark, "shingle-sets")


def near_duplicates(spark: SparkSession, docs: DataFrame, plan: NearDuplicatePlan = NearDuplicatePlan()) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id, kept``.

    ``component_id`` is the smallest id that a document is linked to over any
    path; the document of that id is ``kept``. Documents without words or text
    are linked with nothing. Rows of one id count as one document; a row with a
    null id is kept unless its text equals that of a document with an id.
    """
    signed = materialize(
        docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_signatures(plan), "doc_id long, n_shingles long, set_low long, set_high long, bands array<long>, parity array<long>"), spark, "signatures"
    )
    key = ["set_low", "set_high", "n_shingles"]
    classes = materialize(
        signed.where("n_shingles > 0").groupBy(*key).agg(F.min("doc_id").alias("id"), F.min_by("bands", "doc_id").alias("bands"), F.min_by("parity", "doc_id").alias("parity")).where("id is not null").withColumn("size", F.col("n_shingles")),
        spark, "classes",
    )
    tables = materialize(_table_keys(classes, plan), spark, "tables")
    fits = lambda a, b: 100 * F.least(a, b) >= plan.percent * F.greatest(a, b)

    heads = tables.groupBy("key").agg(F.min(F.struct("id", "size")).alias("head"), F.max("id").alias("last")).where("head.id < last")
    near = tables.join(heads, "key").where((F.col("id") != F.col("head.id")) & fits(F.col("size"), F.col("head.size")))
    first = materialize(near.select(F.col("head.id").alias("a"), F.col("id").alias("b")).distinct(), spark, "pairs")
    compared = materialize(_compared(first, _sets_of(spark, docs, first, plan), plan.percent), spark, "compared")
    links = compared.where("linked").select("a", "b")
    found = connected_components(spark, links)

    # Members of one table key in different components: all but the largest component meet the others.
    marked = tables.join(found.withColumnRenamed("node", "id"), "id", "left").select("key", "id", "size", F.coalesce("component", "id").alias("component"))
    marked = materialize(marked, spark, "marked")
    counts = marked.groupBy("key", "component").agg(F.count(F.lit(1)).alias("n"))
    mixed = counts.groupBy("key").agg(F.count(F.lit(1)).alias("components"), F.max(F.struct("n", "component")).alias("main")).where("components > 1")
    mixed = mixed.join(heads.select("key", F.col("head.id").alias("head")), "key").select("key", F.col("main.component").alias("main"), "head")
    far = compared.select(F.col("a").alias("head"), F.col("b").alias("id"), "distance")
    split = marked.join(mixed, "key").join(far, ["head", "id"], "left").join(classes.select("id", "parity"), "id")
    split = materialize(split.withColumn("distance", F.when(F.col("id") == F.col("head"), 0.0).otherwise(F.col("distance"))), spark, "split")
    minor = split.where("component <> main").select("key", F.col("id").alias("a"), F.col("size").alias("a_size"), F.col("component").alias("a_component"), F.col("distance").alias("a_distance"), F.col("parity").alias("a_parity"))
    # Distances of sets obey the triangle inequality: members that lie at very
    # different distances from the key's first member cannot be close to each other.
    near_enough = F.coalesce(F.abs(F.col("distance") - F.col("a_distance")) <= 1 - plan.percent / 100 + 1e-9, F.lit(True))
    # A bit differs only where an odd number of shingles belongs to one set alone.
    apart = sum((F.bit_count(F.col("parity")[k].bitwiseXOR(F.col("a_parity")[k])) for k in range(PARITY_WORDS)), F.lit(0))
    may_link = (100 + plan.percent) * apart <= (100 - plan.percent) * (F.col("size") + F.col("a_size"))
    meet = split.join(minor, "key").where(
        (F.col("component") != F.col("a_component")) & ((F.col("component") == F.col("main")) | (F.col("component") < F.col("a_component"))) & fits(F.col("size"), F.col("a_size")) & near_enough & may_link
    )
    ordered = meet.select(F.least("a", "id").alias("a"), F.greatest("a", "id").alias("b")).distinct()
    second = materialize(ordered.join(first, ["a", "b"], "left_anti"), spark, "pairs")
    if not second.isEmpty():
        more = materialize(_compared(second, _sets_of(spark, docs, second, plan), plan.percent).where("linked").select("a", "b"), spark, "links")
        if not more.isEmpty():
            found = connected_components(spark, links.unionAll(more))

    labelled = classes.join(found.withColumnRenamed("node", "id"), "id", "left").select(*key, F.coalesce("component", "id").alias("component_id"))
    return signed.select("doc_id", *key).join(labelled, key, "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
        F.col("doc_id").eqNullSafe(F.coalesce("component_id", "doc_id")).alias("kept"),
    )


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, plan: NearDuplicatePlan = NearDuplicatePlan()) -> DataFrame:
    """``docs`` with one document of each group of near duplicates."""
    dropped = near_duplicates(spark, docs, plan).where("not kept and doc_id is not null").select("doc_id").distinct()
    dropped = materialize(dropped, spark, "dropped")
    return docs.join(broadcast_if_small(dropped, BROADCAST_IDS), "doc_id", "left_anti").select(docs.columns)
