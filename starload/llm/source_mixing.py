"""Mix sources to target weights by Poisson replication.

Each source has a repetition rate: the copies of its documents, on average, that
give the source its target share of the mixture. A document's number of copies
is drawn from the Poisson distribution with that mean, by inverting the
distribution at a number hashed from the seed and the document id. The draw
needs no state, so a task that runs again draws the same copies.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.operators.relational import broadcast_if_small

# Source tables up to this many rows travel to every task; larger ones are shuffled.
BROADCAST_SOURCES = 100_000
# Means above this are drawn as a sum of independent draws, where exp(-mean) is exact enough.
_PIECE = 16.0
_TERMS = 80


def source_rates(docs: DataFrame, weights: DataFrame | None = None, temperature: float = 2.0) -> DataFrame:
    """Per source: its bytes, target share and repetition rate.

    ``weights`` (source, weight) gives the targets; a source that it lacks gets
    weight 0 and so no rows. Without it, a source's weight is its bytes to the
    power ``1 / temperature``, which raises small sources. The mixture is about
    as large as the input. A null source is a source of its own.
    """
    sizes = docs.groupBy("source").agg(F.sum(F.octet_length(F.coalesce("text", F.lit(""))) + F.lit(1)).cast("double").alias("bytes"))
    if weights is None:
        targets = sizes.withColumn("weight", F.pow("bytes", F.lit(1.0 / temperature)))
    else:
        given = weights.groupBy(F.col("source").alias("__source")).agg(F.sum("weight").cast("double").alias("weight"))
        targets = sizes.join(given, F.col("source").eqNullSafe(F.col("__source")), "left").drop("__source").fillna(0.0, ["weight"])
    totals = targets.agg(F.sum("bytes").alias("all_bytes"), F.sum("weight").alias("all_weights"))
    share = F.when(F.col("all_weights") > 0, F.col("weight") / F.col("all_weights")).otherwise(0.0)
    return (
        targets.crossJoin(F.broadcast(totals))  # one row
        .withColumn("share", share)
        .select("source", "bytes", "share", (F.col("share") * F.col("all_bytes") / F.col("bytes")).alias("rate"))
    )


def _distribution(mean: Column) -> Column:
    """Cumulative Poisson probabilities of 0, 1, 2, ... as an array."""
    first = F.exp(-mean)
    start = F.struct(first.alias("p"), F.array(first).alias("total"))
    step = lambda s, k: F.struct(
        (s["p"] * mean / k).alias("p"),
        F.concat(s["total"], F.array(F.element_at(s["total"], -1) + s["p"] * mean / k)).alias("total"),
    )
    return F.aggregate(F.sequence(F.lit(1), F.lit(_TERMS)), start, step, lambda s: s["total"])


def _piece_distribution() -> Column:
    p = total = math.exp(-_PIECE)
    sums = [total]
    for k in range(1, _TERMS):
        p *= _PIECE / k
        total += p
        sums.append(total)
    return F.array(*[F.lit(x) for x in sums])


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, temperature: float = 2.0, seed: int = 0, copy_column: str | None = None) -> DataFrame:
    """``docs`` repeated to the target weights, in a random order over all rows.

    Keeps the columns of ``docs``; ``copy_column`` adds the number of the copy,
    from 0. Rows of one id draw the same number of copies.
    """
    rates = source_rates(docs, weights, temperature).select(
        F.col("source").alias("__source"),
        F.floor(F.col("rate") / _PIECE).cast("int").alias("__pieces"),
        _distribution(F.col("rate") - F.floor(F.col("rate") / _PIECE) * _PIECE).alias("__rest"),
    )
    uniform = lambda i: (F.shiftrightunsigned(F.xxhash64(F.col("doc_id"), F.lit(seed), i), 11).cast("double") + 0.5) * F.lit(2.0**-53)
    drawn = lambda sums, i: F.size(F.filter(sums, lambda c: c <= uniform(i)))
    whole = F.when(
        F.col("__pieces") > 0,
        F.aggregate(F.sequence(F.lit(1), F.greatest(F.col("__pieces"), F.lit(1))), F.lit(0), lambda n, i: n + drawn(_piece_distribution(), i)),
    ).otherwise(0)
    counted = docs.join(broadcast_if_small(rates, BROADCAST_SOURCES), F.col("source").eqNullSafe(F.col("__source"))).withColumn(
        "__copies", whole + drawn(F.col("__rest"), F.lit(0))
    )
    copy = copy_column or "__copy"
    repeated = counted.where(F.col("__copies") > 0).select(
        *[F.col(f"`{c}`") for c in docs.columns if c != copy],
        F.explode(F.sequence(F.lit(0), F.col("__copies") - 1)).alias(copy),
    )
    # A random partition and a random place in it: together a random place among all rows.
    place = F.xxhash64("doc_id", copy, F.lit(seed), F.lit("place"))
    mixed = repeated.repartition(F.xxhash64("doc_id", copy, F.lit(seed), F.lit("part"))).sortWithinPartitions(place)
    return mixed if copy_column else mixed.drop(copy)
