"""Remove passages that an earlier document already holds, by sorted suffix ranks.

Texts are bytes. A position's rank names the bytes that follow it, and Spark sorts
all positions by (rank, rank at a greater length), as prefix doubling does. What
is unique at one length is done with; the rest is ranked again at the next, until
the length that counts as a repeat is reached.

Not every position needs a rank. Of the positions in any stretch as long as a
repeat, the one with the lowest hash is ranked (its anchor), so equal stretches
have the same anchor wherever they stand. Neighbouring stretches with one anchor
form a region. The first rank is that of the anchor, the second that of its
region. Regions that differ around an equal anchor are cut into parts of a few
stretches, ranked by the bytes that those have in common, and only parts that
another document has too are ranked stretch by stretch.

Disk is kept low: anchors are ranked in shares, one after the other, and each step
removes its shuffles before the next begins.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starload.llm.textbytes import SpanHasher, text_blocks
from starload.session import materialize

_ANCHOR_BYTES = 20
_PLACE_BITS = 21
_SHARES = 2
_PART_STRETCHES = 8


def _anchors(offsets: np.ndarray, data: np.ndarray, length: int, share: int) -> tuple[np.ndarray, ...]:
    """Anchor rank, region rank, row, first stretch, anchor's distance from it and number
    of stretches of every region whose anchor belongs to the share."""
    anchor = min(_ANCHOR_BYTES, length)
    hasher = SpanHasher(data)
    places = np.arange(max(0, len(data) - anchor + 1))
    ranks = hasher(places, places + anchor)
    # The lowest hash of each stretch, by doubling the width looked at. Low bits hold the place, modulo a block.
    low = np.uint64((1 << _PLACE_BITS) - 1)
    lowest = (ranks & ~low) | (places.astype(np.uint64) & low)
    width, size = length - anchor + 1, 1
    while size * 2 <= width:
        lowest = np.minimum(lowest[:-size], lowest[size:])
        size *= 2
    if size < width:
        lowest = np.minimum(lowest[: len(lowest) - width + size], lowest[width - size :])
    starts = np.arange(len(lowest))
    row = np.searchsorted(offsets, starts, "right") - 1
    inside = starts + length <= offsets[np.minimum(row + 1, len(offsets) - 1)]
    starts, row = starts[inside], row[inside]
    place = starts + (((lowest[inside] & low).astype(np.int64) - starts) & int(low))
    cut = np.flatnonzero(np.concatenate(([True], (place[1:] != place[:-1]) | (row[1:] != row[:-1])))) if len(starts) else starts
    count = np.diff(np.append(cut, len(starts)))
    ours = ranks[place[cut]] % np.uint64(_SHARES) == share
    cut, count = cut[ours], count[ours]
    first, place, row = starts[cut], place[cut], row[cut]
    return ranks[place], hasher(first, first + count + length - 1), row, first - offsets[row], place - first, count


def _packed(start: np.ndarray, lead: np.ndarray, count: np.ndarray) -> pa.Array:
    """``at``: first stretch, the anchor's distance from it and number of stretches in one number."""
    return pa.array(start << 16 | lead << 8 | count)


def _ranked_regions(length: int, share: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, offsets, data in text_blocks(batch.column("text")):
                if len(data) < length:
                    continue
                anchor, region, row, *at = _anchors(offsets, data, length, share)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor.view(np.int64)), pa.array(region.view(np.int64)), batch.column("doc_id").take(pa.array(first + row)), _packed(*at)],
                    ["anchor", "region", "doc_id", "at"],
                )

    return run


def _ranked_parts(length: int, width: int):
    """Rank of every part of the listed regions (``at``) of each text.

    A part holds the stretches whose distance to the anchor is the same multiple of
    ``width``, and is ranked by the bytes that all stretches so placed have in common.
    Equal stretches thus lie in parts of equal rank; with a width of 1, a part is a stretch.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, offsets, data in text_blocks(batch.column("text")):
                n = len(offsets) - 1
                listed = batch.column("at").slice(first, n)
                at = listed.flatten().to_numpy()
                row = np.repeat(np.arange(n), listed.value_lengths().fill_null(0).to_numpy())
                start, far, near = at >> 16, at >> 8 & 255, (at >> 8 & 255) - (at & 255) + 1
                parts = far // width - near // width + 1
                ahead = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
                row, place, far, near = (np.repeat(x, parts) for x in (row, start + far, far, near))
                step = (far // width - ahead) * width
                far, near = np.minimum(far, step + width - 1), np.maximum(near, step)
                begin = offsets[row] + place - step
                ranks = SpanHasher(data)(begin, begin + length - width + 1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ranks.view(np.int64)), batch.column("doc_id").take(pa.array(first + row)), _packed(place - far, far, far - near + 1)],
                    ["part", "doc_id", "at"],
                )

    return run


def _without_repeats(length: int):
    names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for source, listed in zip(batch.column("text"), batch.column("at")):
                text = np.frombuffer((source.as_py() or "").encode(), np.uint8)
                change = np.zeros(len(text) + 1, np.int32)
                if listed.is_valid and len(text):
                    at = listed.values.to_numpy()
                    np.add.at(change, at >> 16, 1)
                    np.add.at(change, (at >> 16) + (at & 255) + length - 1, -1)
                removed = np.cumsum(change[:-1]) > 0
                kept = text[~removed].tobytes()
                spans = int(removed[:1].sum() + (removed[1:] & ~removed[:-1]).sum())
                out.append((len(text), int(removed.sum()), spans, hashlib.sha256(kept).hexdigest(), kept.decode(errors="ignore")))
            columns = zip(*out) if out else [[]] * 5
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, columns, [pa.int64()] * 3 + [pa.string()] * 2)], names)

    return run


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, length: int = 50) -> DataFrame:
    """Texts without the bytes covered by a string of ``length`` bytes (at most 200)
    that also starts in a document of smaller id; overlaps count.

    One row per document: ``doc_id, n_bytes, n_removed, n_spans`` (runs removed),
    ``kept_sha256`` of the bytes left and ``kept_text``, those bytes as text, less
    a character cut in two. Null texts are empty. A document with a null id keeps
    all, and takes nothing from others. An id must stand for one text; a row may
    be repeated.
    """
    if not 1 <= length <= 200:
        raise ValueError("length must lie between 1 and 200 bytes")
    kind = dict(docs.dtypes)["doc_id"]
    texts = docs.select("doc_id", "text")
    named = texts.where("doc_id is not null and octet_length(text) >= " + str(length))
    same_anchor, same_region, same_part = Window.partitionBy("anchor"), Window.partitionBy("anchor", "region"), Window.partitionBy("part")

    def ranked_regions(share: int) -> DataFrame:
        regions = named.mapInArrow(_ranked_regions(length, share), f"anchor long, region long, doc_id {kind}, at long")
        ranked = (
            regions.withColumn("low", F.min("region").over(same_anchor)).withColumn("high", F.max("region").over(same_anchor))
            .withColumn("owner", F.min("doc_id").over(same_region))
            .where((F.col("owner") < F.col("doc_id")) | (F.col("low") < F.col("high")))
            .select("doc_id", "at", (F.col("owner") < F.col("doc_id")).alias("repeated"))
        )
        return materialize(ranked, spark, "regions", compact=True)

    def ranked_parts(listed: DataFrame, width: int) -> DataFrame:
        by_doc = listed.groupBy("doc_id").agg(F.collect_list("at").alias("at"))
        parts = named.join(by_doc, "doc_id").select("doc_id", "text", "at").mapInArrow(_ranked_parts(length, width), f"part long, doc_id {kind}, at long")
        return parts.withColumn("owner", F.min("doc_id").over(same_part)).withColumn("last", F.max("doc_id").over(same_part))

    ranked = reduce(DataFrame.unionAll, [ranked_regions(share) for share in range(_SHARES)])
    width = min(_PART_STRETCHES, max(1, length - _ANCHOR_BYTES + 1))
    shared = materialize(ranked_parts(ranked.where("not repeated"), width).where("owner < last").select("doc_id", "at"), spark, "parts", compact=True)
    later = materialize(ranked_parts(shared, 1).where("owner < doc_id").select("doc_id", "at"), spark, "stretches", compact=True)
    marks = ranked.where("repeated").select("doc_id", "at").unionAll(later).groupBy("doc_id").agg(F.collect_list("at").alias("at"))
    return texts.join(marks, "doc_id", "left").select("doc_id", "text", "at").mapInArrow(
        _without_repeats(length), f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept_text string"
    )
