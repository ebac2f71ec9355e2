"""Find benchmark passages in documents, also slightly edited ones.

By the q-gram lemma, a passage of n characters that was changed by at most e
edits still shares n + 1 - q(e + 1) of its q-grams with the original, all of
them close to one diagonal: the distance between place in the document and place
in the benchmark item changes by at most e. So shared q-grams are counted in
overlapping bands of diagonals, regions with enough of them are kept, and a
banded alignment settles their number of edits. A region with too many edits as a
whole, as when the middle of a passage was rewritten, is searched for every
stretch that is a leak by itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starload.llm.textbytes import SpanHasher, batch_blocks, text_blocks

# Texts are searched in blocks of about this many bytes: the search takes some 60 bytes of memory for each.
_SEARCH_BYTES = 1 << 18


@dataclass(frozen=True)
class LeakLimits:
    """A leak is a stretch of ``length`` letters and digits of an item (or the
    whole item, if shorter but of at least ``least``) with at most ``edits`` edits
    per ``length``. Still shorter items count if they stand in a text whole and
    unchanged; those under ``shortest`` are too common to name a passage.
    ``block_bytes`` of benchmark text are searched for at a time."""

    length: int = 80
    least: int = 40
    shortest: int = 20
    edits: int = 4
    q: int = 12
    block_bytes: int = 8 << 20


# Letters (A-Z lowered), digits and bytes of other alphabets stay; the rest is skipped.
_KEPT = np.zeros(256, np.uint8)
_KEPT[48:58] = np.arange(48, 58)
_KEPT[97:123] = np.arange(97, 123)
_KEPT[65:91] = np.arange(97, 123)
_KEPT[128:] = np.arange(128, 256)


def _shrink(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text without spaces, signs and capitals; each row's start; each byte's old place."""
    x = _KEPT[data]
    places = np.flatnonzero(x)
    return x[places], np.searchsorted(places, offsets), places


def _qgrams(x: np.ndarray, rows: np.ndarray, q: int) -> tuple[np.ndarray, np.ndarray]:
    """Places whose q-gram lies in one row, and its hash."""
    places = np.arange(max(0, len(x) - q + 1))
    ends = rows[np.searchsorted(rows, places, "right")] if len(places) else places
    places = places[places + q <= ends]
    return places, SpanHasher(x)(places, places + q)


class BenchmarkIndex:
    """All q-grams of a block of benchmark items, sorted by hash."""

    def __init__(self, items: list[tuple[int, str]], limits: LeakLimits):
        self.ids = [i for i, _ in items]
        raw = [(t or "").encode() for _, t in items]
        offsets = np.concatenate(([0], np.cumsum([len(t) for t in raw]))).astype(np.int64)
        self.text, self.rows, _ = _shrink(offsets, np.frombuffer(b"".join(raw), np.uint8))
        places, hashes = _qgrams(self.text, self.rows, limits.q)
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.places = hashes[order], places[order]
        sizes = np.diff(self.rows)
        begins = np.zeros(len(self.text) + 1, np.int64)
        begins[self.rows[:-1][(sizes >= max(limits.shortest, limits.q)) & (sizes < limits.least)]] = 1
        # How many of the sorted q-grams before each one begin a short item.
        self.short = np.concatenate(([0], np.cumsum(begins[self.places])))
        self.seen = np.zeros(1 << 22, bool)
        self.seen[(self.hashes >> np.uint64(42)).astype(np.int64)] = True


def banded_edit_distance(a: np.ndarray, b: np.ndarray, most: int, off: int | None = None) -> int:
    """Edits between ``a`` and ``b``, or ``most + 1`` if there are more.

    Only places at most ``off`` (default ``most``) from the diagonal are filled in, so
    edits that lead further away are not seen."""
    off, far = min(most, most if off is None else off), most + 1
    if abs(len(a) - len(b)) > off:
        return far
    if len(a) == len(b) and np.array_equal(a, b):
        return 0
    width = 2 * off + 1
    shifts = np.arange(width) - off
    row = np.where(shifts >= 0, shifts, far)
    padded = np.concatenate((np.zeros(off, np.int64) - 1, b.astype(np.int64), np.zeros(width, np.int64) - 1))
    for i in range(1, len(a) + 1):
        change = row + (padded[i - 1 : i - 1 + width] != a[i - 1])
        drop = np.append(row[1:], far) + 1
        new = np.minimum(change, drop)
        new[(i + shifts < 0) | (i + shifts > len(b))] = far
        if 0 <= off - i:
            new[off - i] = i
        new = np.minimum.accumulate(new - shifts) + shifts  # letters put in, from left to right
        row = np.minimum(new, far)
        if row.min() > most:
            return far
    return int(row[len(b) - len(a) + off])


def align_stretches(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fewest edits between each column of ``a`` and any part of that column of
    ``b`` near the diagonal, and how far off it that part starts and ends.

    ``b`` has as many more rows as there are places off the diagonal, less one."""
    width = len(b) - len(a) + 1
    shifts = np.arange(width, dtype=np.int32)[:, None]
    row = np.repeat(shifts, a.shape[1], axis=1)  # edits times width, plus the shift at the start
    for i, letters in enumerate(a):
        new = row + width * (b[i : i + width] != letters)
        np.minimum(new[:-1], row[1:] + width, out=new[:-1])
        row = np.minimum.accumulate(new - width * shifts, axis=0) + width * shifts  # letters put in
    last = row.argmin(axis=0)
    best = row[last, np.arange(a.shape[1])]
    return best // width, best % width, last


def _short_leaks(x: np.ndarray, rows: np.ndarray, index: BenchmarkIndex, size: int, most: int, band: int, tried: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
    """(row, item, start, end, edits) of the stretches of ``size`` letters with at
    most ``most`` edits. ``tried`` has columns row, item, place in the benchmark and
    lowest diagonal of a ``band``."""
    for at in range(0, len(tried), 1 << 13):
        row, item, begin, diagonal = tried[at : at + (1 << 13)].T
        base = begin + diagonal - most
        here = base + np.arange(size + band + 2 * most - 1)[:, None]
        inside = (here >= rows[row]) & (here < rows[row + 1])
        edits, first, last = align_stretches(index.text[begin + np.arange(size)[:, None]], np.where(inside, x[np.clip(here, 0, len(x) - 1)], 0))
        good = edits <= most
        start, end = np.maximum(base + first, rows[row]), np.minimum(base + size + last, rows[row + 1])
        yield from zip(*(v[good].tolist() for v in (row, item, start, end, edits)))


def _whole_items(x: np.ndarray, rows: np.ndarray, index: BenchmarkIndex, places: np.ndarray, left: np.ndarray, count: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
    """(row, item, start, end, 0) of the short items that stand in a text unchanged."""
    begun = np.flatnonzero(index.short[left + count] > index.short[left])
    for here, first, n in zip(places[begun].tolist(), left[begun].tolist(), count[begun].tolist()):
        row = int(np.searchsorted(rows, here, "right")) - 1
        for at in range(first, first + n):
            if index.short[at + 1] > index.short[at]:
                item = int(np.searchsorted(index.rows, index.places[at], "right")) - 1
                letters = index.text[index.rows[item] : index.rows[item + 1]]
                end = here + len(letters)
                if end <= rows[row + 1] and np.array_equal(letters, x[here:end]):
                    yield row, item, here, end, 0


def _regions(x: np.ndarray, rows: np.ndarray, index: BenchmarkIndex, limits: LeakLimits) -> list[tuple[int, int, int, int, int]]:
    """(row, item, start, end, edits) of the leaks in a block of shrunk texts."""
    places, hashes = _qgrams(x, rows, limits.q)
    hit = index.seen[(hashes >> np.uint64(42)).astype(np.int64)]
    places, hashes = places[hit], hashes[hit]
    left = np.searchsorted(index.hashes, hashes, "left")
    count = np.searchsorted(index.hashes, hashes, "right") - left
    places, left, count = places[count > 0], left[count > 0], count[count > 0]
    found = set(_whole_items(x, rows, index, places, left, count))
    needed = lambda n, e: max(1, n + 1 - limits.q * (e + 1))
    scaled = lambda n: limits.edits * n // limits.length
    fewest = min(needed(n, scaled(n)) for n in range(limits.least, limits.length + 1))
    # Whatever the diagonal, a leak's q-grams lie close together.
    reach = limits.length + limits.edits
    dense = np.zeros(len(places), bool)
    if len(places) >= fewest:
        close = np.flatnonzero(places[fewest - 1 :] - places[: len(places) - fewest + 1] <= reach)
        marks = np.zeros(len(places) + 1, np.int64)
        np.add.at(marks, close, 1)
        np.add.at(marks, close + fewest, -1)
        dense = np.cumsum(marks[:-1]) > 0
    places, left, count = places[dense], left[dense], count[dense]
    if not len(places):
        return sorted(found)
    there = index.places[np.repeat(left, count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)]
    here = np.repeat(places, count)
    item = np.searchsorted(index.rows, there, "right") - 1
    row = np.searchsorted(rows, here, "right") - 1
    partial: dict[int, list[np.ndarray]] = {}
    width = 2 * (limits.edits + 1)
    for shift in (0, width // 2):  # bands overlap by half
        band = (here - there + len(index.text) + shift) // width
        order = np.lexsort((here, band, item, row))
        keys = np.stack([row[order], item[order], band[order]], axis=1)
        gap = np.diff(here[order]) > limits.length
        cuts = np.flatnonzero(np.any(keys[1:] != keys[:-1], axis=1) | gap) + 1
        for a, b in zip(np.append(0, cuts), np.append(cuts, len(order))):
            if b - a < fewest:
                continue
            k, group = item[order[a]], order[a:b]
            size = int(index.rows[k + 1] - index.rows[k])
            first, last = group[0], group[-1]
            start, end = int(here[first]), int(here[last]) + limits.q
            begin, stop = int(there[first]), int(there[last]) + limits.q
            wanted = min(limits.length, size)
            # An edit near the end of an item hides the q-grams behind it.
            head, tail = min(begin - int(index.rows[k]), limits.q, start - int(rows[row[first]])), min(int(index.rows[k + 1]) - stop, limits.q, int(rows[row[first] + 1]) - end)
            for grow_head, grow_tail in ((head, tail), (0, 0)):
                s, e, i, j = start - grow_head, end + grow_tail, begin - grow_head, stop + grow_tail
                if j - i < wanted or j - i < limits.least:
                    continue
                most = scaled(j - i)
                edits = banded_edit_distance(index.text[i:j], x[s:e], most, 2 * width)  # all hits lie within one band
                if edits <= most:
                    found.add((int(row[first]), int(k), s, e, edits))
                    break
            else:
                if size < limits.least:
                    continue
                shared = np.unique(there[group]) - int(index.rows[k])
                begins = np.arange(max(0, shared[0] + limits.q - wanted), min(size - wanted, shared[-1]) + 1)
                held = np.searchsorted(shared, begins + wanted - limits.q, "right") - np.searchsorted(shared, begins)
                begins = begins[held >= needed(wanted, scaled(wanted))] + index.rows[k]
                lowest = int(band[first]) * width - len(index.text) - shift
                partial.setdefault(wanted, []).append(np.stack([np.full(len(begins), v) for v in (row[first], k)] + [begins, np.full(len(begins), lowest)], axis=1))
    stretches = [leak for size, tried in partial.items() for leak in _short_leaks(x, rows, index, size, scaled(size), width, np.concatenate(tried))]
    # Of stretches that overlap, the one with the fewest edits stands for all.
    whole = {pair: list(leaks) for pair, leaks in groupby(sorted(found), itemgetter(0, 1))}
    for pair, leaks in groupby(sorted(stretches, key=itemgetter(0, 1, 4, 2, 3)), itemgetter(0, 1)):
        leaks = list(leaks)
        low = min(leak[2] for leak in leaks)
        covered = np.zeros(max(leak[3] for leak in leaks) - low, bool)
        for _, _, s, e, _ in whole.get(pair, []):
            covered[max(s - low, 0) : max(e - low, 0)] = True
        for leak in leaks:
            place = slice(leak[2] - low, leak[3] - low)
            if not covered[place].any():
                covered[place] = True
                found.add(leak)
    return sorted(found)


def _blocks(spark: SparkSession, benchmark: DataFrame, limits: LeakLimits) -> Iterator[Broadcast]:
    """The benchmark's indexes, each small enough to send to every task."""
    items = benchmark.where("text is not null").select("item_id", "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // limits.block_bytes)
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).distinct().collect()
        yield spark.sparkContext.broadcast(BenchmarkIndex(sorted(map(tuple, rows), key=lambda r: (r[0] is None, r[0] or 0, r[1])), limits))


def _leaks(texts: pa.Array, index: BenchmarkIndex, limits: LeakLimits) -> Iterator[tuple[int, int, int, int, int]]:
    """(row, item id, start, end, edits) of every leak, in byte places of the text."""
    for first, offsets, data in text_blocks(texts, _SEARCH_BYTES):
        x, rows, places = _shrink(offsets, data)
        for r, item, start, end, edits in _regions(x, rows, index, limits):
            yield first + r, index.ids[item], int(places[start] - offsets[r]), int(places[end - 1] + 1 - offsets[r]), edits


def find_leaks(spark: SparkSession, docs: DataFrame, benchmark: DataFrame, limits: LeakLimits = LeakLimits()) -> DataFrame:
    """One row per benchmark passage found: ``doc_id, item_id, start, end, edits``.

    ``start`` and ``end`` are byte places in the UTF-8 text; upper case, spaces
    and signs make no difference. Null texts match nothing. The benchmark may be of any size: it is searched for
    in blocks, and every block meets every document.
    """
    schema = T.StructType([docs.schema["doc_id"], T.StructField("item_id", T.LongType()), *[T.StructField(n, T.LongType()) for n in ("start", "end", "edits")]])
    kinds = [pa.int64()] * 4

    def search(index: Broadcast):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if leaks := list(_leaks(batch.column("text"), index.value, limits)):
                    rows, *columns = zip(*leaks)
                    yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(rows)), *map(pa.array, columns, kinds)], schema.names)

        return docs.select("doc_id", "text").mapInArrow(run, schema)

    leaks = spark.createDataFrame([], schema)
    for index in _blocks(spark, benchmark, limits):
        leaks = leaks.unionAll(search(index))
    return leaks


def drop_contaminated(spark: SparkSession, docs: DataFrame, benchmark: DataFrame, limits: LeakLimits = LeakLimits()) -> DataFrame:
    """``docs`` without the documents that hold a benchmark passage, in one pass
    per block of the benchmark."""

    def clean(index: Broadcast):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for rows in batch_blocks(batch, block_bytes=_SEARCH_BYTES):
                    kept = np.ones(rows.num_rows, bool)
                    kept[[row for row, *_ in _leaks(rows.column("text"), index.value, limits)]] = False
                    yield rows.filter(pa.array(kept))

        return run

    for index in _blocks(spark, benchmark, limits):
        docs = docs.mapInArrow(clean(index), docs.schema)
    return docs
