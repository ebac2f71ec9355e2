"""Find stretches of words that repeat with a period, and collapse them.

A run is a stretch of words with smallest period q (words q apart are equal) of at
least ``min_words`` and two periods, which no neighbouring word extends. Comparing a
text with itself moved by q words, a run is an unbroken diagonal of equal words: at
least q of them, and ``min_words`` - q for short periods. So the text is searched in
bands of lags, each with the longest k-gram that a run of the band cannot avoid:

1. Index the k-grams of the text. Every k-th place is a seed, paired with the later
   occurrences of its k-gram at the lags of the band.
2. Extend a pair along its diagonal in both directions. A table of the furthest place
   covered at each lag stops a diagonal from being extended twice, and pairs inside a
   run of a much shorter period are left out, since they can only find that run again.

A place has at most as many partners as its band has lags, 2k for every k places, so
work grows little faster than the text, also if it is one word over and over.

Defined results: a null, empty or short text has no runs and collapses to its words.
Words are runs of other bytes than ASCII white space and compare byte by byte.
Repeated rows are searched each. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starload.llm.textbytes import batch_blocks, mix

RUN_TYPE = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _bands(n: int, min_words: int) -> Iterator[tuple[int, int, int]]:
    """Gram size k, lowest and highest lag. A diagonal of 2k - 1 equal words holds
    a whole k-gram that starts at a multiple of k."""

    def shortest(lag: int) -> int:
        return max(lag, min_words - lag)

    low = 1
    while 2 * low <= n:
        k, high = 1, low
        while 4 * k - 1 <= shortest(low):
            k *= 2
        while shortest(high + 1) >= 2 * k - 1 and high + 1 < 4 * k - 1:
            high += 1
        yield k, low, high
        low = high + 1


def _equal_ahead(words: np.ndarray, i: int, j: int) -> int:
    """How many words from ``i`` and from ``j`` > ``i`` on are equal, one by one."""
    total, step = 0, 32
    while True:
        b = words[j + total : j + total + step]
        differ = words[i + total : i + total + len(b)] != b
        if differ.any():
            return total + int(differ.argmax())
        total += len(b)
        if len(b) < step:
            return total
        step *= 2


def find_runs(words: np.ndarray, min_words: int = 12) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run of an array of word numbers, by start."""
    n = len(words)
    runs: dict[tuple[int, int], int] = {}
    backward = words[::-1]
    grams = {1: mix(words.astype(np.uint64) + np.uint64(1))}
    for k, low, high in _bands(n, min_words):
        while k not in grams:  # a gram's hash comes from those of its halves
            size = max(grams)
            grams[2 * size] = mix(grams[size][:-size] * np.uint64(3) + grams[size][size:])
        order = np.argsort(grams[k], kind="stable")
        new = np.concatenate(([True], grams[k][order[1:]] != grams[k][order[:-1]]))
        if new.all():
            continue
        places = (np.cumsum(new) - 1) * (n + 1) + order  # sorted by gram, then place
        # Furthest end of the runs of period k or less that begin at or before a place.
        covered = np.zeros(n + 1, np.int64)
        for (start, length), period in runs.items():
            if period <= k:
                covered[start] = max(covered[start], start + length)
        covered = np.maximum.accumulate(covered)
        at = np.flatnonzero((order % k == 0) & (covered[order] < order + high + k))
        first = np.searchsorted(places, places[at] + low)
        last = np.searchsorted(places, places[at] + np.minimum(high, n - order[at]), "right")
        count = np.maximum(last - first, 0)
        seeds = np.repeat(order[at], count)
        partner = order[np.arange(len(seeds)) + np.repeat(first - np.cumsum(count) + count, count)]
        lags = partner - seeds
        useful = covered[seeds] < seeds + lags + k
        seeds, lags = seeds[useful], lags[useful]
        by_lag = np.lexsort((seeds, lags))
        furthest: dict[int, int] = {}
        for lag, seed in zip(lags[by_lag].tolist(), seeds[by_lag].tolist()):
            if seed < furthest.get(lag, 0):
                continue
            end = seed + _equal_ahead(words, seed, seed + lag)
            start = seed - _equal_ahead(backward, n - seed - lag, n - seed)
            furthest[lag] = end
            length = end + lag - start
            if length >= max(min_words, 2 * lag):
                runs.setdefault((start, length), lag)  # lags come in order: the smallest period stays
    return sorted((start, length, period) for (start, length), period in runs.items())


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words outside the repeated periods, joined by spaces; each run keeps its first period."""
    edges = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        edges[start + period] += 1
        edges[start + length] -= 1
    repeated = np.cumsum(edges[:-1]) > 0
    return b" ".join(word for word, drop in zip(words, repeated.tolist()) if not drop) if runs else b" ".join(words)


def periodic_runs(docs: DataFrame, min_words: int = 12) -> DataFrame:
    """``doc_id``, the ``runs`` of its text by start, and the ``collapsed`` text."""

    def search(text: bytes | None) -> tuple[list[tuple[int, int, int]], bytes]:
        words = (text or b"").split()
        numbers: dict[bytes, int] = {}
        runs = find_runs(np.array([numbers.setdefault(word, len(numbers)) for word in words], np.int64), min_words) if len(words) >= min_words else []
        return runs, collapse(words, runs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in batch_blocks(batch):
                runs, texts = zip(*map(search, rows["text"].to_pylist()))
                found = pa.array([[dict(zip(("start", "length", "period"), r)) for r in of_text] for of_text in runs], pa.list_(RUN_TYPE))
                yield pa.RecordBatch.from_arrays([rows["doc_id"], found, pa.array(texts, pa.binary()).cast(pa.string())], ["doc_id", "runs", "collapsed"])

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"
    return docs.selectExpr("doc_id", "CAST(text AS BINARY) AS text").mapInArrow(run, schema)
