"""Byte-pair encoding of texts with a trained vocabulary, and decoding of its ids.

The vocabulary is a ``tokenizers`` JSON file of byte-pair merges whose words end in
a suffix. Texts are put into Unicode form C and lower case and cut into runs of
letters, single digits and runs of other signs; white space is dropped. A text's
special tokens (such as an end-of-text mark) become their own ids.

A word is a row of parts with the rank of each pair of neighbours beside it. The
lowest rank is looked up, the boundary between its two parts deleted and the ranks
next to it refreshed, until no neighbours can be merged. Many words are merged side
by side as rows of one array, and a task remembers the ids of words it has seen.

Defined results: a null, empty or blank text has no ids, and decodes to an empty
text. Repeated rows are encoded each. Texts of any length are encoded whole. Other
columns are ignored.
"""

from __future__ import annotations

import heapq
import json
import struct
import unicodedata
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from starload.llm.textbytes import BLOCK_BYTES, batch_blocks
from starload.llm.vocabularies import byte_letters

PIECES_REMEMBERED = 1 << 18
ROWS_AT_ONCE = 1 << 14
SHORT_WORD = 128
_WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
_NEVER = np.int32(2**31 - 1)


class BytePairs:
    """The merges of one vocabulary. Ids are packed as little-endian unsigned
    32-bit integers."""

    def __init__(self, vocabulary: bytes):
        content = json.loads(vocabulary)
        model = content["model"]
        ids, suffix = model["vocab"], model["end_of_word_suffix"] or ""
        self.inner = np.array([ids[letter] for letter in byte_letters()], np.int32)
        self.last = np.array([ids[letter + suffix] for letter in byte_letters()], np.int32)
        self.rank = {(ids[left], ids[right]): rank for rank, (left, right) in enumerate(model["merges"])}
        self.merged = np.array([ids[left + right] for left, right in model["merges"]], np.int32)
        pairs = np.array([(left << 32) + right for left, right in self.rank], np.int64)
        self.order = np.argsort(pairs).astype(np.int32)
        self.pairs = pairs[self.order]
        special = {token["content"]: token["id"] for token in content["added_tokens"]}
        self.special = {token.encode(): struct.pack("<I", i) for token, i in special.items()}
        self.tokens = {i: token for token, i in (ids | special).items()}
        self.marks = regex.compile("|".join(map(regex.escape, special)) or r"(?!)")
        self.known: dict[bytes, bytes] = {}

    def encode(self, texts: list[bytes]) -> list[bytes]:
        # Merges never cross white space, so the pieces between are encoded on their own.
        texts = [text.split() for text in texts]
        if len(self.known) > PIECES_REMEMBERED:
            self.known.clear()
        self._learn(set().union(*texts) - self.known.keys())
        return [b"".join(map(self.known.__getitem__, pieces)) for pieces in texts]

    def decode(self, ids: bytes) -> str:
        """Tokens in the vocabulary's own spelling, joined by spaces."""
        return " ".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))

    def _learn(self, pieces: set[bytes]) -> None:
        plain = {piece: piece.lower() for piece in pieces if piece.isalpha()}  # ASCII letters: one word
        mixed = {piece: self._words(piece.decode(errors="replace")) for piece in pieces - plain.keys()}
        words = sorted(set(plain.values()).union(*mixed.values()) - self.special.keys(), key=len)
        short = bisect_right(words, SHORT_WORD, key=len)
        ids = {word: self._merge_long(word) for word in words[short:]} | self.special
        for i in range(0, short, ROWS_AT_ONCE):
            rows = words[i : min(i + ROWS_AT_ONCE, short)]
            ids.update(zip(rows, self._merge_short(rows)))
        self.known.update(zip(plain, map(ids.__getitem__, plain.values())))
        self.known.update((piece, b"".join(map(ids.__getitem__, found))) for piece, found in mixed.items())

    def _words(self, text: str) -> list[bytes]:
        words, place = [], 0
        for mark in self.marks.finditer(text) if self.special else ():
            words += [*self._words(text[place : mark.start()]), mark[0].encode()]
            place = mark.end()
        # A capital sigma becomes the same letter wherever it stands in the word.
        plain = unicodedata.normalize("NFC", text[place:]).replace("Σ", "σ").lower()
        return words + [word.encode() for word in _WORDS.findall(plain)]

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = (left.astype(np.int64) << 32) + right
        found = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        return np.where(self.pairs[found] == pairs, self.order[found], _NEVER)

    def _merge_short(self, words: list[bytes]) -> list[bytes]:
        """Merge many words at a time: a row of parts and one of ranks for each,
        ``ranks[i]`` being that of the parts i and i + 1."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        ends, data = np.cumsum(lengths), np.frombuffer(b"".join(words), np.uint8)
        parts = np.full((len(words), lengths.max() + 1), -1, np.int32)
        columns = np.arange(parts.shape[1] - 1)
        parts[:, :-1][columns < lengths[:, None]] = self.inner[data]
        parts[np.arange(len(words)), lengths - 1] = self.last[data[ends - 1]]
        ranks = np.full(parts.shape, _NEVER, np.int32)
        ranks[:, :-1] = self._ranks(parts[:, :-1], parts[:, 1:])
        live = np.arange(len(words))
        while len(live):
            at = ranks[live].argmin(1)
            lowest = ranks[live, at]
            more = lowest < _NEVER
            live, at, lowest = live[more], at[more], lowest[more]
            rows, part, rank = np.arange(len(live)), parts[live], ranks[live]
            # Delete the boundary between the two parts, then refresh the ranks beside it.
            part[:, :-1] = np.where(columns > at[:, None], part[:, 1:], part[:, :-1])
            rank[:, :-1] = np.where(columns >= at[:, None], rank[:, 1:], rank[:, :-1])
            part[rows, at] = self.merged[lowest]
            rank[rows, at] = self._ranks(part[rows, at], part[rows, at + 1])
            inside = at > 0
            rows, at = rows[inside], at[inside]
            rank[rows, at - 1] = self._ranks(part[rows, at - 1], part[rows, at])
            parts[live], ranks[live] = part, rank
        held = parts >= 0
        stops = [0, *(4 * np.cumsum(held.sum(1))).tolist()]
        ids = parts[held].astype("<u4").tobytes()
        return [ids[a:b] for a, b in zip(stops, stops[1:])]

    def _merge_long(self, word: bytes) -> bytes:
        """The same merges in the same order; a heap finds the lowest rank, so that
        time grows little faster than the word."""
        parts = [*self.inner[[*word[:-1]]].tolist(), int(self.last[word[-1]])]
        before, after = list(range(-1, len(parts) - 1)), [*range(1, len(parts)), -1]
        heap = [(self.rank[pair], i, *pair) for i, pair in enumerate(zip(parts, parts[1:])) if pair in self.rank]
        heapq.heapify(heap)
        while heap:
            rank, i, left, right = heapq.heappop(heap)
            j = after[i]
            if j < 0 or parts[i] != left or parts[j] != right:
                continue  # one of the two parts has been merged since
            parts[i], parts[j], after[i] = int(self.merged[rank]), None, after[j]
            if after[j] >= 0:
                before[after[j]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b >= 0 and (parts[a], parts[b]) in self.rank:
                    heapq.heappush(heap, (self.rank[parts[a], parts[b]], a, parts[a], parts[b]))
        return np.array([p for p in parts if p is not None], "<u4").tobytes()


@lru_cache(maxsize=2)
def byte_pairs(vocabulary: bytes) -> BytePairs:
    return BytePairs(vocabulary)


def encode_texts(docs: DataFrame, vocabulary: bytes) -> DataFrame:
    """``doc_id`` and ``ids``: the token ids of every text, packed as little-endian
    unsigned 32-bit integers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_pairs(vocabulary).encode
        for batch in batches:
            for rows in batch_blocks(batch, block_bytes=BLOCK_BYTES):
                ids = encode([text or b"" for text in rows["text"].to_pylist()])
                yield pa.RecordBatch.from_arrays([rows["doc_id"], pa.array(ids, pa.binary())], ["doc_id", "ids"])

    return docs.selectExpr("doc_id", "CAST(text AS BINARY) AS text").mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids binary")


def decode_ids(encoded: DataFrame, vocabulary: bytes) -> DataFrame:
    """``encoded`` with the column ``decoded``: the tokens of ``ids``, joined by spaces."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = byte_pairs(vocabulary).decode
        for batch in batches:
            for rows in batch_blocks(batch, "ids", BLOCK_BYTES):
                texts = [decode(ids) for ids in rows["ids"].to_pylist()]
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(texts, pa.string())], [*rows.schema.names, "decoded"])

    return encoded.mapInArrow(run, T.StructType([*encoded.schema, T.StructField("decoded", T.StringType())]))
