"""Align the tokens of two tokenizers over the same texts.

The first tokenizer is a byte-level BPE (a ``tokenizers`` JSON file), the second a
``sentencepiece`` model, which puts a space before a text; the first gets the same
space. Tokens are compared by the bytes they stand for:

- Two tokens are linked if their bytes overlap. The start of one of them then lies in
  the other, so an as-of join finds, for each token start of either side, the token of
  the other side that covers it; the union of both directions is all links.
- Where tokens of both sides end at the same byte, the texts are cut into groups.

``count_links`` then tells how common each linked pair of ids is: in how many documents
of the corpus it occurs. Pairs that stand in a large share of all documents would all
meet in one task of a join, so the most common pairs, a bounded number, are sent to
every task; only the rare rest is joined by shuffling.

Defined results: a text has no tokens if it is null or empty, or if the tokens of either
side do not stand for exactly its bytes (a model may alter a text). Repeated rows are
aligned each. Texts of any length are aligned whole. Other columns are ignored.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm.textbytes import BLOCK_BYTES, batch_blocks
from starload.llm.vocabularies import token_bytes
from starload.session import materialize

# The most common pairs that are sent to every task, about 16 bytes each.
COMMON_PAIRS = 500_000
WORDS_REMEMBERED = 1 << 18
# How the byte-level vocabulary cuts a text before merging.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# No token of either side goes on past the last sign before a space.
_WORD_END = re.compile(r"(?<=\S)(?= )")
_WIDE_SPACE = re.compile(r"\s ")
ALIGNED = "n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string, pairs array<bigint>, times array<int>"


class Side:
    """One tokenizer: its ids for a word, and the bytes of every id."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], tokens: list[bytes]):
        self.encode = encode
        self.tokens = pa.array(tokens, pa.large_binary())
        self.sizes = np.fromiter(map(len, tokens), np.int64, len(tokens))
        # Every id with the sign that follows it in the text of the groups.
        self.texts = {sign: pa.array([f"{i}{sign}" for i in range(len(tokens))], pa.large_string()) for sign in ",|;"}
        self.forget()

    def forget(self) -> None:
        self.ids, self.stops, self.altered = np.zeros(0, np.int64), np.zeros(1, np.int64), np.zeros(0, bool)

    def learn(self, words: list[str]) -> None:
        """Encode new words, and see whether their tokens stand for exactly their bytes."""
        found = self.encode(words)
        ids = np.fromiter(chain.from_iterable(found), np.int64)
        stops = np.cumsum([0, *map(len, found)])
        bytes_to = np.concatenate(([0], np.cumsum(self.sizes[ids])))[stops]
        joined = pa.Array.from_buffers(pa.large_binary(), len(found), [None, pa.py_buffer(bytes_to), self.tokens.take(pa.array(ids)).buffers()[2]])
        altered = pc.not_equal(joined, pa.array([" " + word for word in words], pa.large_string()).cast(pa.large_binary()))
        self.altered = np.concatenate([self.altered, altered.to_numpy(zero_copy_only=False)])
        self.stops = np.concatenate([self.stops, stops[1:] + self.stops[-1]])
        self.ids = np.concatenate([self.ids, ids])

    def text_tokens(self, words: np.ndarray, docs: np.ndarray) -> pd.DataFrame:
        """Tokens of a row of known words: document, id, start and end byte."""
        counts = self.stops[words + 1] - self.stops[words]
        ids = self.ids[np.repeat(self.stops[words] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())]
        ends = np.cumsum(self.sizes[ids])
        return pd.DataFrame({"doc": np.repeat(docs, counts), "id": ids, "start": ends - self.sizes[ids], "end": ends})


class Aligner:
    """Both tokenizers, and the words that a task has seen so far."""

    def __init__(self, byte_level: bytes, piece_model: bytes):
        self.sides = byte_level_side(byte_level), piece_side(piece_model)
        self.known: dict[str, int] = {}

    def number(self, words: list[str]) -> np.ndarray:
        if len(self.known) > WORDS_REMEMBERED:
            self.known.clear()
            for side in self.sides:
                side.forget()
        if new := list(set(words) - self.known.keys()):
            for side in self.sides:
                side.learn(new)
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
        return np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))


def byte_level_side(vocabulary: bytes) -> Side:
    ids = {token_bytes(token): i for token, i in json.loads(vocabulary)["model"]["vocab"].items()}
    encoding = tiktoken.Encoding("byte_level", pat_str=_SPLIT, mergeable_ranks=ids, special_tokens={})
    return Side(lambda words: [encoding.encode_ordinary(" " + word) for word in words], sorted(ids, key=ids.get))


def piece_side(model: bytes) -> Side:
    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)

    def token(i: int) -> bytes:
        piece = pieces.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if pieces.is_byte(i) else piece.replace("▁", " ").encode()

    # An empty word is the space that a text ends with; encoded alone, it would get no space put before it.
    space = [pieces.piece_to_id("▁")]
    return Side(lambda words: [ids or space for ids in pieces.encode(words, num_threads=1)], [token(i) for i in range(pieces.vocab_size())])


@lru_cache(maxsize=1)
def aligner(byte_level: bytes, piece_model: bytes) -> Aligner:
    return Aligner(byte_level, piece_model)


def vocabulary_size(model: bytes) -> int:
    return sentencepiece.SentencePieceProcessor(model_proto=model).vocab_size()


def _words(text: str) -> list[str]:
    """The words of a space and the text, each without the space it begins with."""
    return [word[1:] for word in _WORD_END.split(" " + text)] if _WIDE_SPACE.search(" " + text) else text.split(" ")


def _covering(starts: pd.DataFrame, others: pd.DataFrame) -> np.ndarray:
    """For each token, the row of the other side's token that covers its start."""
    left = starts[["doc", "start"]]
    right = others[["doc", "start"]].assign(row=np.arange(len(others)))
    return pd.merge_asof(left, right, on="start", by="doc")["row"].to_numpy(np.int64)


def _group_texts(sides: tuple[Side, Side], tokens: tuple[pd.DataFrame, pd.DataFrame], cuts: np.ndarray, last_of_doc: np.ndarray) -> list[str]:
    """``a1,a2|b1;a3|b2,b3``: the ids of every group, per document."""
    # Tokens in order of group, then side; a group's last token of a side has another sign.
    group = [np.searchsorted(cuts, side["end"].to_numpy()) for side in tokens]
    order = np.argsort(np.concatenate([2 * group[0], 2 * group[1] + 1]), kind="stable")
    texts = []
    for side, frame, sign in zip(sides, tokens, "|;"):
        last = np.isin(frame["end"].to_numpy(), cuts)
        signs = pa.chunked_array([side.texts[","], side.texts[sign]]).combine_chunks()
        texts.append(signs.take(pa.array(frame["id"].to_numpy() + last * len(side.tokens))))
    text = pa.concat_arrays(texts).take(pa.array(order))
    stops = np.frombuffer(text.buffers()[1], np.int64)
    data = text.buffers()[2].to_pybytes()
    places = stops[np.concatenate(([0], np.cumsum(last_of_doc)))].tolist()
    return [data[a : max(a, b - 1)].decode() for a, b in zip(places, places[1:])]


def _align(texts: list[str | None], both: Aligner) -> list[pa.Array]:
    words = [_words(text) if text else [] for text in texts]
    doc, sides = np.repeat(np.arange(len(texts)), [len(w) for w in words]), both.sides
    numbers = both.number(list(chain.from_iterable(words)))
    altered = np.isin(doc, doc[sides[0].altered[numbers] | sides[1].altered[numbers]])
    a, b = (side.text_tokens(numbers[~altered], doc[~altered]) for side in sides)
    a_docs, b_docs = (np.bincount(side["doc"], minlength=len(texts)) for side in (a, b))
    cuts = np.intersect1d(a["end"], b["end"], assume_unique=True)
    # Links by starts of a in b, and by starts of b in a; equal starts are found both ways.
    in_b, in_a = _covering(a, b), _covering(b, a)
    extra = a["start"].to_numpy()[in_a] != b["start"].to_numpy()
    a_rows = np.concatenate([np.arange(len(a)), in_a[extra]])
    b_rows = np.concatenate([in_b, np.flatnonzero(extra)])
    link_doc, width = a["doc"].to_numpy()[a_rows], len(sides[0].tokens) * len(sides[1].tokens)
    pair = a["id"].to_numpy()[a_rows] * len(sides[1].tokens) + b["id"].to_numpy()[b_rows]
    keys, times = np.unique(link_doc * width + pair, return_counts=True)
    stops = np.searchsorted(keys, np.arange(len(texts) + 1) * width).astype(np.int32)
    groups = np.bincount(a["doc"].to_numpy()[np.searchsorted(a["end"], cuts)], minlength=len(texts))
    return [
        pa.array(a_docs), pa.array(b_docs), pa.array(groups), pa.array(np.bincount(link_doc, minlength=len(texts))),
        pa.array(_group_texts(sides, (a, b), cuts, a_docs + b_docs), pa.string()),
        pa.ListArray.from_arrays(pa.array(stops), pa.array(keys % width)),
        pa.ListArray.from_arrays(pa.array(stops), pa.array(times.astype(np.int32))),
    ]


def align_tokens(docs: DataFrame, byte_level: bytes, piece_model: bytes) -> DataFrame:
    """The alignment of every text: ``doc_id``, tokens of both sides, groups, links,
    the ids of all ``groups`` as text (``a1,a2|b1;a3|b2,b3``), and each distinct linked
    pair (a's id times b's vocabulary size, plus b's id) with how many ``times`` it is linked."""
    names = ["doc_id", *(field.split()[0] for field in ALIGNED.split(", "))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = aligner(byte_level, piece_model)
        for batch in batches:
            for rows in batch_blocks(batch, block_bytes=BLOCK_BYTES):
                yield pa.RecordBatch.from_arrays([rows["doc_id"], *_align(rows["text"].to_pylist(), both)], names)

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {ALIGNED}")


def count_links(spark: SparkSession, aligned: DataFrame, second_size: int) -> DataFrame:
    """``aligned`` without its pairs, but with ``count_sum``, the sum over all links of
    how many documents hold the pair, and ``n_best``, the links whose pair is the most
    common one of its first id. ``second_size`` is the second vocabulary's size."""
    # Rows are numbered by what is written, so that repeated documents stay apart.
    aligned = materialize(aligned.withColumn("row", F.monotonically_increasing_id()), spark, "aligned")
    docs = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("docs"))
    docs = docs.withColumn("first_id", F.expr(f"pair div {second_size}"))
    docs = materialize(docs, spark, "pair-counts")
    best = docs.groupBy("first_id").agg(F.max("docs").alias("most"))  # at most one row for each id of the first side
    counts = docs.join(F.broadcast(best), "first_id").select("pair", "docs", (F.col("docs") == F.col("most")).cast("int").alias("best"))
    counts = materialize(counts, spark, "pair-counts")
    # The lowest count from which on pairs are few enough to send: one row for each power of two.
    sizes = counts.groupBy(F.floor(F.log2("docs")).alias("power")).count().orderBy(F.desc("power")).collect()
    least, sent = 1 << 62, 0
    for size in sizes:
        sent += size["count"]
        if sent > COMMON_PAIRS:
            break
        least = 1 << size["power"]
    links = aligned.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select("row", "link.pairs", "link.times").withColumnRenamed("pairs", "pair")
    common, rare = counts.where(F.col("docs") >= least), counts.where(F.col("docs") < least)
    sums = [F.sum(F.col("times") * F.col("docs")).alias("count_sum"), F.sum(F.col("times") * F.col("best")).alias("n_best")]
    met = links.join(F.broadcast(common), "pair", "left")
    known = met.where("docs IS NOT NULL").groupBy("row").agg(*sums)
    rest = met.where("docs IS NULL").select("row", "pair", "times").join(rare.hint("shuffle_hash"), "pair").groupBy("row").agg(*sums)
    totals = known.unionAll(rest).groupBy("row").agg(F.sum("count_sum").alias("count_sum"), F.sum("n_best").alias("n_best"))
    joined = aligned.drop("pairs", "times").join(totals, "row", "left").drop("row")
    return joined.fillna(0, ["count_sum", "n_best"])
