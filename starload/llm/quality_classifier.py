"""Quality score by logistic regression over hashed word n-grams.

Features are single tokens and pairs of neighbouring tokens, hashed into a fixed
number of weights. The weights are trained with follow-the-regularised-leader
updates, which keep those of uninformative features at exactly zero. A score is
the dot product of a document's features and the weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.llm.textbytes import SpanHasher, mix, sum_by_row, text_blocks


@dataclass(frozen=True)
class TrainingPlan:
    """``sample_rows`` bounds the labelled documents that training reads; they are
    the first by a hash of their id. The rest are the learner's usual settings."""

    sample_rows: int = 6000
    bits: int = 18
    epochs: int = 6
    alpha: float = 0.5
    beta: float = 1.0
    l1: float = 0.02
    l2: float = 0.1


# Token classes of bytes: 0 white space, 1 letters and other words, 2 digits, 3 punctuation.
_CLASS = np.full(256, 1, np.uint8)
_CLASS[:128] = 3
_CLASS[[*range(0x09, 0x0E), 0x20]] = 0
_CLASS[48:58] = 2
_CLASS[65:91] = _CLASS[97:123] = 1


def hashed_ngrams(offsets: np.ndarray, data: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of all rows, and each row's first (with the total at the end).

    Tokens are runs of letters, digits or punctuation. A pair of equal tokens is
    one shared feature, whatever the token, so that stuttering texts look alike;
    so is a word all in capitals.
    """
    kind = _CLASS[data]
    cut = np.ones(len(data), bool)
    cut[1:] = kind[1:] != kind[:-1]
    cut[offsets[:-1][offsets[:-1] < len(data)]] = True
    starts = np.flatnonzero(cut)
    ends = np.append(starts[1:], len(data))[: len(starts)]
    words = kind[starts] != 0
    starts, ends = starts[words], ends[words]
    firsts = np.searchsorted(starts, offsets)
    if not len(starts):
        return np.zeros(0, np.int64), firsts
    hashes = SpanHasher(data, lower=True)(starts, ends)
    pairs = mix(hashes[:-1] * np.uint64(3) + hashes[1:])
    pairs[hashes[:-1] == hashes[1:]] = np.uint64(0x51)
    capitals = (data >= 65) & (data < 91)
    shout = np.concatenate(([0], np.cumsum(capitals)))
    shout = (shout[ends] - shout[starts] == ends - starts) & (ends - starts > 1)
    # A row's last token has no pair: it gives the feature of a text's end.
    features = np.empty((len(starts), 2), np.uint64)
    features[:, 0] = np.where(shout, np.uint64(0x52) << np.uint64(40), hashes)
    features[:-1, 1] = pairs
    features[firsts[1:][firsts[1:] > firsts[:-1]] - 1, 1] = np.uint64(0x53)
    return (mix(features.ravel()) >> np.uint64(64 - bits)).astype(np.int64), firsts * 2


def _collect_features(bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, offsets, data in text_blocks(batch.column("text")):
                features, firsts = hashed_ngrams(offsets, data, bits)
                found = [np.unique(features[a:b], return_counts=True) for a, b in zip(firsts, firsts[1:])]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("label").slice(row, len(found)),
                        pa.array([f.astype(np.int32) for f, _ in found], pa.list_(pa.int32())),
                        pa.array([(n / np.sqrt(max(1, n.sum()))).astype(np.float32) for _, n in found], pa.list_(pa.float32())),
                    ],
                    ["label", "features", "amounts"],
                )
    return run


def follow_the_regularised_leader(examples: list[tuple[np.ndarray, np.ndarray, float]], plan: TrainingPlan) -> np.ndarray:
    """Weights after ``epochs`` passes over (features, amounts, label) in a fixed random order."""
    z, n = np.zeros(1 << plan.bits), np.zeros(1 << plan.bits)
    weigh = lambda zi, ni: np.where(np.abs(zi) > plan.l1, (np.sign(zi) * plan.l1 - zi) / ((plan.beta + np.sqrt(ni)) / plan.alpha + plan.l2), 0.0)
    order = np.random.default_rng(0)
    for _ in range(plan.epochs):
        for k in order.permutation(len(examples)):
            i, x, label = examples[k]
            w = weigh(z[i], n[i])
            gradient = (1 / (1 + np.exp(-np.clip(w @ x, -30, 30))) - label) * x
            squares = n[i] + gradient**2
            z[i] += gradient - (np.sqrt(squares) - np.sqrt(n[i])) / plan.alpha * w
            n[i] = squares
    return weigh(z, n).astype(np.float32)


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int) -> DataFrame:
    """``text`` and ``label`` of at most ``rows`` labelled documents.

    ``labels`` has ``doc_id`` and ``label``; rows with a null in either are left out.
    """
    chosen = labels.where("doc_id is not null and label is not null").groupBy("doc_id").agg(F.max("label").alias("label"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # at most ``rows`` small rows


def train_quality(docs: DataFrame, labels: DataFrame, plan: TrainingPlan = TrainingPlan()) -> np.ndarray:
    """Weights learnt from a bounded sample of the labelled documents (label 1: good)."""
    sample = labelled_sample(docs, labels, plan.sample_rows).select(F.col("label").cast("double").alias("label"), "text")
    table = sample.mapInArrow(_collect_features(plan.bits), "label double, features array<int>, amounts array<float>").toArrow()
    rows = zip(table["label"].to_pylist(), table["features"], table["amounts"])
    examples = [(f.values.to_numpy(), x.values.to_numpy().astype(np.float64), y) for y, f, x in rows if len(f)]
    examples.sort(key=lambda e: (len(e[0]), e[2], e[0].tobytes()))  # rows arrive in any order
    return follow_the_regularised_leader(examples, plan)


def score_quality(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every document's whole text.

    A text without tokens, or a null, scores 0.5: nothing speaks for or against it.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)  # 2 ** bits numbers
    bits = len(weights).bit_length() - 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, offsets, data in text_blocks(batch.column("text")):
                features, firsts = hashed_ngrams(offsets, data, bits)
                product = sum_by_row(shared.value[features], firsts) / np.sqrt(np.maximum(1, np.diff(firsts)))
                score = 1 / (1 + np.exp(-np.clip(product, -30, 30)))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(row, len(score)), pa.array(score)], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {dict(docs.dtypes)['doc_id']}, score double")
