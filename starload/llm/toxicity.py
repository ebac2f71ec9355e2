"""Toxicity score by a support vector machine on a subsequence string kernel.

The kernel compares phrases by the letter subsequences they share: four letters in
order, up to two other letters between them, each letter of the stretch costing a
factor. ``idiot``, ``idixot`` and ``i-d-i-o-t`` share most of theirs, and so do
``go home now`` and ``go hom3 now``. Landmark phrases give every phrase a short vector
(the Nystroem approximation of the kernel), on which a linear machine is trained.

Labels belong to whole texts, so a text counts as the set of its phrases: all stretches
of one to three words, where scripts without spaces have a word for each character. It
is as toxic as its most toxic phrase. A toxic text is represented by the phrase that
tells its like from clean texts best; a clean one by the phrases that the machine,
trained again and again, takes for the most toxic.

Null and empty texts have no phrases and score near 0. Repeated rows are scored each,
and count once for each row in training.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.llm.textbytes import SpanHasher, mix, text_blocks
from starload.session import materialize

_BITS = 16
_SPAN = 6
_DECAY = 0.75
# Words of the longest phrase.
_PHRASE = 3
# A longer run of letters counts as several words.
_WORD_BYTES = 32
# Phrase scores beyond this count as equally sure.
_SURE = 2.5
# Offsets of the letters of a subsequence that starts at 0.
_SHAPES = [(0, *rest) for rest in combinations(range(1, _SPAN), 3)]
_AMOUNTS = np.array([_DECAY ** (s[-1] + 1) for s in _SHAPES], np.float32)
_CODES = mix(np.arange(1, 4 * 256 + 1, dtype=np.uint64)).reshape(4, 256).astype(np.uint32)

# What counts as a letter: a-z (A-Z are lowered) and all bytes of other alphabets.
_LETTER = np.zeros(256, np.uint8)
_LETTER[97:123] = np.arange(97, 123)
_LETTER[65:91] = np.arange(97, 123)
_LETTER[128:] = np.arange(128, 256)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


@dataclass(frozen=True)
class ToxicityPlan:
    """``sample_rows`` bounds the labelled documents of each label that training
    reads: the first by a hash of their id. ``rounds`` is how often the machine
    learns from the clean phrases that it took for toxic."""

    sample_rows: int = 4000
    rounds: int = 8
    landmarks: int = 256
    penalty: float = 30.0


@dataclass(frozen=True)
class ToxicityModel:
    """Weight of each hashed subsequence, and the line that turns a text's highest
    phrase score into log odds."""

    weights: np.ndarray
    bias: float
    slope: float
    intercept: float


def _cuts(y: np.ndarray) -> np.ndarray:
    """Where words begin without a gap: at each character of a script that has no
    spaces (Chinese, Japanese, Thai and its neighbours), and within very long words."""
    after = np.append(y[1:], np.uint8(0))
    begins = (y >= 0xE3) & (y <= 0xE9) | (y == 0xE0) & (after >= 0xB8) & (after <= 0xBB) | (y == 0xF0) & (after >= 0xA0)
    places = np.arange(len(y))
    depth = places - np.maximum.accumulate(np.where(begins | (y == 0), places, 0))
    begins |= (depth > 1) & (depth % _WORD_BYTES == 1) & (y > 0)
    begins[1:] &= y[:-1] > 0
    return np.flatnonzero(begins)


def _letters(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All rows as lower-case letters with one 0 between words, and the place of
    each row's start. Signs and digits inside words vanish, and words of one
    letter close up, so that spelled-out words become whole."""
    letters = _LETTER[data]
    gap = _SPACE[data]
    gap[offsets[:-1][offsets[:-1] < len(data)]] |= letters[offsets[:-1][offsets[:-1] < len(data)]] == 0
    kept = (letters > 0) | gap
    place = np.concatenate(([0], np.cumsum(kept)))[offsets]
    x = letters[kept]
    # Keep one gap of several, and at least one before each row.
    blank = x == 0
    ends = np.zeros(len(x) + 1, bool)
    ends[place] = True
    wanted = ~blank
    wanted[1:] |= blank[1:] & ~blank[:-1]
    if len(x):
        wanted[0] = True
        single = np.zeros(len(x), bool)  # a gap between two words of one letter
        i = np.flatnonzero(wanted & blank)
        i = i[(i >= 2) & (i < len(x) - 2)]
        single[i] = ~blank[i - 1] & blank[i - 2] & ~blank[i + 1] & blank[i + 2] & (x[i - 1] < 128) & (x[i + 1] < 128) & ~ends[i] & ~ends[i + 1]
        wanted &= ~single
    y = x[wanted]
    place = np.concatenate(([0], np.cumsum(wanted)))[place]
    # Rows are parted by a gap of their own.
    y = np.insert(y, place[:-1], 0)
    place = place + np.arange(len(place))
    y = np.append(y, np.uint8(0))
    cuts = _cuts(y)
    return np.insert(y, cuts, 0), place + np.searchsorted(cuts, place)


def _words(x: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The gap before each word, the gap after it, and each row's first word (with the
    total at the end)."""
    gaps = np.flatnonzero(x == 0)
    long = np.diff(gaps) > 1
    starts = gaps[:-1][long]
    return starts, gaps[1:][long], np.searchsorted(starts, place)


def _phrases(starts: np.ndarray, ends: np.ndarray, firsts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per number of words: the first word of each phrase of a row, and its last."""
    final = np.repeat(firsts[1:], np.diff(firsts)) - 1
    words = np.arange(len(starts))
    for more in range(_PHRASE):
        first = words[words + more <= final]
        yield first, first + more


def _hashed(x: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Per shape: the place of its last letter, and its hash from every place on."""
    codes = [c[x] for c in _CODES]
    for shape in _SHAPES:
        n = max(0, len(x) - shape[-1])
        hashed = codes[0][:n].copy()
        for code, k in zip(codes[1:], shape[1:]):
            hashed ^= code[k : k + n]
        yield shape[-1], hashed >> np.uint32(32 - _BITS)


def _norms(lengths: np.ndarray) -> np.ndarray:
    """Size of a phrase's vector of subsequences, by its length with both outer gaps."""
    table = np.arange(lengths.max(initial=0) + 1)
    total = sum(np.maximum(table - s[-1], 0) * _DECAY ** (2 * s[-1] + 2) for s in _SHAPES)
    return np.sqrt(np.maximum(total, _DECAY**8))[lengths]


def phrase_scores(x: np.ndarray, starts: np.ndarray, ends: np.ndarray, firsts: np.ndarray, weights: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Per number of words: first and last word of each phrase, and the sum of the
    weights of its subsequences over the size of its vector."""
    final = np.repeat(firsts[1:], np.diff(firsts)) - 1
    words, sizes = np.arange(len(starts)), ends - starts
    places = np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
    # Letters left from each place to the end of its word, the next and the one after.
    room = np.zeros((_PHRASE, len(x)), np.uint8)
    for more in range(_PHRASE):
        room[more, places] = np.minimum(np.repeat(ends[np.minimum(words + more, final)], sizes) - places, _SPAN)
    totals = np.zeros((_PHRASE, len(x)), np.float32)
    for (span, hashed), amount in zip(_hashed(x), _AMOUNTS):
        values = weights[hashed] * amount
        for total, left in zip(totals, room):
            total[: len(values)] += values * (left[: len(values)] >= span)
    sums = np.zeros((_PHRASE, len(x) + 1))
    np.cumsum(totals, axis=1, dtype=np.float64, out=sums[:, 1:])
    by_word = sums[:, ends] - sums[:, starts]
    for more, (first, last) in enumerate(_phrases(starts, ends, firsts)):
        total = sum(by_word[more - k][first + k] for k in range(more + 1))
        yield first, last, total / _norms(ends[last] - starts[first] + 1)


class _Phrases:
    """Hashed subsequences of a list of phrases, for the kernel between them."""

    def __init__(self, phrases: list[bytes]):
        x = np.frombuffer(b"\0" + b"\0".join(phrases) + b"\0", np.uint8)
        sizes = np.array([len(p) + 1 for p in phrases])
        self.ends = np.cumsum(sizes)
        self.starts = self.ends - sizes
        self.norms = _norms(sizes + 1)
        room = np.append(np.repeat(self.ends, sizes), 0) - np.arange(len(x))
        self.hashed = np.zeros((len(_SHAPES), len(x)), np.uint32)
        self.amounts = np.zeros((len(_SHAPES), len(x)), np.float32)
        for k, (span, hashed) in enumerate(_hashed(x)):
            self.hashed[k, : len(hashed)] = hashed
            self.amounts[k] = _AMOUNTS[k] * (room >= span)

    def vectors(self) -> np.ndarray:
        out = np.zeros((len(self.ends), 1 << _BITS), np.float32)
        owner = np.append(np.repeat(np.arange(len(self.ends)), self.ends - self.starts), 0)
        for hashed, amounts in zip(self.hashed, self.amounts):
            np.add.at(out, (owner, hashed), amounts)
        return out / self.norms[:, None].astype(np.float32)

    def kernel(self, landmarks: np.ndarray) -> np.ndarray:
        """Similarity of each phrase with each landmark vector."""
        out = np.empty((len(self.ends), len(landmarks)), np.float32)
        for k, landmark in enumerate(landmarks):
            sums = np.append(0.0, np.cumsum((landmark[self.hashed] * self.amounts).sum(axis=0), dtype=np.float64))
            out[:, k] = (sums[self.ends] - sums[self.starts]) / self.norms
        return out


def _support_vectors(features: np.ndarray, labels: np.ndarray, shares: np.ndarray, penalty: float) -> np.ndarray:
    """Linear machine with squared hinge loss, by Newton steps; the last weight is the
    bias. ``shares`` are the examples' shares of their label."""
    x = np.hstack([features, np.ones((len(features), 1), features.dtype)])
    cost = penalty * shares * len(labels) / 2
    w = np.zeros(x.shape[1])
    ridge = np.eye(x.shape[1])
    ridge[-1, -1] = 1e-3
    for _ in range(40):
        active = labels * (x @ w) < 1
        a = x[active] * cost[active, None]
        new = np.linalg.solve(ridge + a.T @ x[active], a.T @ labels[active])
        done = np.abs(new - w).max() < 1e-6
        w = new if done else 0.5 * (w + new)
        if done:
            break
    return w


def _disguised(phrase: bytes) -> list[bytes]:
    """``phrase`` with one letter put in, at each place inside it in turn."""
    return [phrase[:i] + bytes([97 + (7 * i + phrase[0]) % 26]) + phrase[i:] for i in range(1, len(phrase))] if len(phrase) >= 5 else []


def _fit(toxic: Counter[bytes], clean: Counter[bytes], plan: ToxicityPlan) -> tuple[np.ndarray, float]:
    """Weights of the hashed subsequences, and the bias. Both labels give half of the
    landmarks; a phrase weighs as much as the texts that it represents."""
    rng = np.random.default_rng(0)
    pick = lambda counts: [sorted(counts)[i] for i in sorted(rng.permutation(len(counts))[: plan.landmarks // 2])]
    chosen = _Phrases(list(dict.fromkeys(pick(toxic) + pick(clean))))
    landmarks = chosen.vectors()
    values, axes = np.linalg.eigh(chosen.kernel(landmarks).astype(np.float64))
    useful = values > 1e-4 * values.max()
    project = axes[:, useful] / np.sqrt(values[useful])
    harmful = Counter({p: float(n) for p, n in toxic.items()})
    for phrase, n in toxic.items():
        for other in _disguised(phrase):
            if other not in clean:
                harmful[other] += n / len(phrase)
    examples = [*harmful, *clean]
    target = np.where(np.arange(len(examples)) < len(harmful), 1.0, -1.0)
    shares = np.concatenate([np.array(list(c.values()), float) / sum(c.values()) for c in (harmful, clean)])
    w = _support_vectors(_Phrases(examples).kernel(landmarks) @ project, target, shares, plan.penalty)
    # The machine is linear in the kernel with each landmark, and so in the subsequences.
    return (landmarks.T @ (project @ w[:-1])).astype(np.float32), float(w[-1])


def _evidence(toxic: Column, clean: Column, share: Column) -> Column:
    """How much likelier a phrase's texts are under its own share of toxic ones than
    under the overall ``share``, as a logarithm; negative if it marks clean texts."""
    own = toxic / (toxic + clean)
    gain = F.when(toxic > 0, toxic * F.log(own / share)).otherwise(0.0) + F.when(clean > 0, clean * F.log((1 - own) / (1 - share))).otherwise(0.0)
    return F.when(own > share, gain).otherwise(-gain)


def _phrase_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every text's distinct phrases, as hashes."""
    for batch in batches:
        for row, offsets, data in text_blocks(batch.column("text")):
            x, place = _letters(offsets, data)
            starts, ends, firsts = _words(x, place)
            key = SpanHasher(x)
            for more, (first, last) in enumerate(_phrases(starts, ends, firsts)):
                keys = key(starts[first], ends[last]).view(np.int64)
                owner = np.searchsorted(firsts, first, "right") - 1
                order = np.lexsort((keys, owner))
                keys, owner = keys[order], owner[order]
                new = np.ones(len(keys), bool)
                new[1:] = (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1])
                rows = pa.array(row + owner[new])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(rows), batch.column("label").take(rows), pa.array(np.full(len(rows), more + 1, np.int32)), pa.array(keys[new])],
                    ["doc_id", "label", "words", "key"],
                )


def _telling_phrases(sample: DataFrame, share: float) -> DataFrame:
    """``doc_id, key``: the phrase that speaks most for each toxic text's label, if any
    does so beyond chance."""
    keys = sample.mapInArrow(_phrase_keys, "doc_id long, label int, words int, key long")
    counted = keys.groupBy("words", "key").agg(F.count_if(F.col("label") == 1).alias("toxic"), F.count_if(F.col("label") == 0).alias("clean")).where("toxic + clean >= 3")
    # Of n phrases that occur often enough to tell anything, the most telling one reaches an evidence of about log(n) by chance.
    chance = counted.groupBy("words").agg(F.log(F.count("*")).alias("chance"))
    telling = counted.withColumn("evidence", _evidence(F.col("toxic"), F.col("clean"), F.lit(share)))
    telling = telling.join(F.broadcast(chance), "words").where("evidence > chance")  # one row per phrase length
    return keys.where("label = 1").join(telling, ["words", "key"]).groupBy("doc_id").agg(F.max_by("key", F.struct(F.col("evidence") - F.col("chance"), "key")).alias("key"))


def _named_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The phrase of each text that has the hash ``key``; without a key, the phrases
    of lowest hash, one per number of words."""
    for batch in batches:
        wanted = batch.column("key").to_pylist()
        for row, offsets, data in text_blocks(batch.column("text")):
            x, place = _letters(offsets, data)
            starts, ends, firsts = _words(x, place)
            key, found, labels = SpanHasher(x), [], []
            for first, last in _phrases(starts, ends, firsts):
                keys = key(starts[first], ends[last]).view(np.int64)
                cuts = np.searchsorted(first, firsts)
                for k in np.flatnonzero(np.diff(cuts)):
                    own = keys[cuts[k] : cuts[k + 1]]
                    hits = [int(own.argmin())] if wanted[row + k] is None else np.flatnonzero(own == wanted[row + k])[:1]
                    for hit in hits:
                        at = cuts[k] + hit
                        found.append(x[starts[first[at]] + 1 : ends[last[at]]].tobytes())
                        labels.append(batch.column("label")[row + k].as_py())
            yield pa.RecordBatch.from_arrays([pa.array(labels, pa.int32()), pa.array(found, pa.binary())], ["label", "phrase"])


def train_toxicity(docs: DataFrame, labels: DataFrame, plan: ToxicityPlan = ToxicityPlan()) -> ToxicityModel:
    """Train on a bounded sample of ``labels`` (``doc_id``, ``label``; 1 is toxic).

    Rows with a null id or label are left out. Without toxic or without clean
    examples nothing can be learnt, and every text scores 0.
    """
    spark = docs.sparkSession
    known = labels.where("doc_id is not null and label is not null").groupBy("doc_id").agg(F.max("label").cast("int").alias("label"))
    first = lambda value: known.where(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(plan.sample_rows)
    chosen = first(1).unionAll(first(0))
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    sample = materialize(texts.join(F.broadcast(chosen), "doc_id"), spark, "toxicity_sample")  # a bounded sample
    n_toxic, n_clean = sample.agg(F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 0)).first()
    nothing = ToxicityModel(np.zeros(1 << _BITS, np.float32), 0.0, 0.0, -30.0)
    if not n_toxic or not n_clean:
        return nothing
    # At most one phrase for each toxic text of the sample, and three for each clean one.
    telling = _telling_phrases(sample, n_toxic / (n_toxic + n_clean))
    start = sample.join(F.broadcast(telling), "doc_id", "left").where("label = 0 or key is not null")
    found = start.mapInArrow(_named_phrases, "label int, phrase binary").groupBy("label", "phrase").count().collect()
    toxic, clean = (Counter({bytes(r.phrase): r["count"] for r in found if r.label == value}) for value in (1, 0))
    if not toxic or not clean:
        return nothing
    share = known.agg(F.avg((F.col("label") == 1).cast("double"))).first()[0]
    told, tried = toxic, []
    for _ in range(plan.rounds):
        weights, bias = _fit(toxic, clean, plan)
        tops = _highest_scores(sample, weights, bias, "label int, phrase binary").toArrow().sort_by([("label", "ascending"), ("phrase", "ascending")])
        top, label, phrases = tops["top"].to_numpy(), tops["label"].to_numpy(), tops["phrase"].to_pylist()
        slope, intercept, loss = _calibrate(top, label, share)
        tried.append((loss, len(tried), ToxicityModel(weights, bias, slope, intercept)))
        clean += Counter(p for p, t, l in zip(phrases, top, label) if l == 0 and t > -1 and p)
        toxic = told + Counter(p for p, t, l in zip(phrases, top, label) if l == 1 and t > 0 and p not in clean)
    return min(tried)[2]


def _calibrate(margins: np.ndarray, labels: np.ndarray, share: float) -> tuple[float, float, float]:
    """Line from a text's highest phrase score to its log odds, and the mean logistic
    loss that it leaves; ``share`` of all labels are toxic."""
    x = np.stack([np.clip(margins, -_SURE, _SURE), np.ones(len(margins))], axis=1)
    weight = np.where(labels == 1, share / max(1, (labels == 1).sum()), (1 - share) / max(1, (labels == 0).sum())) * len(labels)
    w = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + np.eye(2), x.T @ (weight * (p - labels)) + w * [1.0, 0.0])
        w = w - np.clip(step, -2, 2)
    w[0] = max(w[0], 0.0)
    loss = np.logaddexp(0, np.where(labels == 1, -1, 1) * (x @ w))
    return float(w[0]), float(w[1]), float((weight * loss).mean())


def _tops(texts: pa.Array, weights: np.ndarray, bias: float, phrases: list[bytes] | None = None) -> np.ndarray:
    """Highest phrase score of each text (-3 without words), which is put in ``phrases``."""
    tops = np.full(len(texts), -3.0)
    for row, offsets, data in text_blocks(texts, 1 << 18):
        x, place = _letters(offsets, data)
        starts, ends, firsts = _words(x, place)
        block = tops[row : row + len(offsets) - 1]
        best = [b""] * len(block)
        for first, last, scores in phrase_scores(x, starts, ends, firsts, weights):
            cuts = np.searchsorted(first, firsts)
            filled = np.flatnonzero(np.diff(cuts))
            if len(filled):
                highest = np.maximum.reduceat(scores, cuts[filled]) + bias
                better = highest > block[filled]
                block[filled] = np.maximum(block[filled], highest)
                for k in filled[better] if phrases is not None else ():
                    at = cuts[k] + int(scores[cuts[k] : cuts[k + 1]].argmax())
                    best[k] = x[starts[first[at]] + 1 : ends[last[at]]].tobytes()
        if phrases is not None:
            phrases += best
    return tops


def _highest_scores(docs: DataFrame, weights: np.ndarray, bias: float, more: str = "") -> DataFrame:
    """``doc_id`` and the highest phrase score of every text; with ``more``, also its
    label and that phrase."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)  # 2 ** _BITS numbers

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            phrases = [] if more else None
            columns = {"doc_id": batch.column("doc_id"), "top": pa.array(_tops(batch.column("text"), shared.value, bias, phrases))}
            yield pa.RecordBatch.from_pydict(columns | ({"label": batch.column("label"), "phrase": pa.array(phrases, pa.binary())} if more else {}))

    schema = f"doc_id {dict(docs.dtypes)['doc_id']}, top double"
    return docs.select("doc_id", "text", *(["label"] if more else [])).mapInArrow(run, ", ".join(filter(None, [schema, more])))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every whole text; no words: near 0."""
    odds = F.greatest(F.least(F.col("top"), F.lit(_SURE)), F.lit(-_SURE)) * model.slope + model.intercept
    return _highest_scores(docs, model.weights, model.bias).select("doc_id", (1 / (1 + F.exp(-odds))).alias("score"))


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """``docs`` without those that score ``threshold`` or more, in one pass."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            top = _tops(batch.column("text"), model.weights, model.bias)
            odds = np.clip(top, -_SURE, _SURE) * model.slope + model.intercept
            yield batch.filter(pa.array(1 / (1 + np.exp(-odds)) < threshold))

    return docs.mapInArrow(run, docs.schema)
