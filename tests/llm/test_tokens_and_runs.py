"""Token encoding, token alignment and periodic runs, against brute force and the
libraries that the vocabularies were made for."""

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
import tokenizers

from starload.llm import queries
from starload.llm.byte_pairs import decode_ids, encode_texts
from starload.llm.periodic_runs import find_runs, periodic_runs
from starload.llm.token_alignment import align_tokens, count_links
from starload.llm.vocabularies import read_vocabulary, token_bytes
from tests.conftest import data_dir

# Made-up texts with signs that tokenizers treat in their own ways.
HARD_TEXTS = [
    "ΑΣ ΟΔΟΣ Σ", "İstanbul ǅ ½ Ⅷ x² Ａｂｃ ﬁ ẞ K Å", "a<|endoftext|>b <|startoftext|> <|EndOfText|> <s> </s> <unk> <0x0A>",
    "it's IT'S we'll 'tis", "é ́ a\x1cb\x85c d　e \n  x\n\n  y \n z\x1c  w   ", "漢字" * 300, "x" * 1000 + "é" * 500,
    "▁x a▁ ▁▁b", "​﻿ x", "😀👍🏽 🇩🇪", "a\x00 b\x01", "กำลัง ไทย भारत", "  two  spaces  ", "a\t\tb\r\n c", " ", "\n", "ab" * 200,
    "ends in a space ", "漢字 ", "x \n ",
]


@pytest.fixture(scope="module")
def words():
    return read_vocabulary("word_bpe_49k.json")


@pytest.fixture(scope="module")
def both():
    return read_vocabulary("byte_bpe_50k.json"), read_vocabulary("piece_bpe_32k.model")


def test_ids_and_decoded_texts_equal_the_library(spark, make, odd, words):
    library = tokenizers.Tokenizer.from_str(words.decode())
    real = [r.text for r in spark.read.parquet(data_dir("odd") + "/documents.parquet").select("text").collect()]
    for docs in (make(HARD_TEXTS + real), odd, odd.limit(0)):
        texts = Counter((r.doc_id, r.text or "") for r in docs.collect())
        got = Counter((r.doc_id, tuple(np.frombuffer(r.ids, "<u4").tolist()), r.decoded) for r in decode_ids(encode_texts(docs, words), words).collect())
        want = Counter()
        for (doc_id, text), times in texts.items():
            ids = library.encode(text, add_special_tokens=False).ids
            want[doc_id, tuple(ids), library.decode(ids, skip_special_tokens=False)] += times
        assert got == want


def overlaps(text, both, vocabularies):
    """Ids, groups and links of one text by comparing all token spans."""
    (first, second), (names, pieces) = both, vocabularies
    a = first.encode(" " + text, add_special_tokens=False).ids if text else []
    b = second.encode(text) if text else []
    spans = []
    for tokens in ([names[i] for i in a], [pieces[i] for i in b]):
        if b"".join(tokens) != ((" " + text).encode() if text else b""):
            return [], [], "", Counter()
        ends = np.cumsum([0, *map(len, tokens)]).tolist()
        spans.append(list(zip(ends, ends[1:])))
    links = Counter((a[i], b[j]) for j, (start, end) in enumerate(spans[1]) for i, s in enumerate(spans[0]) if s[0] < end and start < s[1])
    groups, ends = defaultdict(lambda: ([], [])), sorted({e for _, e in spans[0]} & {e for _, e in spans[1]})
    for side, (ids, of_side) in enumerate(zip((a, b), spans)):
        for i, (_, end) in zip(ids, of_side):
            groups[next(e for e in ends if e >= end)][side].append(str(i))
    return a, b, ";".join("|".join(map(",".join, groups[e])) for e in ends), links


@pytest.fixture(scope="module")
def library(both):
    first, second = tokenizers.Tokenizer.from_str(both[0].decode()), sentencepiece.SentencePieceProcessor(model_proto=both[1])
    first.encode_special_tokens = True
    names = {i: token_bytes(t) for t, i in first.get_vocab(with_added_tokens=False).items() if t != "<|endoftext|>"}
    size = second.vocab_size()
    pieces = [bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode() for i in range(size)]
    return (first, second), (names, pieces)


def test_alignment_equals_comparing_all_spans(spark, make, both, library, monkeypatch):
    monkeypatch.setattr("starload.llm.token_alignment.COMMON_PAIRS", 30)  # so that most pairs are counted as rare ones
    real = [r.text for r in spark.read.parquet(data_dir("odd") + "/documents.parquet").where("length(text) < 600").limit(60).select("text").collect()]
    docs = make([None, "", *HARD_TEXTS, *real, real[0], real[0]])
    texts = {r.doc_id: r.text for r in docs.collect()}
    docs = docs.unionAll(docs.where("doc_id = 2"))
    want = {d: overlaps(t, *library) for d, t in texts.items()}
    counts = Counter(link for d, (*_, links) in want.items() for link in links for _ in range(1 + (d == 2)))
    best = defaultdict(int)
    for (a, _), n in counts.items():
        best[a] = max(best[a], n)
    got = count_links(spark, align_tokens(docs, *both), len(library[1][1])).collect()
    assert len(got) == len(texts) + 1
    for r in got:
        a, b, groups, links = want[r.doc_id]
        assert (r.n_a, r.n_b, r.groups, r.n_links, r.n_groups) == (len(a), len(b), groups, links.total(), groups.count("|")), repr(texts[r.doc_id])
        assert r.count_sum == sum(n * counts[link] for link, n in links.items())
        assert r.n_best == sum(n for link, n in links.items() if counts[link] == best[link[0]])
    assert count_links(spark, align_tokens(docs.limit(0), *both), 32_000).count() == 0


def plain_runs(words, least):
    """Every run, by comparing the words with themselves at each lag."""
    found = {}
    for lag in range(1, len(words) // 2 + 1):
        i = 0
        while i + lag < len(words):
            start = i
            while i + lag < len(words) and words[i] == words[i + lag]:
                i += 1
            if i > start and i + lag - start >= max(least, 2 * lag):
                found.setdefault((start, i + lag - start), lag)
            i += i == start
    return sorted((start, length, period) for (start, length), period in found.items())


def test_runs_equal_comparing_every_lag():
    rng = random.Random(5)
    for _ in range(1500):
        least, letters, words = rng.choice([12, 12, 2, 5, 30]), rng.choice([1, 2, 3, 10, 50]), []
        for _ in range(rng.randrange(1, 6)):
            part = [rng.randrange(letters) for _ in range(rng.randrange(1, 40))]
            words += part * rng.randrange(1, 5) + part[: rng.randrange(40)]
        assert find_runs(np.array(words), least) == plain_runs(words, least), (least, words)


def test_runs_collapse_to_their_first_period(spark, make, odd):
    docs = make(["x " + "a b c\n" * 5 + "y", "a  b\tc", "z " * 200_000, None])
    got = {r.doc_id: (r.runs, r.collapsed) for r in periodic_runs(docs).collect()}
    assert got == {0: ([(1, 15, 3)], "x a b c y"), 1: ([], "a b c"), 2: ([(0, 200_000, 1)], "z"), 3: ([], "")}
    assert periodic_runs(odd).count() == odd.count() and periodic_runs(odd.limit(0)).count() == 0


def test_run_summary_names_the_longest_run(make):
    docs = make(["a b c d " * 3 + "x " + "e f " * 6, "plain text", None])
    rows = {r.doc_id: r for r in queries.summarize_periodic_runs(docs).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert rows[0][1:] == (2, 0, 12, 4, 3000, sha("0,12,4\n13,12,2\n"), sha("a b c d x e f"))
    assert rows[1][1:] == (0, None, None, None, None, sha(""), sha("plain text"))
    assert rows[2][1:] == (0, None, None, None, None, sha(""), sha(""))
