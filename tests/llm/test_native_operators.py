"""Operators made of column expressions, against plain Python."""

import math
import re
import time
from collections import defaultdict

from pyspark.sql import functions as F

from starload.llm.quality_rules import _repeated_window_words, judge_quality, text_profile
from starload.llm.sharding import assign_shards, shard_manifest
from starload.llm.source_mixing import mix_sources, source_rates
from starload.llm.url_filter import judge_urls, url_rules
from tests.llm.conftest import prose

SPACE = "[\x20\x09-\x0d]+"


def test_shards_have_gapless_slots_and_a_new_shard_only_takes(spark, make, odd):
    for docs in (make([prose(i, 3) for i in range(400)]), odd, odd.limit(0)):
        rows = shard_manifest(docs, [1.0] * 4).collect()
        assert len(rows) == docs.count()
        slots = defaultdict(list)
        for r in rows:
            slots[r.shard].append(r.slot)
            assert r.grown_shard in (r.shard, 4)
        assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_heavier_shards_take_more(spark):
    docs = spark.range(6000).withColumnRenamed("id", "doc_id")
    counts = {r.shard: r["count"] for r in assign_shards(docs, [1.0, 2.0]).groupBy("shard").count().collect()}
    assert 1.8 < counts[1] / counts[0] < 2.2


def profile(text):
    words = [w for w in re.split(SPACE, text or "") if w]
    places = defaultdict(list)
    for i in range(len(words) - 2):
        places[tuple(words[i : i + 3])].append(i)
    repeated = {i + k for found in places.values() if len(found) > 1 for i in found for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.sub(SPACE, "", x)]
    return len(words), sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(repeated)


def test_text_profile_matches_plain_counts(make, odd):
    texts = ["a b c a b c a b", "x\nx\n\n\nx | #1", "one two one two one two three", " a\u00a0b\u2003c ", prose(3) + "\n" + prose(3)]
    for docs in (make(texts), odd):
        got = text_profile(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect()
        want = [(r.doc_id, *profile(r.text)) for r in docs.collect()]
        assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


def test_symbol_junk_is_rejected_and_prose_kept(spark, make):
    junk = " ".join(w + "***" for w in prose(99, 150).split())
    kept = {r.doc_id: r.kept for r in judge_quality(spark, make([prose(i, 150) for i in range(30)] + [junk])).collect()}
    assert not kept.pop(30) and all(kept.values())


def test_urls_follow_the_longest_rule(spark):
    rules = url_rules(spark, [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/")])
    expected = {
        "http://A.Example.NET/en/1": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "http://example.net/en": ("example.net", "/en", "net/", "block"),
        "http://badexample.com/de/": ("badexample.com", "/de/", None, "allow"),
        "x://example.com/de/?q=/fr/": ("example.com", "/de/", "example.com/de/", "block"),
        "http://b.org#/fr/": ("b.org", "", None, "allow"),
        "http://b.org/fr/a/://c.net/": ("b.org", "/fr/a/://c.net/", "org/fr/", "allow"),
        "no-scheme.net/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    urls = list(expected)
    pages = spark.createDataFrame(list(enumerate(urls + urls[:1])), "page_id long, url string")
    got = {r.page_id: tuple(r)[1:] for r in judge_urls(pages, rules).collect()}
    assert got == {i: expected[u] for i, u in enumerate(urls + urls[:1])}
    assert judge_urls(pages.limit(0), rules).count() == 0


def test_long_urls_take_time_in_proportion(spark):
    rules = url_rules(spark, [("block", "example.com", "/a/b/"), ("allow", "com", "/" + "a/" * 3)])
    urls = ["http://www.example.com/a/b/" + "c/" * 50_000, "http://" + "x." * 50_000 + "com/a/a/a/"]
    start = time.monotonic()
    got = judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).orderBy("page_id").collect()
    assert [(r.rule, r.verdict) for r in got] == [("example.com/a/b/", "block"), ("com/a/a/a/", "allow")]
    assert time.monotonic() - start < 30


def test_sources_reach_their_target_shares(spark):
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("some text").alias("text"), F.when(F.col("id") % 10 == 0, "small").otherwise("large").alias("source"))
    weights = spark.createDataFrame([("small", 0.6), ("large", 0.4)], "source string, weight double")
    mixed = mix_sources(docs, weights, copy_column="copy")
    counts = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert abs(counts["small"] / sum(counts.values()) - 0.6) < 0.03
    # Copies of a document follow the Poisson distribution with its source's rate.
    rate = {r.source: r.rate for r in source_rates(docs, weights).collect()}["large"]
    none = 18_000 - mixed.where("source = 'large'").select("doc_id").distinct().count()
    assert abs(none / 18_000 - math.exp(-rate)) < 0.02
    assert sorted(mixed.collect()) == sorted(mix_sources(docs, weights, copy_column="copy").collect())


def test_high_rates_and_odd_rows_mix(spark, odd):
    docs = spark.createDataFrame([(i, "abc", "rare" if i == 0 else "usual") for i in range(500)], "doc_id long, text string, source string")
    weights = spark.createDataFrame([("rare", 1.0), ("usual", 1.0)], "source string, weight double")
    copies = mix_sources(docs, weights).where("source = 'rare'").count()
    assert 250 * 0.7 < copies < 250 * 1.3
    assert mix_sources(odd).columns == odd.columns
    assert mix_sources(odd.limit(0)).count() == 0


def test_windows_repeat_only_if_their_whole_hashes_are_equal(spark):
    hashes = [100 << 26, 1, 2, 300 << 26, 100 << 26]
    df = spark.createDataFrame([(hashes,)], "windows array<long>")
    for name, column in _repeated_window_words("windows").items():
        df = df.withColumn(name, column)
    assert df.first().n_repeat_words == 6
