"""Operators that work on whole texts, against brute force and planted cases."""

import hashlib
import random
import re
import time
import tracemalloc

import numpy as np
import pyarrow as pa

import corpus_pipeline
from starload.llm import toxicity
from starload.llm.decontamination import BenchmarkIndex, LeakLimits, _leaks, banded_edit_distance, drop_contaminated, find_leaks
from starload.llm.html_main_text import best_path, extract_main_text, read_page, text_at
from starload.llm.near_duplicates import NearDuplicatePlan, drop_near_duplicates, near_duplicates
from starload.llm.quality_classifier import score_quality, train_quality
from starload.llm.repeated_passages import remove_repeated_passages
from starload.llm.toxicity import drop_toxic, score_toxicity, train_toxicity
from tests.llm.conftest import prose


def edited(text, every, seed=0):
    words = text.split()
    for i in range(seed % every, len(words), every):
        words[i] = f"changed{seed}x{i}"
    return " ".join(words)


def test_components_match_all_pairs(spark, make, odd):
    base = prose(1, 150)
    texts = [prose(i) for i in range(20)] + [edited(base, e, s) for e in (30, 60, 150) for s in range(12)] + [base.upper(), "a b", "A  b", "b a"]
    for docs in (make(texts), odd.where("doc_id is not null")):
        sets = {}
        for r in docs.collect():
            words = re.split("[\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), r.text or "").strip("\x20\x09\x0a\x0b\x0c\x0d"))
            words = [w for w in words if w]
            sets[r.doc_id] = {tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set()
        label = {d: d for d in sets}
        for _ in sets:
            for a in sets:
                for b in sets:
                    if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                        label[a] = label[b] = min(label[a], label[b])
        got = near_duplicates(spark, docs, NearDuplicatePlan(words=3, percent=85)).collect()
        assert {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in got} == {(d, len(s), label[d], label[d] == d) for d, s in sets.items()}
        assert len(got) == docs.count()


def test_one_document_of_each_group_stays(spark, make, odd):
    docs = make([prose(1), prose(2), prose(1), edited(prose(2), 120)])
    assert sorted(r.doc_id for r in drop_near_duplicates(spark, docs).collect()) == [0, 1]
    assert drop_near_duplicates(spark, odd).columns == odd.columns
    assert drop_near_duplicates(spark, odd.limit(0)).count() == 0


def test_repeated_bytes_match_brute_force(spark, make, odd):
    shared = prose(5, 14)
    texts = [prose(1, 40) + shared, shared + prose(2, 30) + shared, prose(3, 10), prose(3, 10) + "x", "\u00e9" * 80, "a" + "\u00e9" * 60, "z" * 49, "z" * 50, "z" * 51]
    for docs in (make(texts), odd.where("doc_id is not null and length(text) < 10000 or text is null")):
        seen, want = {}, set()
        for doc_id, text in sorted({(r.doc_id, (r.text or "").encode()) for r in docs.collect() if r.doc_id is not None}):
            gone = [False] * len(text)
            for i in range(len(text) - 49):
                if seen.setdefault(text[i : i + 50], doc_id) < doc_id:
                    gone[i : i + 50] = [True] * 50
            kept = bytes(b for b, g in zip(text, gone) if not g)
            runs = sum(g and not before for before, g in zip([False] + gone, gone))
            want.add((doc_id, len(text), sum(gone), runs, hashlib.sha256(kept).hexdigest()))
        rows = remove_repeated_passages(spark, docs).where("doc_id is not null").drop("kept_text").collect()
        assert set(map(tuple, rows)) == want
    assert remove_repeated_passages(spark, odd.limit(0)).count() == 0


def test_repeats_of_other_lengths_match_brute_force(spark, make):
    texts = ["abcabcabd" * 9, prose(4, 60), prose(4, 60)[31:290] + prose(6, 20), "q" + prose(4, 60)[100:340], "abcabd" * 12]
    for length in (1, 7, 21, 27, 200):
        seen, want = {}, {}
        for doc_id, text in enumerate(texts):
            gone = set()
            for i in range(len(text) - length + 1):
                if seen.setdefault(text[i : i + length], doc_id) < doc_id:
                    gone.update(range(i, i + length))
            want[doc_id] = "".join(c for i, c in enumerate(text) if i not in gone)
        assert {r.doc_id: r.kept_text for r in remove_repeated_passages(spark, make(texts), length).collect()} == want


def test_repeats_leave_no_shuffles_of_earlier_steps(spark, make):
    def shuffles():
        files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {files.apply(i).getName() for i in range(files.size()) if files.apply(i).getName().startswith("shuffle_")}

    before = shuffles()
    remove_repeated_passages(spark, make([prose(1, 60), prose(1, 60)[40:], prose(2, 60)]))
    until = time.time() + 10
    while shuffles() - before and time.time() < until:  # Spark removes them in the background
        time.sleep(0.2)
    assert not shuffles() - before


def test_banded_distance_matches_the_full_table():
    import numpy as np

    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            new = [i]
            for j, y in enumerate(b, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
            row = new
        return row[-1]

    rng = random.Random(0)
    for _ in range(400):
        a, b = ([rng.randrange(3) for _ in range(rng.randrange(12))] for _ in "ab")
        most = rng.randrange(5)
        assert banded_edit_distance(np.array(a, np.uint8), np.array(b, np.uint8), most) == min(distance(a, b), most + 1)


def test_leaks_are_found_whole_and_edited(spark, make, odd):
    item = prose(7, 30)
    typo = item[:60] + "q" + item[61:]  # one letter changed
    benchmark = spark.createDataFrame([(1, item), (2, prose(8, 30)), (3, None), (4, "")], "item_id long, text string")
    docs = make([f"{prose(1)} {item} {prose(2)}", f"{prose(3)}\n{typo.upper()}, {prose(4)}", prose(5), item[: len(item) // 3]])
    assert {(r.doc_id, r.item_id) for r in find_leaks(spark, docs, benchmark).collect()} == {(0, 1), (1, 1)}
    first = find_leaks(spark, docs, benchmark).where("doc_id = 0").first()
    assert docs.where("doc_id = 0").first().text.encode()[first.start : first.end].decode() == item
    assert sorted(r.doc_id for r in drop_contaminated(spark, docs, benchmark).collect()) == [2, 3]
    assert drop_contaminated(spark, odd, benchmark).count() == odd.count()
    assert drop_contaminated(spark, docs, benchmark.limit(0)).count() == 4


def letters(seed, n):
    rng = random.Random(seed)
    return "".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(n))


def test_short_items_are_leaks_if_whole_and_unchanged(spark, make):
    # A made-up short question; the second text has one letter changed, the third only a part.
    item = "Which river runs through Belmora?"
    docs = make([f"{prose(1)} which RIVER runs through belmora {prose(2)}", f"{prose(3)} Which river runs through Belmira? {prose(4)}", "Which river runs through"])
    benchmark = spark.createDataFrame([(1, item), (2, "Yes, they do"), (3, prose(9))], "item_id long, text string")
    found = find_leaks(spark, docs.unionAll(make(["Yes, they do"], 3)), benchmark).collect()
    assert [(r.doc_id, r.item_id, r.edits) for r in found] == [(0, 1, 0)]
    assert docs.where("doc_id = 0").first().text[found[0].start : found[0].end] == "which RIVER runs through belmora"


def test_long_leaks_take_time_in_proportion(spark, make):
    item = prose(1, 40_000)
    changed = edited(item, 200)
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    start = time.monotonic()
    found = find_leaks(spark, make([changed]), benchmark).collect()
    assert found and {r.item_id for r in found} == {1}
    assert time.monotonic() - start < 60


def test_search_for_leaks_takes_little_memory():
    item, limits = letters(1, 200), LeakLimits()
    index = BenchmarkIndex([(7, item)], limits)
    texts = pa.array([letters(k, 3_000) for k in range(2, 102)] * 10 + [item])
    assert [leak[:2] for leak in _leaks(texts.slice(990), index, limits)] == [(10, 7)]  # tables that stay are made here
    tracemalloc.start()
    try:
        assert [leak[:2] for leak in _leaks(texts, index, limits)] == [(1000, 7)]
        assert tracemalloc.get_traced_memory()[1] < 40e6
    finally:
        tracemalloc.stop()


def test_a_passage_with_a_rewritten_middle_is_a_leak(spark, make):
    start, end = letters(1, 100), letters(2, 100)
    benchmark = spark.createDataFrame([(1, start + letters(3, 20) + end)], "item_id long, text string")
    docs = make([letters(4, 300) + start + letters(5, 20) + end + letters(6, 50), start[:60] + letters(7, 90) + end[:60]])
    found = sorted((r.doc_id, r.start, r.end, r.edits) for r in find_leaks(spark, docs, benchmark).collect())
    assert found == [(0, 300, 380, 0), (0, 420, 500, 0)]
    assert [r.doc_id for r in drop_contaminated(spark, docs, benchmark).collect()] == [1]


def test_a_short_item_changed_near_its_start_is_a_leak(spark, make):
    item = letters(1, 70)
    changed = item[:4] + "0" + item[5:14] + "0" + item[15:]
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    docs = make([letters(2, 50) + changed + letters(3, 50), changed, letters(2, 50) + item[:50]])
    found = sorted((r.doc_id, r.start, r.end, r.edits) for r in find_leaks(spark, docs, benchmark).collect())
    assert found == [(0, 50, 120, 2), (1, 0, 70, 2)]


def test_insults_are_learnt_also_disguised(spark, make, odd):
    # Made-up insults in made-up prose.
    toxic = [f"{prose(i, 40)} {'grumbo' if i % 2 else 'vexnarf'} {prose(i + 500, 40)}" for i in range(60)]
    docs = make(toxic + [prose(i + 1000, 80) for i in range(120)])
    labels = docs.selectExpr("doc_id", "CAST(doc_id < 60 AS INT) AS label")
    model = train_toxicity(docs, labels)
    tests = make([prose(2000) + " grumbo", prose(2001) + " g r u m b o", prose(2002) + " v.e.x.n.a.r.f", prose(2003) + " vexqnarf", prose(2004), prose(2005)])
    score = {r.doc_id: r.score for r in score_toxicity(tests, model).collect()}
    assert min(score[i] for i in range(4)) > 0.3 > max(score[4], score[5])
    assert drop_toxic(odd, model, 0.3).count() == odd.count()
    assert score_toxicity(odd, train_toxicity(docs, labels.limit(0))).where("score > 0.01").count() == 0


def test_insults_of_harmless_words_are_learnt(spark, make):
    # Made-up insult: each of its words is as common in clean texts.
    parts = ["walk", "under", "gravel"]
    told = lambda i: " ".join(parts) if i < 60 else f"{parts[i % 3]} {prose(i + 700, 3)} {parts[(i + 1) % 3]} {prose(i + 800, 3)} {parts[(i + 2) % 3]}"
    docs = make([f"{prose(i, 40)} {told(i)} {prose(i + 500, 40)}" for i in range(180)])
    model = train_toxicity(docs, docs.selectExpr("doc_id", "CAST(doc_id < 60 AS INT) AS label"))
    tests = make([f"{prose(2000 + i, 40)} {text} {prose(3000 + i, 40)}" for i, text in enumerate(["walk under gravel", "Walk unnder gravel!", "gravel", "walk", "under"])])
    score = {r.doc_id: r.score for r in score_toxicity(tests, model).collect()}
    assert min(score[0], score[1]) > 0.3 > max(score[2], score[3], score[4])


def test_insults_inside_text_without_spaces_are_learnt(spark, make):
    # Made-up sentences of random Chinese characters, with one fixed made-up insult.
    def sentence(seed, insult=""):
        rng = random.Random(seed)
        part = lambda: "".join(chr(0x4E00 + rng.randrange(600)) for _ in range(rng.randrange(8, 30)))
        return f"{part()}{insult}{part()}"

    insult = "\u6f22\u5b57\u86cb"
    docs = make([sentence(i, insult if i < 60 else "") for i in range(180)])
    model = train_toxicity(docs, docs.selectExpr("doc_id", "CAST(doc_id < 60 AS INT) AS label"))
    score = {r.doc_id: r.score for r in score_toxicity(make([sentence(1000 + i, insult if i < 20 else "") for i in range(40)]), model).collect()}
    assert min(score[i] for i in range(20)) > 0.3 > max(score[i] for i in range(20, 40))


def test_highest_phrase_matches_all_subsequences_counted_singly(spark):
    weights = np.random.default_rng(1).normal(size=1 << toxicity._BITS).astype(np.float32)
    texts = ["One two, three four", "a", "", None, "  ", "\u6f22\u5b57 x y z", "ab \u6f22 " + "long" * 20, prose(5, 30)]
    phrases = []
    got = toxicity._tops(pa.array(texts), weights, 0.0, phrases)
    for text, top, phrase in zip(texts, got, phrases):
        x, place = toxicity._letters(np.array([0, len((text or "").encode())]), np.frombuffer((text or "").encode(), np.uint8))
        words = [w for w in x[place[0] :].tobytes().split(b"\0") if w]
        every = [b"\0".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]

        def plain(p):
            y, total, size = b"\0" + p + b"\0", 0.0, 0.0
            for i in range(len(y)):
                for shape in toxicity._SHAPES:
                    if i + shape[-1] < len(y):
                        key = 0
                        for code, k in zip(toxicity._CODES, shape):
                            key ^= int(code[y[i + k]])
                        total += 0.75 ** (shape[-1] + 1) * weights[key >> 32 - toxicity._BITS]
                        size += 0.75 ** (2 * shape[-1] + 2)
            return total / max(size, 0.75**8) ** 0.5

        best = max(map(plain, every), default=-3.0)
        assert abs(top - max(best, -3.0)) < 1e-4 and (not every or abs(plain(phrase) - best) < 1e-4)


def test_held_out_junk_scores_low(spark, make, odd):
    texts = [" | ".join(prose(i, 60).split()) if i % 3 == 0 else prose(i, 60) for i in range(240)]
    docs = make(texts)
    weights = train_quality(docs, docs.where("doc_id < 160").selectExpr("doc_id", "CAST(doc_id % 3 > 0 AS INT) AS label"))
    right = [(r.score >= 0.5) == (r.doc_id % 3 > 0) for r in score_quality(docs.where("doc_id >= 160"), weights).collect()]
    assert sum(right) >= 0.95 * len(right)
    assert score_quality(odd, weights).where("score between 0 and 1").count() == odd.count()


def test_main_text_leaves_out_the_rest_of_the_page(spark):
    # Made-up pages of one host; the second has more comments than article.
    body = "<div class='post-{0}'><h1>Title {0}</h1><p>One <i>tw</i>o &amp; three<br>four<div class='ad-box'>buy</div><p>five  \n six{1}</div>"
    wrap = "<html><head><title>t</title></head><body><nav>menu</nav>{}<section id=comments><p>{}</p></section><script>'</p>'</script><footer>end"
    pages = [wrap.format(body.format(1, " and more" * 9), "short"), wrap.format(body.format(2, ""), "very nice " * 50), None, "", "plain < text"]
    table = spark.createDataFrame([(i, None if i > 1 else "http://a.example/x", p) for i, p in enumerate(pages)], "page_id long, url string, html string")
    got = {r.page_id: (r.text, r.n_chars) for r in extract_main_text(spark, table).collect()}
    second = "Title 2 One two & three four five six"
    assert got[1] == (second, len(second)) and got[0][0] == "Title 1 One two & three four five six" + " and more" * 9
    assert got[2] == got[3] == ("", 0) and got[4][0] == "plain < text"


def main_texts(spark, bodies):
    """Main text of each page, every page on a host of its own."""
    rows = [(i, f"http://h{i}.example/x", f"<html><body><nav><a href=/>menu</a></nav>{b}<footer>end</footer></body></html>") for i, b in enumerate(bodies)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string")
    return [r.text for r in extract_main_text(spark, table).orderBy("page_id").collect()]


def test_main_text_is_the_whole_article_around_its_longest_part(spark):
    long, short = prose(1, 150), prose(2, 40)
    parts = f"<h1>Title</h1><p>Lead</p><div class=content><p>{long}</p></div>"
    split = f"<section class=a><p>{long}</p></section><section class=b><p>{short}</p></section>"
    got = main_texts(spark, [
        f"<article>{parts}</article>", f"<div class=post><ul><li><a href=/>Home</a></ul>{parts}</div><div class=legal>rights</div>", f"<article>{split}</article>", f"<div class=post>{split}</div>",
        f"<main><h1>Title</h1><article><p>{long}</p></article></main>", f"<article><header><h1>Title</h1></header><p>{long}</p></article>",
    ])
    assert got == [f"Title Lead {long}"] * 2 + [f"{long} {short}"] * 2 + [f"Title {long}"] * 2


def test_sections_named_after_their_heading_stay(spark):
    first, second = prose(1, 80), prose(2, 40)
    section = "<section id={0}><h2 id={0}-1>Heading</h2><p>{1}</p></section>"
    links = "<a href=/1>another story</a> <a href=/2>one more</a>"
    got = main_texts(spark, [
        f"<article><p>{first}</p>{section.format(name, text)}</article>"
        for name, text in [("related-work", second), ("search-methods", second), ("related-stories", links), ("comments", second)]
    ])
    assert got == [f"{first} Heading {second}"] * 2 + [first] * 2


def test_wrappers_named_like_page_furniture_keep_the_article(spark):
    long, comment = prose(1, 150), "very nice " * 300
    article = f"<h1>Title</h1><p>{long}</p><div class=sidebar>more</div><div class='comments-area'><article class=comment-body><p>{comment}</p></article></div>"
    got = main_texts(spark, [
        f"<article class='post comments-open'>{article}</article>", f"<article class='post ad-free'>{article}</article>", f"<main class=header-fixed>{article}</main>",
        f"<div class=sidebar-right><article>{article}</article></div>", f"<form action=/><div class=page>{article}</div></form>",
    ])
    assert got == [f"Title {long}"] * 5


def test_article_split_over_the_body_stays_whole(spark):
    first, second = prose(1, 150), prose(2, 60)
    parts = f"<div class=opening><p data-x=it's>{first}</p></div><div class=rest><p>{second}</p><p title='a > b' class=\"x\">More isn't less</p></div>"
    got = main_texts(spark, [f"<h1>Title</h1>{parts}<p>End</p>", f"<h1>Title</h1><article>{parts}</article><p>End</p>", f"<h1>Title</h1>{parts}<p>End</p><div id=comments><p>nice</p></div>"])
    assert got == [f"Title {first} {second} More isn't less End"] * 3


def test_unclosed_tags_take_time_in_proportion():
    start = time.process_time()
    for tag in ("<font>", "<div>", "<div class=ad>", "<p>", "<font></b>"):
        page = read_page("<p>word " + f"{tag}word " * 12_000)
        assert best_path(page) and text_at(page, best_path(page)) is not None
    assert time.process_time() - start < 5


def test_pipeline_stages_keep_columns_and_clean_documents(spark, make, tmp_path):
    item = prose(7, 40)
    docs = make([f"{prose(i, 60)} {'grumbo' if i < 40 else ''}" for i in range(120)] + [prose(119, 60) + " ", f"{prose(300)} {item}"])
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    docs.selectExpr("doc_id", "1 AS quality", "CAST(doc_id < 40 AS INT) AS toxic").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    left = docs
    for name, stage in corpus_pipeline.STAGES[:3]:
        left = stage(spark, left, str(tmp_path))
        assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == list(range(40, 120))
    final = corpus_pipeline.run(spark, str(tmp_path))
    assert final.columns == [*docs.columns, "shard"] and final.where("doc_id < 40 or doc_id > 119").count() == 0
