"""Rule-based quality filter: does a document's profile look like its language?

A document is described by two histograms: its characters by class, and its
words by the most common words of its language. Each is compared with the typical
histogram of all documents of that language by the Jensen-Shannon distance.
Documents too short for a histogram to mean anything are not judged by it.
Everything is built-in column expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.session import materialize

# The most frequent function words of each language, as written inside a sentence.
COMMON_WORDS = {
    "en": ["the", "of", "and", "to", "a", "in", "is", "that", "it", "for", "was", "with"],
    "de": ["der", "die", "und", "in", "den", "von", "zu", "das", "mit", "sich", "des", "ist"],
    "fr": ["de", "la", "le", "et", "les", "des", "en", "un", "du", "une", "que", "est"],
    "es": ["de", "la", "que", "el", "en", "y", "a", "los", "se", "del", "las", "un"],
}
# For documents of another or of no known language.
ANY_LANGUAGE = ["the", "of", "and", "in", "der", "die", "und", "de", "la", "le", "que", "en"]

CHAR_CLASSES = ["lower", "upper", "digit", "symbol", "space", "other"]
_BINS = len(ANY_LANGUAGE) + 1
_SPACE = r"[\x20\x09-\x0D]+"
_SYMBOLS = "#*$%&|<>"


@dataclass(frozen=True)
class QualityLimits:
    """Distances (0 to 1) above which a document is rejected, and the least
    characters and words for which each distance is looked at.

    Shares in a text of ``n`` words vary by chance with ``1 / sqrt(n)``, so each
    limit is its distance plus its slack divided by ``sqrt(n)``.
    """

    char_distance: float = 0.11
    char_slack: float = 1.25
    word_distance: float = 0.22
    word_slack: float = 0.9
    min_chars: int = 200
    min_words: int = 50


def jensen_shannon_distance(p: Column, q: Column) -> Column:
    """Distance (base 2, 0 to 1) of two arrays of probabilities of equal length."""
    part = lambda x, m: F.when(x > 0, x * F.log2(x / m)).otherwise(0.0)
    terms = F.zip_with(p, q, lambda x, y: part(x, (x + y) / 2) + part(y, (x + y) / 2))
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda s, t: s + t) / 2, F.lit(0.0)))


def _shares(counts: Column) -> Column:
    total = F.aggregate(counts, F.lit(0.0), lambda s, n: s + n)
    return F.transform(counts, lambda n: F.when(total > 0, n / total).otherwise(0.0))


def _repeated_window_words(windows: str) -> dict[str, Column]:
    """Steps that count the words in windows of three found twice or more.

    ``windows`` holds the hash of the window that starts at each word. Returns
    columns to add in turn; the last holds the count. Sorting the hashes with
    their positions puts equal windows side by side, so no window is compared
    with all others.
    """
    some_repeat = F.size(F.array_distinct(windows)) < F.size(windows)
    marked = F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("place")))
    near = lambda x, i: F.coalesce(x["hash"] == F.get("__sorted", i)["hash"], F.lit(False))
    repeated = F.filter("__sorted", lambda x, i: near(x, i - 1) | near(x, i + 1))
    # Each start covers three words, or as many as lie before the next start.
    covered = F.transform("__starts", lambda s, i: F.least(F.lit(3), F.coalesce(F.get("__starts", i + 1) - s, F.lit(3))))
    return {
        "__sorted": F.when(some_repeat, F.sort_array(marked)),
        "__starts": F.sort_array(F.transform(repeated, lambda x: x["place"])),
        "n_repeat_words": F.coalesce(F.aggregate(covered, F.lit(0).cast("long"), lambda n, c: n + c), F.lit(0).cast("long")),
    }


def text_profile(docs: DataFrame) -> DataFrame:
    """Counts and histograms of every document's whole text.

    Words are runs of anything but space, tab, newline and the like. A null text
    has none. Returns ``doc_id, lang, n_words, word_chars, n_symbols,
    n_dup_lines, n_repeat_words, chars, words``, the last two being counts by
    character class and by common word.
    """
    length = lambda c: F.length(c).cast("long")
    only = lambda c, kept: length(F.regexp_replace(c, kept, ""))
    df = docs.select("doc_id", "lang", F.coalesce(F.col("text"), F.lit("")).alias("text"))
    # Lower-case letters are most of a text; the other classes are counted in what is left without them.
    df = df.withColumn("rest", F.regexp_replace("text", r"\p{Ll}+", "")).withColumn("words", F.array_remove(F.split("text", _SPACE), ""))
    rest = F.col("rest")
    df = df.select(
        "doc_id", "lang", "words",
        F.size("words").cast("long").alias("n_words"),
        length("text").alias("n_chars"), length("rest").alias("n_rest"),
        (length("rest") - only(rest, _SPACE)).alias("n_space"),
        only(rest, f"[^{_SYMBOLS}]+").alias("n_symbols"),
        only(rest, r"\P{Lu}+").alias("n_upper"), only(rest, "[^0-9]+").alias("n_digit"),
        F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
        F.when(
            F.size("words") >= 3,
            F.transform(F.slice("words", F.lit(3), F.size("words")), lambda w, i: F.xxhash64(F.get("words", i), F.get("words", i + 1), w)),
        ).alias("windows"),
    )
    common = F.lit(None)
    for lang, listed in COMMON_WORDS.items():
        common = F.when(F.col("lang") == lang, F.array(*map(F.lit, listed))).otherwise(common)
    common = F.coalesce(common, F.array(*map(F.lit, ANY_LANGUAGE)))
    # Every word stands between two spaces of its own, so all its places can be cut out in one pass.
    df = df.withColumn("common", common).withColumn("spaced", F.concat(F.lit(" "), F.array_join("words", "  "), F.lit(" ")))
    for name, column in _repeated_window_words("windows").items():
        df = df.withColumn(name, column)
    without = lambda w: F.replace(F.col("spaced"), F.concat(F.lit(" "), w, F.lit(" ")), F.lit(""))
    df = df.withColumn("hits", F.array(*[
        ((F.octet_length("spaced") - F.octet_length(without(F.get("common", F.lit(k))))) / (F.octet_length(F.get("common", F.lit(k))) + 2)).cast("long")
        for k in range(_BINS - 1)
    ]))
    other = F.col("n_rest") - F.col("n_upper") - F.col("n_digit") - F.col("n_symbols") - F.col("n_space")
    return df.select(
        "doc_id", "lang", "n_words",
        (F.col("n_chars") - F.col("n_space")).alias("word_chars"), "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"), "n_repeat_words",
        F.array(F.col("n_chars") - F.col("n_rest"), "n_upper", "n_digit", "n_symbols", "n_space", other).alias("chars"),
        F.concat("hits", F.array(F.col("n_words") - F.aggregate("hits", F.lit(0).cast("long"), lambda s, n: s + n))).alias("words"),
    )


def language_references(profiles: DataFrame) -> DataFrame:
    """Typical histograms of each language: one row per language.

    The median over all its documents, bin by bin, so that junk does not shift
    what junk is measured against.
    """
    median = lambda name, n: _shares(F.array(*[F.percentile_approx(F.get(f"{name}_share", F.lit(i)), 0.5, 1000) for i in range(n)])).alias(f"{name}_reference")
    shares = profiles.where(F.col("n_words") > 0).select("lang", _shares(F.col("chars")).alias("chars_share"), _shares(F.col("words")).alias("words_share"))
    return shares.groupBy("lang").agg(median("chars", len(CHAR_CLASSES)), median("words", _BINS))


def judge_quality(spark: SparkSession, docs: DataFrame, limits: QualityLimits = QualityLimits()) -> DataFrame:
    """Profile counts, distances and verdict of every document.

    ``base_failed`` marks documents under 50 words and those where more than
    half of the words stand in repeated three-word windows. ``kept`` is false
    for these and for documents too far from their language's references.
    """
    profiles = materialize(text_profile(docs), spark, "text-profiles")
    references = language_references(profiles).withColumnRenamed("lang", "__lang")
    # As many rows as there are language codes.
    compared = profiles.join(F.broadcast(references), F.col("lang").eqNullSafe(F.col("__lang")), "left")
    chars = jensen_shannon_distance(_shares(F.col("chars")), F.col("chars_reference"))
    words = jensen_shannon_distance(_shares(F.col("words")), F.col("words_reference"))
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    strange = ((F.col("char_distance") > limits.char_distance + limits.char_slack / F.sqrt("n_words")) & (F.col("word_chars") >= limits.min_chars)) | (
        (F.col("word_distance") > limits.word_distance + limits.word_slack / F.sqrt("n_words")) & (F.col("n_words") >= limits.min_words)
    )
    return (
        compared.withColumn("char_distance", F.coalesce(chars, F.lit(0.0)))
        .withColumn("word_distance", F.coalesce(words, F.lit(0.0)))
        .select(
            "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
            base_failed.alias("base_failed"), (~base_failed & ~strange).alias("kept"), "char_distance", "word_distance",
        )
    )
