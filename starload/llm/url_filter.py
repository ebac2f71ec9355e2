"""Allow and block URLs by host and path rules.

A URL is expanded into every (host suffix, path prefix) expression a rule could
name: ``a.example.net/en/x`` gives ``a.example.net``, ``example.net`` and
``net``, each with ``/``, ``/en/`` and ``/en/x``. Expressions meet the rules in
an equi-join on a short digest prefix; the full digest then confirms a match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.operators.relational import broadcast_if_small

# Rule sets up to this many rows travel to every task; larger ones are shuffled.
BROADCAST_RULES = 200_000
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """Lower-case host of a URL: what follows the first ``://``, up to ``/``,
    ``?``, ``#`` or the end. A null URL or one without ``://`` has host ``""``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """Path of a URL: from the host's end up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def url_rules(spark: SparkSession, rules: list[tuple[str, str, str]]) -> DataFrame:
    """Rules as a table, from (verdict, host, path) with verdict ``allow`` or ``block``."""
    return spark.createDataFrame(rules, "verdict string, host string, path string")


def _digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat(host, path), 256)


def _short(digest: Column) -> Column:
    return F.substring(digest, 1, 8)


def _expressions(host: Column, path: Column, most_labels: int, most_folders: int) -> Column:
    """All (host suffix, path prefix) pairs that a rule could name, given the most host
    labels and slashes that a rule has. Prefixes end at a slash or are the whole path."""
    labels = F.split(host, r"\.")
    suffixes = F.transform(F.sequence(F.greatest(F.lit(1), F.size(labels) - most_labels + 1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    parts = F.split(path, "/")
    folders = F.when(
        (F.size(parts) > 1) & F.lit(most_folders > 0),
        F.transform(F.sequence(F.lit(1), F.least(F.size(parts) - 1, F.lit(max(1, most_folders)))), lambda i: F.concat(F.array_join(F.slice(parts, F.lit(1), i), "/"), F.lit("/"))),
    ).otherwise(F.array().cast("array<string>"))
    prefixes = F.array_distinct(F.concat(folders, F.array(path)))
    return F.flatten(F.transform(suffixes, lambda h: F.transform(prefixes, lambda p: F.struct(h.alias("host"), p.alias("path")))))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """One row per page: ``page_id, host, path, rule, verdict``.

    A rule fits its host and all subdomains if the URL's path starts with the
    rule's path, which must end in ``/`` (a rule path without a final slash fits
    that exact path only). The longest rule wins; of equally long ones the one
    with the longer host, then ``block`` before ``allow``. Where no rule fits,
    ``rule`` is null and the verdict is ``default``. Null URLs and URLs without
    ``://`` have an empty host and path, which no rule fits.
    """
    judged = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    table = rules.where(F.col("host").isNotNull() & (F.col("host") != "")).select(
        F.concat("host", "path").alias("rule"), "verdict", F.length("host").alias("host_length"),
        _digest(F.col("host"), F.col("path")).alias("digest"),
    ).withColumn("short", _short(F.col("digest")))
    parts_of = lambda column, sign: F.coalesce(F.max(F.size(F.split(column, sign))), F.lit(1))
    most_labels, slashes = rules.select(parts_of("host", r"\."), parts_of("path", "/") - 1).first()
    # Each distinct address is looked up once, so a much-linked address costs no more than any other.
    addresses = judged.where(F.col("host") != "").select("host", "path").distinct()
    looked_up = (
        addresses.select("host", "path", F.explode(_expressions(F.col("host"), F.col("path"), most_labels, slashes)).alias("e"))
        .withColumn("full", _digest(F.col("e.host"), F.col("e.path")))
        .withColumn("short", _short(F.col("full")))
        .select("host", "path", "full", "short")
    )
    best = (
        looked_up.join(broadcast_if_small(table, BROADCAST_RULES), "short")
        .where(F.col("full") == F.col("digest"))
        .groupBy("host", "path")
        .agg(F.max(F.struct(F.length("rule").alias("length"), "host_length", (F.col("verdict") == "block").alias("blocks"), "rule", "verdict")).alias("best"))
    )
    return judged.join(best, ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce(F.col("best.verdict"), F.lit(default)).alias("verdict"),
    )
