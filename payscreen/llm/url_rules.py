"""Allow and block rules on URLs, indexed by their rarest token.

Running thousands of regular expressions on every URL is hopeless at crawl
scale. Each rule names tokens that any URL it fits must contain; the rule is
filed under the one that fewest URLs hold. A URL looks up its own tokens and
runs only the patterns filed there.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """``name`` and ``verdict`` ("allow" or "block") are reported; ``pattern``
    is searched in host and path; every URL it fits has all ``tokens``.
    Of the rules that fit a URL, the highest ``rank`` decides, then the name."""

    name: str
    verdict: str
    pattern: str
    tokens: list[str]
    rank: int


def place_rule(verdict: str, place: str) -> Rule:
    """A rule for a host with all its subdomains, and the paths that start alike.

    ``place`` is the host followed by the start of the path, such as
    ``example.org/es/``. The longest place that fits a URL wins.
    """
    host, slash, path = place.partition("/")
    # The last piece of the path may go on in the URL, so it is no whole token.
    whole = re.findall(r"[a-z0-9]+", host.lower()) + re.findall(r"[a-z0-9]+(?=[^A-Za-z0-9])", (slash + path).translate(str.maketrans(UPPER, LOWER)))
    return Rule(place, verdict, rf"(?s)^(?:[^/]*\.)?{re.escape(host.lower())}{re.escape(slash + path)}", whole, len(place))


def word_rule(verdict: str, word: str) -> Rule:
    """A rule for URLs that hold ``word`` between non-letters; any place rule outranks it."""
    return Rule(word, verdict, rf"(?i)(?<![a-z0-9]){re.escape(word)}(?![a-z0-9])", [word.lower()], 0)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (after the first ``://``, A-Z lower-cased) and path of a URL; both empty without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    text = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(text, parts, 1), UPPER, LOWER), F.regexp_extract(text, parts, 2)


def _tokens(place: Column) -> Column:
    # The empty token files rules that name none; every URL has it.
    return F.array_distinct(F.concat(F.array(F.lit("")), F.split(F.translate(place, UPPER, LOWER), "[^a-z0-9]+")))


def _index(spark: SparkSession, urls: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """The rules with ``token``, the one of their tokens that fewest of ``urls`` hold.

    One count for each token of the rules comes to the driver, which holds the rules anyway.
    """
    wanted = spark.createDataFrame([(t,) for t in sorted({t for r in rules for t in r.tokens})], "token string")
    held = urls.select(F.explode(_tokens(F.concat("host", "path"))).alias("token")).join(F.broadcast(wanted), "token").groupBy("token").count()
    counts = dict(held.collect())
    filed = [(min(r.tokens, key=lambda t: (counts.get(t, 0), t), default=""), r.pattern, (r.rank, r.name, r.verdict)) for r in rules]
    return spark.createDataFrame(filed, "token string, pattern string, found struct<rank: int, name: string, verdict: string>")


def judge(pages: DataFrame, rules: Sequence[Rule], url: str = "url", default: str = "allow") -> DataFrame:
    """Every row of ``pages`` once, as ``page`` (all its columns), with ``host``,
    ``path``, ``rule`` (the deciding rule's name, else null) and ``verdict``.

    URLs that no rule fits, null ones among them, get ``default``. All columns
    of ``pages`` take part in one shuffle; select those needed beforehand.
    """
    host, path = host_and_path(F.col(url))
    urls = pages.select(F.struct("*").alias("page"), host.alias("host"), path.alias("path"))
    if not rules:
        return urls.select("*", F.lit(None).cast("string").alias("rule"), F.lit(default).alias("verdict"))
    index = _index(pages.sparkSession, urls, rules)
    # A row's tokens stay in its task, so the partial aggregate makes one row of them before the shuffle.
    tokens = urls.withColumn("row", F.monotonically_increasing_id()).select("*", F.explode(_tokens(F.concat("host", "path"))).alias("token"))
    # The driver holds all rules in one list, so an executor can hold them too; common tokens then meet in no single task.
    tried = tokens.join(F.broadcast(index), (tokens["token"] == index["token"]) & F.expr("concat(host, path) rlike pattern"), "left")
    best = tried.groupBy("row").agg(F.first("page").alias("page"), F.first("host").alias("host"), F.first("path").alias("path"), F.max("found").alias("found"))
    return best.select("page", "host", "path", F.col("found.name").alias("rule"), F.coalesce("found.verdict", F.lit(default)).alias("verdict"))
