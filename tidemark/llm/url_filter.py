"""URL filtering: curated rules first, mined association rules for the rest.

A curated rule covers a host with its subdomains and a path prefix; the longest one that fits
decides. The URLs they decide are labels for the others: FP-growth mines
combinations of URL tokens that go with one verdict. Rules with enough support and confidence
stay, unless a shorter rule inside them says as much. An inverted index from token to
rule finds the rules whose tokens a URL holds, and the most confident one decides.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.tables import read_table, staged

MAX_LABELLED = 200_000


@dataclass(frozen=True)
class HostRule:
    """``host`` and its subdomains, where the path starts with ``path``."""

    host: str
    path: str
    verdict: str


CURATED = (
    HostRule("org", "/", "allow"),
    HostRule("example.org", "/es/", "block"),
    HostRule("example.org", "/en/1", "block"),
    HostRule("com", "/fr/", "allow"),
    HostRule("com", "/de/", "block"),
)
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def _curated(rules: tuple[HostRule, ...]) -> Column:
    """The longest fitting rule as ``(rule, verdict)``, or null."""
    fits = [F.when((F.concat(F.lit("."), "host").endswith("." + r.host)) & F.col("path").startswith(r.path),
                   F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")))
            for r in sorted(rules, key=lambda r: (-len(r.host + r.path), r.host))]
    return F.coalesce(*fits)


def _tokens(url: Column) -> Column:
    """Distinct tokens of a URL: its scheme, host labels, path words and query keys."""
    def tagged(tag: str, words: Column) -> Column:
        return F.transform(F.array_remove(words, ""), lambda w: F.concat(F.lit(tag), w))

    keys = F.transform(F.split(F.regexp_extract(url, r"\?([^#]*)", 1), "&"),
                       lambda pair: F.substring_index(pair, "=", 1))
    return F.array_distinct(F.concat(
        tagged("scheme ", F.array(F.lower(F.substring_index(url, "://", 1)))),
        tagged("host ", F.split("host", r"\.")),
        tagged("path ", F.split(F.lower("path"), r"[^\p{L}\p{N}]+")), tagged("query ", keys)))


def _together(labelled: DataFrame) -> DataFrame:
    """``(token, item)``: ``item`` is the first of all tokens that occur in exactly the same rows as ``token``.

    Tokens are compared by the number of their rows and two sums of the rows' hashes.
    """
    rows = labelled.select("tokens", F.monotonically_increasing_id().alias("row"))
    seen = rows.select(F.explode("tokens").alias("token"), F.xxhash64("row").alias("a"),
                       F.xxhash64("row", F.lit(1)).alias("b"))
    known = seen.groupBy("token").agg(F.count(F.lit(1)).alias("n"), F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"))
    firsts = known.groupBy("n", "a", "b").agg(F.min("token").alias("item"))
    return known.join(firsts, ["n", "a", "b"]).select("token", "item")


def _as_items(labelled: DataFrame, items: DataFrame) -> DataFrame:
    """``(tokens, verdict)`` rows with one token for each item."""
    rows = labelled.select("tokens", "verdict", F.monotonically_increasing_id().alias("row"))
    return (rows.select("row", "verdict", F.explode_outer("tokens").alias("token")).join(items, "token", "left")
            .groupBy("row", "verdict").agg(F.collect_set("item").alias("tokens")).select("tokens", "verdict"))


def mine_rules(labelled: DataFrame, support: float = 0.01, confidence: float = 0.8) -> DataFrame:
    """``(tokens, verdict, confidence, support)`` mined from ``(tokens, verdict)`` rows.

    ``support`` is the least part of the rows that holds a rule's tokens and verdict. Every combination of
    frequent tokens is looked at, so tokens that always occur together must be one item by now (:func:`judge_urls`
    sees to it): otherwise a path of 30 words that many URLs share would give a billion combinations.
    """
    items = labelled.select(F.concat("tokens", F.array(F.concat(F.lit("verdict "), "verdict"))).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=confidence).fit(items)
    rules = staged(model.associationRules.where("consequent[0] like 'verdict %'").select(
        F.array_sort("antecedent").alias("tokens"),
        F.substring(F.col("consequent")[0], len("verdict ") + 1, 100).alias("verdict"),
        "confidence", "support"))
    # A longer rule goes if leaving out one of its tokens gives a rule that is as good.
    shorter = (rules.where("size(tokens) > 1").select("tokens", "verdict", "confidence",
                                                      F.explode("tokens").alias("out"))
               .withColumn("part", F.array_remove(F.col("tokens"), F.col("out"))))
    known = rules.select(F.col("tokens").alias("part"), "verdict", F.col("confidence").alias("known"))
    needless = shorter.join(known, ["part", "verdict"]).where("known >= confidence")
    return rules.join(needless.select("tokens", "verdict").distinct(), ["tokens", "verdict"], "left_anti")


def judge_urls(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
               curated: tuple[HostRule, ...] = CURATED, default: str = "allow",
               max_labelled: int = MAX_LABELLED, support: float = 0.01, confidence: float = 0.8) -> DataFrame:
    """``(id, host, path, rule, verdict, mined)``: one row per row of ``pages``; repeated rows are judged alike.

    ``rule`` is the curated rule that decided, ``mined`` the token rule. URLs that neither
    covers get ``default``. Null URLs and those without ``://`` have an empty host and path.
    Mining reads about ``max_labelled`` of the URLs that curated rules decide; every URL is judged.
    """
    url = F.coalesce(F.col(url_col), F.lit(""))
    host = F.translate(F.regexp_extract(url, _PARTS, 1), string.ascii_uppercase, string.ascii_lowercase)
    known = (pages.select(F.col(id_col).alias("id"), url.alias("url"))
             .withColumns({"host": host, "path": F.regexp_extract("url", _PARTS, 2)})
             .withColumn("curated", _curated(curated))
             .withColumn("tokens", F.when(F.col("url").contains("://"), _tokens(F.col("url")))
                         .otherwise(F.array().cast("array<string>"))))
    known = staged(known.drop("url"))
    decided = known.where("curated is not null").select("tokens", "curated.verdict")
    part = min(1.0, max_labelled / max(decided.count(), 1))
    decided = staged(decided.sample(part, seed=5) if part < 1 else decided)
    items = staged(_together(decided))
    # Tokens that always occur together are one item, and any of them stands for it.
    rules = staged(mine_rules(_as_items(decided, items), support, confidence)
                   .withColumn("rule_id", F.xxhash64("tokens", "verdict")))
    index = rules.select(F.explode("tokens").alias("item"), "rule_id", F.size("tokens").alias("needed"),
                         F.struct("confidence", "support", F.array_join("tokens", " + ").alias("mined"),
                                  "verdict").alias("found")).join(items, "item")
    open_urls = known.where("curated is null").select("id", F.explode("tokens").alias("token"))
    best = (open_urls.join(index, "token").groupBy("id", "rule_id")
            .agg(F.count_distinct("item").alias("held"), F.first("needed").alias("needed"),
                 F.first("found").alias("found"))
            .where("held = needed").groupBy("id").agg(F.max("found").alias("found")))
    return known.join(best, "id", "left").select(
        F.col("id").alias(id_col), "host", "path", F.col("curated.rule").alias("rule"),
        F.coalesce("curated.verdict", "found.verdict", F.lit(default)).alias("verdict"),
        F.col("found.mined").alias("mined"))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether to keep each page, by its URL."""
    return judge_urls(read_table(spark, root, "pages"))
