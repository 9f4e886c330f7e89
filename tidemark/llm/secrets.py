"""Secrets in texts, told apart from copied examples by who owns them.

Patterns find candidates in every whole text. Three kinds are always reported:
credentials assigned to a name, access keys, and long hexadecimal strings. The other kinds are
looser, and a match may be an example that tutorials copy. Those are
counted over the whole corpus: a value that occurs with few owners and repositories is
specific to them and looks live; one with many is a widely copied example.

All work is built-in Spark expressions. Only hashes of candidates are shuffled, never
texts, and counting starts before the shuffle, so one very common value is no hot spot.
Offsets are code points from 0, ends exclusive.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.skew import hot_keys, salted_join
from tidemark.tables import read_table, staged


@dataclass(frozen=True)
class Kind:
    """A pattern; ``value`` is the group that holds the secret, of ``least`` letters or more."""

    name: str
    pattern: str
    value: int = 0
    least: int = 1


CERTAIN = (
    Kind("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                   r"([A-Za-z0-9+/_.=-]+)", 1, 6),
    Kind("access", r"AKIA[A-Z0-9]+", 0, 20),
    Kind("hex", r"[0-9a-f]{24,}"),
)
BY_OWNER = (
    Kind("upper_hex", r"[0-9A-F]{32,}"),
    Kind("service_key", r"(?:sk|pk|rk)_(?:live|test)_[A-Za-z0-9]{10,}|gh[pousr]_[A-Za-z0-9]{20,}"
                        r"|xox[abprs]-[A-Za-z0-9-]{10,}"),
    Kind("signed_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Kind("url_login", r"://[^\s/:@]+:([^\s/:@]{6,})@", 1),
    # Up to the END line, whatever the lines between look like; without one, as far as key text goes.
    Kind("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"
                        r"(?:(?:[^-]++|-(?!----))*+-----END [A-Z ]*PRIVATE KEY-----"
                        r"|(?:(?:Proc-Type|DEK-Info):[^\r\n\\]*+|[A-Za-z0-9+/=\s]|\\+[nr])++)"),
)
_RANK = {kind.name: i for i, kind in enumerate((*CERTAIN, *BY_OWNER))}
SPAN = "struct<start:bigint,rank:int,kind:string,end:bigint,value:string>"


def _spans(text: Column, kind: Kind) -> Column:
    """All matches of a kind, left to right, as :data:`SPAN` structs.

    Splitting a text at a pattern gives what lies between its matches, which
    gives their places.
    """
    pattern = F.lit(kind.pattern)
    found = F.arrays_zip(
        F.split(text, kind.pattern, -1).alias("gap"),
        F.regexp_extract_all(text, pattern, F.lit(0)).alias("whole"),
        F.regexp_extract_all(text, pattern, F.lit(kind.value)).alias("value"))
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))

    def step(state: Column, match: Column) -> Column:
        begin = state["at"] + F.length(match["gap"])
        end = begin + F.length(match["whole"])
        span = F.struct(begin.alias("start"), F.lit(_RANK[kind.name]).alias("rank"),
                        F.lit(kind.name).alias("kind"), end.alias("end"),
                        match["value"].alias("value"))
        return F.struct(F.coalesce(end, begin).alias("at"),
                        F.when(F.length(match["value"]) >= kind.least,
                               F.concat(state["spans"], F.array(span)))
                        .otherwise(state["spans"]).alias("spans"))

    return F.when(text.rlike(kind.pattern), F.aggregate(found, start, step, lambda s: s["spans"])
                  ).otherwise(F.array().cast(f"array<{SPAN}>"))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 owner: Column | str = "source", repository: Column | str = "source",
                 max_owners: int = 2, max_repositories: int = 3) -> DataFrame:
    """``(id, certain, spans, copied)``: one row per row of ``docs``; a repeated row counts once for all its copies.

    ``certain`` holds the spans of the kinds that are always reported, ``spans`` these and the
    owner-specific ones, each sorted by start and kind. ``copied`` counts the
    candidates of either sort that more than ``max_owners`` owners or
    ``max_repositories`` repositories have. A null text is empty; a null owner or repository
    counts as one of its own.
    """
    owner, repository = (F.expr(c) if isinstance(c, str) else c for c in (owner, repository))
    text = F.coalesce(F.col(text_col), F.lit(""))
    scanned = staged(docs.select(
        F.col(id_col).alias("id"), F.coalesce(owner.cast("string"), F.lit("")).alias("owner"),
        F.coalesce(repository.cast("string"), F.lit("")).alias("repository"),
        F.array_sort(F.concat(*[_spans(text, k) for k in CERTAIN])).alias("certain"),
        F.array_sort(F.concat(*[_spans(text, k) for k in BY_OWNER])).alias("loose")))
    seen = (scanned.where("size(certain) + size(loose) > 0")
            .select("id", "owner", "repository", F.explode(F.concat("certain", "loose")).alias("span"))
            .withColumn("hash", F.sha2("span.value", 256)))
    # Counted in two steps: copies within a repository fold together before owners are counted.
    usage = staged(seen.groupBy("hash", "owner", "repository").agg(F.count(F.lit(1)).alias("uses"))
                   .groupBy("hash").agg(F.count_distinct("owner").alias("owners"),
                                        F.count_distinct("repository").alias("repositories")))
    common = (F.col("owners") > max_owners) | (F.col("repositories") > max_repositories)
    # A widely copied secret may hold a large part of all finds.
    used = salted_join(seen, usage, "hash", "inner", hot_keys(seen, "hash"), F.col("id")).withColumn("copied", common)
    judged = used.groupBy("id").agg(
        F.collect_set(F.when(~F.col("copied") & (F.col("span.rank") >= len(CERTAIN)), F.col("span"))).alias("own"),
        F.size(F.collect_set(F.when(F.col("copied"), F.struct("span.start", "span.rank")))).alias("copied"))
    return scanned.join(judged, "id", "left").select(
        F.col("id").alias(id_col), "certain",
        F.array_sort(F.concat("certain", F.coalesce("own", F.array().cast(f"array<{SPAN}>"))))
        .alias("spans"), F.coalesce("copied", F.lit(0)).cast("long").alias("copied"))


def without_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    mark: str = "[SECRET]", **options) -> DataFrame:
    """``docs`` with every reported span replaced by ``mark``; overlapping spans give one mark.

    A row that is there repeatedly stays so.
    """
    spans = find_secrets(docs, id_col, text_col, **options).where("size(spans) > 0").select(
        F.col(id_col).alias("_found_id"), F.col("spans").alias("_found")).dropDuplicates(["_found_id"])
    joined = docs.join(staged(spans), docs[id_col] == F.col("_found_id"), "left")
    text = F.col(text_col)
    first = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("out"))

    def step(state: Column, span: Column) -> Column:
        fresh = span["start"] >= state["at"]
        gap = F.substring(text, (state["at"] + 1).cast("int"), (span["start"] - state["at"]).cast("int"))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"),
                        F.when(fresh, F.concat(state["out"], gap, F.lit(mark)))
                        .otherwise(state["out"]).alias("out"))

    clean = F.aggregate("_found", first, step, lambda s: F.concat(
        s["out"], F.substring(text, (s["at"] + 1).cast("int"), F.length(text))))
    return joined.withColumn(text_col, F.when(F.col("_found").isNotNull(), clean).otherwise(text)
                             ).select(*docs.columns)


def _listed(spans: str) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document; a source owns its documents, a repository is one of its languages."""
    found = find_secrets(read_table(spark, root, "documents"),
                         repository=F.concat_ws("/", "source", "lang"))

    def count(kind: str) -> Column:
        own = F.filter("certain", lambda s: s["kind"] == kind)
        return F.size(own).cast("long").alias(f"n_{kind}")

    counts = [count(kind.name) for kind in CERTAIN]
    return found.select("doc_id", *counts, F.sha2(_listed("certain"), 256).alias("base_sha256"),
                        _listed("spans").alias("spans"), F.col("copied").alias("n_copied"))
