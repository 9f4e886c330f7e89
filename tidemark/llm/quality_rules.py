"""Rule-based quality filtering with a ledger of failures.

Every rule is evaluated once per document. The ledger stores the measurements and one
bit per failed rule. Policies are sets of rules with a version, and apply
to the ledger with a single bitwise "and". Trying another policy, or asking what
each rule costs (:func:`ablation`), never reads a text again.

All work is built-in Spark expressions on one row at a time, with no shuffle. Three-word
windows are compared by 64-bit hashes. Null texts have no words.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.tables import read_table

SPACE = r"[\x20\x09-\x0D]"


@dataclass(frozen=True)
class Rule:
    """A named rule; ``fails`` is SQL over the measurements."""

    name: str
    fails: str


# A rule's bit is its place in this list, so new rules go to the end.
RULES = (
    Rule("few_words", "n_words < 50"),
    Rule("repeated_windows", "100 * n_repeat_words > 50 * n_words"),
    Rule("symbols", "10 * n_symbols > n_words"),
    Rule("repeated_lines", "2 * n_dup_lines > n_lines"),
    Rule("word_length", "word_chars < 2 * n_words or word_chars > 15 * n_words"),
    Rule("shouting", "20 * n_shouts > n_words"),
)


@dataclass(frozen=True)
class Policy:
    """A version of the filter: the names of the rules that reject a document."""

    version: str
    rules: tuple[str, ...]

    def mask(self) -> int:
        bits = {rule.name: 1 << i for i, rule in enumerate(RULES)}
        return sum(bits[name] for name in set(self.rules))


BASE = Policy("base", ("few_words", "repeated_windows"))
CURRENT = Policy("2", tuple(rule.name for rule in RULES))


def ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, measurements..., failed)``: ``failed`` has one bit per rule of :data:`RULES`.

    Repeated words are those inside three-word windows that occur twice or more. The windows
    are sorted by hash, so equal ones are neighbours. The places of those are sorted
    again, and each adds the words that the place before it did not cover.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    words = (docs.select(F.col(id_col), text.alias("text"))
             .withColumn("words", F.array_remove(F.split("text", f"{SPACE}+"), ""))
             .withColumn("lines", F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")))
             .withColumn("n_words", F.size("words").cast("long")))
    sorted_windows = words.withColumn("windows", F.expr("""
        if(n_words < 4, null, sort_array(transform(sequence(0, int(n_words) - 3), i ->
            struct(xxhash64(words[i], words[i + 1], words[i + 2]) as hash, i as place))))"""))
    places = sorted_windows.withColumn("places", F.expr("""
        sort_array(transform(filter(windows, (w, i) ->
            w.hash = windows[greatest(i - 1, 0)].hash and i > 0
            or w.hash = windows[least(i + 1, size(windows) - 1)].hash and i < size(windows) - 1),
            w -> w.place))"""))
    measured = places.select(
        id_col, "n_words",
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.regexp_replace("text", r"[#*$%&|<>]+", ""))).cast("long")
        .alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.expr("""coalesce(aggregate(places, struct(-3 as last, 0L as total), (a, p) ->
            struct(p as last, a.total + least(3, p - a.last) as total), a -> a.total), 0L)""")
        .alias("n_repeat_words"),
        ((F.length("text") - F.length(F.replace(F.col("text"), F.lit("!!"), F.lit("")))) / 2)
        .cast("long").alias("n_shouts"))
    failed = F.lit(0).cast("long")
    for bit, rule in enumerate(RULES):
        failed = failed.bitwiseOR(F.when(F.expr(rule.fails), F.lit(1 << bit)).otherwise(F.lit(0)))
    return measured.withColumn("failed", failed)


def passes(policy: Policy) -> Column:
    """Whether a ledger row passes ``policy``."""
    return F.col("failed").bitwiseAND(F.lit(policy.mask())) == 0


def ablation(ledger_rows: DataFrame, policy: Policy = CURRENT) -> DataFrame:
    """``(rule, failing, only_failing)``: what each rule of a policy rejects, alone and at all.

    ``only_failing`` documents would come back if the rule went. The ledger is first
    counted by its failure bits, so at most ``2 ** len(RULES)`` rows remain to be combined.
    """
    bits = ledger_rows.groupBy(F.col("failed").bitwiseAND(F.lit(policy.mask())).alias("bits")).agg(
        F.count(F.lit(1)).alias("docs"))
    rules = F.explode(F.array(*[F.struct(F.lit(r.name).alias("rule"), F.lit(1 << i).alias("bit"))
                                for i, r in enumerate(RULES) if r.name in policy.rules]))
    hit = F.col("bits").bitwiseAND(F.col("r.bit")) != 0
    return (bits.withColumn("r", rules).groupBy("r.rule").agg(
        F.sum(F.when(hit, F.col("docs")).otherwise(0)).alias("failing"),
        F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("docs")).otherwise(0))
        .alias("only_failing")))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Measurements and verdict of every document under the current policy."""
    rows = ledger(read_table(spark, root, "documents"))
    return rows.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                       "n_repeat_words", (~passes(BASE)).alias("base_failed"),
                       (passes(BASE) & passes(CURRENT)).alias("kept"),
                       F.col("failed").alias("failed_rules"))
