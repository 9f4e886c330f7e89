"""License notices in texts, located by diagonal voting.

Templates are license names, which must match whole, and notices, of which a part may
differ. Every text gives all its rolling word pairs. A join on their hashes meets the pairs of the
templates. A pair at word ``p`` of the text and ``t`` of a template votes for the diagonal
``p - t``: the place where the template would start. All pairs of an exact
copy vote for one diagonal. Words added or lost inside a notice shift the rest to a
neighbouring diagonal. So where enough different pairs of a notice vote, the text is
checked against it: pairs count once each, in the notice's order, and from one to
the next the diagonal moves by a few words at most.

All work is built-in Spark expressions. The texts' pairs stream past the templates, a fixed list
of a few hundred rows that every task holds; only votes are shuffled, by document.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.tables import read_table


@dataclass(frozen=True)
class Template:
    """``words`` and the label they stand for. ``share``: part of the pairs that must be there."""

    label: str
    words: str
    share: float = 1.0


NAMES = (
    Template("gpl", "gnu general public license"),
    Template("apache", "apache license"),
    Template("cc-by", "cc by"),
    Template("mit", "mit license"),
)
# Opening words of common notices, in lower case without marks.
NOTICES = (
    Template("apache-2.0", "licensed under the apache license version 2 0", 0.7),
    Template("gpl-3.0", "licensed under the gnu general public license version 3", 0.8),
    Template("gpl-2.0", "licensed under the gnu general public license version 2", 0.95),
    Template("gpl", "you can redistribute it and or modify it under the terms of the gnu general "
                    "public license", 0.7),
    Template("lgpl", "you can redistribute it and or modify it under the terms of the gnu lesser general "
                     "public license", 0.7),
    Template("agpl", "you can redistribute it and or modify it under the terms of the gnu affero general "
                     "public license", 0.7),
    Template("mpl-2.0", "this source code form is subject to the terms of the mozilla public license v 2 0", 0.7),
    Template("isc", "permission to use copy modify and or distribute this software for any purpose with or "
                    "without fee is hereby granted", 0.7),
    Template("unlicense", "this is free and unencumbered software released into the public domain", 0.7),
    Template("cc0", "the person who associated a work with this deed has dedicated the work to the public domain",
             0.7),
    Template("cc-by-nc", "licensed under cc by nc 4 0", 0.8),
    Template("cc-by-sa", "licensed under cc by sa 4 0", 0.8),
    Template("cc-by", "licensed under a creative commons attribution 4 0 international license", 0.7),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of "
                    "this software and associated documentation files", 0.7),
    Template("bsd", "redistribution and use in source and binary forms with or without "
                    "modification are permitted provided that", 0.7),
)
SHIFT = 3  # words that a notice may gain or lose between two of its pairs
SPAN = "struct<start:bigint,length:int,score:double,exact:boolean,label:string>"
_BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _words(text: Column) -> Column:
    """Lower-cased runs of letters, digits and non-ASCII characters.

    ``lower`` is the fast way to fold A-Z. The Kelvin sign is the one other letter that
    it turns into an ASCII one, so it is swapped for another non-ASCII letter first.
    """
    folded = F.lower(F.replace(text, F.lit("K"), F.lit("Å")))
    return F.array_remove(F.split(folded, _BREAKS), "")


def _pairs(words: Column, count: Column) -> Column:
    return F.when(count > 1, F.transform(
        F.sequence(F.lit(0), count - 2), lambda i: F.struct(
            i.alias("place"), F.xxhash64(F.get(words, i), F.get(words, i + 1)).alias("pair"))))


def _template_pairs(spark: SparkSession, templates: tuple[Template, ...]) -> DataFrame:
    rows = [(i, t.label, len(t.words.split()), t.share, t.words) for i, t in enumerate(templates)]
    table = spark.createDataFrame(rows, "template int, label string, length int, share double, text string")
    return (table.withColumn("p", F.explode(_pairs(_words(F.col("text")), F.col("length"))))
            .select("template", "label", "length", "share", F.col("p.place").alias("t"), "p.pair"))


def _notices(votes: Column, length: Column, share: Column, label: Column) -> Column:
    """Places where enough of a notice's pairs follow each other, as :data:`SPAN` structs.

    ``votes`` are sorted by place. Each extends the longest run of earlier votes that it can follow.
    Of runs that overlap, the one with the best score counts.
    """
    def step(state: Column, vote: Column) -> Column:
        at = vote["place"] - vote["t"]
        before = F.filter(state["runs"], lambda r: (r["place"] < vote["place"]) & (r["t"] < vote["t"]) & (
            F.abs(r["place"] - r["t"] - at) <= SHIFT))
        best = F.array_max(F.transform(before, lambda r: F.struct(r["hits"], r["start"])))
        run = F.struct(vote["place"].alias("place"), vote["t"].alias("t"),
                       (F.coalesce(best["hits"], F.lit(0)) + 1).alias("hits"),
                       F.coalesce(best["start"], at).alias("start"))
        near = F.filter(state["runs"], lambda r: r["place"] >= vote["place"] - length - SHIFT)
        return F.struct(F.concat(near, F.array(run)).alias("runs"), _with_run(state["spans"], run).alias("spans"))

    def _with_run(spans: Column, run: Column) -> Column:
        score = run["hits"] / (length - 1)
        span = F.array(F.struct(
            F.greatest(run["start"], F.lit(0)).cast("long").alias("start"), length.alias("length"),
            score.alias("score"), F.lit(False).alias("exact"), label.alias("label")))
        last = F.try_element_at(spans, F.lit(-1))
        apart = F.coalesce(run["start"] >= last["start"] + length, F.lit(True))
        return (F.when(score < share, spans).when(apart, F.concat(spans, span))
                .when(score > last["score"], F.concat(F.slice(spans, 1, F.size(spans) - 1), span))
                .otherwise(spans))

    start = F.struct(F.array().cast("array<struct<place:int,t:int,hits:int,start:int>>").alias("runs"),
                     F.array().cast(f"array<{SPAN}>").alias("spans"))
    return F.aggregate(votes, start, step, lambda s: s["spans"])


def find_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  names: tuple[Template, ...] = NAMES, notices: tuple[Template, ...] = NOTICES
                  ) -> DataFrame:
    """``(id, n_words, spans)``: one row per row of ``docs``, also if a row is there repeatedly.

    ``spans`` holds ``(start, length, score, exact, label)`` for each name and notice found, in order.
    ``score`` is the part of the template's pairs that is there. Where notices overlap, those with the best score
    count, so a license is not taken for a sister with nearly the same words. Texts that are null
    or without words have no spans. Templates need two words or more.
    """
    templates = F.broadcast(_template_pairs(docs.sparkSession, names + notices))
    text = F.coalesce(F.col(text_col), F.lit(""))
    counted = (docs.select(F.col(id_col).alias("id"), _words(text).alias("words"))
               .withColumn("n_words", F.size("words")))
    # One extra row per text, at place -1, carries its length past the join.
    own = F.array(F.struct(F.lit(-1).alias("place"), F.lit(None).cast("long").alias("pair")))
    pairs = counted.select("id", F.inline(F.concat(own, F.coalesce(
        _pairs(F.col("words"), F.col("n_words")), F.array().cast("array<struct<place:int,pair:bigint>>")
    ))), "n_words")
    votes = (pairs.join(templates, "pair", "left").where("template is not null or place < 0")
             .select("id", "template", "label", "length", "share", "place", "t",
                     F.when(F.col("place") < 0, F.col("n_words")).alias("n_words"))
             .repartition("id"))
    # The votes of a name by diagonal, those of a notice all together.
    is_name = F.col("template") < len(names)
    groups = votes.groupBy("id", "template", "label", "length", "share", F.when(
        is_name, F.col("place") - F.col("t")).alias("at")).agg(
        F.array_sort(F.collect_list(F.struct("place", "t"))).alias("votes"),
        F.max("n_words").alias("n_words"), F.count("n_words").alias("rows"))
    score = F.size(F.array_distinct("votes.t")) / (F.col("length") - 1)
    name = F.array(F.struct(F.col("at").cast("long").alias("start"), "length", score.alias("score"),
                            F.lit(True).alias("exact"), "label"))
    found = F.when(score >= F.col("share"), F.when(is_name, name).otherwise(
        _notices(*(F.col(c) for c in ("votes", "length", "share", "label")))))
    texts = groups.withColumn("found", found).groupBy("id").agg(
        F.max("n_words").cast("long").alias("n_words"), F.sum("rows").alias("rows"),
        F.array_sort(F.flatten(F.collect_list("found"))).alias("all"))
    notices_found = F.filter("all", lambda s: ~s["exact"])
    best = F.filter("all", lambda s: s["exact"] | ~F.exists(notices_found, lambda other: (
        other["score"] > s["score"]) & (other["start"] < s["start"] + s["length"]) & (
        s["start"] < other["start"] + other["length"])))
    return texts.select(F.col("id").alias(id_col), "n_words", best.alias("spans"),
                        F.explode(F.sequence(F.lit(1).cast("long"), "rows"))).drop("col")


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """License labels of every document, with the places of license names."""
    found = find_licenses(read_table(spark, root, "documents")).withColumn(
        "names", F.filter("spans", lambda s: s["exact"]))

    def labels(spans: str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.col(f"{spans}.label"))), ",")

    return found.select(
        "doc_id", "n_words", F.size("names").cast("long").alias("n_base"),
        F.array_min("names.start").alias("first_word"), F.array_max("names.start").alias("last_word"),
        labels("names").alias("base_labels"), labels("spans").alias("labels"),
        F.coalesce(F.array_max("spans.score"), F.lit(0.0)).alias("score"))
