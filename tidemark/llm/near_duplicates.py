"""Near-duplicate documents: an n-gram Jaccard join through MinHash LSH bands.

Two texts are linked when their sets of ``n``-word shingles have a Jaccard
similarity of at least ``threshold``.

1. Exact copies (same words, whatever the case and spacing) fold into their first document.
2. Each remaining text gets ``trees`` labels. A label is a path of MinHash values,
   eight bits a level.
3. Texts with an equal label in any tree are candidates. Labels have as many levels, up to
   ``MAX_DEPTH``, as let texts just at the threshold meet with
   at least the target recall (:func:`prefix_levels`).
4. Candidates form groups, and every pair of a group is verified on its exact
   shingle sets. Groups too large for one task are cut into blocks, and every pair of blocks
   is compared. Only link counts and one link per text leave a task, so a group of
   thousands of near copies never turns into millions of rows.

Texts shorter than ``n`` words count as one shingle. Null, empty and blank texts
have no shingles and link to nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.hashing import find_words, mixed, segment_lists, span_hashes, text_chunks
from tidemark.operators.components import components
from tidemark.tables import read_table, staged

MAX_DEPTH = 8
# Shingles that one block of a candidate group holds at most, about (8 bytes each).
BLOCK_SHINGLES = 300_000


def prefix_levels(threshold: float, trees: int, recall: float) -> int:
    """The longest label prefix at which pairs at ``threshold`` still meet with ``recall``."""
    levels = MAX_DEPTH
    while levels > 1 and 1 - (1 - threshold ** levels) ** trees < recall:
        levels -= 1
    return levels


def _signatures(n: int, trees: int, levels: int):
    """Per text: two hashes of its word sequence, its shingle count and its tree labels."""
    seeds = mixed(np.arange(1, 2 * trees * levels + 1, dtype=np.uint64))
    masks, factors = seeds[::2], seeds[1::2] | np.uint64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0)
            for lo, end, data, offsets in text_chunks(batch.column(1)):
                words = find_words(data, offsets)
                grams, rows = words.grams(n)
                full = np.flatnonzero(np.diff(rows))
                labels = np.zeros((len(full), trees), dtype=np.uint64)
                for i in range(trees * levels if len(full) else 0):
                    least = np.minimum.reduceat((grams ^ masks[i]) * factors[i], rows[full])
                    labels[:, i // levels] = labels[:, i // levels] << np.uint64(8) | (
                        mixed(least) >> np.uint64(56))
                first, last = words.rows[full], words.rows[full + 1]
                yield pa.RecordBatch.from_arrays([
                    ids.slice(lo, end - lo).take(pa.array(full)),
                    pa.array(span_hashes(words.hashes, first, last).view(np.int64)),
                    pa.array(span_hashes(mixed(words.hashes), first, last).view(np.int64)),
                    pa.array(np.diff(rows)[full]),
                    segment_lists(labels.ravel().view(np.int64),
                                  np.arange(len(full) + 1) * trees, pa.int64()),
                ], names=["id", "copy_a", "copy_b", "shingles", "labels"])
    return run


def _shingle_sets(n: int):
    """Per text: its distinct shingle hashes, next to the columns that precede the text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, end, data, offsets in text_chunks(batch.column("text")):
                grams, rows = find_words(data, offsets).grams(n)
                sets = [np.unique(grams[a:b]) for a, b in zip(rows[:-1], rows[1:], strict=True)]
                ends = np.concatenate([[0], np.cumsum([len(s) for s in sets])])
                kept = batch.slice(lo, end - lo).drop_columns(["text"])
                yield pa.RecordBatch.from_arrays(
                    [*kept.columns, segment_lists(np.concatenate(sets).view(np.int64), ends,
                                                  pa.int64())],
                    names=[*kept.schema.names, "shingle_set"])
    return run


def _verify(threshold: float):
    """Link counts and one link to a group's first text, for one pair of blocks.

    Work per text is bounded by the shingles of the two blocks: the postings of
    its shingles are counted, which gives its exact overlap with all others at once.
    """
    def run(key: tuple, table: pa.Table) -> pa.Table:
        table = table.take(np.unique(table["id"], return_index=True)[1])  # a repeated row is one text
        same = key[1].as_py() == key[2].as_py()
        ids, block = table["id"].to_numpy(), table["block"].to_numpy()
        sets = table["shingle_set"].combine_chunks()
        ends = sets.offsets.to_numpy() - sets.offsets[0].as_py()
        sizes, flat = np.diff(ends), sets.flatten().to_numpy()
        owner = np.repeat(np.arange(len(ids)), sizes)
        terms, term = np.unique(flat, return_inverse=True)
        posting = owner[np.argsort(term, kind="stable")]
        starts = np.concatenate([[0], np.cumsum(np.bincount(term, minlength=len(terms)))])
        links, root = np.zeros(len(ids), dtype=np.int64), np.arange(len(ids))
        for i in range(len(ids)):
            own = term[ends[i]:ends[i + 1]]
            lo, counts = starts[own], starts[own + 1] - starts[own]
            where = np.arange(counts.sum()) + np.repeat(lo - np.cumsum(counts) + counts, counts)
            shared = np.bincount(posting[where], minlength=len(ids))
            near = shared >= threshold * (sizes[i] + sizes - shared) - 1e-9
            near[i] = False
            if not same:
                near &= block != block[i]
            links[i] = near.sum()
            near[i] = True
            met = np.unique(root[near])
            if len(met) > 1:
                root[np.isin(root, met)] = met[0]
        return pa.table({"id": ids, "links": links, "root": ids[root]})
    return run


def near_duplicate_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           n: int = 5, threshold: float = 0.8, trees: int = 20,
                           recall: float = 0.995) -> DataFrame:
    """``(id, class_id, copy_id, n_links)``: one row per row of ``docs``.

    ``class_id`` is the smallest id reached over links, ``copy_id`` the smallest id with
    exactly the same words, and ``n_links`` the number of different texts that are
    linked to this one. A document without any near duplicate is its own class.
    Rows with a null id are left out; ids are longs. A row that is there repeatedly gives the same
    row as often, and does not link to itself.
    """
    levels = prefix_levels(threshold, trees, recall)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = staged(texts.where("id is not null").mapInArrow(
        _signatures(n, trees, levels),
        "id long, copy_a long, copy_b long, shingles long, labels array<long>"))
    firsts = staged(signed.groupBy("copy_a", "copy_b").agg(
        F.min("id").alias("copy_id"), F.max("shingles").alias("shingles"),
        F.any_value("labels").alias("labels")))

    # Texts that share a prefix in a tree point at the first of them.
    paths = firsts.select("copy_id", F.posexplode("labels").alias("tree", "label"))
    leaders = staged(paths.groupBy("tree", "label")
                     .agg(F.min("copy_id").alias("leader"), F.count(F.lit(1)).alias("members"))
                     .where("members > 1").drop("members"))
    groups = staged(components(paths.join(leaders, ["tree", "label"]).select("copy_id", "leader"))
                    .withColumnsRenamed({"node": "id", "component": "group"}))

    # Every pair of a group meets in one task, or in one task per pair of blocks.
    sized = groups.join(firsts.select(F.col("copy_id").alias("id"), "shingles"), "id")
    blocks = staged(sized.groupBy("group").agg(
        F.ceil(F.sum("shingles") / F.lit(BLOCK_SHINGLES)).cast("int").alias("blocks")))
    members = groups.join(blocks, "group").withColumn(
        "block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    sets = members.join(texts, "id").select("id", "group", "block", "blocks", "text").mapInArrow(
        _shingle_sets(n), "id long, group long, block int, blocks int, shingle_set array<long>")
    meetings = (sets.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
                .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
                .select("group", "low", "high", "id", "block", "shingle_set"))
    links = staged(meetings.groupBy("group", "low", "high").applyInArrow(
        _verify(threshold), "id long, links long, root long"))

    classes = components(links.select("id", "root"))
    found = staged(links.groupBy("id").agg(F.sum("links").alias("n_links"))
                   .join(classes.withColumnRenamed("node", "id"), "id", "left")
                   .withColumnRenamed("id", "copy_id"))
    copies = (signed.select("id", "copy_a", "copy_b")
              .join(firsts.select("copy_a", "copy_b", "copy_id"), ["copy_a", "copy_b"])
              .join(found, "copy_id", "left").dropDuplicates(["id"]))
    return (texts.select("id").where("id is not null").join(copies, "id", "left")
            .select(F.col("id").alias(id_col),
                    F.coalesce("component", "copy_id", "id").alias("class_id"),
                    F.coalesce("copy_id", "id").alias("copy_id"),
                    F.coalesce("n_links", F.lit(0)).alias("n_links")))


def document_classes(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate classes of every document: five-word shingles, similarity 0.8."""
    return near_duplicate_classes(read_table(spark, root, "documents"))
