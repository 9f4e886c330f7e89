"""Passages that several documents share, found with hashes of every window of words.

Two documents share a passage when they share all its windows of ``min_words`` words, so
windows that occur in several documents give every passage whole. Most windows are never
looked up, because a few words at content-selected places rule them out first. These places
are minimisers: positions whose word n-gram has the least hash of some run
of ``WINDOW`` n-grams. The choice depends on content alone, so two copies of a passage
keep the same places.

1. The suffix at each place is known by a hash of its first words. A suffix whose
   first words occur in one document only can't lie in a shared passage.
2. The first ``WINDOW`` n-grams of a window of ``min_words`` words have a least one, and the suffix
   there has its first words inside the window. Only windows where these occur in several
   documents are hashed and grouped.
3. The first document (smallest id) with a window keeps it, and :func:`without_repeats` cuts it
   from every other one. Overlapping and touching windows of a document are one passage.

Words are compared without regard to A-Z case and
white space. Repeats inside a single document do not count. Null and short texts
have no passages. Ids are distinct longs; rows with a null id take no part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.hashing import find_words, span_hashes, text_chunks
from tidemark.tables import read_table, staged

WINDOW = 32  # a power of two
GRAM = 8


def _least(grams: np.ndarray) -> np.ndarray:
    """The least of each run of ``WINDOW`` n-grams, by where the run starts."""
    step = 1
    while step < WINDOW:
        grams = np.minimum(grams[:-step], grams[step:])
        step *= 2
    return grams


def _minimisers(grams: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Which n-grams are the least of some full window inside their text (all ties are)."""
    if len(grams) < WINDOW:
        return np.zeros(len(grams), dtype=bool)
    least = _least(grams)
    row = np.repeat(np.arange(len(rows) - 1), np.diff(rows))
    inside = row[WINDOW - 1:] == row[:len(least)]
    most = np.zeros(len(grams) + WINDOW - 1, dtype=np.uint64)
    most[WINDOW - 1:][:len(least)] = np.where(inside, least, 0)
    step = 1
    while step < WINDOW:
        most = np.maximum(most[:-step], most[step:])
        step *= 2
    return most == grams


def _suffixes(data: np.ndarray, offsets: np.ndarray, head: int):
    """Kept suffixes of a chunk: words, n-grams, and each suffix's n-gram, text and first words' hash."""
    words = find_words(data, offsets)
    grams, rows = words.grams(GRAM)
    kept = np.flatnonzero(_minimisers(grams, rows))
    row = np.searchsorted(rows, kept, "right") - 1
    place = kept - rows[row] + words.rows[row]
    fits = place + head <= words.rows[row + 1]
    place = place[fits]
    return words, grams, rows, kept[fits], row[fits], span_hashes(words.hashes, place, place + head)


def _keys(head: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("id").to_numpy()
            for lo, _, data, offsets in text_chunks(batch.column("text")):
                *_, row, key = _suffixes(data, offsets, head)
                found = np.unique(np.rec.fromarrays([ids[lo + row], key.view(np.int64)],
                                                    names="id,key"))
                yield pa.RecordBatch.from_arrays([pa.array(found.id), pa.array(found.key)],
                                                 names=["id", "key"])
    return run


def _windows(head: int, min_words: int):
    """Windows of ``min_words`` words that may be shared, by the text's shared ``keys``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, keys = batch.column("id").to_numpy(), batch.column("keys")
            for lo, _, data, offsets in text_chunks(batch.column("text")):
                words, grams, rows, kept, row, key = _suffixes(data, offsets, head)
                if not len(kept):
                    continue
                asked = [np.isin(key[row == r].view(np.int64), keys[lo + int(r)].values.to_numpy())
                         for r in np.unique(row)]
                wanted = kept[np.concatenate(asked)]
                shared = np.full(len(grams), np.iinfo(np.uint64).max)
                shared[wanted] = grams[wanted]
                start = np.flatnonzero(_least(shared) == _least(grams))
                row = np.searchsorted(rows, start, "right") - 1
                place = start - rows[row]
                inside = place + min_words <= words.counts()[row]
                row, place = row[inside], place[inside]
                first = words.rows[row] + place
                window = span_hashes(words.hashes, first, first + min_words)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(window.view(np.int64)), pa.array(ids[lo + row]),
                     pa.array(place.astype(np.int32))], names=["window", "id", "place"])
    return run


def _joined_spans(min_words: int):
    """The shared windows of each document as passages: overlapping and touching ones are one."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch.column("found")
            row = np.repeat(np.arange(len(batch)), found.value_lengths())
            place, first_id = (found.flatten().field(n).to_numpy() for n in ("place", "first_id"))
            order = np.lexsort((place, row))
            for is_cut in (False, True):
                if is_cut:
                    order = order[first_id[order] != batch.column("id").to_numpy()[row[order]]]
                if not len(order):
                    continue
                at, start = row[order], place[order].astype(np.int64)
                fresh = np.flatnonzero(np.r_[
                    True, (at[1:] != at[:-1]) | (start[1:] > start[:-1] + min_words)])
                last = np.r_[fresh[1:], len(order)] - 1
                yield pa.RecordBatch.from_arrays([
                    batch.column("id").take(pa.array(at[fresh])), pa.array(start[fresh]),
                    pa.array(start[last] + min_words),
                    pa.array(np.minimum.reduceat(first_id[order], fresh)),
                    pa.array(np.full(len(fresh), is_cut))],
                    names=["id", "start_word", "end_word", "first_id", "cut"])
    return run


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      min_words: int = 50) -> DataFrame:
    """``(id, start_word, end_word, first_id, cut)``: maximal shared passages of every document.

    Rows with ``cut`` false list each passage of ``min_words`` words or more that another
    document has too. Rows with ``cut`` true list what to remove so that only
    the first document keeps it. Words count from 0; ends are exclusive.
    """
    if min_words < WINDOW + GRAM:
        raise ValueError(f"min_words must be at least {WINDOW + GRAM}")
    head = min_words - WINDOW + 1
    texts = docs.select(F.col(id_col).cast("long").alias("id"),
                        F.col(text_col).alias("text")).where("id is not null")
    keys = staged(texts.mapInArrow(_keys(head), "id long, key long"))
    shared = (keys.groupBy("key").agg(F.min("id").alias("low"), F.max("id").alias("high"))
              .where("low < high").select("key"))
    asked = keys.join(staged(shared), "key").groupBy("id").agg(F.collect_list("key").alias("keys"))
    windows = staged(texts.join(staged(asked), "id").select("id", "text", "keys")
                     .mapInArrow(_windows(head, min_words), "window long, id long, place int"))
    firsts = (windows.groupBy("window").agg(F.min("id").alias("first_id"), F.max("id").alias("last_id"))
              .where("first_id < last_id").select("window", "first_id"))
    # A document has fewer windows than words.
    return (windows.join(staged(firsts), "window")
            .groupBy("id").agg(F.collect_list(F.struct("place", "first_id")).alias("found"))
            .mapInArrow(_joined_spans(min_words), "id long, start_word long, end_word long, "
                                                  "first_id long, cut boolean")
            .withColumnRenamed("id", id_col))


def _cut_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without the words of their ``spans``."""
    for batch in batches:
        spans, texts = batch.column("spans").to_pylist(), []
        for lo, end, data, offsets in text_chunks(batch.column("text")):
            words = find_words(data, offsets)
            for i in range(end - lo):
                a, b = words.rows[i], words.rows[i + 1]
                starts = np.append(words.starts[a:b], offsets[i + 1])
                at, kept = offsets[i], []
                for s, e in sorted((x["start_word"], x["end_word"]) for x in spans[lo + i]):
                    kept.append(data[at:starts[s]].tobytes())
                    at = starts[e]
                texts.append(b"".join([*kept, data[at:offsets[i + 1]].tobytes()]).decode())
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(texts, pa.string())],
                                         names=["id", "text"])


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    min_words: int = 50) -> DataFrame:
    """``docs`` with every shared passage left only in the first document that has it.

    Other columns stay as they are. Texts without repeats are not touched. A row that is there
    repeatedly stays so.
    """
    cuts = staged(repeated_passages(docs, id_col, text_col, min_words).where("cut").groupBy(id_col)
                  .agg(F.collect_list(F.struct("start_word", "end_word")).alias("spans"))
                  .withColumnRenamed(id_col, "id"))
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    cut = texts.join(cuts, "id").dropDuplicates(["id"]).mapInArrow(_cut_words, "id long, text string").select(
        F.col("id").alias("_cut_id"), F.struct("text").alias("_cut"))
    joined = docs.join(staged(cut), F.col(id_col).cast("long") == F.col("_cut_id"), "left")
    whole = F.when(F.col("_cut").isNotNull(), F.col("_cut.text")).otherwise(docs[text_col])
    return joined.select(*[whole.alias(c) if c == text_col else docs[c] for c in docs.columns])


def document_passages(spark: SparkSession, root: str) -> DataFrame:
    """Passages of 50 words or more that a document shares with another one.

    ``first_doc_id`` is the first document with the passage.
    """
    return (repeated_passages(read_table(spark, root, "documents")).where("not cut").drop("cut")
            .withColumnRenamed("first_id", "first_doc_id"))
