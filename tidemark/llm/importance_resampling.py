"""Quality classifier: documents resampled by how much they look like a target corpus.

Three pairs of hashed n-gram models are counted, one of each pair over the target
documents and one over the whole raw corpus:

* a stream model: how often each word occurs. Its mean log-ratio over a
  document tells boilerplate and noise from prose;
* a presence model: in how many documents each word occurs. Its lowest log-ratio in a
  document finds what good text never holds, such as one insult in a long article;
* an order model: how often each pair of neighbouring words occurs. Its mean log-ratio tells
  texts apart that hold the same words in another order.

Words include runs of marks, and "the same word again" is a word of its own. A logistic
model over the three ratios, fitted on labelled documents that the n-gram models
did not see, turns them into one log importance weight. Documents are then drawn
without replacement by Gumbel top-k: the ``k`` highest values of weight plus noise.
``k`` is the number of documents whose weight is positive, unless a share is asked for.

Counts cover every document. Labels are a bounded sample (``max_labels``) that
every task can hold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.hashing import SPLIT_MARKS, find_words, mixed, text_chunks
from tidemark.operators.positions import with_positions
from tidemark.tables import read_table, staged

BUCKETS = 1 << 20
MAX_LABELS = 100_000
_AGAIN = mixed(np.array([1], dtype=np.uint64))[0]
# Pseudo-counts that pull the ratios of rare n-grams towards zero.
_STREAM_PRIOR, _PRESENCE_PRIOR = 1, 3
_RATIOS = ("stream", "presence", "word_order")


def _features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of every word and of its pair with the word before it, and where each text's begin.

    A text's first word is paired with nothing. Pairs have the upper half of the buckets.
    """
    words = find_words(data, offsets, SPLIT_MARKS)
    hashes = words.hashes.copy()
    again = np.zeros(len(hashes), dtype=bool)
    again[1:] = words.hashes[1:] == words.hashes[:-1]
    first = words.rows[:-1][words.counts() > 0]
    again[first] = False
    hashes[again] = _AGAIN
    before = np.roll(hashes, 1)
    before[first] = 0
    pairs = mixed(before * np.uint64(3) + hashes)
    word, pair = ((h % np.uint64(BUCKETS)).astype(np.int64) for h in (hashes, pairs))
    return word, pair + BUCKETS, words.rows


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per bucket: occurrences and documents, in all texts and in target texts of a slice."""
    counts = np.zeros((4, 2 * BUCKETS), dtype=np.int64)
    for batch in batches:
        target = batch.column("target").to_numpy(zero_copy_only=False)
        for lo, end, data, offsets in text_chunks(batch.column("text")):
            buckets, pairs, rows = _features(data, offsets)
            row = np.repeat(np.arange(end - lo), np.diff(rows))
            once = np.unique(row * BUCKETS + buckets)
            chosen = target[lo:end]
            both = np.concatenate([buckets, pairs])
            counts[0] += np.bincount(both, minlength=2 * BUCKETS)
            counts[1, :BUCKETS] += np.bincount(once % BUCKETS, minlength=BUCKETS)
            if chosen.any():
                np.add.at(counts[2], both[np.tile(chosen[row], 2)], 1)
                np.add.at(counts[3], once[chosen[once // BUCKETS]] % BUCKETS, 1)
    seen = np.flatnonzero(counts[0])
    for at in range(0, len(seen), 100_000):
        part = seen[at:at + 100_000]
        yield pa.RecordBatch.from_arrays([pa.array(part), *(pa.array(c[part]) for c in counts)],
                                         names=["bucket", "raw", "raw_docs", "own", "own_docs"])


def _ratios(docs: DataFrame, labelled: DataFrame) -> np.ndarray:
    """Log-ratios of the stream and order models, and of the presence model, for every bucket."""
    fit = labelled.where("target and model").select("id", F.lit(True).alias("target"))
    marked = docs.join(F.broadcast(fit), "id", "left").select(
        F.coalesce("target", F.lit(False)).alias("target"), "text")
    counts = staged(marked.mapInArrow(
        _count_ngrams, "bucket long, raw long, raw_docs long, own long, own_docs long")
        .groupBy("bucket").agg(*[F.sum(c).alias(c) for c in ("raw", "raw_docs", "own", "own_docs")]))
    total = counts.agg(F.sum("raw"), F.sum("own")).first()
    share = fit.join(docs, "id", "left_semi").count() / max(docs.count(), 1)
    out = np.zeros((2, 2 * BUCKETS))
    if total[0]:  # every word has one pair, so both halves of the buckets have half of the total
        table = counts.toArrow()
        c = {n: table[n].to_numpy() for n in table.column_names}
        prior = _STREAM_PRIOR * BUCKETS
        out[0, c["bucket"]] = (np.log((c["own"] + _STREAM_PRIOR) / (total[1] / 2 + prior))
                               - np.log((c["raw"] + _STREAM_PRIOR) / (total[0] / 2 + prior)))
        out[1, c["bucket"]] = (np.log(c["own_docs"] + _PRESENCE_PRIOR)
                               - np.log(c["raw_docs"] * share + _PRESENCE_PRIOR))
    return out.astype(np.float32)


def _score(shared):
    """Mean stream and order ratio and lowest presence ratio of each text; null for texts without words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stream, presence = shared.value
        for batch in batches:
            for lo, end, data, offsets in text_chunks(batch.column("text")):
                buckets, pairs, rows = _features(data, offsets)
                full = np.flatnonzero(np.diff(rows))
                found = np.full((3, end - lo), np.nan)
                if len(full):
                    for i, n_grams in ((0, buckets), (2, pairs)):
                        total = np.add.reduceat(stream[n_grams].astype(float), rows[full])
                        found[i, full] = total / np.diff(rows)[full]
                    found[1, full] = np.minimum.reduceat(presence[buckets], rows[full])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(lo, end - lo), *(pa.array(f, from_pandas=True) for f in found)],
                    names=["id", *_RATIOS])
    return run


def _terms(ratios: list, least) -> list:
    """Inputs of the logistic model: the ratios, and each below its usual range."""
    return [*ratios, *map(least, ratios)]


def _log_weight(scores: DataFrame, labelled: DataFrame) -> Column:
    """A logistic model of the labels over the ratios, as a column expression."""
    known = scores.join(F.broadcast(labelled.where("not model")), "id").where(
        "stream is not null").select(*_RATIOS, "target").toPandas()
    if known["target"].nunique() < 2:
        return F.lit(1.0)
    x = known[list(_RATIOS)].to_numpy()
    y = known["target"].to_numpy(dtype=float)
    centre, scale = x.mean(axis=0), x.std(axis=0) + 1e-9
    z = (x - centre) / scale
    inputs = np.column_stack([*_terms(list(z.T), lambda v: np.minimum(v, 0)), np.ones(len(z))])
    w = np.zeros(inputs.shape[1])
    for _ in range(30):  # Newton's method with a slight pull to zero
        p = 1 / (1 + np.exp(-np.clip(inputs @ w, -30, 30)))
        slope = inputs.T @ (y - p) - 0.01 * w
        w += np.linalg.solve((inputs.T * (p * (1 - p))) @ inputs + 0.01 * np.eye(len(w)), slope)
    scaled = [(F.col(c) - float(m)) / float(s) for c, m, s in zip(_RATIOS, centre, scale, strict=True)]
    terms = [*_terms(scaled, lambda v: F.least(v, F.lit(0.0))), F.lit(1.0)]
    return sum((t * float(c) for t, c in zip(terms, w, strict=True)), F.lit(0.0))


def resample(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
             target: Column | str = "quality = 1 and toxic = 0", share: float | None = None,
             temperature: float = 0.1, seed: int = 17, max_labels: int = MAX_LABELS) -> DataFrame:
    """``(id, log_weight, draw)`` of the documents drawn.

    ``labels`` holds ``id_col`` and what ``target`` needs; labels that are null or unknown are not
    used. ``share`` fixes the part of ``docs`` to draw. ``temperature`` scales the
    noise: near zero the draw is a ranking by weight, at one it is proportional to
    the weights. Null, empty and blank texts are never drawn. Without labels of both kinds
    there is nothing to learn and every other document is drawn. Rows with a null
    id are left out. The draw is the same for the same ids and seed.
    """
    target = F.expr(target) if isinstance(target, str) else target
    texts = docs.select(F.col(id_col).cast("long").alias("id"),
                        F.col(text_col).alias("text")).where("id is not null")
    labelled = staged(
        labels.select(F.col(id_col).cast("long").alias("id"), target.alias("target"))
        .dropna().dropDuplicates(["id"]).orderBy(F.xxhash64("id", F.lit(seed)), "id").limit(max_labels)
        .withColumn("model", F.pmod(F.xxhash64("id"), F.lit(2)) == 0))
    shared = docs.sparkSession.sparkContext.broadcast(_ratios(texts, labelled))
    scores = staged(texts.mapInArrow(_score(shared), "id long, stream double, presence double, word_order double"))
    noise = -F.log(-F.log((F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(1 << 52)) + 0.5) / (1 << 52)))
    drawn = (scores.where("stream is not null")
             .select("id", _log_weight(scores, labelled).alias("log_weight"))
             .withColumn("draw", F.col("log_weight") + noise * temperature))
    k = (round(share * scores.count()) if share is not None
         else drawn.where("log_weight > 0").count())
    return (with_positions(drawn, [F.desc("draw"), F.col("id")], "place").where(F.col("place") <= k)
            .select(F.col("id").alias(id_col), "log_weight", "draw"))


def good_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents drawn as good text: like those labelled of high quality and not toxic."""
    return resample(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
