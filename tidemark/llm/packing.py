"""Pack tokenised documents into training sequences by vector best fit.

A sequence has three capacities: tokens, documents, and attention cost (the sum
of squared piece lengths). Pieces are placed in decreasing length. Each goes to the open
sequence whose left-over capacities would have the smallest weighted norm, among
those that can take it under every constraint. A new sequence opens only if none can.

Pieces are dealt out by a hash, and every task packs its share on its own. A share holds
about ``SHARE`` pieces, so memory is bounded and each share leaves at most
a few sequences part-filled.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import vocabulary
from tidemark.tables import read_table, staged

SHARE = 50_000
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


@dataclass(frozen=True)
class Capacity:
    """What one sequence holds at most, and how much each measure counts in the norm."""

    tokens: int = 1024
    documents: int = 1024
    attention: int = 1024 * 1024
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01)


@lru_cache(maxsize=2)
def _encoding(text: str) -> tiktoken.Encoding:
    words = vocabulary.parse(text)
    return tiktoken.Encoding("packing", pat_str=vocabulary.WORD_PATTERN, special_tokens=words.special,
                             mergeable_ranks={token: i for i, token in words.tokens.items()})


def _cut(shared, tokens: int, end_id: int, keep_ids: bool):
    """Pieces of every document. Only the first one of a long document may be short."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoding(shared.value).encode_to_numpy
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column("id").to_pylist(), batch.column("text"), strict=True):
                ids = np.append(encode(text.as_py() or "", allowed_special="all"), end_id).astype("<u4")
                cuts = [0, *range((len(ids) - 1) % tokens + 1, len(ids) + 1, tokens)]
                for piece, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
                    row = (doc, piece, a, b - a, zlib.crc32(ids[a:b].tobytes()))
                    rows.append((*row, ids[a:b].astype(np.int32)) if keep_ids else row)
            if rows:
                names = [c.split()[0] for c in PIECES.split(", ")] + ["ids"] * keep_ids
                kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(),
                         pa.list_(pa.int32())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=False)],
                    names=names)
    return run


def token_pieces(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 tokens: int = 1024, end_id: int = 2, tokenizer: str | None = None,
                 keep_ids: bool = False) -> DataFrame:
    """``(doc_id, piece, start, length, ids_crc32)``: documents as pieces of at most ``tokens`` ids.

    Every document ends with ``end_id``; a null text is empty. The checksum covers the
    piece's ids as little-endian 32-bit integers. ``keep_ids`` adds the ids themselves.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary.read_text(tokenizer))
    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(
        _cut(shared, tokens, end_id, keep_ids), PIECES + ", ids array<int>" * keep_ids)


def best_fit(lengths: np.ndarray, capacity: Capacity) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of each piece; ``lengths`` must not increase."""
    full = np.array([capacity.tokens, capacity.documents, capacity.attention], dtype=float)
    scale = np.array(capacity.weights) / full ** 2
    left = np.empty((len(lengths), 3))
    open_bins = np.empty(len(lengths), dtype=np.int64)  # sequences that can still take a token
    count = made = 0
    places, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    for i, length in enumerate(lengths.tolist()):
        need = np.array([length, 1.0, float(length) * length])
        rest = left[open_bins[:count]] - need
        norm = np.where((rest >= 0).all(axis=1), (rest * rest) @ scale, np.inf)
        at = int(norm.argmin()) if count else -1
        if at < 0 or norm[at] == np.inf:
            if (need > full).any():
                raise ValueError(f"a piece of {length} tokens exceeds the capacity of a sequence")
            at, open_bins[count], left[made] = count, made, full
            count, made = count + 1, made + 1
        chosen = open_bins[at]
        places[i], offsets[i] = chosen, capacity.tokens - left[chosen, 0]
        left[chosen] -= need
        if left[chosen].min() < 1:
            count -= 1
            open_bins[at] = open_bins[count]
    return places, offsets


def _pack(capacity: Capacity):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        share = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if share is None or not len(share):
            return
        share = share.sort_by([("length", "descending"), ("doc_id", "ascending"),
                               ("piece", "ascending")])
        places, offsets = best_fit(share["length"].to_numpy(), capacity)
        first = TaskContext.get().partitionId() << 32
        yield from (share.append_column("sequence_id", pa.array(places + first))
                    .append_column("offset", pa.array(offsets)).to_batches())
    return run


def pack(pieces: DataFrame, capacity: Capacity = Capacity()) -> DataFrame:
    """``pieces`` with the ``sequence_id`` and gapless ``offset`` that best fit gives them.

    ``pieces`` needs ``doc_id``, ``piece`` and ``length``; other columns are kept. It is read twice,
    so pass a stored table. A piece that no sequence can hold is an error.
    """
    shares = max(1, -(-pieces.count() // SHARE))
    dealt = pieces.repartition(shares, F.xxhash64("doc_id", "piece"))
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return dealt.mapInArrow(_pack(capacity), f"{kinds}, sequence_id long, offset long")


def sequences(packed: DataFrame) -> DataFrame:
    """``(sequence_id, ids)``: the token ids of every sequence, from pieces that kept theirs."""
    return (packed.groupBy("sequence_id")
            .agg(F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("parts"))
            .select("sequence_id", F.flatten("parts.ids").alias("ids")))


def pack_texts(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Documents packed into sequences of 1024 tokens, one row per piece."""
    return pack(staged(token_pieces(docs, tokenizer=tokenizer)))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where every piece of every document lies in the packed sequences."""
    return pack_texts(read_table(spark, root, "documents"))
