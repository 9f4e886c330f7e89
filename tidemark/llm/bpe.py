"""Byte-pair encoding and decoding of whole texts.

A word starts as a doubly linked list of its bytes. A priority queue holds the ranks of
all adjacent pairs that merge. The lowest rank, leftmost first, joins its pair and queues the two
new pairs around it. Entries whose symbols have changed since are stale and are skipped. A word of
``n`` bytes takes ``O(n log n)`` steps, so one very long word is no trap.

Words recur, so each worker remembers the ids of up to ``MEMO_WORDS`` of them. Decoding
concatenates the vocabulary strings of the ids.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import vocabulary
from tidemark.tables import read_table

MEMO_WORDS = 400_000
MEMO_LETTERS = 64  # longer words are not remembered
FLUSH_TOKENS = 1 << 21


def merge_word(symbols: list[int], merges: dict[tuple[int, int], tuple[int, int]]) -> list[int]:
    """Ids of one word after all merges, from the ids of its bytes."""
    end = len(symbols)
    left, right = list(range(-1, end - 1)), list(range(1, end + 1))
    queue = []

    def offer(i: int) -> None:
        """Queue the pair that starts at symbol ``i``, if it merges."""
        j = right[i]
        if j < end and (found := merges.get((symbols[i], symbols[j]))):
            heapq.heappush(queue, (found[0], i, symbols[i], symbols[j], found[1]))

    for i in range(end - 1):
        offer(i)
    while queue:
        _, i, a, b, merged = heapq.heappop(queue)
        j = right[i]
        if symbols[i] != a or j >= end or symbols[j] != b:
            continue  # stale
        symbols[i], symbols[j] = merged, -1
        right[i] = right[j]
        if right[j] < end:
            left[right[j]] = i
        offer(i)
        if left[i] >= 0:
            offer(left[i])
    return [s for s in symbols if s >= 0]


class Encoder(dict):
    """A memo from words to their ids as packed 32-bit integers, and the encoder behind it."""

    def __init__(self, words: vocabulary.Vocabulary):
        super().__init__()
        self._merges = words.merges
        self._bytes = {t[0]: i for i, t in words.tokens.items() if len(t) == 1}
        self._special = {t: np.int32(i).tobytes() for t, i in words.special.items()}
        self._split = regex.compile(vocabulary.WORD_PATTERN)
        self._marks = regex.compile("(" + "|".join(map(regex.escape, words.special)) + ")") \
            if words.special else None

    def __missing__(self, word: str) -> bytes:
        ids = merge_word([self._bytes[b] for b in word.encode()], self._merges)
        packed = np.array(ids, dtype=np.int32).tobytes()
        if len(word) <= MEMO_LETTERS and len(self) < MEMO_WORDS:
            self[word] = packed
        return packed

    def encode(self, text: str) -> bytes:
        """All ids of a text, packed. Special tokens written in the text become their ids."""
        parts = self._marks.split(text) if self._marks else [text]
        return b"".join(self._special[part] if i % 2 else
                        b"".join(map(self.__getitem__, self._split.findall(part)))
                        for i, part in enumerate(parts))


@lru_cache(maxsize=2)
def encoder(text: str) -> Encoder:
    return Encoder(vocabulary.parse(text))


def _encode(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(shared.value).encode
        for batch in batches:
            start, packed, size = 0, [], 0
            for row, text in enumerate(batch.column("text"), 1):
                packed.append(encode(text.as_py() or ""))
                size += len(packed[-1]) // 4
                if size >= FLUSH_TOKENS or row == len(batch):
                    ends = np.cumsum([0, *(len(p) // 4 for p in packed)])
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("id").slice(start, row - start), pa.ListArray.from_arrays(
                            pa.array(ends, pa.int32()),
                            pa.array(np.frombuffer(b"".join(packed), dtype=np.int32)))],
                        names=["id", "ids"])
                    start, packed, size = row, [], 0
    return run


def _decode(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary.parse(shared.value)
        strings = words.tokens | {i: t.encode() for t, i in words.special.items()}
        for batch in batches:
            for row in range(len(batch)):
                part = batch.slice(row, 1)
                ids = part.column("ids").flatten().to_numpy(zero_copy_only=False).tolist()
                text = b"".join(map(strings.__getitem__, ids)).decode(errors="replace")
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array([text], pa.string())],
                                                 names=["id", "ids", "text"])
    return run


def encode_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 tokenizer: str | None = None) -> DataFrame:
    """``(id, ids)``: token ids of every text; a null text counts as empty.

    ``tokenizer`` is a vocabulary file, by default the one in ``TOKENIZER_DIR``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary.read_text(tokenizer))
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        _encode(shared), f"id {docs.schema[id_col].dataType.simpleString()}, ids array<int>")


def decode_ids(encoded: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """``encoded`` (columns ``id`` and ``ids``) with the decoded ``text``."""
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary.read_text(tokenizer))
    return encoded.select("id", "ids").mapInArrow(
        _decode(shared),
        f"id {encoded.schema['id'].dataType.simpleString()}, ids array<int>, text string")


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document."""
    coded = decode_ids(encode_texts(read_table(spark, root, "documents")))
    return coded.select(
        F.col("id").alias("doc_id"), F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))
