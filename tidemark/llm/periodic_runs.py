"""Stretches of words that repeat with a period, such as looped or stuttering text.

A run is a longest stretch whose words recur every ``period`` words, at least twice over. The
longest Lyndon word that starts at a position, under the order of the words or the reverse
order, is the root of every run that has one there. So each position gives two candidates: a place
and a distance. Each is extended in both directions by longest common extensions, and is a run if
it then spans two periods.

An extension is one lookup. Ukkonen's algorithm builds the suffix tree of the document and that of
its reversal. An Euler tour lists the leaves, and the depth at which two of them part is the smallest one
between them in the tour.

The trees hold only words that can be part of a run: every word of a run of ``min_words`` lies in a
window of half that many words that the run has twice. Any other stretch becomes one mark that equals
nothing else. Documents are handled one by one, in whole, with memory in proportion to their repeated words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.hashing import Words, find_words, mixed, span_hashes, text_chunks

MIN_WORDS = 12
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


class SuffixTree:
    """Ukkonen's suffix tree of ``symbols``, which are above zero; a zero is put at the end."""

    def __init__(self, symbols: list[int]):
        text = [*symbols, 0]
        self.size, self.width = len(text), max(text) + 1
        size, width = self.size, self.width
        # Edge into node v: text[start[v]:end[v]]. Children are keyed by node * width + first symbol.
        start, end, link, child = [0] * 2 * size, [size] * 2 * size, [0] * 2 * size, {}
        end[0], nodes, known = 0, 1, child.get
        node = edge = length = waiting = 0
        for i, symbol in enumerate(text):
            waiting += 1
            unlinked = 0
            while waiting:
                if not length:
                    edge = i
                key = node * width + text[edge]
                below = known(key)
                if below is None:
                    child[key] = nodes
                    start[nodes] = i
                    nodes += 1
                    if unlinked:
                        link[unlinked] = node
                        unlinked = 0
                else:
                    first = start[below]
                    span = end[below] - first
                    if length >= span:
                        edge += span
                        length -= span
                        node = below
                        continue
                    cut = first + length
                    if text[cut] == symbol:
                        length += 1
                        if unlinked:
                            link[unlinked] = node
                        break
                    child[key] = nodes
                    start[nodes], end[nodes], start[below] = first, cut, cut
                    child[nodes * width + text[cut]] = below
                    child[nodes * width + symbol] = nodes + 1
                    start[nodes + 1] = i
                    if unlinked:
                        link[unlinked] = nodes
                    unlinked = nodes
                    nodes += 2
                waiting -= 1
                if node:
                    node = link[node]
                elif length:
                    length -= 1
                    edge = i - waiting + 1
        self.lengths = np.array(end[:nodes]) - np.array(start[:nodes])
        self.keys = np.fromiter(child.keys(), np.int64, len(child))
        self.below = np.fromiter(child.values(), np.int64, len(child))

    def tour(self) -> tuple[np.ndarray, np.ndarray]:
        """Rank of every suffix, and the depth at which each leaf parts from the one before it.

        The tour enters node ``v`` at step ``v`` and leaves it at step ``nodes + v``. Each step knows the next one, and
        doubling these hops gives every step its distance to the end and the edge lengths on the way.
        """
        nodes = len(self.lengths)
        order = np.argsort(self.keys)
        parents, kids = self.keys[order] // self.width, self.below[order]
        following = np.arange(2 * nodes)
        following[:nodes] += nodes
        first = np.diff(parents, prepend=-1) != 0
        following[parents[first]] = kids[first]
        following[nodes + kids] = np.where(np.append(first[1:], True), nodes + parents, np.append(kids[1:], 0))
        inner = np.zeros(nodes, bool)
        inner[parents] = True
        distance = np.ones(2 * nodes, np.int64)
        distance[nodes] = 0  # the tour ends where it leaves the root
        depth = np.concatenate([-self.lengths, self.lengths])  # of the parent on entering, of the node on leaving
        for _ in range((2 * nodes).bit_length()):
            distance += distance[following]
            depth += depth[following]
            following = following[following]
        steps = np.empty(2 * nodes, np.int64)
        steps[2 * nodes - 1 - distance] = depth
        leaves = np.flatnonzero(~inner)
        leaves = leaves[np.argsort(-distance[leaves])]
        entered = 2 * nodes - 1 - distance[leaves]
        parted = np.minimum.reduceat(steps[:entered[-1] + 1], np.append(0, entered[:-1] + 1))
        ranks = np.empty(self.size, np.int64)
        ranks[self.size - self.lengths[leaves] - depth[leaves]] = np.arange(self.size)
        return ranks, parted


class Extensions:
    """Longest common extensions of any two suffixes, by the smallest depth between their leaves."""

    def __init__(self, ranks: np.ndarray, parted: np.ndarray):
        self.ranks, self.rows = ranks, [parted.astype(np.int32)]
        while 2 << len(self.rows) - 1 <= len(parted):
            row, half = self.rows[-1], 1 << len(self.rows) - 1
            self.rows.append(np.minimum(row[:-half], row[half:]))

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Lengths for pairs of different suffixes ``a[i]`` and ``b[i]``."""
        lo, hi = np.minimum(self.ranks[a], self.ranks[b]) + 1, np.maximum(self.ranks[a], self.ranks[b])
        level = np.frexp(hi - lo + 1)[1] - 1
        out = np.empty(len(a), np.int64)
        for k in np.unique(level).tolist():
            at = np.flatnonzero(level == k)
            out[at] = np.minimum(self.rows[k][lo[at]], self.rows[k][hi[at] - (1 << k) + 1])
        return out


def lyndon_lengths(ranks: np.ndarray) -> np.ndarray:
    """Length of the longest Lyndon word at each suffix: the distance to the next smaller one, or past the end."""
    ranks = [*ranks.tolist(), -len(ranks)]
    smaller = [0] * (len(ranks) - 1)
    for i in range(len(smaller) - 1, -1, -1):
        rank, j = ranks[i], i + 1
        while ranks[j] > rank:
            j = smaller[j]
        smaller[i] = j
    return np.array(smaller) - np.arange(len(smaller))


def find_runs(symbols: list[int], min_words: int = MIN_WORDS) -> np.ndarray:
    """``(start, length, period)`` of every run of at least ``min_words`` symbols above zero, sorted by
    start, then period. A period is always the smallest one of its run.
    """
    size = len(symbols)
    if size < max(2, min_words):
        return np.zeros((0, 3), np.int64)
    ranks, parted = SuffixTree(symbols).tour()
    forward = Extensions(ranks, parted)
    backward = Extensions(*SuffixTree(symbols[::-1]).tour())
    at = np.tile(np.arange(size), 2)
    period = np.concatenate([lyndon_lengths(ranks)[:size], lyndon_lengths(-ranks)[:size]])
    at, period = at[at + period < size], period[at + period < size]
    right = forward(at, at + period)
    left = np.zeros(len(at), np.int64)
    inner = np.flatnonzero(at > 0)
    left[inner] = backward(size - at[inner], size - at[inner] - period[inner])
    length = left + period + right
    found = length >= np.maximum(min_words, 2 * period)
    runs = np.stack([at - left, period, length], axis=1)[found]
    return np.unique(runs, axis=0)[:, [0, 2, 1]]


def repeated_stretches(words: Words, min_words: int = MIN_WORDS) -> np.ndarray:
    """``(first, end)`` of the stretches of ``min_words`` or more words that can hold runs.

    All their words lie in a window of half as many words that the stretch has twice. Texts are
    split into such stretches, and these again, until none gets shorter.
    """
    window = min_words // 2
    edges = np.stack([words.rows[:-1], words.rows[1:]], axis=1)
    while True:
        edges = edges[edges[:, 1] - edges[:, 0] >= min_words]
        counts = edges[:, 1] - edges[:, 0] - window + 1
        stretch = np.repeat(np.arange(len(edges)), counts)
        place = np.arange(len(stretch)) + np.repeat(edges[:, 0] - np.cumsum(counts) + counts, counts)
        grams = span_hashes(words.hashes, place, place + window)
        own = mixed(grams ^ mixed(stretch.astype(np.uint64)))
        order = np.argsort(own)
        same = own[order[1:]] == own[order[:-1]]
        twice = place[order[np.append(same, False) | np.append(False, same)]] if len(order) else place
        # A stretch ends at its own edge, even where the next one goes on.
        change = np.zeros(len(words.hashes) + 1, np.int64)
        np.add.at(change, twice, 1)
        np.add.at(change, twice + window, -1)
        inside = np.append(np.cumsum(change)[:-1] > 0, False)
        cut = np.flatnonzero(np.diff(inside, prepend=False))
        cut = np.unique(np.concatenate([cut, edges[inside[edges[:, 0]], 0], edges[inside[edges[:, 1] - 1], 1]]))
        shorter = np.stack([cut[:-1], cut[1:]], axis=1)[inside[cut[:-1]]] if len(cut) else edges[:0]
        if len(shorter) == len(edges) and (shorter == edges).all():
            return edges
        edges = shorter


def document_runs(words: list[bytes], stretches: np.ndarray, min_words: int = MIN_WORDS) -> np.ndarray:
    """The runs of one document, given the stretches of its words that can hold some."""
    if not len(stretches):
        return np.zeros((0, 3), np.int64)
    known: dict[bytes, int] = {}
    symbols, places = [], []
    for first, end in stretches.tolist():
        symbols += [known.setdefault(word, len(known) + 1) for word in words[first:end]]
        places += range(first, end + 1)
        known[b" %d" % end] = mark = len(known) + 1  # no word holds a space
        symbols.append(mark)
    runs = find_runs(symbols, min_words)
    runs[:, 0] = np.array(places)[runs[:, 0]]
    return runs


def without_repeats(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words that are in the first period of every run that has them, joined by spaces."""
    if not len(runs):
        return b" ".join(words)
    start, length, period = runs.T
    change = np.bincount(start + period, minlength=len(words) + 1)
    change -= np.bincount(start + length, minlength=len(words) + 1)
    return b" ".join([words[i] for i in np.flatnonzero(np.cumsum(change)[:-1] == 0).tolist()])


def _find(min_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in text_chunks(batch.column("text")):
                found = find_words(data, offsets, fold=False)
                stretches = repeated_stretches(found, min_words)
                owned = np.searchsorted(stretches[:, 0], found.rows)
                counts, runs, texts = found.counts(), [], []
                for row in range(last - first):
                    words = data[offsets[row]:offsets[row + 1]].tobytes().split()
                    own = stretches[owned[row]:owned[row + 1]] - found.rows[row]
                    runs.append(document_runs(words, own, min_words))
                    texts.append(without_repeats(words, runs[-1]))
                flat = np.concatenate(runs)
                ends = np.cumsum([0, *map(len, runs)])
                columns = [pa.array(flat[:, i]) for i in range(3)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(first, last - first), pa.array(counts, pa.int64()),
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                              pa.StructArray.from_arrays(columns, fields=list(RUN))),
                     pa.array(texts, pa.binary()).cast(pa.string())],
                    names=["id", "n_words", "runs", "text"])
    return run


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  min_words: int = MIN_WORDS) -> DataFrame:
    """``(id, n_words, runs, text)``: the periodic runs of every text, and the text with each run
    cut to its first period.

    Words are separated by ASCII white space and compared exactly. ``runs`` holds ``(start, length,
    period)`` in words, sorted by start, then period: every run of at least ``min_words`` (two or more).
    Words of the remaining text are joined by one space. A null text counts as empty. Every row gives a
    row, also if it is there repeatedly.
    """
    if min_words < 2:
        raise ValueError("a run has at least two words")
    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        _find(min_words), f"id {kind}, n_words long, "
        "runs array<struct<start: long, length: long, period: long>>, text string")


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document: how many runs it has, its longest one, and digests of all runs and of the text
    without their repeats.

    Of runs of equal length, the first counts, then that with the smaller period. ``exponent_milli`` is how often the
    longest run holds its period, in thousandths. A document without runs has nulls there.
    """
    longest = F.expr("""array_max(transform(runs, r ->
        struct(r.length as length, -r.start as start, -r.period as period)))""")
    lines = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\n')), '')")
    found = periodic_runs(docs).withColumn("longest", longest)
    return found.select(
        F.col("id").alias("doc_id"), F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.start")).alias("start"), F.col("longest.length").alias("length"),
        (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))
