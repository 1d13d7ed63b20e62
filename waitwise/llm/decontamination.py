"""Benchmark decontamination with a distributed positional inverted index.

The index is cut by document: a *segment* is one row that lists the terms of a
few thousand documents and, per term, every position at which it stands. Terms
are kept as 64-bit hashes. A search asks each segment for all windows of the
benchmark at once. A window whose rarest term is missing from the segment ends
there; otherwise that term's positions, moved back by its offset in the window,
are the candidate starts, and each further term, from rare to frequent, keeps
those at which it stands at its own offset. With ``slop`` a term may stand up to
that many words off its place, which finds reworded passages.

The index is built once and can be searched for any number of benchmarks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waitwise.llm.words import covered, span_hashes, text_slices, word_spans

WINDOW_WORDS = 10
SEGMENT_BYTES = 4 << 20
# Windows sent to the executors at once; a larger benchmark is searched in blocks of this size.
BLOCK_WINDOWS = 1 << 18

# Bytes that are part of no word once A-Z are lower case: ASCII apart from digits and letters.
SEPARATOR = np.ones(256, bool)
SEPARATOR[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20

SEGMENTS = "doc_ids array<long>, first_word array<long>, terms binary, first_posting binary, positions binary"
MATCHES = "segment long, place int, doc_id long, n_words long, hits array<int>, items array<long>"


def _terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Term hash of every word, and per text the number of its first word."""
    data = LOWER[data]
    starts, ends, first_word = word_spans(data, offsets, SEPARATOR)
    return span_hashes(data, starts, ends), first_word


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch.column("text"), SEGMENT_BYTES):
            terms, first_word = _terms(part.data, part.offsets)
            order = np.argsort(terms, kind="stable")
            terms = terms[order]
            begin = np.flatnonzero(np.concatenate([[True], terms[1:] != terms[:-1]])) if len(terms) else order
            yield pa.RecordBatch.from_arrays(
                [pa.array([batch.column("doc_id").slice(part.first, part.n_texts).to_pylist()], pa.list_(pa.int64())),
                 pa.array([first_word], pa.list_(pa.int64())), pa.array([terms[begin].tobytes()], pa.binary()),
                 pa.array([np.append(begin, len(terms)).astype("<u4").tobytes()], pa.binary()),
                 pa.array([order.astype("<u4").tobytes()], pa.binary())],
                ["doc_ids", "first_word", "terms", "first_posting", "positions"])


def build_index(docs: DataFrame, path: str) -> DataFrame:
    """Write the positional index of ``docs`` (``doc_id``, ``text``) to the new folder ``path`` and return it.

    Words are runs of letters, digits and non-ASCII characters, A-Z in lower
    case. A null text has none. Rows are indexed one by one, so null or repeated
    ids do no harm.
    """
    segments = docs.select("doc_id", "text").mapInArrow(_index, SEGMENTS)
    segments.withColumn("segment", F.monotonically_increasing_id()).write.parquet(path)
    return docs.sparkSession.read.schema(f"{SEGMENTS}, segment long").parquet(path)


def _windows(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch.column("text")):
            terms, first_word = _terms(part.data, part.offsets)
            ids = batch.column("item_id").slice(part.first, part.n_texts).to_pylist()
            for item, a, b in zip(ids, first_word[:-1], first_word[1:]):
                own = terms[a:b].view(np.int64)
                windows = [own[i:i + length] for i in range(max(len(own) - length, 0) + 1)] if len(own) else []
                yield pa.RecordBatch.from_arrays([pa.array([item] * len(windows), pa.int64()),
                                                  pa.array(windows, pa.list_(pa.int64()))], ["item_id", "terms"])


class Segment:
    """One row of the index, ready to be searched."""

    def __init__(self, first_word: np.ndarray, terms: bytes, first_posting: bytes, positions: bytes):
        self.first_word = first_word
        self.terms = np.frombuffer(terms, np.uint64)
        self.first_posting = np.frombuffer(first_posting, "<u4").astype(np.int64)
        self.positions = np.frombuffer(positions, "<u4")

    def _sorted_postings(self, rank: np.ndarray) -> np.ndarray:
        """Position lists of the terms ``rank`` end to end, each position marked with the term's place in ``rank``."""
        sizes = self.first_posting[rank + 1] - self.first_posting[rank]
        at = np.arange(int(sizes.sum())) + np.repeat(self.first_posting[rank] - np.cumsum(sizes) + sizes, sizes)
        return (np.repeat(np.arange(len(rank)), sizes) << 32) | self.positions[at]

    def search(self, windows: np.ndarray, lengths: np.ndarray, slop: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of the windows found and the word at which each begins.

        ``windows`` has a row of term hashes for each, filled up with zeros after ``lengths``.
        """
        inside = np.arange(windows.shape[1]) < lengths[:, None]
        asked, term = np.unique(windows, return_inverse=True)
        term = term.reshape(windows.shape)
        rank = np.searchsorted(self.terms, asked)
        there = rank < len(self.terms)
        there[there] = self.terms[rank[there]] == asked[there]
        sizes = np.zeros(len(asked), np.int64)
        sizes[there] = self.first_posting[rank[there] + 1] - self.first_posting[rank[there]]
        frequency = np.where(inside, sizes[term], np.iinfo(np.int64).max)
        possible = np.flatnonzero(frequency.min(axis=1) > 0)
        if not len(possible):
            return possible, possible
        # Only the lists of terms in windows that may occur are opened.
        used = np.unique(term[possible][inside[possible]])
        place = np.zeros(len(asked), np.int64)
        place[used] = np.arange(len(used))
        postings = self._sorted_postings(rank[used])
        from_rare = np.argsort(frequency[possible], axis=1, kind="stable")

        rarest = term[possible, from_rare[:, 0]]
        n = sizes[rarest]
        found = np.repeat(np.arange(len(possible)), n)
        bounds = np.searchsorted(postings, place[rarest] << 32)
        at = np.arange(len(found)) + np.repeat(bounds - np.cumsum(n) + n, n)
        start = (postings[at] & 0xFFFFFFFF) - from_rare[found, 0]
        text = np.searchsorted(self.first_word, postings[at] & 0xFFFFFFFF, side="right") - 1
        size = lengths[possible]
        keep = (start >= self.first_word[text]) & (start + size[found] <= self.first_word[text + 1])
        found, start, text = found[keep], start[keep], text[keep]
        for k in range(1, windows.shape[1]):
            if not len(found):
                break
            due = k < size[found]
            offset = from_rare[found, k]
            want = start + offset
            key = place[term[possible[found], offset]] << 32
            low = np.maximum(want - slop, self.first_word[text])
            high = np.minimum(want + slop, self.first_word[text + 1] - 1)
            next_at = np.minimum(np.searchsorted(postings, key | low), len(postings) - 1)
            stands = (postings[next_at] >= (key | low)) & (postings[next_at] <= (key | high))
            keep = stands | ~due
            found, start, text = found[keep], start[keep], text[keep]
        return possible[found], start


def _search(block, slop: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows, lengths, items = block.value
        for batch in batches:
            for i in range(batch.num_rows):
                segment_id, ids = batch.column("segment")[i].as_py(), batch.column("doc_ids")[i].as_py()
                first_word = np.array(batch.column("first_word")[i].as_py(), np.int64)
                segment = Segment(first_word, *[batch.column(c)[i].as_buffer() for c in ("terms", "first_posting", "positions")])
                found, start = segment.search(windows, lengths, slop)
                hit = np.flatnonzero(covered(int(first_word[-1]), start, start + lengths[found])) if len(found) else start
                hit_text = np.searchsorted(first_word, hit, side="right") - 1
                hit_bounds = np.searchsorted(hit_text, np.arange(len(ids) + 1))
                text = np.searchsorted(first_word, start, side="right") - 1
                item_lists = [[] for _ in ids]
                for t, item in sorted({(int(t), items[w]) for t, w in zip(text, found) if items[w] is not None}):
                    item_lists[t].append(item)
                hits = [(hit[a:b] - first_word[t]).astype(np.int32) for t, (a, b) in enumerate(zip(hit_bounds, hit_bounds[1:]))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([segment_id] * len(ids), pa.int64()), pa.array(range(len(ids)), pa.int32()), pa.array(ids, pa.int64()),
                     pa.array(np.diff(first_word)), pa.array(hits, pa.list_(pa.int32())), pa.array(item_lists, pa.list_(pa.int64()))],
                    ["segment", "place", "doc_id", "n_words", "hits", "items"])
    return run


def find_benchmark(index: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, slop: int = 0,
                   block_windows: int = BLOCK_WINDOWS) -> DataFrame:
    """Passages of ``benchmark`` (``item_id``, ``text``) in every indexed document.

    A window is ``window`` consecutive words of an item; a shorter item is one
    window, an item without words none. Returns one row per document: doc_id,
    n_words, hits (numbers of the words inside any occurrence of a window) and
    items (ids of the items found, null ids left out). ``slop`` 0 finds exact
    phrases, more also finds windows with words moved by up to that many places.
    """
    spark = index.sparkSession
    windows = benchmark.select("item_id", "text").mapInArrow(lambda b: _windows(b, window), "item_id long, terms array<long>")
    blocks = _blocks(windows, window, block_windows)
    found = None
    for block in blocks:
        part = index.mapInArrow(_search(spark.sparkContext.broadcast(block), slop), MATCHES)
        found = part if found is None else found.unionByName(part)
    return (found.groupBy("segment", "place")
            .agg(F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"),
                 F.array_distinct(F.flatten(F.collect_list("hits"))).alias("hits"),
                 F.array_distinct(F.flatten(F.collect_list("items"))).alias("items")).drop("segment", "place"))


def _blocks(windows: DataFrame, window: int, block_windows: int):
    """The windows as padded arrays of at most ``block_windows`` rows; one empty block if there are none."""
    items, terms, any_block = [], [], False

    def packed():
        table = np.zeros((len(terms), window), np.uint64)
        lengths = np.array([len(t) for t in terms], np.int64)
        for i, t in enumerate(terms):
            table[i, :len(t)] = np.array(t, np.int64).view(np.uint64)
        return table, lengths, list(items)

    for row in windows.toLocalIterator():
        items.append(row.item_id)
        terms.append(row.terms)
        if len(items) == block_windows:
            yield packed()
            any_block = True
            items, terms = [], []
    if items or not any_block:
        yield packed()
