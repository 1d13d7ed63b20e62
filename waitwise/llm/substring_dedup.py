"""Removes long word sequences that occur more than once in a corpus.

The windows of ``window`` words are the edges of a De Bruijn graph: each joins
the node of its first words to the node of its last ones. Keeping every edge as
a row would make one row per word of the corpus, so paths are compacted where
the text is read:

1. Every window is filed under its *anchor*, the k-mer with the least hash in
   it. Neighbouring windows share an anchor, so a text falls into short paths
   of consecutive edges, about one per twelve words. Equal windows have equal
   anchors wherever they stand.
2. A join on the anchor tells the paths apart. An anchor seen once has no
   repeated edge. If all paths through an anchor are equal, the path does not
   branch and all of its edges repeat.
3. Where paths branch, some of their edges may still repeat. The coordinates of
   such paths (document and word number) lead back to the source text, whose
   single edges are then compared by a 128-bit hash.

Words inside any repeated window are removed. Windows are judged on the input,
so the last copy goes as well.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waitwise.llm.documents import same_document, texts
from waitwise.llm.words import WORDS, WORDS_2, covered, mix, span_hashes, text_slices, window_starts, word_spans
from waitwise.session import materialize

WINDOW_WORDS = 35
ANCHOR_WORDS = 12
POSITION_BITS = 24

PATHS = "doc_id long, text_tag int, anchor long, path long, first_edge int, n_edges int"
EDGES = "doc_id long, text_tag int, edge int, hash_1 long, hash_2 long"
CLEANED = "doc_id long, n_words long, n_removed long, kept_text string, kept_sha256 string"


def _word_hashes(part):
    starts, ends, first_word = word_spans(part.data, part.offsets)
    return span_hashes(part.data, starts, ends), starts, ends, first_word


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """Least value of every run of ``width`` neighbours."""
    reach = 1
    least = values
    while 2 * reach <= width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(least[:len(least) - rest], least[rest:]) if rest else least


def _places_of_least(values: np.ndarray, width: int) -> np.ndarray:
    """For every run of ``width`` neighbours, the place of its least value, leftmost among equals.

    Values compare by their upper 40 bits; the lower bits carry the place.
    """
    low = np.uint64((1 << POSITION_BITS) - 1)
    block, found = 1 << (POSITION_BITS - 1), []
    for at in range(0, len(values) - width + 1, block):
        own = values[at:at + block + width - 1]
        ranked = (own & ~low) | np.arange(len(own), dtype=np.uint64)
        found.append((_least(ranked, width) & low).astype(np.int64) + at)
    return np.concatenate(found)


def anchored_paths(hashes: np.ndarray, first_word: np.ndarray, window: int, anchor_words: int):
    """First edge, number of edges, anchor and content hash of each path in a slice of texts."""
    edges = window_starts(first_word, window)
    if not len(edges):
        return edges, edges, np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    prefix = WORDS.prefix(hashes)
    at = np.arange(len(hashes) - anchor_words + 1)
    anchors = WORDS.spans(prefix, at, at + anchor_words)
    place = _places_of_least(anchors, window - anchor_words + 1)[edges]
    new = np.ones(len(edges), bool)
    new[1:] = (place[1:] != place[:-1]) | (edges[1:] != edges[:-1] + 1)
    begin = np.flatnonzero(new)
    n_edges = np.diff(np.append(begin, len(edges)))
    first = edges[begin]
    return first, n_edges, anchors[place[begin]], WORDS.spans(prefix, first, first + n_edges + window - 1)


def _paths(window: int, anchor_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, tags = batch.column(0), batch.column(2)
            for part in text_slices(batch.column(1)):
                hashes, _, _, first_word = _word_hashes(part)
                first, n_edges, anchor, path = anchored_paths(hashes, first_word, window, anchor_words)
                if len(first):
                    text = np.searchsorted(first_word, first, side="right") - 1
                    row = pa.array(text + part.first)
                    yield pa.RecordBatch.from_arrays(
                        [ids.take(row), tags.take(row), pa.array(anchor.view(np.int64)), pa.array(path.view(np.int64)),
                         pa.array((first - first_word[text]).astype(np.int32)), pa.array(n_edges.astype(np.int32))],
                        ["doc_id", "text_tag", "anchor", "path", "first_edge", "n_edges"])
    return run


def _text_of_items(lists: pa.ListArray) -> np.ndarray:
    """For every item of the lists, the number of its list."""
    return np.repeat(np.arange(len(lists)), pc.list_value_length(lists).fill_null(0).to_numpy())


def _spread(firsts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """All numbers from each first, as many as its count."""
    return np.arange(int(counts.sum())) + np.repeat(firsts - np.cumsum(counts) + counts, counts)


def _branching_edges(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, tags, spans = batch.column(0), batch.column(2), batch.column(3)
            for part in text_slices(batch.column(1)):
                hashes, _, _, first_word = _word_hashes(part)
                own = spans.slice(part.first, part.n_texts)
                flat = own.flatten()
                text = _text_of_items(own)
                pick = flat.field("branches").to_numpy(zero_copy_only=False)
                firsts = flat.field("first_edge").to_numpy()[pick].astype(np.int64)
                counts = flat.field("n_edges").to_numpy()[pick].astype(np.int64)
                text = np.repeat(text[pick], counts)
                edge = _spread(firsts, counts)
                if not len(edge):
                    continue
                at = edge + first_word[text]
                row = pa.array(text + part.first)
                yield pa.RecordBatch.from_arrays(
                    [ids.take(row), tags.take(row), pa.array(edge.astype(np.int32)),
                     *[pa.array(h.spans(h.prefix(hashes), at, at + window).view(np.int64)) for h in (WORDS, WORDS_2)]],
                    ["doc_id", "text_tag", "edge", "hash_1", "hash_2"])
    return run


def _kept_words(whole: bytes | None, data: bytes, starts, ends, gone, a: int, b: int) -> bytes:
    """Words a to b that are not gone, joined by one space; ``whole`` is the text if all of them stay."""
    if whole is not None:
        return b" ".join(whole.split())
    edge = np.flatnonzero(np.diff(np.concatenate([[True], gone[a:b], [True]]))) + a
    runs = zip(starts[edge[::2]].tolist(), ends[edge[1::2] - 1].tolist())
    return b" ".join([word for s, e in runs for word in data[s:e].split()])


def _without_repeats(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column(1)):
                starts, ends, first_word = word_spans(part.data, part.offsets)
                gone = np.zeros(len(starts), bool)
                for name in ("spans", "edges"):
                    own = batch.column(name).slice(part.first, part.n_texts)
                    text = _text_of_items(own)
                    flat = own.flatten()
                    if name == "spans":
                        sure = ~flat.field("branches").to_numpy(zero_copy_only=False)
                        first = flat.field("first_edge").to_numpy()[sure] + first_word[text[sure]]
                        last = first + flat.field("n_edges").to_numpy()[sure] - 1
                    else:
                        first = last = flat.to_numpy() + first_word[text]
                    if len(first):
                        gone |= covered(len(starts), first, last + window)
                data = part.data.tobytes()
                removed = np.concatenate([[0], np.cumsum(gone)])[first_word]
                kept = [_kept_words(data[part.offsets[i]:part.offsets[i + 1]] if not n else None, data, starts, ends,
                                    gone, first_word[i], first_word[i + 1]) for i, n in enumerate(np.diff(removed))]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(part.first, part.n_texts), pa.array(np.diff(first_word)),
                     pa.array(np.diff(removed)), pa.array(kept, pa.binary()).cast(pa.string()),
                     pa.array([hashlib.sha256(x).hexdigest() for x in kept], pa.string())],
                    ["doc_id", "n_words", "n_removed", "kept_text", "kept_sha256"])
    return run


def remove_repeated_spans(docs: DataFrame, window: int = WINDOW_WORDS, anchor_words: int = ANCHOR_WORDS) -> DataFrame:
    """Documents without the words of any ``window``-word sequence that starts at two places or more.

    Words are runs of characters other than ASCII white space. Returns, per row
    of ``docs`` (``doc_id``, ``text``): doc_id, n_words, n_removed, kept_text
    (the other words joined by one space) and kept_sha256. A null text has no
    words. Repeated rows are copies of each other, so their long texts go.
    """
    docs = texts(docs)
    paths = docs.mapInArrow(_paths(window, anchor_words), PATHS)
    # Most anchors occur once; the count is partly summed before the shuffle, so a frequent anchor is no hot key.
    repeated = (paths.groupBy("anchor")
                .agg(F.count("*").alias("n"), F.min("path").alias("least"), F.max("path").alias("most"))
                .where("n > 1").select("anchor", (F.col("least") != F.col("most")).alias("branches")))
    spans = materialize(
        paths.drop("path").join(repeated, "anchor")
        .groupBy("doc_id", "text_tag")
        .agg(F.collect_set(F.struct("first_edge", "n_edges", "branches")).alias("spans")))

    with_spans = docs.join(spans, same_document(docs, spans), "left").select(
        docs["doc_id"], docs["text"], docs["text_tag"], spans["spans"])
    single = with_spans.where(F.exists("spans", lambda s: s["branches"])).mapInArrow(_branching_edges(window), EDGES)
    twice = single.groupBy("hash_1", "hash_2").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    edges = (single.join(twice, ["hash_1", "hash_2"]).groupBy("doc_id", "text_tag")
             .agg(F.collect_set("edge").alias("edges")))
    return (with_spans.join(edges, same_document(with_spans, edges), "left")
            .select(with_spans["doc_id"], "text", "spans", "edges")
            .mapInArrow(_without_repeats(window), CLEANED))
