"""Near-duplicate documents by SimHash, compared over bit planes.

Two fingerprints within ``radius`` bits agree on at least all but ``radius`` of
their bands of bits, so they share a bucket of some choice of equal bands. The
members of a bucket are not compared pair by pair: bit i of 64 fingerprints at a
time lies in one machine word (a bit plane), and saturating carry-save counters
add up the differing planes for 64 distances at once. Words in which every
distance has passed the radius are abandoned.

Copies share one fingerprint and are linked through it, so a group of equal
texts of any size counts as one member.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waitwise.llm.components import connected_components
from waitwise.llm.documents import texts
from waitwise.session import materialize

SHINGLE_WORDS = 3
RADIUS = 2
SEED = 42
BANDS = 4
# Larger buckets are compared as pairs of tiles of about this size, on different tasks.
TILE_MEMBERS = 1024
PLANES_BETWEEN_CHECKS = 8
PAIRS_AT_ONCE = 1 << 20

FINGERPRINTS = "doc_id long, fingerprint long"


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's lower-cased word shingles: a bit is set if more than half of their hashes have it."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate([[0], ends[:-1]])
    n = max(len(words) - shingle_words + 1, 1)
    last = ends[min(shingle_words, len(words)) - 1:] - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts[:n].tolist(), last.tolist())], "<u8")
    set_bits = np.zeros(64, np.int64)
    for first in range(0, n, 1 << 16):
        part = hashes[first:first + (1 << 16)]
        set_bits += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > n, bitorder="little").view("<u8")[0])


def _fingerprints(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(text.as_buffer().to_pybytes(), shingle_words)
                      for text in batch.column("text").cast(pa.large_binary())]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.array(prints, np.uint64).view(np.int64))],
                                             ["doc_id", "fingerprint"])
    return run


def near_pairs(prints: np.ndarray, sizes: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (as numbers into ``prints``) within ``radius`` bits inside each of the groups laid end to end."""
    words = -(-sizes // 64)
    first_word = np.cumsum(words) - words
    group = np.repeat(np.arange(len(sizes)), sizes)
    lane = np.arange(len(prints)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    bits = np.unpackbits(prints.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    n_words = int(words.sum())
    laid = np.zeros((n_words * 64, 64), np.uint8)
    slot = first_word[group] * 64 + lane
    laid[slot] = bits
    planes = np.ascontiguousarray(np.packbits(laid.T, axis=1, bitorder="little")).view("<u8")
    filled = np.zeros(n_words * 64, np.uint8)
    filled[slot] = 1
    filled = np.packbits(filled, bitorder="little").view("<u8")
    member = np.zeros(n_words * 64, np.int64)
    member[slot] = np.arange(len(prints))
    asked = np.where(bits, np.uint64(0xFFFFFFFFFFFFFFFF), np.uint64(0))

    # One query (a member) against one word (64 members) of its group; each pair of members once.
    todo = words[group] - lane // 64
    bounds = np.cumsum(todo)
    first = 0
    while first < len(prints):
        last = max(int(np.searchsorted(bounds, (bounds[first - 1] if first else 0) + PAIRS_AT_ONCE)), first + 1)
        own = todo[first:last]
        query = np.repeat(np.arange(first, last), own)
        word = first_word[group[query]] + lane[query] // 64 + np.arange(len(query)) - np.repeat(np.cumsum(own) - own, own)
        counts = [np.zeros(len(query), np.uint64) for _ in range((radius + 1).bit_length())]
        far = ~filled[word]
        for plane in range(64):
            carry = planes[plane, word] ^ asked[query, plane]
            for i, count in enumerate(counts):
                counts[i], carry = count ^ carry, count & carry
            passed = carry  # an overflow is past the radius for good
            at_limit = ~np.uint64(0)
            for i, count in enumerate(counts):
                at_limit = at_limit & (count if (radius + 1) >> i & 1 else ~count)
            far |= passed | at_limit
            if plane % PLANES_BETWEEN_CHECKS == PLANES_BETWEEN_CHECKS - 1:
                alive = np.flatnonzero(~far)
                if len(alive) < len(far):
                    query, word, far, counts = query[alive], word[alive], far[alive], [c[alive] for c in counts]
                if not len(alive):
                    break
        if len(query):
            row, bit = np.nonzero(np.unpackbits((~far).astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
            a, b = query[row], member[word[row] * 64 + bit]
            yield a[a < b], b[a < b]
        first = last


def _forest(n: int, pairs: Iterator[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """At most one link per member that joins the same members as all the pairs do."""
    root = np.arange(n)
    for a, b in pairs:
        while True:
            x, y = root[a], root[b]
            if np.array_equal(x, y):
                break
            np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
            while not np.array_equal(root, root[root]):
                root = root[root]
    linked = np.flatnonzero(root != np.arange(n))
    return linked, root[linked]


def _bucket_links(radius: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch.column("members")
            prints = members.flatten().to_numpy().view(np.uint64)
            a, b = _forest(len(prints), near_pairs(prints, pc.list_value_length(members).to_numpy().astype(np.int64), radius))
            yield pa.RecordBatch.from_arrays([pa.array(prints[x].view(np.int64)) for x in (a, b)], ["a", "b"])
    return run


def _bands(bands: int, radius: int) -> list[int]:
    """Masks of the bits that are equal in a bucket: every choice of all but ``radius`` bands."""
    width = 64 // bands
    masks = [((1 << (64 if i == bands - 1 else (i + 1) * width)) - 1) & ~((1 << i * width) - 1) for i in range(bands)]
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    return [signed(sum(choice)) for choice in combinations(masks, bands - radius)]


def fingerprint_links(prints: DataFrame, radius: int = RADIUS, bands: int = BANDS) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints within ``radius`` bits of each other.

    ``prints`` holds distinct fingerprints. Within a bucket only links that
    join separate groups are returned, never all pairs.
    """
    choices = F.array(*[F.struct(F.lit(i).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(mask)).alias("bits"))
                        for i, mask in enumerate(_bands(bands, radius))])
    placed = prints.select("fingerprint", F.inline(choices))
    full = placed.groupBy("choice", "bits").agg(F.count("*").alias("n")).where("n > 1")
    tiles = F.ceil(F.col("n") / TILE_MEMBERS).cast("long")
    own = F.pmod(F.xxhash64("fingerprint"), "tiles")
    others = F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1))
    tiled = (placed.join(full, ["choice", "bits"]).withColumn("tiles", tiles).withColumn("own", own)
             .select("choice", "bits", "fingerprint", "own", others.alias("other"))
             .groupBy("choice", "bits", F.least("own", "other").alias("tile_1"), F.greatest("own", "other").alias("tile_2"))
             .agg(F.collect_set("fingerprint").alias("members")))
    return tiled.select("members").mapInArrow(_bucket_links(radius), "a long, b long").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """Fingerprint and near-duplicate group of every document.

    Returns, per row of ``docs`` (``doc_id``, ``text``): doc_id, fingerprint
    (16 hexadecimal digits) and component_id, the least doc_id that can be
    reached over links of ``radius`` differing bits or fewer. Texts without
    words (null too) have fingerprint zero and link like any other.
    """
    prints = materialize(texts(docs).select("doc_id", "text").mapInArrow(_fingerprints(shingle_words), FINGERPRINTS))
    firsts = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    groups = connected_components(fingerprint_links(firsts.select("fingerprint"), radius))
    named = firsts.join(groups, firsts["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    least = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    by_print = named.join(least, "component").select("fingerprint", "component_id")
    return prints.join(by_print, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
