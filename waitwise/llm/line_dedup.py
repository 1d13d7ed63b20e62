"""Line deduplication over an index that documents can join and leave.

The index has two parts in one folder:

- *references*: an append-only log with one row per document and line, counted
  +1 when the document is inserted and -1 when it is deleted. It gives the exact
  number of documents that hold a line, and the one that keeps it.
- *filters*: per shard of the lines, cuckoo filters of those that at least two
  documents hold. A filter can also forget a line, so a deletion that leaves a
  line with one holder takes it out again.

Most lines of a corpus are in one document only. The filters dismiss them where
the text is read; the rest are looked up in the references, which also settles
the filters' rare false positives. Deleting the documents that were inserted
last brings every earlier result back.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waitwise.llm.documents import same_document, texts, with_results

MIN_KEY_CHARS = 10
# Documents per shard of the index, and the fewest shards.
SHARD_DOCUMENTS = 100_000
LEAST_SHARDS = 64
# Filters of up to this size together go to every executor; beyond it all lines are looked up exactly.
BROADCAST_BYTES = 64 << 20

BUCKETS = 1 << 12
SLOTS = 4
MAX_KICKS = 200

LINES = "doc_id long, text_tag int, key_1 long, key_2 long"
FILTERS = "shard int, tables array<binary>"


def line_key(line: bytes) -> bytes:
    """What makes two lines equal: the line without outer ASCII white space, A-Z in lower case."""
    return line.strip().lower()


def _hash_lines(text: bytes, min_chars: int) -> tuple[list[bytes], list[bytes | None]]:
    """The lines of a text and their 128-bit keys (None for lines too short to count)."""
    lines, keys = text.split(b"\n"), []
    for line in lines:
        key = line_key(line)
        long = len(key) >= min_chars and (key.isascii() or len(key.decode()) >= min_chars)
        keys.append(xxhash.xxh3_128_digest(key) if long else None)
    return lines, keys


class CuckooFilter:
    """A set of 64-bit values that may be asked, added to and taken from.

    Each value leaves a 16-bit print in one of two buckets. When both are full,
    prints move to their other bucket; when that fails, another table begins.
    """

    def __init__(self, tables: list[bytes] = ()):
        self.tables = [np.frombuffer(t, np.uint16).reshape(BUCKETS, SLOTS).copy() for t in tables]

    @staticmethod
    def places(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Print and two buckets of each value."""
        prints = (values >> np.uint64(48)).astype(np.uint16) | np.uint16(1)
        first = (values & np.uint64(BUCKETS - 1)).astype(np.int64)
        return prints, first, first ^ CuckooFilter.jump(prints)

    @staticmethod
    def jump(prints):
        return ((prints.astype(np.int64) * 0x5BD1E995) >> 8) & (BUCKETS - 1)

    def contains(self, values: np.ndarray) -> np.ndarray:
        prints, a, b = self.places(values)
        found = np.zeros(len(values), bool)
        for table in self.tables:
            found |= (table[a] == prints[:, None]).any(axis=1) | (table[b] == prints[:, None]).any(axis=1)
        return found

    def add(self, values: np.ndarray) -> None:
        for value, a, b in zip(*self.places(values)):
            if not self.tables or not self._put(self.tables[-1], value, a, b):
                self.tables.append(np.zeros((BUCKETS, SLOTS), np.uint16))
                self._put(self.tables[-1], value, a, b)

    def _put(self, table: np.ndarray, value: np.uint16, a: int, b: int) -> bool:
        moved = []
        for kick in range(MAX_KICKS):
            for bucket in (a, b):
                free = np.flatnonzero(table[bucket] == 0)
                if len(free):
                    table[bucket, free[0]] = value
                    return True
            slot = kick % SLOTS
            moved.append((b, slot, table[b, slot]))
            table[b, slot], value = value, table[b, slot]
            a = b = b ^ int(self.jump(value))
        for bucket, slot, old in reversed(moved):
            table[bucket, slot] = old
        return False

    def remove(self, values: np.ndarray) -> None:
        for value, a, b in zip(*self.places(values)):
            for table, bucket in ((t, x) for t in self.tables for x in (a, b)):
                held = np.flatnonzero(table[bucket] == value)
                if len(held):
                    table[bucket, held[0]] = 0
                    break


def _document_lines(filters, shards: int, min_chars: int):
    """Distinct line keys of each document; with ``filters``, only those that others may hold as well."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = {shard: CuckooFilter(tables) for shard, tables in filters.value} if filters else {}
        for batch in batches:
            keys, rows = [], []
            for row, text in enumerate(batch.column("text").cast(pa.large_binary())):
                own = {k for k in _hash_lines(text.as_buffer().to_pybytes(), min_chars)[1] if k}
                keys += own
                rows += [row] * len(own)
            pair = np.frombuffer(b"".join(keys), "<i8").reshape(-1, 2)
            rows = np.array(rows, np.int64)
            if filters:
                shard, maybe = pair[:, 0] % shards, np.zeros(len(pair), bool)
                for s in np.unique(shard):
                    if s in held:
                        own = np.flatnonzero(shard == s)
                        maybe[own] = held[s].contains(pair[own, 1].view(np.uint64))
                pair, rows = pair[maybe], rows[maybe]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(rows)), batch.column("text_tag").take(pa.array(rows)),
                 pa.array(np.ascontiguousarray(pair[:, 0])), pa.array(np.ascontiguousarray(pair[:, 1]))],
                ["doc_id", "text_tag", "key_1", "key_2"])
    return run


def _update_filter(key: tuple, changes: pd.DataFrame, old: pd.DataFrame) -> pd.DataFrame:
    tables = CuckooFilter(old["tables"].iloc[0] if len(old) else [])
    values = changes["key_2"].to_numpy().view(np.uint64)
    shared = changes["shared"].to_numpy()
    tables.remove(values[~shared])
    tables.add(values[shared])
    return pd.DataFrame({"shard": [key[0]], "tables": [[t.tobytes() for t in tables.tables]]}).astype({"shard": "int32"})


def _drop_lines(min_chars: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc, kept, n_lines, n_dropped = batch.column("doc"), [], [], []
            for text, drop in zip(doc.field("text").cast(pa.large_binary()), batch.column("drop")):
                text = text.as_buffer().to_pybytes() if text.is_valid else b""
                if drop.is_valid:
                    drop = {struct.pack("<qq", key["key_1"], key["key_2"]) for key in drop.as_py()}
                    lines, keys = _hash_lines(text, min_chars)
                    left = [line for line, key in zip(lines, keys) if key not in drop]
                    text = b"\n".join(left)
                    n_lines.append(len(lines))
                    n_dropped.append(len(lines) - len(left))
                else:
                    n_lines.append(text.count(b"\n") + 1)
                    n_dropped.append(0)
                kept.append(text)
            yield pa.RecordBatch.from_arrays(
                [doc, pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string()),
                 pa.array([hashlib.sha256(x).hexdigest() for x in kept], pa.string())],
                ["doc", "n_lines", "n_dropped", "kept_text", "kept_sha256"])
    return run


class LineIndex:
    """Which documents hold which lines, kept in the folder ``path``.

    Lines whose key has fewer than ``min_chars`` characters are not indexed.
    Every change appends files; none is rewritten or removed. ``shards_for``
    gives the number of shards for an expected number of documents.
    """

    def __init__(self, spark: SparkSession, path: str, shards: int = LEAST_SHARDS, min_chars: int = MIN_KEY_CHARS):
        self.spark, self.path, self.shards, self.min_chars = spark, path.rstrip("/"), shards, min_chars
        self.version = 0

    @staticmethod
    def shards_for(n_documents: int) -> int:
        return max(LEAST_SHARDS, n_documents // SHARD_DOCUMENTS)

    def _references(self, until: int) -> DataFrame:
        log = self.spark.read.schema(f"{LINES}, change int").parquet(
            *[f"{self.path}/references/{v}" for v in range(1, until + 1)])
        return log.groupBy("key_1", "key_2", "doc_id", "text_tag").agg(F.sum("change").alias("n")).where("n > 0")

    def _filters(self) -> DataFrame:
        return self.spark.read.schema(FILTERS).parquet(f"{self.path}/filters/{self.version}")

    def holders(self, until: int | None = None) -> DataFrame:
        """Number of documents per line key, and the least of them, which keeps the line."""
        return self._references(self.version if until is None else until).groupBy("key_1", "key_2").agg(
            F.count("*").alias("n_docs"), F.min(F.struct("doc_id", "text_tag")).alias("keeper"))

    def _change(self, docs: DataFrame, change: int) -> None:
        lines = texts(docs).mapInArrow(_document_lines(None, self.shards, self.min_chars), LINES).distinct()
        new = self.version + 1
        log = f"{self.path}/references/{new}"
        lines.withColumn("change", F.lit(change)).write.parquet(log)
        keys = self.spark.read.schema(f"{LINES}, change int").parquet(log).select("key_1", "key_2").distinct()
        shared = lambda holders, name: holders.where("n_docs > 1").select("key_1", "key_2", F.lit(True).alias(name))
        moved = keys.join(shared(self.holders(new), "now"), ["key_1", "key_2"], "left")
        if self.version:
            moved = moved.join(shared(self.holders(), "before"), ["key_1", "key_2"], "left")
            old = self._filters()
        else:
            moved = moved.withColumn("before", F.lit(None).cast("boolean"))
            old = self.spark.createDataFrame([], FILTERS)
        moved = moved.where("now is distinct from before").select(
            F.pmod("key_1", F.lit(self.shards)).cast("int").alias("shard"), "key_2", F.col("now").isNotNull().alias("shared"))
        fresh = moved.groupBy("shard").cogroup(old.groupBy("shard")).applyInPandas(_update_filter, FILTERS)
        fresh.write.parquet(f"{self.path}/filters/{new}")
        self.version = new

    def insert(self, docs: DataFrame) -> None:
        """Add documents (``doc_id``, ``text``)."""
        self._change(docs, 1)

    def delete(self, docs: DataFrame) -> None:
        """Take documents out again; each needs the text it was inserted with."""
        self._change(docs, -1)

    def _broadcast_filters(self):
        size = self._filters().agg(F.sum(F.size("tables"))).first()[0] or 0
        if size * BUCKETS * SLOTS * 2 > BROADCAST_BYTES:
            return None
        return self.spark.sparkContext.broadcast([(r.shard, [bytes(t) for t in r.tables]) for r in self._filters().collect()])

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Indexed documents without the lines that another one keeps.

        Returns, per row of ``docs``: ``doc`` (the row as a struct), n_lines,
        n_dropped, kept_text and kept_sha256. A null text is one empty line. Of
        the documents that hold a line, the one with the least ``doc_id`` keeps
        it (null before all others), as often as it has it.
        """
        lines = texts(docs).mapInArrow(_document_lines(self._broadcast_filters(), self.shards, self.min_chars), LINES)
        shared = self.holders().where("n_docs > 1")
        drop = (lines.join(shared, ["key_1", "key_2"])
                .where(~F.struct("doc_id", "text_tag").eqNullSafe(F.col("keeper")))
                .groupBy("doc_id", "text_tag")
                .agg(F.collect_set(F.struct("key_1", "key_2")).alias("drop")))
        schema = f"doc {docs.select(F.struct('*').alias('doc')).schema['doc'].dataType.simpleString()}"
        return with_results(docs, drop).mapInArrow(
            _drop_lines(self.min_chars), f"{schema}, n_lines long, n_dropped long, kept_text string, kept_sha256 string")
