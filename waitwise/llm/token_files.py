"""Token ids of a corpus in grammar-compressed files.

Documents are dealt out by ranges of ``doc_id``, so the files hold them in
ascending order. A *block* is one row of a file: some two million ids of whole
documents, compressed by Re-Pair. The most frequent pairs of neighbouring
symbols become new symbols until no pair is frequent; each rule keeps the number of ids
it stands for. A document is found by its first symbol and read without the
rest of its block.
"""

from __future__ import annotations

import functools
import re
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK_IDS = 1 << 21
LEAST_PAIRS = 8
# A round replaces all pairs that are at least this share as frequent as the most frequent one.
SHARE_OF_MOST = 0.25
TABLE_BITS = 18
# Symbols (ids and rules) take 16 bits if there are no more than this.
SYMBOLS = 1 << 16
# Words kept in memory; when there are more, those not met again since the last time are forgotten.
REMEMBERED = 400_000
# Lower-case Latin letters as UTF-8.
LETTERS = rb"(?:[a-z]|\xC3[\x9F-\xB6\xB8-\xBF])+"
ONLY_LETTERS = re.compile(LETTERS)
# Letters and the signs behind them; an apostrophe may belong to the word, and "<" may begin a special token.
LETTERS_AND_SIGNS = re.compile(rb"(" + LETTERS + rb")([!#-&(-/:;=?@_*~$%]+)")

BLOCKS = ("shard int, block int, n_ids long, doc_ids array<long>, first_symbol array<int>, first_rule int, "
          "rules binary, rule_lengths binary, symbols binary")


class WordIds(dict):
    """Ids of each word seen, as bytes, from the tokenizers library on first sight.

    For byte-level BPE tokenizers that lower the case, drop white space and part
    letters from signs, the ids of a text are those of its lower-case words. A
    word of letters only is one piece, which the merges take as it is.
    """

    def __init__(self, tokenizer_json: bytes):
        from tokenizers import Tokenizer, normalizers
        super().__init__()
        self.old: dict[bytes, bytes] = {}
        self.tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model, self.byte_level = self.tokenizer.model, normalizers.ByteLevel()
        self.special = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= REMEMBERED:
            self.old = dict(self)
            self.clear()
        if (ids := self.old.pop(word, None)) is not None:
            pass
        elif ONLY_LETTERS.fullmatch(word):
            piece = word.decode() if word.isascii() else self.byte_level.normalize_str(word.decode())
            ids = np.array([t.id for t in self.model.tokenize(piece)], "<u4").tobytes()
        elif parts := LETTERS_AND_SIGNS.fullmatch(word):
            # Signs behind plain letters are tokens of their own.
            ids = self[parts[1]] + self[parts[2]]
        else:
            ids = np.array(self.tokenizer.encode(word.decode(), add_special_tokens=False).ids, "<u4").tobytes()
        self[word] = ids
        return ids

    def text(self, text: bytes) -> np.ndarray:
        lower = text.lower()
        if any(token in lower for token in self.special):
            lower = text  # a special token counts only as it is spelled
        return np.frombuffer(b"".join(map(self.__getitem__, lower.replace(b"\n", b" ").split(b" "))), "<u4")


@functools.lru_cache(maxsize=1)
def _word_ids(tokenizer_json: bytes) -> WordIds:
    return WordIds(tokenizer_json)


def _place(pairs: np.ndarray) -> np.ndarray:
    return ((pairs.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - TABLE_BITS)).view(np.int64)


def compress(ids: np.ndarray, ends: np.ndarray, vocabulary: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Re-Pair grammar of documents laid end to end.

    ``ends`` are the positions after each document. Returns the symbols, each
    document's first symbol, the rules (two symbols each, the first rule being
    symbol ``vocabulary``) and the number of ids each rule stands for. No rule
    crosses two documents.
    """
    symbols = ids.astype(np.int64)
    last = np.zeros(len(symbols), bool)
    last[ends[ends > 0] - 1] = True
    rules, lengths = [np.zeros((0, 2), np.int64)], np.ones(vocabulary, np.int64)
    n_symbols = vocabulary
    least = len(symbols)
    while len(symbols) > 1:
        pairs = (symbols[:-1] << 32) | symbols[1:]
        # Pairs are first counted by a short hash, which never counts too few; only the frequent ones are then sorted.
        place = np.where(last[:-1], 1 << TABLE_BITS, _place(pairs))
        table = np.bincount(place, minlength=(1 << TABLE_BITS) + 1)
        table[-1] = 0
        least = max(min(least, int(table.max() * SHARE_OF_MOST)), LEAST_PAIRS)
        at = np.flatnonzero((table >= least)[place])
        pairs, place = pairs[at], place[at]
        kinds, counts = np.unique(pairs, return_counts=True)
        new = kinds[counts >= least]
        if not len(new):
            if least == LEAST_PAIRS:
                break
            least = int(least * SHARE_OF_MOST)
            continue
        # The table then finds each position's rule; pairs that share a place in it wait for another round.
        table[:] = -1
        table[_place(new)] = np.arange(len(new))
        new = new[table[_place(new)] == np.arange(len(new))]
        table[_place(new)] = np.arange(len(new))
        rule = table[place]
        hit = (rule >= 0) & (new[rule] == pairs)
        match, rule = at[hit], rule[hit]
        # In a row of overlapping matches every other one is replaced.
        run = np.flatnonzero(np.diff(match, prepend=-2) != 1)
        place = np.arange(len(match)) - np.repeat(run, np.diff(np.append(run, len(match))))
        match, rule = match[place % 2 == 0], rule[place % 2 == 0]
        symbols[match] = n_symbols + rule
        last[match] = last[match + 1]
        stay = np.ones(len(symbols), bool)
        stay[match + 1] = False
        symbols, last = symbols[stay], last[stay]
        new = np.stack([new >> 32, new & 0xFFFFFFFF], axis=1)
        rules.append(new)
        lengths = np.concatenate([lengths, lengths[new].sum(axis=1)])
        n_symbols += len(new)
    sizes = np.diff(ends, prepend=0)
    first = np.zeros(len(ends) + 1, np.int64)
    first[1:][sizes > 0] = np.flatnonzero(last) + 1
    return symbols, np.maximum.accumulate(first), np.concatenate(rules), lengths[vocabulary:]


class Grammar:
    """Expands the symbols of one block."""

    def __init__(self, first_rule: int, rules: np.ndarray, lengths: np.ndarray):
        """Writes out what every symbol stands for: ids are themselves, rules the ids of their two symbols."""
        self.lengths = np.concatenate([np.ones(first_rule, np.int64), lengths])
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.ids = np.zeros(int(self.lengths.sum()), np.uint32)
        self.ids[:first_rule] = np.arange(first_rule)
        done = first_rule
        while done < len(self.lengths):
            # Rules whose symbols are all written; a rule refers to earlier ones only.
            ready = rules[done - first_rule:].max(axis=1) < done
            n = len(ready) if ready.all() else int(np.argmin(ready))
            pair = rules[done - first_rule:done - first_rule + n].reshape(-1)
            begin = self.starts[done]
            expanded = self.expand(pair)
            self.ids[begin:begin + len(expanded)] = expanded
            done += n

    def expand(self, symbols: np.ndarray) -> np.ndarray:
        lengths = self.lengths[symbols]
        shift = self.starts[symbols] - np.cumsum(lengths) + lengths
        return self.ids[np.arange(int(lengths.sum())) + np.repeat(shift, lengths)]


def _encode(tokenizer, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _word_ids(tokenizer.value)
        vocabulary = max(words.tokenizer.get_vocab_size(with_added_tokens=True), end_id + 1)
        end = np.array([end_id], "<u4")
        shard, block, doc_ids, parts, n = TaskContext.get().partitionId(), 0, [], [], 0

        def packed() -> pa.RecordBatch:
            ends = np.cumsum([len(p) for p in parts])
            symbols, first, rules, lengths = compress(np.concatenate(parts), ends, vocabulary)
            kind = "<u2" if vocabulary + len(rules) <= SYMBOLS else "<u4"
            return pa.RecordBatch.from_arrays(
                [pa.array([shard], pa.int32()), pa.array([block], pa.int32()), pa.array([n], pa.int64()),
                 pa.array([doc_ids], pa.list_(pa.int64())), pa.array([first.astype(np.int32)], pa.list_(pa.int32())),
                 pa.array([vocabulary], pa.int32()),
                 *[pa.array([x.tobytes()], pa.binary()) for x in (rules.astype("<u4"), lengths.astype("<u4"), symbols.astype(kind))]],
                ["shard", "block", "n_ids", "doc_ids", "first_symbol", "first_rule", "rules", "rule_lengths", "symbols"])

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").cast(pa.large_binary())):
                ids = np.concatenate([words.text(text.as_buffer().to_pybytes() if text.is_valid else b""), end])
                if parts and n + len(ids) > BLOCK_IDS:
                    yield packed()
                    block, doc_ids, parts, n = block + 1, [], [], 0
                doc_ids.append(doc_id)
                parts.append(ids)
                n += len(ids)
        if parts:
            yield packed()
    return run


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int) -> None:
    """Write the ids of ``docs`` (``doc_id``, ``text``) to the new folder ``path``, ascending by ``doc_id``.

    ``tokenizer_file`` is a tokenizer of the kind that ``WordIds`` describes, in
    the tokenizers library's JSON form; it is read once here and sent to the executors. Every
    document ends with ``end_id``. A null text has only that; null ids come
    first.
    """
    with open(tokenizer_file, "rb") as f:
        tokenizer = docs.sparkSession.sparkContext.broadcast(f.read())
    (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(_encode(tokenizer, end_id), BLOCKS).write.parquet(path))


def _decode(wanted: frozenset | None = None):
    """Decodes the documents with ``wanted`` ids, or all, of each block."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i] for name in batch.schema.names}
                read = lambda name, kind: np.frombuffer(row[name].as_buffer(), kind).astype(np.int64)
                lengths = read("rule_lengths", "<u4")
                first_rule = row["first_rule"].as_py()
                grammar = Grammar(first_rule, read("rules", "<u4").reshape(-1, 2), lengths)
                symbols = read("symbols", "<u2" if first_rule + len(lengths) <= SYMBOLS else "<u4")
                first, doc_ids = row["first_symbol"].as_py(), row["doc_ids"].as_py()
                before = np.concatenate([[0], np.cumsum(grammar.lengths[symbols])])[first]
                places = [k for k, doc_id in enumerate(doc_ids) if wanted is None or doc_id in wanted]
                for at in range(0, len(places), 256):
                    own = places[at:at + 256]
                    ids = [grammar.expand(symbols[first[k]:first[k + 1]]).astype("<u4").tobytes() for k in own]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([row[c].as_py()] * len(ids), pa.int32()) for c in ("shard", "block")]
                        + [pa.array([doc_ids[k] for k in own], pa.int64()), pa.array(before[own]),
                           pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary()),
                           pa.array([zlib.crc32(x) for x in ids], pa.int64())],
                        ["shard", "block", "doc_id", "in_block", "n_tokens", "ids", "ids_crc32"])
    return run


def read_token_files(spark: SparkSession, path: str, doc_ids: Iterable[int | None] | None = None) -> DataFrame:
    """Every document of the files in ``path``, or only those with the given ``doc_ids``.

    Returns doc_id, start (ids of all documents before it), n_tokens, ids
    (little-endian unsigned 32-bit integers) and ids_crc32. For given ids only
    the blocks that hold them are decoded, and of these only their symbols.
    """
    blocks = spark.read.schema(BLOCKS).parquet(path)
    earlier = lambda order: order.rowsBetween(Window.unboundedPreceding, -1)
    sizes = blocks.select("shard", "block", "n_ids")
    # One row per file is summed up in order; blocks only within their file.
    shards = sizes.groupBy("shard").agg(F.sum("n_ids").alias("n")).select(
        "shard", F.coalesce(F.sum("n").over(earlier(Window.orderBy("shard"))), F.lit(0)).alias("shard_start"))
    starts = (sizes.withColumn("block_start", F.coalesce(
        F.sum("n_ids").over(earlier(Window.partitionBy("shard").orderBy("block"))), F.lit(0)))
        .join(shards, "shard").select("shard", "block", (F.col("shard_start") + F.col("block_start")).alias("before")))
    wanted = None if doc_ids is None else frozenset(doc_ids)
    if wanted is not None:
        known = F.array(*[F.lit(i) for i in wanted if i is not None]).cast("array<long>")
        holds = F.exists("doc_ids", lambda i: F.coalesce(F.array_contains(known, i), F.lit(None in wanted)))
        places = blocks.where(holds).select("shard", "block").collect()
        # The condition on the shard lets the scan pass over the other files.
        blocks = blocks.where(F.col("shard").isin({p.shard for p in places})).where(
            F.struct("shard", "block").isin([F.struct(F.lit(p.shard), F.lit(p.block)) for p in places]))
    docs = blocks.mapInArrow(_decode(wanted), "shard int, block int, doc_id long, in_block long, n_tokens long, ids binary, ids_crc32 long")
    return docs.join(starts, ["shard", "block"]).select(
        "doc_id", (F.col("before") + F.col("in_block")).alias("start"), "n_tokens", "ids", "ids_crc32")
