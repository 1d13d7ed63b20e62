"""Byte-level BPE encoding and decoding of whole texts by a table of ranks.

Texts over ``chunk_chars`` characters are pre-tokenised in overlapping chunks,
stitched where the chunks' pre-token boundaries meet (see ``overlap``), cut
there into pieces and encoded piece by piece on many tasks. A pre-token never
spans two pieces, so the ids are those of the whole text. Decoding joins the
raw bytes of the ids.
"""

from __future__ import annotations

import base64
import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waitwise.llm.documents import same_document, texts
from waitwise.llm.overlap import CHUNK_CHARS, OVERLAP_CHARS, splice

# Split pattern of the public byte-level vocabularies: contractions, letters, numbers, other signs, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PIECES = "doc_id long, text_tag int, piece int, text string"
ENCODED = "doc_id long, n_tokens long, ids binary"
BATCH_ROWS = 256


@functools.lru_cache(maxsize=2)
def _ranks(content: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}


@functools.lru_cache(maxsize=2)
def _encoding(content: bytes, pattern: str) -> tiktoken.Encoding:
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=_ranks(content), special_tokens={})


def _parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    for first in range(0, batch.num_rows, BATCH_ROWS):
        yield batch.slice(first, BATCH_ROWS)


def _pre_tokens(pattern: str):
    split = regex.compile(pattern)

    def run(text: str) -> tuple[list[int], list[int], int]:
        starts = [m.start() for m in split.finditer(text)]
        return starts, list(range(len(starts))), len(starts)
    return run


def _encode(ranks, pattern: str, keys: int):
    """Ids of the texts in the last column, after the first ``keys`` columns."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(ranks.value, pattern)
        for batch in batches:
            for part in _parts(batch):
                ids = [np.array(encoding.encode_ordinary(text), "<u4") for text in part.column(keys).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:keys], pa.array([len(x) for x in ids], pa.int64()),
                     pa.array([x.tobytes() for x in ids], pa.binary())],
                    [*part.schema.names[:keys], "n_tokens", "ids"])
    return run


def _cut_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            doc_id, tag, text, cuts = (batch.column(c)[i].as_py() for c in range(4))
            cuts = sorted(cuts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([doc_id] * len(cuts), pa.int64()), pa.array([tag] * len(cuts), pa.int32()),
                 pa.array(range(len(cuts)), pa.int32()),
                 pa.array([text[a:b] for a, b in zip(cuts, [*cuts[1:], None])], pa.string())],
                ["doc_id", "text_tag", "piece", "text"])


def _join_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            ids = b"".join(p["ids"] for p in batch.column(1)[i].as_py())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(i, 1), pa.array([len(ids) // 4], pa.int64()), pa.array([ids], pa.binary())],
                ["doc_id", "n_tokens", "ids"])


def encode(docs: DataFrame, ranks_file: str, pattern: str = SPLIT_PATTERN, chunk_chars: int = CHUNK_CHARS,
           overlap: int = OVERLAP_CHARS) -> DataFrame:
    """Token ids of every text: doc_id, n_tokens, ids (little-endian unsigned 32-bit integers).

    ``ranks_file`` lists base64 tokens and their ranks; it is read once here
    and sent to the executors. Strings of special tokens are ordinary text. A
    null text has no ids.
    """
    with open(ranks_file, "rb") as f:
        ranks = docs.sparkSession.sparkContext.broadcast(f.read())
    docs = texts(docs)
    short = docs.where(F.length("text") <= chunk_chars).select("doc_id", "text")
    long = docs.where(F.length("text") > chunk_chars)
    cuts = (splice(long, lambda: _pre_tokens(pattern), chunk_chars, overlap)
            .groupBy("doc_id", "text_tag").agg(F.collect_list("begin").alias("cuts")))
    pieces = (long.join(cuts, same_document(long, cuts)).select(long["doc_id"], long["text_tag"], "text", "cuts")
              .dropDuplicates(["doc_id", "text_tag"]).mapInArrow(_cut_pieces, PIECES)
              .repartition("doc_id", "text_tag", "piece")
              .mapInArrow(_encode(ranks, pattern, 3), "doc_id long, text_tag int, piece int, n_tokens long, ids binary"))
    whole = pieces.groupBy("doc_id", "text_tag").agg(F.sort_array(F.collect_list(F.struct("piece", "ids"))).alias("pieces"))
    rows = long.select("doc_id", "text_tag")
    joined = rows.join(whole, same_document(rows, whole)).select(rows["doc_id"], "pieces").mapInArrow(_join_pieces, ENCODED)
    return short.mapInArrow(_encode(ranks, pattern, 1), ENCODED).unionByName(joined)


def _decode(ranks):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = {rank: token for token, rank in _ranks(ranks.value).items()}
        for batch in batches:
            for part in _parts(batch):
                texts = [b"".join(map(tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))
                         for ids in part.column("ids").to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.binary())],
                                                 [*part.schema.names, "decoded"])
    return run


def decode(encoded: DataFrame, ranks_file: str) -> DataFrame:
    """``encoded`` (doc_id, n_tokens, ids) with ``decoded``, the bytes that the ids stand for."""
    with open(ranks_file, "rb") as f:
        ranks = encoded.sparkSession.sparkContext.broadcast(f.read())
    return encoded.select("doc_id", "n_tokens", "ids").mapInArrow(_decode(ranks), f"{ENCODED}, decoded binary")
