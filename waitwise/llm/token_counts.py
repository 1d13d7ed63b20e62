"""Token counts of whole texts, as the tokenizers library gives them.

The library spends most of its time on words that it has already split before.
A text is therefore taken as *segments*, each the white space before a word and
the word itself. A change from other characters to white space always starts a
new token, so the tokens of a text are those of its segments, and a segment's
count can be remembered.

Texts over ``chunk_chars`` characters are counted in overlapping chunks. Each
keeps the offsets and running counts of its boundaries in the overlaps, and the
counts are spliced at the first boundary that both neighbours have (see
``overlap``); overlaps without one are widened.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waitwise.llm.documents import same_document, texts
from waitwise.llm.overlap import CHUNK_CHARS, OVERLAP_CHARS, splice

REMEMBERED = 300_000
BATCH_ROWS = 256

# The characters with the Unicode property White_Space.
SPACE = r"\t-\r \x85\xa0  -     　"
SEGMENT = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")

COUNTS = "doc_id long, n_bytes long, n_tokens long"


class SegmentCounts(dict):
    """Number of tokens of each segment seen, from the library on first sight."""

    def __init__(self, tokenizer_json: bytes):
        from tokenizers import Tokenizer
        super().__init__()
        self.tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def __missing__(self, segment: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        n = self[segment] = len(self.tokenizer.encode(segment, add_special_tokens=False).ids)
        return n

    def chunk(self, text: str) -> tuple[list[int], list[int], int]:
        """Segment offsets in ``text``, the tokens before each, and all tokens."""
        segments = SEGMENT.findall(text)
        lengths, counts = map(len, segments), map(self.__getitem__, segments)
        offsets, before = list(accumulate(lengths, initial=0)), list(accumulate(counts, initial=0))
        return offsets[:-1], before[:-1], before[-1]


@functools.lru_cache(maxsize=1)
def _segment_counts(tokenizer_json: bytes) -> SegmentCounts:
    return SegmentCounts(tokenizer_json)


def _count(tokenizer):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_of = _segment_counts(tokenizer.value).__getitem__
        for batch in batches:
            for first in range(0, batch.num_rows, BATCH_ROWS):
                part = batch.slice(first, BATCH_ROWS)
                counts = [sum(map(tokens_of, SEGMENT.findall(text))) for text in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("n_bytes"), pa.array(counts, pa.int64())],
                                                 ["doc_id", "n_bytes", "n_tokens"])
    return run


def count_tokens(docs: DataFrame, tokenizer_file: str, chunk_chars: int = CHUNK_CHARS,
                 overlap: int = OVERLAP_CHARS) -> DataFrame:
    """Bytes and tokens of every text: doc_id, n_bytes, n_tokens.

    ``tokenizer_file`` is a byte-level tokenizer in the tokenizers library's
    JSON form; it is read once here and sent to the executors. No tokens are
    added; strings of special tokens inside a text are treated as the library
    does by default. A null text has no tokens.
    """
    with open(tokenizer_file, "rb") as f:
        tokenizer = docs.sparkSession.sparkContext.broadcast(f.read())
    docs = texts(docs).withColumn("n_bytes", F.octet_length("text").cast("long"))
    short = docs.where(F.length("text") <= chunk_chars).select("doc_id", "n_bytes", "text")
    long = docs.where(F.length("text") > chunk_chars)
    counts = (splice(long, lambda: _segment_counts(tokenizer.value).chunk, chunk_chars, overlap)
              .groupBy("doc_id", "text_tag").agg(F.sum("n_tokens").alias("n_tokens")))
    rows = long.select("doc_id", "text_tag", "n_bytes")
    spliced = rows.join(counts, same_document(rows, counts)).select(rows["doc_id"], "n_bytes", "n_tokens")
    return short.mapInArrow(_count(tokenizer), COUNTS).unionByName(spliced)
