"""Cutting very long texts into overlapping chunks and joining their token boundaries.

A tokenizer that starts in the middle of a text may place its first boundaries
wrongly. Each chunk therefore reads on into the next one. Once two neighbours
share a boundary in that overlap, they agree from there on, so the first shared
boundary is where the text passes from one chunk to the next.

Only texts over ``chunk_chars`` characters take this way; their chunks are dealt
out over the cluster, so one huge document does not occupy one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waitwise.llm.documents import same_document
from waitwise.session import materialize

CHUNK_CHARS = 32_768
OVERLAP_CHARS = 512
# A boundary this close to a chunk's end could move if the text went on.
UNSTABLE_CHARS = 4

CHUNKS = "doc_id long, text_tag int, chunk int, begin long, is_last boolean, text string"
MARK = "array<struct<at: long, n_before: long>>"
MARKS = f"doc_id long, text_tag int, chunk int, is_last boolean, head {MARK}, tail {MARK}, n_all long"

# Given a text, the character offsets at which tokens may start and, for each, the number of tokens before it.
Tokenizer = Callable[[str], tuple[list[int], list[int], int]]


def _cut(chunk_chars: int, overlap: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                text = batch.column(1)[i].as_py()
                doc_id, tag = batch.column(0)[i].as_py(), batch.column(2)[i].as_py()
                for chunk, begin in enumerate(range(0, len(text), chunk_chars)):
                    end = begin + chunk_chars + overlap
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([doc_id], pa.int64()), pa.array([tag], pa.int32()), pa.array([chunk], pa.int32()),
                         pa.array([begin], pa.int64()), pa.array([begin + chunk_chars >= len(text)]),
                         pa.array([text[begin:end]], pa.string())],
                        ["doc_id", "text_tag", "chunk", "begin", "is_last", "text"])
    return run


def _mark(make_tokenizer: Callable[[], Tokenizer], chunk_chars: int, overlap: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = make_tokenizer()
        for batch in batches:
            heads, tails, totals = [], [], []
            for begin, last, text in zip(*(batch.column(c).to_pylist() for c in ("begin", "is_last", "text"))):
                offsets, before, total = tokenizer(text)
                marks = [{"at": begin + o, "n_before": n} for o, n in zip(offsets, before)
                         if o < overlap or o >= chunk_chars]
                stable = begin + len(text) - UNSTABLE_CHARS
                heads.append([m for m in marks if m["at"] < begin + overlap])
                tails.append([] if last else [m for m in marks if begin + chunk_chars <= m["at"] <= stable])
                totals.append(total)
            kind = pa.list_(pa.struct([("at", pa.int64()), ("n_before", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in ("doc_id", "text_tag", "chunk", "is_last")],
                 pa.array(heads, kind), pa.array(tails, kind), pa.array(totals, pa.int64())],
                ["doc_id", "text_tag", "chunk", "is_last", "head", "tail", "n_all"])
    return run


def splice(docs: DataFrame, make_tokenizer: Callable[[], Tokenizer], chunk_chars: int = CHUNK_CHARS,
           overlap: int = OVERLAP_CHARS) -> DataFrame:
    """Where each chunk of the long texts ``docs`` begins and ends, and how many tokens it holds.

    Returns doc_id, text_tag, chunk, begin, end (null: to the end of the text)
    and n_tokens. Texts with a pair of chunks that share no boundary are cut
    again with twice the overlap, until every pair does.
    """
    found = None
    by_chunk = Window.partitionBy("doc_id", "text_tag").orderBy("chunk")
    while True:
        # Rows equal in text and id have equal chunks; one copy of each is enough.
        chunks = (docs.dropDuplicates(["doc_id", "text_tag"]).mapInArrow(_cut(chunk_chars, overlap), CHUNKS)
                  .repartition("doc_id", "text_tag", "chunk"))
        marks = chunks.mapInArrow(_mark(make_tokenizer, chunk_chars, overlap), MARKS)
        meet = F.array_min(F.array_intersect("tail.at", F.lead("head.at").over(by_chunk)))
        count_at = lambda marks, at: F.get(F.filter(marks, lambda m: m["at"] == at), F.lit(0))["n_before"]
        spliced = materialize(
            marks.withColumn("end", meet).withColumn("begin", F.lag("end").over(by_chunk))
            .withColumn("n_tokens", F.when(F.col("is_last"), F.col("n_all")).otherwise(count_at("tail", F.col("end")))
                        - F.when(F.col("chunk") == 0, 0).otherwise(count_at("head", F.col("begin"))))
            .select("doc_id", "text_tag", "chunk", F.when(F.col("chunk") == 0, 0).otherwise(F.col("begin")).alias("begin"),
                    "end", "n_tokens", (F.col("end").isNull() & ~F.col("is_last")).alias("apart")))
        failed = spliced.where("apart").select("doc_id", "text_tag").distinct()
        again = not failed.isEmpty()
        good = spliced.join(failed, same_document(spliced, failed), "left_anti") if again else spliced
        good = good.drop("apart")
        found = good if found is None else found.unionByName(good)
        if not again:
            return found
        docs = docs.join(failed, same_document(docs, failed), "left_semi")
        overlap *= 2
        chunk_chars = max(chunk_chars, overlap)
