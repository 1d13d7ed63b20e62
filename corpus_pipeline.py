"""Turns the documents table into token ids fit for training a language model.

``STAGES`` lists the steps in order. Each takes the documents that the step
before has kept and returns those that it keeps, with the same columns; the last
returns their token ids. ``run`` writes every step's result as Parquet to the
session's shared folder and goes on from there, so a lost executor costs at most
one step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waitwise.llm import byte_bpe, decontamination, line_quality, simhash
from waitwise.llm.documents import read_table
from waitwise.llm.line_dedup import LineIndex
from waitwise.llm.queries import vocabulary
from waitwise.llm.storage import new_folder
from waitwise.session import materialize
from waitwise.sources.tables import broadcast_if_bounded


def keep_good_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    field = line_quality.learn_field(docs, read_table(spark, base_dir, "labels"))
    return line_quality.judge_quality(docs, field).where("kept").select("doc.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """All documents, without the lines that an earlier one holds; ``n_chars`` follows the text."""
    index = LineIndex(spark, new_folder(spark, "line-index"), LineIndex.shards_for(docs.count()))
    index.insert(docs)
    new = {"text": F.col("kept_text"), "n_chars": F.length("kept_text").cast("long")}
    return index.deduplicate(docs).select(*[new.get(c, F.col("doc")[c]).alias(c) for c in docs.columns])


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One row of every group of near duplicates: that with the least id, whatever is repeated or null."""
    # Written once, so that every branch sees the same row numbers.
    rows = materialize(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")))
    groups = simhash.near_duplicates(rows.select(F.col("row").alias("doc_id"), "doc.text")).select(
        F.col("doc_id").alias("row"), "component_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row")
    kept = (groups.join(rows.select("row", "doc.doc_id"), "row").groupBy("component_id").agg(F.min(order)["row"].alias("row"))
            .select("row"))
    return rows.join(kept, "row", "left_semi").select("doc.*")


def drop_contaminated_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without any passage of the benchmark."""
    index = decontamination.build_index(docs, new_folder(spark, "positional-index"))
    found = decontamination.find_benchmark(index, read_table(spark, base_dir, "benchmark"))
    leaks = materialize(found.where(F.size("hits") > 0).select("doc_id").distinct())
    return docs.join(broadcast_if_bounded(leaks, leaks.count()), docs["doc_id"].eqNullSafe(leaks["doc_id"]), "left_anti")


def encode_texts(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Byte-level BPE ids of every text."""
    return byte_bpe.encode(docs, vocabulary("byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_contaminated_documents),
    ("byte_level_bpe", encode_texts),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``base_dir``; returns the token ids per kept document."""
    docs = read_table(spark, base_dir, "documents")
    folder = new_folder(spark, "corpus")
    for name, stage in STAGES:
        path = f"{folder}/{name}"
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
