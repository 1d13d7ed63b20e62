"""The operators of this subpackage applied to the ``documents`` table of a folder.

Each function takes the session and the folder and returns one row per
document. Vocabulary files come from the folder that the environment variable
``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waitwise.llm import (byte_bpe, centroids, decontamination, line_quality, secret_scan, simhash, substring_dedup, surrogates,
                          token_counts, token_files, toxicity)
from waitwise.llm.documents import read_table
from waitwise.llm.line_dedup import LineIndex
from waitwise.llm.storage import new_folder

TOKEN_LIMIT = 1024
END_ID = 2
HELD_OUT_FIFTH = 5


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def repeated_spans_removed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents without word sequences that the corpus holds more than once."""
    return substring_dedup.remove_repeated_spans(read_table(spark, base_dir, "documents")).drop("kept_text")


def byte_bpe_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digests of every text's byte-level BPE ids and of the bytes they decode to."""
    ranks = vocabulary("byte_bpe_50k.tiktoken")
    encoded = byte_bpe.encode(read_table(spark, base_dir, "documents"), ranks)
    return byte_bpe.decode(encoded, ranks).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bytes and tokens of every text, and whether it exceeds the context limit."""
    counts = token_counts.count_tokens(read_table(spark, base_dir, "documents"), vocabulary("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def benchmark_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents hold passages of which benchmark items."""
    index = decontamination.build_index(read_table(spark, base_dir, "documents"), new_folder(spark, "positional-index"))
    found = decontamination.find_benchmark(index, read_table(spark, base_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", F.size("hits").cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort(F.col("items").cast("array<string>")), ","), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"))


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, base_dir, "documents"))


def repeated_lines_removed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents without the lines that an earlier document holds."""
    docs = read_table(spark, base_dir, "documents")
    index = LineIndex(spark, new_folder(spark, "line-index"), LineIndex.shards_for(docs.count()))
    index.insert(docs)
    return index.deduplicate(docs).select("doc.doc_id", "n_lines", "n_dropped", "kept_sha256")


def grammar_compressed_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Place, length and checksum of every document in the token files written from the corpus."""
    path = new_folder(spark, "token-files")
    token_files.write_token_files(read_table(spark, base_dir, "documents"), path, vocabulary("word_bpe_49k.json"), END_ID)
    return token_files.read_token_files(spark, path).drop("ids")


def quality_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality measures of every document and whether it is worth keeping."""
    docs = read_table(spark, base_dir, "documents")
    field = line_quality.learn_field(docs, read_table(spark, base_dir, "labels"))
    return line_quality.judge_quality(docs.select("doc_id", "text"), field).select("doc.doc_id", "*").drop("doc")


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels; the rest is held out."""
    docs, labels = read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % HELD_OUT_FIFTH == 0
    grammar = toxicity.learn_grammar(docs, labels.where(~held_out))
    return toxicity.score_toxicity(docs, grammar).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", "predicted")


def personal_data_replaced(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's text with surrogates for the personal data in it.

    The key comes from the environment variable ``SURROGATE_KEY``; without it
    the surrogates can be reproduced by anyone.
    """
    key = os.environ.get("SURROGATE_KEY", "waitwise")
    return surrogates.replace_personal_data(read_table(spark, base_dir, "documents"), key)


def embedding_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cluster of every embedding, with a digest of the cluster's centroid."""
    clusters = centroids.cluster_vectors(read_table(spark, base_dir, "embeddings"))
    return clusters.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", F.sha2(F.concat_ws(
        ",", F.transform("centroid", lambda x: x.cast("string"))), 256).alias("centroid_sha256"))


def secrets_found(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number and places of the secrets in every document; the digest covers those of a known form."""
    spans = F.col("spans")
    count = lambda kind: F.size(F.filter(spans, lambda x: x["kind"] == kind)).cast("long")
    known = F.filter(spans, lambda x: x["kind"] != secret_scan.RANDOM)
    return secret_scan.find_secrets(read_table(spark, base_dir, "documents")).select(
        "doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.sha2(secret_scan.described(known), 256).alias("base_sha256"), secret_scan.described(spans).alias("spans"))
