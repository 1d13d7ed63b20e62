"""Reading the documents table and following its rows through joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """The table ``name`` of the folder ``base_dir``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def texts(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` (null as empty) and ``text_tag``, a short hash of the text.

    An operator that brings results back to the rows joins on ``doc_id`` and
    ``text_tag``: rows with a null or repeated ``doc_id`` then keep their own
    results, and rows equal in both have equal results. No other column of
    ``docs`` takes part, so extra columns may have any name.
    """
    text = F.coalesce(docs["text"], F.lit(""))
    return docs.select(docs["doc_id"], text.alias("text"), F.hash(text).alias("text_tag"))


def same_document(left: DataFrame, right: DataFrame) -> Column:
    """Join condition for two frames that hold ``doc_id`` and ``text_tag``."""
    return left["doc_id"].eqNullSafe(right["doc_id"]) & (left["text_tag"] == right["text_tag"])


def with_results(docs: DataFrame, results: DataFrame, how: str = "left") -> DataFrame:
    """Each row of ``docs`` as a struct ``doc``, beside its row of ``results`` (unique per document).

    ``results`` holds ``doc_id`` and ``text_tag`` as ``texts`` makes them.
    """
    keyed = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"), docs["doc_id"],
                        F.hash(F.coalesce(docs["text"], F.lit(""))).alias("text_tag"))
    rest = [results[c] for c in results.columns if c not in ("doc_id", "text_tag")]
    return keyed.join(results, same_document(keyed, results), how).select("doc", *rest)
