"""Exact average-tie percentile ranks without a single-partition window.

``p(x) = (number of smaller values + (number of equal values + 1) / 2) / n``
over the non-null values of a column. The values of all columns to rank are
first collapsed to distinct values with their multiplicity (so a value shared by
a third of the rows is one row), range-partitioned by column and value so each
partition holds a contiguous slice of them, ranked inside each slice, and
shifted by the totals of the slices before it. Only one row per slice and column
is ever ordered globally.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waitwise.functions.exact import round_ratio_half_even
from waitwise.session import materialize


def value_ranks(df: DataFrame, cols: list[str]) -> DataFrame:
    """Distinct non-null values ``value`` of the columns numbered ``col`` in ``cols``, with n_less, n_equal and n_total."""
    cells = df.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("col"), F.col(c).cast("double").alias("value")) for i, c in enumerate(cols)])).alias("_cell"))
    counts = cells.select("_cell.*").where(F.col("value").isNotNull()).groupBy("col", "value").agg(F.count(F.lit(1)).alias("n_equal"))
    n_slices = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    # Written once: partition ids are only meaningful within one computation.
    sliced = materialize(counts.repartitionByRange(max(n_slices, 1), "col", "value").withColumn("_slice", F.spark_partition_id()))
    slices = sliced.groupBy("col", "_slice").agg(F.sum("n_equal").alias("_slice_total"))
    earlier = Window.partitionBy("col").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (slices
               .withColumn("_offset", F.coalesce(F.sum("_slice_total").over(earlier), F.lit(0)))
               .withColumn("n_total", F.sum("_slice_total").over(Window.partitionBy("col")))
               .select("col", "_slice", "_offset", "n_total"))
    before = F.sum("n_equal").over(
        Window.partitionBy("_slice", "col").orderBy("value").rowsBetween(Window.unboundedPreceding, -1))
    # One row per slice and column: a proven small side.
    return (sliced.withColumn("_before", F.coalesce(before, F.lit(0))).join(F.broadcast(offsets), ["col", "_slice"])
            .select("col", "value", (F.col("_offset") + F.col("_before")).alias("n_less"), "n_equal", "n_total"))


def with_percentile_scores(df: DataFrame, weights: dict[str, tuple[str, int]]) -> DataFrame:
    """Add ``out = weight * p(col)`` to 2 decimals with halves to even (null for null), for ``{out: (col, weight)}``.

    All columns are ranked in one pass.
    """
    ranks = materialize(value_ranks(df, [col for col, _ in weights.values()]))
    for i, (out, (col, weight)) in enumerate(weights.items()):
        # weight * (2 * n_less + n_equal + 1) / (2 * n_total), in hundredths.
        score = round_ratio_half_even((F.col("n_less") * 2 + F.col("n_equal") + 1) * (weight * 100), F.col("n_total") * 2) / F.lit(100.0)
        scored = ranks.where(F.col("col") == i).select(F.col("value").alias("_value"), score.alias(out))
        df = df.join(scored, df[col].cast("double") == scored["_value"], "left").drop("_value")
    return df


def with_percentile_score(df: DataFrame, col: str, weight: int, out: str) -> DataFrame:
    """``with_percentile_scores`` for one column."""
    return with_percentile_scores(df, {out: (col, weight)})
