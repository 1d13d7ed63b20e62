"""Approximate dashboard figures computed with mergeable sketches.

Both figures aggregate map-side into fixed-size sketches (quantile
summaries, HyperLogLog++), so their cost and shuffle volume do not grow with
the number of providers in a month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative rank error 1/10000 for the percentiles, 2% standard error for counts.
PERCENTILE_ACCURACY = 10_000
DISTINCT_RSD = 0.02


def provider_performance_quantiles(trend: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Per month: number of providers and approximate p10/p50/p90 of their share within 18 weeks."""
    q = F.percentile_approx("pct_within_18wk", [0.1, 0.5, 0.9], accuracy)
    g = (trend.where(F.col("pct_within_18wk").isNotNull()).groupBy("period_date")
         .agg(F.count(F.lit(1)).alias("n_providers"), q.alias("_q")))
    return g.select("period_date", "n_providers", F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"),
                    F.col("_q")[2].alias("p90"))


def approx_active_providers(facts: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per month: estimated distinct providers and provider-treatment-function series."""
    g = facts.groupBy("period_date").agg(
        F.approx_count_distinct("provider_code", rsd).alias("_p"),
        F.approx_count_distinct(F.struct("provider_code", "specialty_code"), rsd).alias("_s"))
    return g.select("period_date", F.greatest(F.col("_p"), F.lit(1)).cast("long").alias("est_providers"),
                    F.greatest(F.col("_s"), F.lit(1)).cast("long").alias("est_series"))
