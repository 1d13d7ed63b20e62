"""Data-quality audits: repeats, gaps, name variants and totals that do not add up."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waitwise.functions.text import strip_ws
from waitwise.operators.transform import ROLLUP_PREFIX, with_clean_counts, with_period
from waitwise.session import materialize

SERIES_KEYS = ["provider_code", "specialty_code", "rtt_part"]


def _null_safe_on(left: DataFrame, right: DataFrame, keys: list[str]):
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def duplicate_key_audit(facts: DataFrame) -> DataFrame:
    """(month, provider, specialty, part) reported more than once, and whether repeats agree."""
    keys, counts = ["period_date", "provider_code", "specialty_code", "rtt_part"], ["total_waiting", "gt18_weeks", "gt52_weeks"]
    # Nearly every key is reported once. Counting over the key moves each row once and leaves only repeats to compare.
    repeats = (facts.select(*keys, *counts, "source_file")
               .withColumn("n_rows", F.count(F.lit(1)).over(Window.partitionBy(*keys))).where(F.col("n_rows") > 1))
    g = repeats.groupBy(*keys, "n_rows").agg(F.count_distinct(F.struct(*counts)).alias("n_variants"),
                                             F.array_sort(F.collect_set("source_file")).alias("files"))
    return g.select(*keys, "n_rows", "n_variants", (F.col("n_variants") == 1).alias("identical"), "files")


def series_gaps(facts: DataFrame) -> DataFrame:
    """Calendar months missing strictly inside each (provider, specialty, part) series."""
    months = materialize(
        facts.select(*SERIES_KEYS, F.trunc("period_date", "month").alias("missing_month")).distinct())
    bounds = months.groupBy(*SERIES_KEYS).agg(F.min("missing_month").alias("_first"),
                                              F.max("missing_month").alias("_last"))
    expected = bounds.where(F.months_between("_last", "_first") >= 2).select(
        *SERIES_KEYS,
        F.explode(F.sequence(F.add_months("_first", 1), F.add_months("_last", -1),
                             F.expr("INTERVAL 1 MONTH"))).alias("missing_month"))
    cond = _null_safe_on(expected, months, SERIES_KEYS + ["missing_month"])
    return expected.join(months, cond, "left_anti")


def provider_name_variants(facts: DataFrame) -> DataFrame:
    """Provider codes reported under more than one exact name."""
    named = materialize(facts.where(F.col("provider_name").isNotNull())
                        .select("provider_code", "provider_name", "period_date").distinct())
    per_code = named.groupBy("provider_code").agg(
        F.count_distinct("provider_name").alias("n_names"),
        F.array_sort(F.collect_set("provider_name")).alias("names"))
    per_month = (named.groupBy("provider_code", "period_date")
                 .agg(F.count_distinct("provider_name").alias("_n"))
                 .groupBy("provider_code")
                 .agg(F.count(F.when(F.col("_n") >= 2, 1)).alias("n_months_with_several")))
    return (per_code.where(F.col("n_names") >= 2)
            .join(per_month, "provider_code", "left")
            .select("provider_code", "n_names", "names", "n_months_with_several"))


TOTAL_CODE = "X999"
SUPPRESSED_RANGE = (1, 4)


def total_row_reconciliation(raw: DataFrame, rollup_prefix: str = ROLLUP_PREFIX) -> DataFrame:
    """Provider months whose reported Total row cannot equal the sum of its treatment functions.

    A suppressed count (``*``) stands for 1 to 4, so both sides are ranges; a
    group is reported when the ranges do not meet or one side has no rows.
    """
    least, most = SUPPRESSED_RANGE
    code = F.col("provider_code")
    rows = (with_period(raw.where(code.isNotNull() & ~code.startswith(rollup_prefix)))
            .where(F.col("period_date").isNotNull())
            .withColumn("_hidden", F.coalesce(strip_ws(F.col("total_waiting")) == "*", F.lit(False))))
    rows = with_clean_counts(rows, ["total_waiting"]).select(
        "period_date", "provider_code", F.lower("rtt_part").alias("rtt_part"),
        F.col("specialty_code").eqNullSafe(F.lit(TOTAL_CODE)).alias("_total"),
        F.when(F.col("_hidden"), F.lit(least)).otherwise(F.col("total_waiting")).cast("long").alias("_low"),
        F.when(F.col("_hidden"), F.lit(most)).otherwise(F.col("total_waiting")).cast("long").alias("_high"))
    sums = rows.groupBy("period_date", "provider_code", "rtt_part").agg(
        F.sum(F.when(F.col("_total"), F.col("_low"))).alias("total_low"),
        F.sum(F.when(F.col("_total"), F.col("_high"))).alias("total_high"),
        F.sum(F.when(~F.col("_total"), F.col("_low"))).alias("detail_low"),
        F.sum(F.when(~F.col("_total"), F.col("_high"))).alias("detail_high"))
    return sums.where(F.col("total_low").isNull() | F.col("detail_low").isNull()
                      | (F.col("total_low") > F.col("detail_high")) | (F.col("detail_low") > F.col("total_high")))
