"""Reporting views over the processed facts and the provider scores.

Each report aggregates first (map-side partial sums) and only then applies
windows, so a window orders one row per month (or per month and group),
never fact rows. Report shares use the SQL convention: the exact quotient
rounded to 2 decimals with halves away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waitwise.functions.exact import diff_2dp, gap_pct, hundredths, share_pct
from waitwise.operators.scores import with_risk_scores
from waitwise.session import materialize

TARGET_PCT = 92.0
CLOSE_TO_TARGET_PCT = 75.0
SIZE_BANDS = ((50_000, "LARGE (50k+)"), (20_000, "MEDIUM (20-50k)"))
SMALL_BAND = "SMALL (<20k)"


def _sums(**cols: str) -> list[Column]:
    return [F.sum(src).alias(out) for out, src in cols.items()]


def rolling_mean_2dp(col: str, window: Window) -> Column:
    """Mean of 2-decimal values over ``window``, exact (sum of hundredths / count)."""
    return F.sum(hundredths(F.col(col))).over(window) / (F.count(col).over(window) * F.lit(100.0))


def latest_month_rows(facts: DataFrame) -> DataFrame:
    """Fact rows of the latest period_date over all rows."""
    latest = facts.agg(F.max("period_date").alias("_latest"))
    # A one-row side: broadcasting it is always safe.
    return facts.join(F.broadcast(latest), F.col("period_date") == F.col("_latest")).drop("_latest")


def national_trend(facts: DataFrame, target_pct: float = TARGET_PCT) -> DataFrame:
    """National monthly list size, long waits, share within 18 weeks, gap and 3-month mean."""
    g = facts.groupBy("period_date").agg(*_sums(
        total_waiting="total_waiting", within_18_weeks="within_18_weeks",
        over_18_weeks="gt18_weeks", over_52_weeks="gt52_weeks"))
    months = Window.orderBy("period_date").rowsBetween(-2, 0)
    return (g.select(
        "period_date",
        F.year("period_date").alias("period_year"),
        F.month("period_date").alias("period_month"),
        "total_waiting", "within_18_weeks", "over_18_weeks", "over_52_weeks",
        share_pct(F.col("within_18_weeks"), F.col("total_waiting"), "away").alias("pct_within_18wk"),
        F.lit(float(target_pct)).alias("target_pct"),
        gap_pct(target_pct, F.col("within_18_weeks"), F.col("total_waiting")).alias("gap_to_target_pct"))
        .withColumn("rolling_3m_pct", rolling_mean_2dp("pct_within_18wk", months))
        .orderBy(F.col("period_date").desc()))


def performance_status(pct: Column, target_pct: float = TARGET_PCT,
                       close_pct: float = CLOSE_TO_TARGET_PCT) -> Column:
    return (F.when(pct >= F.lit(target_pct), "MEETS TARGET")
            .when(pct >= F.lit(close_pct), "CLOSE TO TARGET")
            .otherwise("BELOW TARGET"))


def provider_latest(facts: DataFrame, scores: DataFrame, target_pct: float = TARGET_PCT) -> DataFrame:
    """Provider performance in the latest month with status, risk score and band.

    One row per (provider code, provider name) of that month; names compare
    exactly. Providers whose last month is earlier do not appear.
    """
    g = latest_month_rows(facts).groupBy("provider_code", "provider_name", "period_date").agg(*_sums(
        total_waiting="total_waiting", within_18_weeks="within_18_weeks", over_52_weeks="gt52_weeks"))
    pct = share_pct(F.col("within_18_weeks"), F.col("total_waiting"), "away")
    s = scores.select(F.col("provider_code").alias("_code"), "composite_risk_score", "risk_band")
    return (g.withColumn("pct_within_18wk", pct)
            .join(s, g["provider_code"] == s["_code"], "left")
            .select(F.col("provider_code").alias("trust_code"), F.col("provider_name").alias("trust_name"),
                    "period_date", "total_waiting", "within_18_weeks", "over_52_weeks", "pct_within_18wk",
                    performance_status(F.col("pct_within_18wk"), target_pct).alias("performance_status"),
                    "composite_risk_score", "risk_band")
            .orderBy(F.col("pct_within_18wk").asc_nulls_last(), "trust_code", "trust_name"))


def _specialty_shares(g: DataFrame, partition: list[str]) -> DataFrame:
    s18 = F.col("over_18_weeks") * F.lit(100.0) / F.col("total_waiting")
    rank_w = Window.partitionBy(*partition).orderBy(F.col("_s18").desc_nulls_last())
    return (g.withColumn("_s18", F.when(F.col("total_waiting") > 0, s18))
            .select(F.col("specialty_name").alias("specialty"), "period_date", "total_waiting", "over_18_weeks",
                    share_pct(F.col("over_18_weeks"), F.col("total_waiting"), "away").alias("pct_over_18wk"),
                    share_pct(F.col("_over_52"), F.col("total_waiting"), "away").alias("pct_over_52wk"),
                    F.rank().over(rank_w).cast("int").alias("worst_rank")))


def _latest_month(monthly: DataFrame) -> DataFrame:
    """Rows of the latest month of a table with one row per treatment function and month."""
    return (monthly.withColumn("_latest", F.max("period_date").over(Window.partitionBy()))
            .where(F.col("period_date") == F.col("_latest")).drop("_latest"))


def specialty_breakdown(facts: DataFrame) -> DataFrame:
    """Treatment functions of the latest month ranked by share waiting over 18 weeks."""
    g = facts.groupBy("specialty_name", "period_date").agg(*_sums(
        total_waiting="total_waiting", over_18_weeks="gt18_weeks", _over_52="gt52_weeks"))
    return _specialty_shares(_latest_month(g), []).orderBy(F.col("pct_over_18wk").desc_nulls_last(), "worst_rank", "specialty")


def specialty_rank_history(facts: DataFrame) -> DataFrame:
    """The same ranking for every month of the history."""
    g = facts.groupBy("specialty_name", "period_date").agg(*_sums(
        total_waiting="total_waiting", over_18_weeks="gt18_weeks", _over_52="gt52_weeks"))
    return _specialty_shares(g, ["period_date"])


def size_band(total: Column) -> Column:
    (big, big_label), (mid, mid_label) = SIZE_BANDS
    return F.when(total >= big, big_label).when(total >= mid, mid_label).otherwise(SMALL_BAND)


def high_risk_providers(latest: DataFrame, target_pct: float = TARGET_PCT) -> DataFrame:
    """Intervention list: rows of :func:`provider_latest` whose band is HIGH."""
    return (latest.where(F.col("risk_band") == "HIGH")
            .select("trust_code", "trust_name", "total_waiting", "pct_within_18wk",
                    diff_2dp(F.lit(float(target_pct)), F.col("pct_within_18wk")).alias("gap_to_target_pct"),
                    "over_52_weeks", "composite_risk_score", "risk_band",
                    size_band(F.col("total_waiting")).alias("trust_size_band"))
            .orderBy(F.col("composite_risk_score").desc_nulls_last(), "trust_code", "trust_name"))


def _change_columns(seq: Window) -> list[Column]:
    prev_total = F.lag("total_waiting", 1).over(seq)
    prev_pct = F.lag("pct_within_18wk", 1).over(seq)
    year_pct = F.lag("pct_within_18wk", 12).over(seq)
    return [
        prev_total.alias("prev_month_waiting"),
        prev_pct.alias("prev_month_pct"),
        (F.col("total_waiting") - prev_total).alias("waiting_mom_change"),
        diff_2dp(F.col("pct_within_18wk"), prev_pct).alias("rtt_pct_mom_change"),
        year_pct.alias("same_month_last_year_pct"),
        diff_2dp(F.col("pct_within_18wk"), year_pct).alias("rtt_pct_yoy_change"),
    ]


def recovery_progress(trend: DataFrame) -> DataFrame:
    """National month-on-month and year-on-year change (rows, not calendar months)."""
    seq = Window.orderBy("period_date")
    return (trend.select("period_date", "total_waiting", "pct_within_18wk", *_change_columns(seq))
            .orderBy(F.col("period_date").desc()))


def provider_trend(facts: DataFrame, target_pct: float = TARGET_PCT) -> DataFrame:
    """Monthly trend per provider with a 3-row rolling mean of the share."""
    g = facts.groupBy("provider_code", "period_date").agg(*_sums(
        total_waiting="total_waiting", within_18_weeks="within_18_weeks",
        over_18_weeks="gt18_weeks", over_52_weeks="gt52_weeks"))
    w = Window.partitionBy("provider_code").orderBy("period_date").rowsBetween(-2, 0)
    return (g.withColumn("pct_within_18wk", share_pct(F.col("within_18_weeks"), F.col("total_waiting"), "away"))
            .withColumn("meets_target", F.col("pct_within_18wk") >= F.lit(target_pct))
            .withColumn("rolling_3m_pct", rolling_mean_2dp("pct_within_18wk", w))
            .select("provider_code", "period_date", "total_waiting", "within_18_weeks", "over_18_weeks",
                    "over_52_weeks", "pct_within_18wk", "meets_target", "rolling_3m_pct"))


def specialty_trend(facts: DataFrame) -> DataFrame:
    """Monthly trend per treatment function name with a 3-row rolling mean."""
    g = facts.groupBy("specialty_name", "period_date").agg(*_sums(
        total_waiting="total_waiting", over_18_weeks="gt18_weeks", _within="within_18_weeks"))
    w = Window.partitionBy("specialty_name").orderBy("period_date").rowsBetween(-2, 0)
    return (g.withColumn("pct_within_18wk", share_pct(F.col("_within"), F.col("total_waiting"), "away"))
            .withColumn("rolling_3m_pct", rolling_mean_2dp("pct_within_18wk", w))
            .select(F.col("specialty_name").alias("specialty"), "period_date", "total_waiting",
                    "over_18_weeks", "pct_within_18wk", "rolling_3m_pct"))


def provider_recovery_progress(trend: DataFrame) -> DataFrame:
    """Month-on-month and year-on-year change for every provider."""
    seq = Window.partitionBy("provider_code").orderBy("period_date")
    return trend.select("provider_code", "period_date", "total_waiting", "pct_within_18wk",
                        *_change_columns(seq))


def rtt_part_totals(facts: DataFrame) -> DataFrame:
    """National monthly totals split by RTT part description."""
    g = facts.groupBy("period_date", "rtt_part").agg(*_sums(
        total_waiting="total_waiting", within_18_weeks="within_18_weeks", over_52_weeks="gt52_weeks"))
    return g.withColumn("pct_within_18wk",
                        share_pct(F.col("within_18_weeks"), F.col("total_waiting"), "away"))


def headline_kpis(facts: DataFrame, target_pct: float = TARGET_PCT) -> DataFrame:
    """One row of headline figures.

    Provider count, peak month (largest national total, earliest on ties)
    and its size, latest month, share of that month's providers below target,
    and the best and worst provider of that month (ties: smallest code).
    """
    monthly = materialize(facts.groupBy("provider_code", "period_date").agg(*_sums(
        total_waiting="total_waiting", within_18_weeks="within_18_weeks")))
    months = monthly.groupBy("period_date").agg(F.sum("total_waiting").alias("_w"))
    # min over (-total, month) = largest total, earliest month.
    peak = months.agg(
        F.min(F.struct((-F.col("_w")).alias("neg_w"), F.col("period_date").alias("d"))).alias("_pk"),
        F.max("period_date").alias("latest_month"))
    n_prov = monthly.agg(F.count_distinct("provider_code").alias("n_providers"))
    per_provider = latest_month_rows(monthly).withColumn(
        "_p", share_pct(F.col("within_18_weeks"), F.col("total_waiting"), "away"))
    prov = per_provider.agg(
        F.count("_p").alias("_n"),
        F.count(F.when(F.col("_p") < F.lit(target_pct), 1)).alias("_below"),
        F.min(F.struct((-F.col("_p")).alias("k"), F.col("provider_code").alias("c"))).alias("_best"),
        F.min(F.struct(F.col("_p").alias("k"), F.col("provider_code").alias("c"))).alias("_worst"))
    one = F.lit(1).alias("_one")
    # Each side is a single aggregate row; joining them on a constant keeps one row.
    joined = (n_prov.select("*", one)
              .join(F.broadcast(peak.select("*", one)), "_one")
              .join(F.broadcast(prov.select("*", one)), "_one"))
    return joined.select(
        F.col("n_providers").cast("long"),
        F.col("_pk.d").alias("peak_month"),
        (-F.col("_pk.neg_w")).alias("peak_waiting"),
        "latest_month",
        share_pct(F.col("_below"), F.col("_n"), "away").alias("share_below_target_pct"),
        F.col("_best.c").alias("best_provider"),
        (-F.col("_best.k")).alias("best_pct"),
        F.col("_worst.c").alias("worst_provider"),
        F.col("_worst.k").alias("worst_pct"))


def parent_org_rollup(facts: DataFrame) -> DataFrame:
    """Monthly totals per parent organisation, for months whose releases name parents.

    Rows without a parent form a group of their own, so a month's groups add
    up to the national total.
    """
    keys = ["period_date", "provider_parent_code"]
    per_provider = facts.groupBy(*keys, "provider_code").agg(*_sums(
        total_waiting="total_waiting", within_18_weeks="within_18_weeks",
        over_18_weeks="gt18_weeks", over_52_weeks="gt52_weeks"))
    counts = ["total_waiting", "within_18_weeks", "over_18_weeks", "over_52_weeks"]
    g = per_provider.groupBy(*keys).agg(F.count("provider_code").alias("n_providers"), *_sums(**{c: c for c in counts}))
    named = F.count("provider_parent_code").over(Window.partitionBy("period_date"))
    return (g.withColumn("_named", named).where(F.col("_named") > 0)
            .select(*keys, "n_providers", *counts,
                    share_pct(F.col("within_18_weeks"), F.col("total_waiting"), "away").alias("pct_within_18wk")))


def specialty_risk_scores(facts: DataFrame, target_pct: float = TARGET_PCT) -> DataFrame:
    """Risk scores of the latest month's treatment functions, with risk and long-wait ranks.

    The scores follow the rules for providers, over national totals per
    treatment function name; growth compares with the name's previous month.
    """
    g = facts.groupBy("specialty_name", "period_date").agg(*_sums(
        total_waiting="total_waiting", gt52_weeks="gt52_weeks", _within="within_18_weeks", _over_18="gt18_weeks"))
    before = F.lag("total_waiting").over(Window.partitionBy("specialty_name").orderBy("period_date"))
    growth = F.when(before != 0, (F.col("total_waiting") / before - F.lit(1.0)) * F.lit(100.0))
    latest = _latest_month(g.withColumn("backlog_mom_pct", growth)).select(
        F.col("specialty_name").alias("specialty"), "period_date", "total_waiting", "gt52_weeks",
        share_pct(F.col("_within"), F.col("total_waiting"), "even").alias("pct_within_18wk"), "backlog_mom_pct",
        F.rank().over(Window.orderBy((F.col("_over_18") * F.lit(100.0) / F.col("total_waiting")).desc_nulls_last()))
        .cast("int").alias("long_wait_rank"))
    scored = with_risk_scores(materialize(latest), target_pct)
    by_score = F.rank().over(Window.orderBy(F.col("composite_risk_score").desc_nulls_last()))
    return scored.select(
        "specialty", "period_date", "total_waiting", "gt52_weeks", "pct_within_18wk", "backlog_mom_pct",
        "score_rtt", "score_backlog", "score_52wk", "score_growth", "composite_risk_score", "risk_band",
        F.when(F.col("composite_risk_score").isNotNull(), by_score).cast("int").alias("risk_rank"), "long_wait_rank")
