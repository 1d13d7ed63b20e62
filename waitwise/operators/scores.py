"""Provider features: backlog growth, latest snapshot, risk scores, trajectories.

Risk score (0-100) per provider = gap to the 92% target (up to 40) +
percentile of backlog size (30) + percentile of 52-week waits (20) +
percentile of backlog growth floored at 0 (10). Trajectory = months to reach
the target at the provider's recent rate of improvement.

Windows here are partitioned by provider (and treatment function) and ordered
by month, so each window group is one provider's time series, never a whole
table; a series with very many rows is cut into slices. Per-provider "last value" picks use ``max_by`` aggregates, which
combine map-side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waitwise.functions.exact import round_ratio_half_even, share_pct
from waitwise.operators.ranks import with_percentile_scores
from waitwise.session import materialize
from waitwise.sources.tables import broadcast_if_bounded

TARGET_PCT = 92.0
BAND_EDGES = (40.0, 70.0)
# Risk weights: target gap, backlog size, 52-week waits, growth.
WEIGHTS = (40, 30, 20, 10)
NEVER_MONTHS = 999.0
DEADLINE_MONTHS = 14
FLAT_RATE = 1e-9


SERIES = ("provider_code", "specialty_code")
SEQUENCE = ("period_date", "rtt_part", "source_file", "line_no")
# Rows of one series that a single task sorts.
SERIES_ROWS = 1_000_000


def _growth(previous: Column) -> Column:
    return F.when(previous != 0, (F.col("total_waiting") / previous - F.lit(1.0)) * F.lit(100.0))


def _growth_in_slices(facts: DataFrame) -> DataFrame:
    """Backlog growth of long series: sorted rows are cut into slices, and each takes over the last row of the slice before."""
    n_slices = int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    sliced = materialize(facts.repartitionByRange(max(n_slices, 2), *SERIES, *SEQUENCE).withColumn("_slice", F.spark_partition_id()))
    last = sliced.groupBy("_slice").agg(F.max(F.struct(*SERIES, *SEQUENCE, "total_waiting")).alias("_last"))
    # One row per slice.
    carried = last.select("_slice", F.lag("_last").over(Window.orderBy("_slice")).alias("_carried"))
    within = Window.partitionBy("_slice", *SERIES).orderBy(*SEQUENCE)
    rows = (sliced.withColumn("_first", F.row_number().over(within) == 1).withColumn("_previous", F.lag("total_waiting").over(within))
            .join(F.broadcast(carried), "_slice"))
    goes_on = F.col("_carried").isNotNull()
    for key in SERIES:
        goes_on = goes_on & F.col(key).eqNullSafe(F.col(f"_carried.{key}"))
    previous = F.when(F.col("_first"), F.when(goes_on, F.col("_carried.total_waiting"))).otherwise(F.col("_previous"))
    return rows.select(*facts.columns, _growth(previous).alias("backlog_mom_pct"))


def backlog_growth(facts: DataFrame, series_rows: int = SERIES_ROWS) -> DataFrame:
    """Month-on-month growth of each provider and treatment function's list.

    Rows of all RTT parts share one sequence per (provider_code,
    specialty_code), ordered by period_date, rtt_part, source_file, line_no.
    ``backlog_mom_pct = (total / previous total - 1) * 100``, unrounded; null
    on the first row (or a zero previous total).

    Reads ``facts`` several times. Series of more than ``series_rows`` rows are
    spread over several tasks.
    """
    def growth_in_series(rows: DataFrame) -> DataFrame:
        return rows.withColumn("backlog_mom_pct", _growth(
            F.lag("total_waiting").over(Window.partitionBy(*SERIES).orderBy(*SEQUENCE))))

    long = facts.groupBy(*SERIES).count().where(F.col("count") > series_rows).select(*[F.col(key).alias(f"_{key}") for key in SERIES])
    n_long = long.count()
    if not n_long:
        return growth_in_series(facts)
    long = broadcast_if_bounded(long, n_long)
    same = F.lit(True)
    for key in SERIES:
        same = same & facts[key].eqNullSafe(long[f"_{key}"])
    return growth_in_series(facts.join(long, same, "left_anti")).unionByName(_growth_in_slices(facts.join(long, same, "left_semi")))


def _last_non_null(col: str, order: Column) -> Column:
    return F.max_by(F.col(col), F.when(F.col(col).isNotNull(), order)).alias(col)


# Fact columns that scoring a provider reads.
SCORING_COLUMNS = ("source_file", "line_no", "provider_code", "specialty_code", "rtt_part", "period_date",
                   "total_waiting", "gt52_weeks", "pct_within_18wk")
SNAPSHOT_COLUMNS = ("period_date", "specialty_code", "rtt_part", "total_waiting", "gt52_weeks",
                    "pct_within_18wk", "backlog_mom_pct")


def latest_snapshot(growth: DataFrame) -> DataFrame:
    """Per provider, the last non-null value of each measure, column by column.

    Order: period_date, specialty_code, rtt_part, source_file, line_no (nulls
    first). One output row can mix values of different input rows.
    """
    order = F.struct("period_date", "specialty_code", "rtt_part", "source_file", "line_no")
    return growth.groupBy("provider_code").agg(*[_last_non_null(c, order) for c in SNAPSHOT_COLUMNS])


def risk_band(score: Column) -> Column:
    """LOW up to the first edge, MEDIUM up to the second, HIGH above; null without a score."""
    low, medium = BAND_EDGES
    return F.when(score <= low, "LOW").when(score <= medium, "MEDIUM").when(score.isNotNull(), "HIGH")


def with_risk_scores(snap: DataFrame, target_pct: float = TARGET_PCT) -> DataFrame:
    """Add the four score parts, composite_risk_score and risk_band.

    ``snap`` has one row per provider with total_waiting, gt52_weeks,
    pct_within_18wk and backlog_mom_pct. Percentile parts are exact average
    ranks over the non-null values; the composite is the exact sum rounded
    to 2 decimals with halves to even, kept within 0 to 100.
    """
    w_gap, w_size, w_long, w_growth = WEIGHTS
    pct = F.col("pct_within_18wk")
    score_rtt = F.when(pct.isNotNull(), F.least(
        F.greatest(F.lit(target_pct) - pct, F.lit(0.0)) / F.lit(target_pct) * F.lit(float(w_gap)),
        F.lit(float(w_gap))))
    df = (snap.withColumn("score_rtt", score_rtt)
          # greatest() skips nulls; a missing growth value must stay missing.
          .withColumn("_growth_floor", F.when(F.col("backlog_mom_pct").isNotNull(),
                                              F.greatest(F.col("backlog_mom_pct"), F.lit(0.0)))))
    df = with_percentile_scores(df, {"score_backlog": ("total_waiting", w_size), "score_52wk": ("gt52_weeks", w_long),
                                     "score_growth": ("_growth_floor", w_growth)})

    # Exact composite in hundredths. score_rtt * 100 = min(max(T - P, 0) * w / T, 100 w)
    # with P the share in hundredths and T the target in hundredths.
    t = int(round(target_pct * 100))
    p_h = F.round(pct * 100).cast("long")
    rtt_num = F.least(F.greatest(F.lit(t) - p_h, F.lit(0)) * (w_gap * 100), F.lit(w_gap * 100 * t))
    rest_h = sum(F.round(F.col(c) * 100).cast("long") for c in ("score_backlog", "score_52wk", "score_growth"))
    comp_h = round_ratio_half_even(rtt_num + rest_h * t, F.lit(t))
    composite = F.when(
        pct.isNotNull() & F.col("score_backlog").isNotNull() & F.col("score_52wk").isNotNull()
        & F.col("score_growth").isNotNull(),
        F.least(F.greatest(comp_h, F.lit(0)), F.lit(10000)) / F.lit(100.0))
    return (df.withColumn("composite_risk_score", composite)
            .withColumn("risk_band", risk_band(F.col("composite_risk_score")))
            .drop("_growth_floor"))


RISK_COLUMNS = ["provider_code", "period_date", "total_waiting", "gt52_weeks", "pct_within_18wk",
                "backlog_mom_pct", "score_rtt", "score_backlog", "score_52wk", "score_growth",
                "composite_risk_score", "risk_band"]


def risk_scores(facts: DataFrame, target_pct: float = TARGET_PCT) -> DataFrame:
    """Composite risk score and band per provider from its latest snapshot."""
    snap = materialize(latest_snapshot(backlog_growth(facts)))
    return with_risk_scores(snap, target_pct).select(*RISK_COLUMNS)


def provider_month_totals(rows: DataFrame) -> DataFrame:
    """Per provider and month: sums of total, 52-week and within-18-week counts."""
    return rows.groupBy("provider_code", "period_date").agg(
        F.sum("total_waiting").alias("total_waiting"),
        F.sum("gt52_weeks").alias("gt52_weeks"),
        F.sum("within_18_weeks").alias("within_18_weeks"))


def rollup_risk_scores(rows: DataFrame, target_pct: float = TARGET_PCT) -> DataFrame:
    """Risk scores on whole-provider totals of each provider's latest month.

    ``rows`` has provider_code, period_date, total_waiting, gt52_weeks and
    within_18_weeks (fact rows or merger-adjusted rows).
    """
    monthly = provider_month_totals(rows)
    seq = Window.partitionBy("provider_code").orderBy("period_date")
    prev = F.lag("total_waiting").over(seq)
    monthly = (monthly
               .withColumn("backlog_mom_pct",
                           F.when(prev != 0, (F.col("total_waiting") / prev - F.lit(1.0)) * F.lit(100.0)))
               .withColumn("pct_within_18wk", share_pct(F.col("within_18_weeks"), F.col("total_waiting"), "even")))
    latest = monthly.groupBy("provider_code").agg(
        F.max_by(F.struct("period_date", "total_waiting", "gt52_weeks", "pct_within_18wk", "backlog_mom_pct"),
                 F.col("period_date")).alias("_l"))
    snap = materialize(latest.select("provider_code", "_l.*"))
    return with_risk_scores(snap, target_pct).select(*RISK_COLUMNS)


def improvement_rate(facts: DataFrame) -> DataFrame:
    """Per provider and month: mean share within 18 weeks and its recent improvement.

    monthly_pct is the unweighted mean of the rows' non-null shares. The
    improvement rate is the mean of the last three month-to-month differences
    (rows, not calendar months), which telescopes to
    ``(m[t] - m[t-3]) / 3``; it is computed from exact sums of hundredths.
    """
    return _improvement_parts(facts).select("provider_code", "period_date", "monthly_pct", "improvement_rate")


def _improvement_parts(facts: DataFrame) -> DataFrame:
    monthly = facts.groupBy("provider_code", "period_date").agg(
        F.sum(F.round(F.col("pct_within_18wk") * 100).cast("long")).alias("_s"),
        F.count("pct_within_18wk").alias("_c"))
    seq = Window.partitionBy("provider_code").orderBy("period_date")
    m = monthly.withColumn("monthly_pct", F.when(F.col("_c") > 0, F.col("_s") / (F.col("_c") * F.lit(100.0))))
    have = [F.lag(F.col("_c"), k).over(seq) for k in (1, 2)]
    s3, c3 = F.lag("_s", 3).over(seq), F.lag("_c", 3).over(seq)
    all_four = (F.col("_c") > 0) & (have[0] > 0) & (have[1] > 0) & (c3 > 0)
    # rate = (s/c - s3/c3) / 300 = (s * c3 - s3 * c) / (300 * c * c3)
    num = F.col("_s").cast("double") * c3 - s3.cast("double") * F.col("_c")
    den = F.col("_c").cast("double") * c3 * 300.0
    return (m.withColumn("_rate_num", F.when(all_four, F.col("_s") * c3 - s3 * F.col("_c")))
            .withColumn("_rate_den", F.when(all_four, F.col("_c") * c3 * 300))
            .withColumn("improvement_rate", F.when(all_four, num / den)))


TRAJECTORY_COLUMNS = ["provider_code", "period_date", "pct_within_18wk", "improvement_rate",
                      "gap_to_target", "months_to_92pct", "on_track_by_mar_2025"]


def recovery_trajectory(facts: DataFrame, target_pct: float = TARGET_PCT,
                        deadline_months: int = DEADLINE_MONTHS) -> DataFrame:
    """Months each provider needs to reach the target at its recent rate.

    Uses the last non-null monthly share and improvement rate. When the rate
    is not above ``1e-9`` the answer is 999 (never); the month count is the
    exact ratio gap / rate rounded half to even. On track: at most
    ``deadline_months``.
    """
    parts = _improvement_parts(facts)
    last = parts.groupBy("provider_code").agg(
        F.max("period_date").alias("period_date"),
        F.max_by(F.struct("_s", "_c", "monthly_pct"),
                 F.when(F.col("monthly_pct").isNotNull(), F.col("period_date"))).alias("_p"),
        F.max_by(F.struct("_rate_num", "_rate_den", "improvement_rate"),
                 F.when(F.col("improvement_rate").isNotNull(), F.col("period_date"))).alias("_r"))
    t = int(round(target_pct * 100))
    s, c = F.col("_p._s"), F.col("_p._c")
    gap_num = F.greatest(F.lit(t) * c - s, F.lit(0))          # gap = gap_num / (100 c)
    gap = F.when(F.col("_p.monthly_pct").isNotNull(), gap_num / (c * F.lit(100.0)))
    rate = F.col("_r.improvement_rate")
    # gap / rate = gap_num * den / (100 c * num)
    months_exact = round_ratio_half_even(gap_num.cast("decimal(38,0)") * F.col("_r._rate_den"),
                                         c.cast("decimal(38,0)") * 100 * F.col("_r._rate_num"))
    months = (F.when(rate.isNull() | (rate <= F.lit(FLAT_RATE)), F.lit(NEVER_MONTHS))
              .when(gap.isNotNull(), months_exact.cast("double")))
    return last.select(
        "provider_code", "period_date",
        F.col("_p.monthly_pct").alias("pct_within_18wk"),
        rate.alias("improvement_rate"),
        gap.alias("gap_to_target"),
        months.alias("months_to_92pct"),
    ).withColumn("on_track_by_mar_2025",
                 F.coalesce(F.col("months_to_92pct") <= F.lit(deadline_months), F.lit(False)))


def provider_states(facts: DataFrame, target_pct: float = TARGET_PCT) -> DataFrame:
    """What scoring needs to know of each provider: its latest snapshot and its way to the target.

    A provider's row depends on its own facts only.
    """
    traj = recovery_trajectory(facts, target_pct).select("provider_code", "months_to_92pct", "on_track_by_mar_2025")
    return latest_snapshot(backlog_growth(facts)).join(traj, "provider_code", "left")


def score_states(states: DataFrame, target_pct: float = TARGET_PCT) -> DataFrame:
    """The provider scores table from ``provider_states`` rows, which are read several times."""
    return with_risk_scores(states, target_pct).select(*RISK_COLUMNS, "months_to_92pct", "on_track_by_mar_2025")


def score_providers(facts: DataFrame, target_pct: float = TARGET_PCT) -> DataFrame:
    """One risk and recovery row per provider (the provider scores table)."""
    return score_states(materialize(provider_states(facts, target_pct)), target_pct)
