"""Exact values of the cleaning, metric, scoring and trajectory operators on small inputs."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from waitwise.functions.text import count_value, period_to_date
from waitwise.operators import scores, transform
from waitwise.operators.ranks import with_percentile_score

D = dt.date

# Release rows made up for the test: two hospitals over two months, the second month of one suppressed.
RAW = [
    ("March 2022", "R0A", "Northgate", "301", "Gastroenterology", "640", "160", "16"),
    ("April 2022", "R0A", "Northgate", "301", "Gastroenterology", "800", "120", "4"),
    ("March 2022", "R0B", "Southgate", "320", "Cardiology", "250", "100", "30"),
    ("April 2022", "R0B", "Southgate", "320", "Cardiology", "*", "*", "*"),
]
RAW_SCHEMA = ("period string, provider_code string, provider_name string, specialty_code string, "
              "specialty_name string, total_waiting string, gt18_weeks string, gt52_weeks string")


def _typed(spark):
    raw = (spark.createDataFrame(RAW, RAW_SCHEMA)
           .withColumn("source_file", F.lit("RTT_2023_04.csv"))
           .withColumn("line_no", F.monotonically_increasing_id())
           .withColumn("rtt_part", F.lit("Admitted")))
    df = transform.with_period(raw)
    df = transform.with_clean_counts(df)
    return transform.with_wait_metrics(df)


def test_wait_metrics_and_growth(spark):
    rows = {(r.provider_code, r.period_date): r
            for r in scores.backlog_growth(_typed(spark)).collect()}
    a1, a2 = rows[("R0A", D(2022, 3, 1))], rows[("R0A", D(2022, 4, 1))]
    b1, b2 = rows[("R0B", D(2022, 3, 1))], rows[("R0B", D(2022, 4, 1))]
    assert (a1.within_18_weeks, a1.pct_within_18wk, a1.pct_over_52wk, a1.backlog_mom_pct) == (480, 75.0, 2.5, None)
    assert (a2.within_18_weeks, a2.pct_within_18wk, a2.pct_over_52wk, a2.backlog_mom_pct) == (680, 85.0, 0.5, 25.0)
    assert (b1.pct_within_18wk, b1.pct_over_52wk) == (60.0, 12.0)
    assert (b2.total_waiting, b2.pct_within_18wk, b2.pct_over_52wk, b2.backlog_mom_pct) == (0, None, None, -100.0)
    assert not any(r.meets_92_standard for r in rows.values())


def test_growth_of_long_series_equals_that_of_short_ones(spark):
    draw = random.Random(2)
    series = [("R1", "100")] * 200 + [(None, "100")] * 80 + [("R1", None)] * 60 + [("R2", str(i)) for i in range(60)] * 2
    rows = [(*s, D(2023, draw.randint(1, 12), 1), draw.choice(["a", "b", None]), f"f{draw.randint(1, 3)}", i, draw.randint(0, 9), "kept")
            for i, s in enumerate(series)]
    facts = spark.createDataFrame(rows, "provider_code string, specialty_code string, period_date date, rtt_part string, "
                                  "source_file string, line_no int, total_waiting long, _note string")
    want, previous = [], {}
    for row in sorted(rows, key=lambda r: (r[2], r[3] is not None, r[3] or "", r[4], r[5])):
        before = previous.get(row[:2])
        want.append((row[5], (row[6] / before - 1) * 100 if before else None))
        previous[row[:2]] = row[6]
    for limit in (50, 1000):
        grown = scores.backlog_growth(facts, series_rows=limit)
        assert grown.columns == [*facts.columns, "backlog_mom_pct"]
        assert sorted((r.line_no, r.backlog_mom_pct) for r in grown.collect()) == sorted(want)


def _scores(df):
    snap = scores.latest_snapshot(scores.backlog_growth(df))
    return {r.provider_code: r for r in scores.with_risk_scores(snap).collect()}


def test_risk_scores_unfiltered(spark):
    s = _scores(_typed(spark))
    a, b = s["R0A"], s["R0B"]
    assert (a.score_rtt, b.score_rtt) == (pytest.approx(7 / 92 * 40), pytest.approx(32 / 92 * 40))
    assert (a.score_backlog, a.score_52wk, a.score_growth) == (30.0, 20.0, 10.0)
    assert (b.score_backlog, b.score_52wk, b.score_growth) == (15.0, 10.0, 5.0)
    assert (a.composite_risk_score, a.risk_band) == (63.04, "MEDIUM")
    assert (b.composite_risk_score, b.risk_band) == (43.91, "MEDIUM")


def test_risk_scores_after_row_filters(spark):
    s = _scores(transform.keep_provider_rows(_typed(spark)))
    assert (s["R0A"].score_52wk, s["R0A"].composite_risk_score, s["R0A"].risk_band) == (10.0, 53.04, "MEDIUM")
    assert (s["R0B"].score_52wk, s["R0B"].score_growth, s["R0B"].composite_risk_score, s["R0B"].risk_band) == (
        20.0, None, None, None)


def test_risk_ordering_and_average_ties(spark):
    rows = []
    for code, pct, gt18, gt52 in (("T_LOW", 40.0, 6000, 1200), ("T_HIGH", 85.0, 1500, 300)):
        for m in (1, 2, 3):
            rows.append((code, "100", D(2023, m, 1), 10000, gt18, gt52, pct, 1.0))
    snap = spark.createDataFrame(rows, "provider_code string, specialty_code string, period_date date, "
                                 "total_waiting long, gt18_weeks long, gt52_weeks long, "
                                 "pct_within_18wk double, backlog_mom_pct double")
    s = {r.provider_code: r for r in scores.with_risk_scores(
        snap.where(F.month("period_date") == 3)).collect()}
    assert (s["T_LOW"].score_backlog, s["T_LOW"].score_growth) == (22.5, 7.5)
    assert (s["T_LOW"].composite_risk_score, s["T_LOW"].risk_band) == (72.61, "HIGH")
    assert (s["T_HIGH"].composite_risk_score, s["T_HIGH"].risk_band) == (43.04, "MEDIUM")


def test_percentile_average_ties(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate([10.0, 20.0, 20.0, 30.0, None])], "id int, x double")
    got = {r.id: r.s for r in with_percentile_score(df, "x", 100, "s").collect()}
    assert got == {0: 25.0, 1: 62.5, 2: 62.5, 3: 100.0, 4: None}


@pytest.mark.parametrize("score,band", [(0.0, "LOW"), (40.0, "LOW"), (40.01, "MEDIUM"), (70.0, "MEDIUM"),
                                        (70.01, "HIGH"), (100.0, "HIGH")])
def test_band_edges(spark, score, band):
    df = spark.createDataFrame([(score,)], "composite_risk_score double")
    assert df.select(scores.risk_band(F.col("composite_risk_score"))).first()[0] == band


TRAJECTORIES = [
    ([80, 82, 84, 86], 2.0, 6.0, 3.0, True),
    ([81, 83, 85, 87], 2.0, 5.0, 2.0, True),
    ([75, 76, 77, 78], 1.0, 14.0, 14.0, True),
    ([74, 75, 76, 77], 1.0, 15.0, 15.0, False),
    ([80, 82, 84], None, 8.0, 999.0, False),
    ([95, 95, 95, 95], 0.0, 0.0, 999.0, False),
]


def test_recovery_trajectory(spark):
    rows = []
    for i, (pcts, *_rest) in enumerate(TRAJECTORIES):
        rows += [(f"P{i}", D(2023, m + 1, 1), float(p)) for m, p in enumerate(pcts)]
    df = spark.createDataFrame(rows, "provider_code string, period_date date, pct_within_18wk double")
    got = {r.provider_code: r for r in scores.recovery_trajectory(df).collect()}
    for i, (_p, rate, gap, months, on_track) in enumerate(TRAJECTORIES):
        r = got[f"P{i}"]
        assert r.improvement_rate == (pytest.approx(rate) if rate is not None else None)
        assert (r.gap_to_target, r.months_to_92pct, r.on_track_by_mar_2025) == (gap, months, on_track)


def test_count_cells_and_periods(spark):
    cells = ["*", "1*", " 7 ", "12.9", "1e3", "1,234", "-3", "", None, "-", "12.0"]
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    got = [r.v for r in df.select(count_value(F.col("c")).alias("v")).collect()]
    assert got == [0, 10, 7, 12, 1000, 0, -3, 0, 0, 0, 12]
    texts = ["April 2023", "apr 2023", " APRIL 2023 ", "1/4/2023", "01/04/2023", "2023-04-01", "2023-04",
             "1 April 2023", "1 Apr 2023", "2023-4", "2023-4-1", "TBC", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "p string")
    got = [r.d for r in df.select(period_to_date(F.col("p")).alias("d")).collect()]
    assert got == [D(2023, 4, 1)] * 8 + [None] * 6


def test_zero_total_gives_null_share(spark):
    df = spark.createDataFrame([(0, 0, 0), (100, 20, 5)], "total_waiting long, gt18_weeks long, gt52_weeks long")
    got = [(r.pct_within_18wk, r.pct_over_52wk) for r in transform.with_wait_metrics(df).collect()]
    assert got == [(None, None), (80.0, 5.0)]
