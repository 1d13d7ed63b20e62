"""The published report views by name: rows and order."""

from __future__ import annotations

import datetime as dt

from waitwise.operators import transform
from waitwise.operators.transform import FACT_COLUMNS
from waitwise.plans.pipeline import REPORT_VIEWS, publish_report_views

RAW = ("source_file string, line_no int, period string, provider_code string, provider_name string, specialty_code string, "
       "specialty_name string, rtt_part string, total_waiting string, gt18_weeks string, gt52_weeks string, provider_parent_code string")

# Rows made up for the test: two providers and two specialties over three months. Waiting, over 18 weeks, over 52 weeks.
MONTHS = {
    "March 2024": {("R0A", "301"): (1000, 400, 10), ("R0A", "320"): (500, 100, 0), ("R0B", "301"): (200, 10, 0)},
    "April 2024": {("R0A", "301"): (1100, 550, 20), ("R0A", "320"): (400, 100, 0), ("R0B", "301"): (250, 10, 0)},
    "May 2024": {("R0A", "301"): (1200, 900, 60), ("R0A", "320"): (300, 150, 0), ("R0B", "301"): (500, 20, 0)},
}


def test_views_by_name(spark):
    rows = [("f", i, month, code, f"Hospital {code}", specialty, f"Specialty {specialty}", "Incomplete Pathways", *map(str, counts), None)
            for i, (month, code, specialty, counts) in enumerate((m, c, s, n) for m, cells in MONTHS.items() for (c, s), n in cells.items())]
    facts = transform.transform_releases(spark.createDataFrame(rows, RAW), spark.createDataFrame(
        [], "predecessor_code string, successor_code string, effective_date date, change_type string, recorded_at timestamp"), 0)
    assert facts.columns == FACT_COLUMNS
    scored = spark.createDataFrame([("R0A", 81.5, "HIGH"), ("R0B", 12.0, "LOW")],
                                   "provider_code string, composite_risk_score double, risk_band string")
    counts = {r.view_name: r.n_rows for r in publish_report_views(spark, facts, scored, cache_base=False).collect()}
    assert counts == dict(zip(REPORT_VIEWS, (3, 2, 2, 1, 3)))

    national = spark.table("v_national_rtt_trend").collect()
    assert [(r.period_date, r.total_waiting, r.pct_within_18wk) for r in national] == [
        (dt.date(2024, 5, 1), 2000, 46.5), (dt.date(2024, 4, 1), 1750, 62.29), (dt.date(2024, 3, 1), 1700, 70.0)]
    latest = spark.table("v_trust_rtt_latest").collect()
    assert [(r.trust_code, r.total_waiting, r.pct_within_18wk, r.performance_status, r.risk_band) for r in latest] == [
        ("R0A", 1500, 30.0, "BELOW TARGET", "HIGH"), ("R0B", 500, 96.0, "MEETS TARGET", "LOW")]
    risky = spark.table("v_high_risk_trusts").collect()
    assert [(r.trust_code, r.gap_to_target_pct, r.trust_size_band) for r in risky] == [("R0A", 62.0, "SMALL (<20k)")]
    specialties = spark.table("v_specialty_rtt").collect()
    assert [(r.specialty, r.total_waiting, r.pct_over_18wk, r.worst_rank) for r in specialties] == [
        ("Specialty 301", 1700, 54.12, 1), ("Specialty 320", 300, 50.0, 2)]
    progress = spark.table("v_recovery_progress").collect()
    assert [(r.period_date.month, r.waiting_mom_change, r.rtt_pct_mom_change) for r in progress] == [
        (5, 250, -15.79), (4, 50, -7.71), (3, None, None)]
