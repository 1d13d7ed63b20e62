"""Sketch-based dashboard figures stay within their error bounds of the exact answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from waitwise.operators import approx, reports, transform
from waitwise.sources import releases
from waitwise.sources.tables import read_release_tables, row_count


def _facts(spark, base):
    t = read_release_tables(spark, base)
    return transform.transform_releases(releases.ingest_releases(t), t.successions, row_count(t.successions))


def _q(values: list[float], q: float) -> float:
    """Smallest v with at least q * |V| values <= v (q = 0 gives the minimum)."""
    need = q * len(values)
    for i, v in enumerate(values):
        if i + 1 >= need:
            return v
    return values[-1]


def test_quantiles_within_one_percent_rank(spark, data_root):
    facts = _facts(spark, f"{data_root}/sf0.01").cache()
    trend = reports.provider_trend(facts)
    exact = {}
    for r in trend.where(F.col("pct_within_18wk").isNotNull()).groupBy("period_date").agg(
            F.sort_array(F.collect_list("pct_within_18wk")).alias("v")).collect():
        exact[r.period_date] = r.v
    got = approx.provider_performance_quantiles(trend).collect()
    assert {r.period_date for r in got} == set(exact)
    for r in got:
        values = exact[r.period_date]
        assert r.n_providers == len(values)
        assert r.p10 <= r.p50 <= r.p90
        for q, est in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            lo, hi = _q(values, max(q - 0.01, 0.0)), _q(values, min(q + 0.01, 1.0))
            assert est in values and lo <= est <= hi


def test_distinct_estimates_within_ten_percent(spark, data_root):
    facts = _facts(spark, f"{data_root}/sf0.01").cache()
    exact = {r.period_date: (r.p, r.s) for r in facts.groupBy("period_date").agg(
        F.count_distinct("provider_code").alias("p"),
        F.count_distinct(F.struct("provider_code", "specialty_code")).alias("s")).collect()}
    for r in approx.approx_active_providers(facts).collect():
        p, s = exact[r.period_date]
        assert abs(r.est_providers - p) <= math.ceil(0.1 * p) and r.est_providers >= 1
        assert abs(r.est_series - s) <= math.ceil(0.1 * s) and r.est_series >= 1
