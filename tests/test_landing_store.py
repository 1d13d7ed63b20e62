"""Incremental loads: replaced, rejected and replayed landings, forced reloads, movements between refreshes."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from waitwise.operators.calendar import forced_reload
from waitwise.plans import jobs
from waitwise.plans.risk_movers import risk_movers

HEADER = ("Period,Provider Org Code,Provider Org Name,Treatment Function Code,Treatment Function Name,"
          "RTT Part Description,Total Waiting,Gt18Weeks,Gt52Weeks")

# Made-up landings for the test: a release, its revision, an older copy that arrives last, a page saved by mistake.
LANDINGS = [(1, "RTT_2023_07_P1.csv", 1, 100), (2, "RTT_2023_07_P1.csv", 5, 200), (3, "RTT_2023_07_P1.csv", 3, 300),
            (4, "RTT_2022_07_P1.csv", 1, 10), (5, "RTT_2022_07_P1.csv", 2, 20), (6, "RTT_2023_08_P1.csv", 6, None)]


def _totals(df):
    return {r.source_file: r.total_waiting for r in df.collect()}


def _release(file_id, name, day, rows):
    """A made-up landing and its lines; ``rows`` are (provider, total)."""
    month = dt.date(int(name[4:8]), int(name[9:11]), 1).strftime("%B %Y")
    lines = [HEADER] + [f"{month},{code},Trust {code},100,Surgery,Incomplete Pathways,{total},{total // 4},{total // 50}" for code, total in rows]
    return (file_id, name, dt.datetime(2024, 1, day)), [(file_id, i, line) for i, line in enumerate(lines, 1)]


def test_risk_movers_end_at_the_scores_of_all_landings(spark, data_root):
    base = f"{data_root}/sf0.001"
    moved = risk_movers(spark, base, tempfile.mkdtemp(prefix="waitwise-movers-")).collect()
    want = {r.provider_code: (r.composite_risk_score, r.risk_band) for r in jobs.score_providers(spark, base).collect()}
    assert {r.provider_code: (r.new_score, r.new_band) for r in moved if r.new_on_track is not None} == want
    assert any(r.score_change for r in moved)
