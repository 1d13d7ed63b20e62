"""Succession chains, merger flags and merger-adjusted series on a small made-up register."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from waitwise.operators import mergers
from waitwise.session import materialize

T = dt.datetime(2024, 1, 1)
D = dt.date(2021, 4, 1)
SCHEMA = "predecessor_code string, successor_code string, effective_date date, change_type string, recorded_at timestamp"


def test_chains_closures_and_cycles(spark):
    register = [
        ("A", "B", D, "merger", T), ("B", "C", D, "merger", T), ("C", None, D, "closure", T),   # A->B->C closed
        ("X", "Y", D, "merger", T),                                                            # Y has no link
        ("P", "Q", D, "merger", T), ("Q", "P", D, "merger", T),                                # a cycle
        ("R", "S", D, "merger", T), ("R", "S", D, "merger", T),                                # recorded twice
        ("M", "N1", dt.date(2020, 1, 1), "merger", T), ("M", "N2", dt.date(2022, 1, 1), "acquisition", T),
    ]
    succ = spark.createDataFrame(register, SCHEMA)
    got = {r.predecessor_code: (r.final_code, r.hops, r.ends_in_closure, r.cyclic)
           for r in mergers.resolve_successor_chains(succ, 100).collect()}
    assert got["A"] == ("C", 2, True, False)
    assert got["B"] == ("C", 1, True, False)
    assert got["C"] == ("C", 0, True, False)
    assert got["X"] == ("Y", 1, False, False)
    assert got["P"] == (None, 2, False, True) and got["Q"] == (None, 2, False, True)
    assert got["R"] == ("S", 1, False, False)
    assert got["M"] == ("N2", 1, False, False)
    assert len(got) == 8


def test_merger_adjusted_series_conserves_totals(spark):
    rows = [("RQW", "RNJ", "100", "Incomplete", dt.date(2021, 3, 1), 10, 2, 1, 8),
            ("RNJ", None, "100", "Incomplete", dt.date(2021, 3, 1), 20, 5, 0, 15),
            ("RNJ", None, None, "Incomplete", dt.date(2021, 4, 1), 31, 6, 1, 25)]
    facts = spark.createDataFrame(rows, "provider_code string, successor_org_code string, specialty_code string, "
                                  "rtt_part string, period_date date, total_waiting long, gt18_weeks long, "
                                  "gt52_weeks long, within_18_weeks long")
    adj = mergers.merger_adjusted_series(facts)
    got = {(r.provider_code, r.period_date): r for r in adj.collect()}
    march = got[("RNJ", dt.date(2021, 3, 1))]
    assert (march.total_waiting, march.within_18_weeks, march.n_source_codes, march.pct_within_18wk) == (30, 23, 2, 76.67)
    sums = adj.agg(*[F.sum(c) for c in ("total_waiting", "gt18_weeks", "gt52_weeks", "within_18_weeks")]).first()
    assert tuple(sums) == (61, 13, 2, 48)
    growth = {r.period_date: r.backlog_mom_pct for r in mergers.adjusted_backlog_growth(adj).collect()}
    assert growth[dt.date(2021, 3, 1)] is None


def test_long_chains_and_cycles(spark, monkeypatch):
    # Made-up codes: a chain of 1,000 links, one that ends in a closure, and cycles of one, two and seven codes with walks into them.
    links = {f"A{i:04d}": f"A{i + 1:04d}" for i in range(1000)}
    links |= {"B1": "B2", "B2": "B3", "B3": None, "C1": "C1", "C2": "C1", "D1": "D2", "D2": "D1"}
    links |= {f"E{i}": f"E{(i + 1) % 7}" for i in range(7)} | {"F0": "E3"} | {f"F{i + 1}": f"F{i}" for i in range(20)}

    def walk(code):
        seen, hops = {code}, 0
        while links.get(code) is not None:
            code, hops = links[code], hops + 1
            if code in seen:
                return None, hops, False, True
            seen.add(code)
        return code, hops, code in links, False

    rounds = []
    monkeypatch.setattr(mergers, "materialize", lambda df: rounds.append(1) or materialize(df))
    register = spark.createDataFrame([(a, b, dt.date(2020, 1, 1), "merger", dt.datetime(2020, 1, 1)) for a, b in links.items()], SCHEMA)
    got = {r.predecessor_code: tuple(r)[1:] for r in mergers.resolve_successor_chains(register, len(links)).collect()}
    assert got == {code: walk(code) for code in links}
    assert len(rounds) < 50
