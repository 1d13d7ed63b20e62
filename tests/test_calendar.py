"""Release calendar, lateness and revision diff on small made-up landings."""

from __future__ import annotations

import datetime as dt

from waitwise.operators import calendar
from waitwise.sources import releases
from waitwise.sources.tables import ReleaseTables

HEAD = ("Period,Provider Org Code,Provider Org Name,Treatment Function Code,Treatment Function Name,"
        "RTT Part Description,Total Waiting,Gt18Weeks,Gt52Weeks")


def _tables(spark, files, lines):
    return ReleaseTables(
        spark.createDataFrame(files, "file_id long, source_file string, landed_at timestamp"),
        spark.createDataFrame(lines, "file_id long, line_no int, line string"),
        spark.createDataFrame([], "predecessor_code string, successor_code string, effective_date date, "
                              "change_type string, recorded_at timestamp"))


# Made-up landings: a release landed on time and revised later, a late release,
# and an empty landing of a third month.
FILES = [
    (1, "RTT_2024_04_P9.csv", dt.datetime(2024, 6, 10, 9)),
    (2, "RTT_2024_04_P9.csv", dt.datetime(2024, 7, 2, 9)),
    (3, "RTT_2024_03_P9.csv", dt.datetime(2024, 6, 1, 0, 30)),
    (4, "RTT_2024_05_P9.csv", dt.datetime(2024, 7, 12, 9)),
]
LINES = [
    (1, 1, HEAD),
    (1, 2, "April 2024,R1,A,100,S,Incomplete Pathways,100,10,1"),
    (1, 3, "April 2024,R1,A,100,S,Incomplete Pathways,50,5,0"),
    (1, 4, "April 2024,R2,B,100,S,Incomplete Pathways,70,7,0"),
    (2, 1, HEAD),
    (2, 2, "April 2024,R1,A,100,S,Incomplete Pathways,160,15,1"),
    (2, 3, "April 2024,R3,C,,S,Incomplete Pathways,*,0,0"),
    (3, 1, HEAD),
    (3, 2, "March 2024,R1,A,100,S,Incomplete Pathways,140,14,1"),
]


def test_revision_diff(spark):
    got = {(r.provider_code, r.specialty_code): r for r in calendar.revision_diff(_tables(spark, FILES, LINES)).collect()}
    assert set(got) == {("R1", "100"), ("R2", "100"), ("R3", None)}
    r1 = got[("R1", "100")]
    assert (r1.change, r1.old_total, r1.new_total, r1.old_gt18, r1.new_gt18) == ("changed", 150, 160, 15, 15)
    assert (got[("R2", "100")].change, got[("R2", "100")].new_total) == ("removed", None)
    assert (got[("R3", None)].change, got[("R3", None)].new_total, got[("R3", None)].old_total) == ("added", 0, None)


def test_late_releases(spark):
    got = {r.source_file: r for r in calendar.late_releases(_tables(spark, FILES, LINES).files).collect()}
    assert (got["RTT_2024_04_P9.csv"].n_landings, got["RTT_2024_04_P9.csv"].revised,
            got["RTT_2024_04_P9.csv"].late) == (2, True, False)
    assert got["RTT_2024_03_P9.csv"].late is True      # first landed after 31 May
    assert got["RTT_2024_05_P9.csv"].late is False


def test_release_calendar(spark):
    tables = _tables(spark, FILES, LINES)
    cal = calendar.release_calendar(tables.files, releases.ingest_releases(tables))
    got = {r.release_month: r for r in cal.collect()}
    assert len(got) == 78
    assert min(got) == dt.date(2018, 1, 1) and max(got) == dt.date(2024, 6, 1)
    apr, may, feb = got[dt.date(2024, 4, 1)], got[dt.date(2024, 5, 1)], got[dt.date(2024, 2, 1)]
    assert (apr.landed, apr.loaded, apr.n_rows) == (True, True, 2)
    assert (may.landed, may.loaded, may.n_rows) == (True, False, 0)
    assert (feb.landed, feb.loaded, feb.n_rows) == (False, False, 0)
