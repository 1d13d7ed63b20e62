"""Raw-row ingest against Python's csv module, and header/landing rules on small inputs."""

from __future__ import annotations

import csv
import datetime as dt

import duckdb
import pytest

from waitwise.sources import releases
from waitwise.sources.tables import ReleaseTables

NAME_TO_COLUMN = {
    "Period": "period", "Provider Org Code": "provider_code", "Provider Org Name": "provider_name",
    "Treatment Function Code": "specialty_code", "Treatment Function Name": "specialty_name",
    "RTT Part Description": "rtt_part", "Total Waiting": "total_waiting",
    "Gt18Weeks": "gt18_weeks", "Gt 18 Weeks": "gt18_weeks", ">=18 Weeks": "gt18_weeks",
    "Gt52Weeks": "gt52_weeks", "Gt 52 Weeks": "gt52_weeks", ">=52 Weeks": "gt52_weeks",
    "Provider Parent Org Code": "provider_parent_code",
}
COLUMNS = ["period", "provider_code", "provider_name", "specialty_code", "specialty_name", "rtt_part",
           "total_waiting", "gt18_weeks", "gt52_weeks", "provider_parent_code"]


def _expected_rows(base: str, used: dict[int, str]) -> list[tuple]:
    con = duckdb.connect()
    rows = con.execute(
        f"SELECT file_id, line_no, line FROM read_parquet('{base}/release_lines.parquet') ORDER BY 1, 2"
    ).fetchall()
    headers, out = {}, []
    for file_id, line_no, line in rows:
        if file_id not in used:
            continue
        if line.endswith("\r"):
            line = line[:-1]
        if line_no == 1:
            names = [n.strip() for n in line.lstrip("﻿").split(",")]
            headers[file_id] = {}
            for i, n in enumerate(names):
                col = NAME_TO_COLUMN.get(n)
                if col and col not in headers[file_id]:
                    headers[file_id][col] = i
            continue
        fields = next(csv.reader([line], quotechar='"', doublequote=True)) if line else []
        pos = headers[file_id]
        vals = []
        for c in COLUMNS:
            i = pos.get(c)
            v = fields[i] if i is not None and i < len(fields) else None
            vals.append(v if v != "" else None)
        out.append((used[file_id], line_no, *vals))
    return sorted(out, key=lambda r: (r[0], r[1]))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_ingest_matches_python_csv(spark, data_root, scale):
    base = f"{data_root}/{scale}"
    tables = ReleaseTables(spark.read.parquet(f"{base}/release_files.parquet"),
                           spark.read.parquet(f"{base}/release_lines.parquet"),
                           spark.read.parquet(f"{base}/org_successions.parquet"))
    used = {r.file_id: r.source_file for r in releases.used_landings(tables).select("file_id", "source_file").collect()}
    got = sorted((tuple(r) for r in releases.ingest_releases(tables).collect()), key=lambda r: (r[0], r[1]))
    want = _expected_rows(base, used)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert g == w


def _tables(spark, files, lines, successions=()):
    f = spark.createDataFrame(files, "file_id long, source_file string, landed_at timestamp")
    ln = spark.createDataFrame(lines, "file_id long, line_no int, line string")
    s = spark.createDataFrame(list(successions), "predecessor_code string, successor_code string, "
                              "effective_date date, change_type string, recorded_at timestamp")
    return ReleaseTables(f, ln, s)


# Made-up landings for the test: three header layouts, a BOM, padded names,
# an empty landing, a notes file, a revision and an error page.
HEAD1 = "﻿ Period , Provider Org Code,Provider Org Name,Treatment Function Code,Treatment Function Name," \
        "RTT Part Description,Total Waiting,Gt 18 Weeks,Gt 52 Weeks"
HEAD2 = "Provider Org Code,Provider Org Name,Period,RTT Part Description,Treatment Function Code," \
        "Treatment Function Name,>=18 Weeks,>=52 Weeks,Total Waiting"
HEAD3 = "Period,Provider Org Code,Provider Org Name,Treatment Function Code,Treatment Function Name," \
        "RTT Part Description,Total Waiting,Gt18Weeks,Gt52Weeks,Provider Parent Org Code\r"
T = dt.datetime(2024, 1, 1)


def test_landing_rules(spark):
    files = [(1, "RTT_2019_04_P1.csv", T), (2, "RTT_2021_04_P1.csv", T), (3, "RTT_2023_04_P1.csv", T),
             (4, "RTT_2023_05_P1.csv", T), (5, "notes_P1.csv", T),
             (6, "RTT_2023_04_P1.csv", T + dt.timedelta(days=3)), (7, "RTT_2023_06_P1.csv", T)]
    lines = [(1, 1, HEAD1), (1, 2, 'April 2019,R1,"Trust, ""A""",100,Surgery,Incomplete Pathways,10,2,1'),
             (2, 1, HEAD2), (2, 2, ",Trust B,April 2021,Admitted Pathways,110,Ortho,5,1,50"),
             (3, 1, HEAD3), (3, 2, "April 2023,R3,Old,100,S,Incomplete Pathways,1,0,0,P\r"),
             (5, 1, "Note,Detail"),
             (6, 1, HEAD3), (6, 2, "April 2023,R3,New,100,S,Incomplete Pathways,2,0,0,\r"),
             (7, 1, "<!DOCTYPE html>")]
    tables = _tables(spark, files, lines)
    status = {r.file_id: r.reason for r in releases.landing_status(tables).collect()}
    assert status == {1: None, 2: None, 3: "superseded", 4: "empty", 5: "not a release name",
                      6: None, 7: "bad header"}
    heads = {r.file_id: r for r in releases.validate_headers(tables).collect()}
    assert heads[1].layout == 1 and heads[1].has_bom and heads[1].header_names[0] == "Period"
    assert heads[2].layout == 2 and heads[6].layout == 3
    assert heads[6].extra_columns == ["Provider Parent Org Code"]
    assert heads[4].header_names == [] and heads[4].layout is None and not heads[4].accepted
    assert heads[7].missing_columns == sorted(heads[7].missing_columns) and len(heads[7].missing_columns) == 9
    raw = {r.source_file: r for r in releases.ingest_releases(tables).collect()}
    assert raw["RTT_2019_04_P1.csv"].provider_name == 'Trust, "A"'
    assert raw["RTT_2019_04_P1.csv"].gt18_weeks == "2"
    b = raw["RTT_2021_04_P1.csv"]
    assert b.provider_code is None and b.provider_name == "Trust B" and b.specialty_code == "110"
    assert b.total_waiting == "50" and b.gt18_weeks == "5" and b.provider_parent_code is None
    new = raw["RTT_2023_04_P1.csv"]
    assert new.provider_name == "New" and new.provider_parent_code is None and new.total_waiting == "2"
