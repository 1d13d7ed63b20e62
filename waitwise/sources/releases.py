"""Monthly release files as landed: header layouts, acceptance and raw rows.

A landing folder receives ``RTT_<yyyy>_<MM>_<publisher>.csv`` files, some
more than once (revisions), some empty or not releases at all. Their text
lines sit in ``release_lines``; line 1 is the header, whose column names and
order drifted over the years. This module decides, per landing, which header
layout it has and whether it is used, and turns the data lines of the used
landings into raw text rows with columns matched **by header name**.

Only one row per landing ever leaves the line table for the landing-level
logic; data lines are parsed where they are read and joined to the (size
checked, broadcast) landing table, so no line is shuffled for ingest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waitwise.functions.staging import with_staged
from waitwise.session import spread
from waitwise.functions.text import strip_ws
from waitwise.sources.tables import ReleaseTables, broadcast_if_bounded, row_count

# The nine column names of the current header layout, in their canonical order.
CANONICAL_COLUMNS = (
    "Period",
    "Provider Org Code",
    "Provider Org Name",
    "Treatment Function Code",
    "Treatment Function Name",
    "RTT Part Description",
    "Total Waiting",
    "Gt18Weeks",
    "Gt52Weeks",
)

# Older spellings of the two wait columns: layout 1 (to March 2020) and
# layout 2 (April 2020 to March 2022), read as the current names.
WAIT_ALIASES = {
    "Gt 18 Weeks": "Gt18Weeks",
    "Gt 52 Weeks": "Gt52Weeks",
    ">=18 Weeks": "Gt18Weeks",
    ">=52 Weeks": "Gt52Weeks",
}

# Optional column appended from April 2023.
PARENT_COLUMN = "Provider Parent Org Code"

# Raw row columns and the header name each is read from.
RAW_FIELDS = (
    ("period", "Period"),
    ("provider_code", "Provider Org Code"),
    ("provider_name", "Provider Org Name"),
    ("specialty_code", "Treatment Function Code"),
    ("specialty_name", "Treatment Function Name"),
    ("rtt_part", "RTT Part Description"),
    ("total_waiting", "Total Waiting"),
    ("gt18_weeks", "Gt18Weeks"),
    ("gt52_weeks", "Gt52Weeks"),
    ("provider_parent_code", PARENT_COLUMN),
)
RAW_COLUMNS = ["source_file", "line_no"] + [name for name, _ in RAW_FIELDS]

# A release file name: the glob RTT_*.csv over the whole name, case-sensitive.
RELEASE_NAME_PATTERN = r"(?s)^RTT_.*\.csv$"
# A dated release name RTT_<yyyy>_<MM>_<publisher>.csv.
DATED_NAME_PATTERN = r"(?s)^RTT_([0-9]{4})_([0-9]{2})_(.*)\.csv$"

# One CSV field and the comma that ends it (or the end of the line): an
# optional double-quoted part ("" inside it is a quote, commas are data)
# followed by any text up to the next comma. Every match but the last
# consumes a comma, so no field is ever skipped; a line without a trailing
# comma yields one extra empty match at its end, past the header's last column.
_FIELD_PATTERN = r'((?:"[^"]*(?:""[^"]*)*")?[^,]*)(?:,|$)'
# A field that starts with a quoted part: group 1 is its inside, group 2 any
# text after the closing quote (kept as it is, as CSV readers do).
_QUOTED_FIELD = r'(?s)^"([^"]*(?:""[^"]*)*)"(.*)$'


def is_release_name(name: Column) -> Column:
    return F.coalesce(name.rlike(RELEASE_NAME_PATTERN), F.lit(False))


def release_month_of(name: Column) -> Column:
    """First day of the month in a dated release name, else null."""
    y = F.regexp_extract(name, DATED_NAME_PATTERN, 1)
    m = F.regexp_extract(name, DATED_NAME_PATTERN, 2)
    return F.when(name.rlike(DATED_NAME_PATTERN),
                  F.try_to_date(F.concat_ws("-", y, m, F.lit("01")), "yyyy-MM-dd"))


def publisher_of(name: Column) -> Column:
    """Publisher code of a dated release name, else null."""
    return F.when(name.rlike(DATED_NAME_PATTERN) & release_month_of(name).isNotNull(),
                  F.regexp_extract(name, DATED_NAME_PATTERN, 3))


def _str_array(values) -> Column:
    return F.array(*[F.lit(v) for v in values])


def landing_headers(tables: ReleaseTables) -> DataFrame:
    """One row per landing with its header analysis.

    Columns: file_id, source_file, landed_at, is_release_name, has_lines,
    has_bom, header_names, layout, missing_columns, extra_columns, accepted,
    and ``pos_<column>`` (1-based field position of each raw column, 0 when
    absent).
    """
    header = (tables.lines.where(F.col("line_no") == 1)
              .select("file_id", F.col("line").alias("_header")))
    raw = F.col("_header")
    names = F.when(
        raw.isNotNull(),
        F.transform(F.split(F.regexp_replace(raw, "^\ufeff", ""), ",", -1), strip_ws),
    ).otherwise(F.array().cast("array<string>"))
    alias_map = F.create_map(*[F.lit(x) for kv in WAIT_ALIASES.items() for x in kv])
    known = _str_array(CANONICAL_COLUMNS + tuple(WAIT_ALIASES))

    df = (tables.files.join(header, "file_id", "left")
          .withColumn("header_names", names)
          .withColumn("_mapped", F.transform("header_names",
                                             lambda x: F.coalesce(F.element_at(alias_map, x), x))))
    pos = {
        f"pos_{col}": F.array_position("_mapped", hname).cast("int")
        for col, hname in RAW_FIELDS
    }
    return (df.select(
        "file_id", "source_file", "landed_at",
        is_release_name(F.col("source_file")).alias("is_release_name"),
        raw.isNotNull().alias("has_lines"),
        F.coalesce(raw.startswith("\ufeff"), F.lit(False)).alias("has_bom"),
        "header_names",
        F.when(F.array_contains("header_names", "Gt 18 Weeks"), 1)
         .when(F.array_contains("header_names", ">=18 Weeks"), 2)
         .when(F.array_contains("header_names", "Gt18Weeks"), 3).cast("int").alias("layout"),
        F.array_sort(F.array_except(_str_array(CANONICAL_COLUMNS), F.col("_mapped"))).alias("missing_columns"),
        F.array_sort(F.filter("header_names", lambda x: ~F.array_contains(known, x))).alias("extra_columns"),
        *[c.alias(k) for k, c in pos.items()],
    ).withColumn("accepted", F.size("missing_columns") == 0))


def validate_headers(tables: ReleaseTables) -> DataFrame:
    """Header layout, missing and extra columns of every release-named landing."""
    return (landing_headers(tables).where("is_release_name")
            .select("file_id", "source_file", "landed_at", "has_bom", "header_names", "layout",
                    "missing_columns", "extra_columns", "accepted"))


def landing_status(tables: ReleaseTables) -> DataFrame:
    """Every landing with ``used`` and, when not used, the ``reason``.

    Reasons, first that applies: ``not a release name``, ``empty`` (no
    lines), ``bad header`` (a canonical column is missing) and ``superseded``
    (a later accepted landing of the same name exists, by landed_at then
    file_id). Exactly one landing per name is used: the latest accepted one.
    """
    h = landing_headers(tables)
    ok = F.col("is_release_name") & F.col("has_lines") & F.col("accepted")
    latest_first = Window.partitionBy("source_file", "_ok").orderBy(
        F.col("landed_at").desc(), F.col("file_id").desc())
    ranked = h.withColumn("_ok", ok).withColumn("_rank", F.row_number().over(latest_first))
    reason = (F.when(~F.col("is_release_name"), "not a release name")
              .when(~F.col("has_lines"), "empty")
              .when(~F.col("accepted"), "bad header")
              .when(F.col("_rank") > 1, "superseded"))
    return ranked.withColumn("reason", reason).withColumn("used", F.col("reason").isNull()).drop("_ok", "_rank")


def rejected_files(tables: ReleaseTables) -> DataFrame:
    """Landings the ingest leaves out, each with its reason."""
    return (landing_status(tables).where(~F.col("used"))
            .select("file_id", "source_file", "landed_at", "reason"))


def used_landings(tables: ReleaseTables) -> DataFrame:
    """The landing used for each release name, with its field positions."""
    return landing_status(tables).where("used")


def _unquote(field: Column) -> Column:
    """The value of a CSV field: quotes removed, doubled quotes undoubled."""
    inner = F.replace(F.regexp_extract(field, _QUOTED_FIELD, 1), F.lit('""'), F.lit('"'))
    value = F.concat(inner, F.regexp_extract(field, _QUOTED_FIELD, 2))
    return F.when(field.startswith('"') & field.rlike(_QUOTED_FIELD), value).otherwise(field)


def parse_landing_lines(lines: DataFrame, landings: DataFrame, landing_bound: int,
                        keep_file_id: bool = False) -> DataFrame:
    """Raw text rows of the data lines (line_no > 1) of ``landings``.

    ``landings`` carries file_id, source_file and the ``pos_*`` columns of
    :func:`landing_headers`; ``landing_bound`` is an upper bound on its rows,
    used to decide whether it may be broadcast. Fields are CSV with double
    quotes, matched to columns by header position; a trailing carriage return
    is dropped; values stay untrimmed; empty fields are null. With
    ``keep_file_id`` the landing's file_id is kept as the first column.
    """
    ids = ["file_id"] if keep_file_id else []
    pos_cols = [f"pos_{col}" for col, _ in RAW_FIELDS]
    side = broadcast_if_bounded(landings.select("file_id", "source_file", *pos_cols), landing_bound)
    data = spread(lines.where(F.col("line_no") > 1).join(side, "file_id"), source=lines)
    text = F.when(F.endswith("line", F.lit("\r")), F.expr("left(line, char_length(line) - 1)")).otherwise(F.col("line"))
    # Lines without a quote split on every comma; only quoted lines pay for the CSV pattern. (instr would take a fifth of
    # the time of all parsing, as it compares the text anew at every character.)
    fields = F.when(~F.contains("line", F.lit('"')), F.split(text, ",", -1)).otherwise(
        F.transform(F.regexp_extract_all(text, F.lit(_FIELD_PATTERN), F.lit(1)), _unquote))
    split = data.select(*ids, "source_file", "line_no", *pos_cols, fields.alias("_fields"))
    # The split is evaluated once per line; each field is then picked by position.
    picked = with_staged(split, {
        col: F.when(F.col(f"pos_{col}") > 0, F.try_element_at("_fields", F.col(f"pos_{col}")))
        for col, _ in RAW_FIELDS}, keep=[*ids, "source_file", "line_no"])
    return picked.select(*ids, "source_file", "line_no", *[F.nullif(F.col(col), F.lit("")).alias(col) for col, _ in RAW_FIELDS])


def ingest_releases(tables: ReleaseTables) -> DataFrame:
    """Raw text rows of every used release landing, one per data line.

    Columns: source_file, line_no, period, provider_code, provider_name,
    specialty_code, specialty_name, rtt_part, total_waiting, gt18_weeks,
    gt52_weeks, provider_parent_code (null when the file has no such column).
    """
    bound = row_count(tables.files)
    return parse_landing_lines(tables.lines, used_landings(tables), bound)
