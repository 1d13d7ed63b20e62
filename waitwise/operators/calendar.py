"""Release timeliness: expected releases, late landings and what revisions changed."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waitwise.operators.transform import with_clean_counts
from waitwise.sources.releases import (
    DATED_NAME_PATTERN,
    RAW_COLUMNS,
    landing_headers,
    parse_landing_lines,
    publisher_of,
    release_month_of,
)
from waitwise.sources.tables import ReleaseTables, broadcast_if_bounded, row_count

AS_OF = dt.date(2024, 8, 1)
PUBLICATION_LAG_MONTHS = 2
EXPECTED_MONTHS = 78


def _dated(files: DataFrame) -> DataFrame:
    name = F.col("source_file")
    return (files.withColumn("release_month", release_month_of(name))
            .withColumn("publisher", publisher_of(name))
            .where(name.rlike(DATED_NAME_PATTERN) & F.col("release_month").isNotNull()))


def release_calendar(files: DataFrame, raw: DataFrame, as_of: dt.date = AS_OF,
                     lag_months: int = PUBLICATION_LAG_MONTHS, n_months: int = EXPECTED_MONTHS) -> DataFrame:
    """Per publisher and expected month: landed, loaded and loaded row count.

    Expected months are the ``n_months`` calendar months ending ``lag_months``
    before the month of ``as_of``.
    """
    last = F.add_months(F.trunc(F.lit(as_of), "month"), -lag_months)
    first = F.add_months(last, -(n_months - 1))
    dated = _dated(files)
    publishers = dated.select("publisher").distinct()
    expected = publishers.select(
        "publisher", F.explode(F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))).alias("release_month"))
    landed = dated.select("publisher", "release_month").distinct().withColumn("landed", F.lit(True))
    loaded = (_dated(raw.groupBy("source_file").agg(F.count(F.lit(1)).alias("n_rows")))
              .select("publisher", "release_month", "n_rows"))
    return (expected.join(landed, ["publisher", "release_month"], "left")
            .join(loaded, ["publisher", "release_month"], "left")
            .select("publisher", "release_month",
                    F.coalesce(F.col("landed"), F.lit(False)).alias("landed"),
                    F.col("n_rows").isNotNull().alias("loaded"),
                    F.coalesce(F.col("n_rows"), F.lit(0)).cast("long").alias("n_rows")))


def late_releases(files: DataFrame, lag_months: int = PUBLICATION_LAG_MONTHS) -> DataFrame:
    """Per dated release name: first/last landing, landings, late and revised flags."""
    g = _dated(files).groupBy("source_file", "release_month").agg(
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
        F.count(F.lit(1)).alias("n_landings"))
    deadline = F.last_day(F.add_months("release_month", lag_months))
    # The UTC calendar date of the first landing, whatever the session time zone.
    session_tz = files.sparkSession.conf.get("spark.sql.session.timeZone")
    first_utc_date = F.to_date(F.to_utc_timestamp("first_landed_at", session_tz))
    return g.select("source_file", "release_month", "first_landed_at", "last_landed_at", "n_landings",
                    (first_utc_date > deadline).alias("late"),
                    (F.col("n_landings") > 1).alias("revised"))


REVISION_KEYS = ["provider_code", "specialty_code", "rtt_part"]


def revision_diff(tables: ReleaseTables) -> DataFrame:
    """Counts a revised release changed against the accepted landing just before it."""
    accepted = landing_headers(tables).where(
        F.col("is_release_name") & F.col("has_lines") & F.col("accepted"))
    newest_first = Window.partitionBy("source_file").orderBy(F.col("landed_at").desc(), F.col("file_id").desc())
    ranked = (accepted.withColumn("_rank", F.row_number().over(newest_first))
              .withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("source_file")))
              .where((F.col("_n") >= 2) & (F.col("_rank") <= 2)))
    bound = row_count(tables.files)
    rows = parse_landing_lines(tables.lines, ranked, bound, keep_file_id=True)
    rows = with_clean_counts(rows.join(broadcast_if_bounded(ranked.select("file_id", "_rank"), bound), "file_id"))
    new, old = F.col("_rank") == 1, F.col("_rank") == 2
    measures = {"total": "total_waiting", "gt18": "gt18_weeks", "gt52": "gt52_weeks"}
    sums = rows.groupBy("source_file", *REVISION_KEYS).agg(
        F.count(F.when(new, 1)).alias("_n_new"), F.count(F.when(old, 1)).alias("_n_old"),
        *[F.sum(F.when(which, F.col(col))).alias(f"{when}_{short}")
          for short, col in measures.items() for when, which in (("old", old), ("new", new))])
    same = reduce(lambda a, b: a & b, [F.col(f"new_{m}").eqNullSafe(F.col(f"old_{m}")) for m in measures])
    change = (F.when(F.col("_n_old") == 0, "added").when(F.col("_n_new") == 0, "removed").when(~same, "changed"))
    return (sums.withColumn("change", change).where(F.col("change").isNotNull())
            .select("source_file", *REVISION_KEYS, "change",
                    *[f"{when}_{m}" for m in measures for when in ("old", "new")]))


def forced_reload(tables: ReleaseTables, as_of: dt.date = AS_OF, lag_months: int = PUBLICATION_LAG_MONTHS,
                  n_months: int = 12) -> DataFrame:
    """Raw rows after a reload by force of the newest ``n_months`` monthly releases.

    A load that skips the names it holds keeps each name's first accepted
    landing. The forced months, which end ``lag_months`` before ``as_of``, get
    their latest accepted landing instead. ``reloaded`` marks their rows.
    """
    last = F.add_months(F.trunc(F.lit(as_of), "month"), -lag_months)
    name = F.col("source_file")
    forced = F.coalesce(name.rlike(DATED_NAME_PATTERN)
                        & release_month_of(name).between(F.add_months(last, 1 - n_months), last), F.lit(False))
    landings = landing_headers(tables).where("is_release_name AND has_lines AND accepted")
    age = F.struct("landed_at", "file_id")
    held = (landings.groupBy("source_file").agg(F.min(age).alias("first"), F.max(age).alias("latest"))
            .select(F.when(forced, F.col("latest")).otherwise(F.col("first"))["file_id"].alias("file_id")))
    rows = parse_landing_lines(tables.lines, landings.join(held, "file_id", "left_semi"), row_count(tables.files),
                               keep_file_id=True)
    return rows.select("source_file", "line_no", "file_id", forced.alias("reloaded"), *RAW_COLUMNS[2:])
