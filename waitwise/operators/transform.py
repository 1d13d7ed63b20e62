"""Raw release rows to typed monthly facts, plus the cleaning dictionaries.

The fact table (``transform_releases``) keeps one row per raw data row that
has a readable period, a provider code that is not a regional roll-up, and a
positive total. Every step is a narrow column expression; the only join is
with the succession register, one row per predecessor code, broadcast when
its size is proven small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waitwise.functions.exact import share_pct
from waitwise.functions.staging import with_staged
from waitwise.functions.text import (
    clean_count_text,
    count_from_clean_text,
    count_is_number,
    count_value,
    period_from_trimmed,
    period_to_date,
    strip_ws,
)
from waitwise.sources.tables import broadcast_if_bounded

TARGET_PCT = 92.0
ROLLUP_PREFIX = "Q"
COUNT_COLUMNS = ("total_waiting", "gt18_weeks", "gt52_weeks")

FACT_COLUMNS = [
    "source_file", "line_no", "period", "provider_code", "provider_name", "specialty_code",
    "specialty_name", "rtt_part", "provider_parent_code", "total_waiting", "gt18_weeks",
    "gt52_weeks", "period_date", "period_year", "period_month", "within_18_weeks",
    "pct_within_18wk", "meets_92_standard", "pct_over_52wk", "is_pre_merger_code",
    "successor_org_code",
]


def with_period(df: DataFrame, col: str = "period") -> DataFrame:
    """Add period_date, period_year and period_month parsed from ``col``.

    The date is staged, too, so that a filter on it does not parse the text again.
    """
    staged = with_staged(df, {"_period_text": strip_ws(F.col(col))})
    return (with_staged(staged, {"period_date": period_from_trimmed(F.col("_period_text"))}, keep=df.columns)
            .withColumn("period_year", F.year("period_date"))
            .withColumn("period_month", F.month("period_date")))


def with_clean_counts(df: DataFrame, cols=COUNT_COLUMNS) -> DataFrame:
    """Replace each count text column by the integer it is read as.

    The cleaned text and the integer are staged in columns of their own, so
    each cell's regular expressions are evaluated once, whatever reads or
    filters the integer later.
    """
    present = [c for c in cols if c in df.columns]
    staged = with_staged(df, {f"_{c}_text": clean_count_text(F.col(c)) for c in present})
    others = [c for c in df.columns if c not in present]
    return with_staged(staged, {c: count_from_clean_text(F.col(f"_{c}_text")) for c in present}, keep=others).select(*df.columns)


def with_wait_metrics(df: DataFrame, target_pct: float = TARGET_PCT) -> DataFrame:
    """within_18_weeks, pct_within_18wk, meets_92_standard and pct_over_52wk.

    Shares are exact quotients rounded to 2 decimals with halves to even,
    null unless the total is positive; meeting the standard compares the
    rounded share and is false when it is null.
    """
    total = F.col("total_waiting")
    return (df.withColumn("within_18_weeks", total - F.col("gt18_weeks"))
            .withColumn("pct_within_18wk", share_pct(F.col("within_18_weeks"), total, "even"))
            .withColumn("meets_92_standard",
                        F.coalesce(F.col("pct_within_18wk") >= F.lit(target_pct), F.lit(False)))
            .withColumn("pct_over_52wk", share_pct(F.col("gt52_weeks"), total, "even")))


def succession_entries(successions: DataFrame) -> DataFrame:
    """One register entry per predecessor code.

    Among several entries for a code the one with the latest effective_date,
    then latest recorded_at, then smallest successor_code (nulls last) wins.
    Columns: predecessor_code, successor_code, change_type, effective_date.
    """
    latest_first = F.struct(
        F.col("effective_date").isNull().alias("undated"), (-F.unix_date("effective_date")).alias("day"),
        F.col("recorded_at").isNull().alias("unrecorded"),
        (-F.unix_micros(F.col("recorded_at").cast("timestamp"))).alias("moment"),
        F.col("successor_code").isNull().alias("closed"), "successor_code",
        F.col("change_type").isNull().alias("untyped"), "change_type", "effective_date")
    # A plain aggregate tells the optimizer that codes are unique, so reports
    # that use no merger column drop the join with the register.
    return (successions.where(F.col("predecessor_code").isNotNull())
            .groupBy("predecessor_code").agg(F.min(latest_first).alias("_e"))
            .select("predecessor_code", "_e.successor_code", "_e.change_type", "_e.effective_date"))


def with_merger_flags(df: DataFrame, successions: DataFrame, register_bound: int) -> DataFrame:
    """is_pre_merger_code and successor_org_code by exact provider code.

    ``register_bound`` bounds the register's row count; the entries are
    broadcast only under the broadcast row limit.
    """
    entries = succession_entries(successions).select(
        F.col("predecessor_code").alias("_pred"),
        F.col("successor_code").alias("successor_org_code"))
    entries = broadcast_if_bounded(entries, register_bound)
    joined = df.join(entries, df["provider_code"] == entries["_pred"], "left")
    return (joined.withColumn("is_pre_merger_code", F.col("_pred").isNotNull())
            .drop("_pred"))


def keep_provider_rows(df: DataFrame, rollup_prefix: str = ROLLUP_PREFIX) -> DataFrame:
    """Drop rows without a provider, regional roll-ups and non-positive totals."""
    code = F.col("provider_code")
    return df.where(code.isNotNull() & ~code.startswith(rollup_prefix) & (F.col("total_waiting") > 0))


def transform_releases(raw: DataFrame, successions: DataFrame, register_bound: int,
                       target_pct: float = TARGET_PCT, rollup_prefix: str = ROLLUP_PREFIX,
                       extra_columns: list[str] | None = None) -> DataFrame:
    """Typed monthly facts from raw release rows (see module doc).

    ``extra_columns`` of ``raw`` (for example a landing id) are kept first.
    """
    df = with_period(raw).where(F.col("period_date").isNotNull())
    df = with_clean_counts(df)
    df = with_wait_metrics(df, target_pct)
    df = keep_provider_rows(df, rollup_prefix)
    df = with_merger_flags(df, successions, register_bound)
    return df.select(*(extra_columns or []), *FACT_COLUMNS)


def bad_period_rows(raw: DataFrame) -> DataFrame:
    """Rows whose period is missing (null or blank) or cannot be read as a month."""
    missing = F.col("period").isNull() | (strip_ws(F.col("period")) == "")
    d = period_to_date(F.col("period"))
    reason = F.when(missing, "missing").when(d.isNull(), "unreadable")
    return (raw.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("source_file", "line_no", "period", "provider_code", "reason"))


def period_dictionary(raw: DataFrame) -> DataFrame:
    """Every distinct non-null period text, the month it denotes and its row count."""
    counted = raw.where(F.col("period").isNotNull()).groupBy("period").agg(F.count(F.lit(1)).alias("n_rows"))
    return (with_period(counted)
            .select("period", "period_date", "period_year", "period_month", "n_rows"))


def count_dictionary(raw: DataFrame) -> DataFrame:
    """Every distinct count cell text (null included), its value and how often it occurs."""
    cells = raw.select(F.explode(F.array(*[F.col(c) for c in COUNT_COLUMNS])).alias("raw"))
    counted = cells.groupBy("raw").agg(F.count(F.lit(1)).alias("n_cells"))
    return counted.select("raw", count_value(F.col("raw")).alias("value"), "n_cells")


def row_filter_audit(raw: DataFrame, rollup_prefix: str = ROLLUP_PREFIX) -> DataFrame:
    """Per source file: rows in, rows dropped by each cleaning rule, rows kept.

    Each row counts once, under the first rule it fails: bad period, no
    provider, roll-up code, non-positive total.
    """
    code = F.col("provider_code")
    rule = (F.when(period_to_date(F.col("period")).isNull(), "bad_period")
            .when(code.isNull(), "no_provider")
            .when(code.startswith(rollup_prefix), "rollup_code")
            .when(count_value(F.col("total_waiting")) <= 0, "no_waiting")
            .otherwise("kept"))
    flagged = raw.select("source_file", rule.alias("_rule"))

    def n(name: str) -> Column:
        return F.count(F.when(F.col("_rule") == name, 1)).alias(name)

    return flagged.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows_in"), n("bad_period"), n("no_provider"),
        n("rollup_code"), n("no_waiting"), F.count(F.when(F.col("_rule") == "kept", 1)).alias("rows_kept"))


def suppression_audit(raw: DataFrame) -> DataFrame:
    """Per source file and count column: suppressed, unreadable and blank cells."""
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for col, short in (("total_waiting", "total"), ("gt18_weeks", "gt18"), ("gt52_weeks", "gt52")):
        c = F.col(col)
        trimmed = strip_ws(c)
        blank = c.isNull() | (trimmed == "")
        suppressed = ~blank & (trimmed == "*")
        unreadable = ~blank & ~suppressed & ~count_is_number(c)
        aggs += [F.count(F.when(suppressed, 1)).alias(f"suppressed_{short}"),
                 F.count(F.when(unreadable, 1)).alias(f"unreadable_{short}"),
                 F.count(F.when(blank, 1)).alias(f"blank_{short}")]
    return raw.groupBy("source_file").agg(*aggs)
