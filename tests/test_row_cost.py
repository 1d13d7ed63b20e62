"""Expressions that every release line goes through: exact results, and code small enough for the JVM to compile."""

from __future__ import annotations

from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from waitwise.functions.exact import share_pct
from waitwise.operators import forecast, forecast_model
from waitwise.operators.audits import duplicate_key_audit
from waitwise.operators.transform import COUNT_COLUMNS, transform_releases, with_wait_metrics
from waitwise.sources.releases import RAW_FIELDS, parse_landing_lines

# HotSpot interprets longer methods for good.
LONGEST_COMPILED = 8000


@pytest.fixture()
def static_plans(spark):
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.enabled", adaptive)


def _longest_method(spark, df):
    debug = getattr(getattr(spark._jvm.org.apache.spark.sql.execution.debug, "package$"), "MODULE$")
    stages = debug.codegenStringSeq(df._jdf.queryExecution().executedPlan())
    return max([stages.apply(i)._3().maxMethodCodeSize() for i in range(stages.size())], default=0)


def test_generated_code_is_compiled(spark, static_plans):
    lines = spark.range(3).select(F.col("id").alias("file_id"), F.lit(2).alias("line_no"), F.lit("a,b").alias("line"))
    landings = spark.range(3).select(F.col("id").alias("file_id"), F.lit("f").alias("source_file"),
                                     *[F.lit(1).alias(f"pos_{c}") for c, _ in RAW_FIELDS])
    counts = spark.range(3).select(*[(F.col("id") + i).alias(c) for i, c in enumerate(COUNT_COLUMNS)])
    assert _longest_method(spark, parse_landing_lines(lines, landings, 3)) < LONGEST_COMPILED
    assert _longest_method(spark, with_wait_metrics(counts)) < LONGEST_COMPILED


def test_shares_are_exact_at_and_beside_halves(spark):
    pairs = [(k, d) for d in (800, 16_000, 32_000) for k in range(-40, 41)]
    for d in (399_999_999_999, 400_000_000_001, 7 * 10**14, 4 * 10**17):
        pairs += [(n + off, d) for n in (d // 3, d * 12345 // 20_000) for off in (-1, 0, 1)]
    rows = spark.createDataFrame(pairs, "n long, d long").select("n", "d", share_pct(F.col("n"), F.col("d")).alias("pct")).collect()
    assert [r.pct for r in rows] == [round(Fraction(r.n * 10_000, r.d)) / 100 for r in rows]


def test_repeated_keys_are_found_with_one_exchange_of_the_facts(spark, static_plans):
    facts = spark.createDataFrame(
        [("2020-01-01", "A", None, "p", 5, 1, 0, "x"), ("2020-01-01", "A", None, "p", 5, 1, 0, "y"),
         ("2020-01-01", "A", None, "p", 5, 2, 0, "x"), ("2020-01-01", "B", "1", "p", 5, 1, 0, "x")],
        "period_date string, provider_code string, specialty_code string, rtt_part string, total_waiting long, "
        "gt18_weeks long, gt52_weeks long, source_file string")
    found = duplicate_key_audit(facts)
    assert [tuple(r) for r in found.collect()] == [("2020-01-01", "A", None, "p", 3, 2, False, ["x", "y"])]
    plan = found._jdf.queryExecution().executedPlan().toString()
    # What follows the filter on repeats handles those only.
    assert plan[plan.rindex("n_rows"):].count("Exchange") == 1


def test_quotes_are_looked_for_by_one_pass(spark, static_plans):
    lines = spark.createDataFrame([(1, 2, 'a,"b, ""c""",d')], "file_id long, line_no int, line string")
    landings = lines.select("file_id", F.lit("f").alias("source_file"),
                            *[F.lit(i + 1).alias(f"pos_{c}") for i, (c, _) in enumerate(RAW_FIELDS)])
    rows = parse_landing_lines(lines, landings, 1)
    assert [tuple(r)[2:5] for r in rows.collect()] == [("a", 'b, "c"', "d")]
    assert "instr(" not in rows._jdf.queryExecution().optimizedPlan().toString()


def test_forecasts_are_compiled_arithmetic(spark, static_plans):
    frame = spark.createDataFrame([], "series string, ds date")
    coefs = spark.createDataFrame([], ", ".join(["series string", *[f"{c} {t}" for c, t in forecast_model.COEF_COLUMNS]]))
    forecasts = forecast.forecast_predict(frame, coefs, ["series"])
    # Functions on arrays are interpreted for each element; with them, every date takes more than twice as long.
    assert "zip_with" not in forecasts._jdf.queryExecution().optimizedPlan().toString()
    assert _longest_method(spark, forecasts) < LONGEST_COMPILED
