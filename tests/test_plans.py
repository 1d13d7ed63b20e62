"""Physical plans: no Python outside the model fit, pushed-down filters, pruned reads."""

from __future__ import annotations

import pytest

from waitwise.plans import jobs

NATIVE_JOBS = ["ingest_releases", "transform_releases", "national_trend", "provider_trend", "risk_scores",
               "recovery_trajectory", "specialty_rank_history", "merger_adjusted_series", "headline_kpis",
               "provider_performance_quantiles", "approx_active_providers", "series_gaps"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", NATIVE_JOBS)
def test_no_python_in_native_jobs(spark, data_root, name):
    plan = _plan(getattr(jobs, name)(spark, f"{data_root}/sf0.001"))
    assert "EvalPython" not in plan and "MapInPandas" not in plan


def test_python_only_in_the_model_fit(spark, data_root):
    plan = _plan(jobs.forecast_provider_series(spark, f"{data_root}/sf0.001"))
    assert "MapInPandas" in plan and "EvalPython" not in plan


def test_line_scans_push_filters_and_prune_columns(spark, data_root):
    df = jobs.transform_releases(spark, f"{data_root}/sf0.001")
    text = df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert "GreaterThan(line_no,1)" in text        # data lines
    assert "EqualTo(line_no,1)" in text            # header lines
    assert "ReadSchema: struct<file_id:bigint,line_no:int,line:string>" in text
    assert "ReadSchema: struct<predecessor_code:string,successor_code:string,effective_date:date," in text
