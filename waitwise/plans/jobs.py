"""Ready-to-run jobs: each takes ``(spark, base_dir)`` and returns a DataFrame.

``base_dir`` holds the landing tables ``release_files``, ``release_lines``
and ``org_successions`` as Parquet. Every job derives what it needs from
those tables with Spark; nothing is collected. Jobs that read an
intermediate more than once compute it when they are called.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from waitwise.operators import approx, audits, calendar, forecast, mergers, reports, scores, transform
from waitwise.plans import pipeline
from waitwise.sources import releases
from waitwise.session import materialize
from waitwise.sources.tables import ReleaseTables, read_release_tables, row_count


class Pipeline:
    """The shared chain landing tables -> raw rows -> processed facts."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.tables: ReleaseTables = read_release_tables(spark, base_dir)

    def raw(self) -> DataFrame:
        return releases.ingest_releases(self.tables)

    def register_bound(self) -> int:
        return row_count(self.tables.successions)

    def facts(self) -> DataFrame:
        return transform.transform_releases(self.raw(), self.tables.successions, self.register_bound())

    def shared_facts(self, *columns: str) -> DataFrame:
        """The facts' ``columns`` (default: all) computed once, for jobs that read them in several branches."""
        return materialize(self.facts().select(*(columns or ["*"])))

    def national_series(self) -> DataFrame:
        """Both national monthly series, computed once (one row per month and series)."""
        return materialize(forecast.national_series(self.facts()))

    def scores(self) -> DataFrame:
        return scores.score_providers(self.shared_facts(*scores.SCORING_COLUMNS))


# --- sources -------------------------------------------------------------

def ingest_releases(spark: SparkSession, base_dir: str) -> DataFrame:
    return Pipeline(spark, base_dir).raw()


def validate_headers(spark: SparkSession, base_dir: str) -> DataFrame:
    return releases.validate_headers(read_release_tables(spark, base_dir))


def rejected_files(spark: SparkSession, base_dir: str) -> DataFrame:
    return releases.rejected_files(read_release_tables(spark, base_dir))


# --- cleaning --------------------------------------------------------------

def transform_releases(spark: SparkSession, base_dir: str) -> DataFrame:
    return Pipeline(spark, base_dir).facts()


def parse_period(spark: SparkSession, base_dir: str) -> DataFrame:
    return transform.period_dictionary(Pipeline(spark, base_dir).raw())


def clean_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return transform.count_dictionary(Pipeline(spark, base_dir).raw())


def bad_period_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return transform.bad_period_rows(Pipeline(spark, base_dir).raw())


def row_filter_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return transform.row_filter_audit(Pipeline(spark, base_dir).raw())


def suppression_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return transform.suppression_audit(Pipeline(spark, base_dir).raw())


# --- provider features -------------------------------------------------------

def backlog_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    return scores.backlog_growth(Pipeline(spark, base_dir).shared_facts(*scores.SCORING_COLUMNS)).select(
        "source_file", "line_no", "provider_code", "specialty_code", "rtt_part", "period_date",
        "total_waiting", "backlog_mom_pct")


def latest_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    return scores.latest_snapshot(scores.backlog_growth(Pipeline(spark, base_dir).shared_facts(*scores.SCORING_COLUMNS)))


def risk_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return scores.risk_scores(Pipeline(spark, base_dir).shared_facts(*scores.SCORING_COLUMNS))


def improvement_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    return scores.improvement_rate(Pipeline(spark, base_dir).facts())


def recovery_trajectory(spark: SparkSession, base_dir: str) -> DataFrame:
    return scores.recovery_trajectory(Pipeline(spark, base_dir).facts()).select(*scores.TRAJECTORY_COLUMNS)


def score_providers(spark: SparkSession, base_dir: str) -> DataFrame:
    return Pipeline(spark, base_dir).scores()


def provider_risk_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    return scores.rollup_risk_scores(Pipeline(spark, base_dir).facts())


# --- reports -------------------------------------------------------------

def _as_view(report: DataFrame, name: str) -> DataFrame:
    """The report, which analysts can from now on query by ``name`` in this session."""
    report.createOrReplaceTempView(name)
    return report


def national_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    return _as_view(reports.national_trend(Pipeline(spark, base_dir).facts()), "v_national_rtt_trend")


def provider_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    facts = Pipeline(spark, base_dir).shared_facts(*scores.SCORING_COLUMNS, "provider_name", "within_18_weeks")
    return _as_view(reports.provider_latest(facts, scores.score_providers(facts)), "v_trust_rtt_latest")


def specialty_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    return _as_view(reports.specialty_breakdown(Pipeline(spark, base_dir).facts()), "v_specialty_rtt")


def high_risk_providers(spark: SparkSession, base_dir: str) -> DataFrame:
    return _as_view(reports.high_risk_providers(provider_latest(spark, base_dir)), "v_high_risk_trusts")


def recovery_progress(spark: SparkSession, base_dir: str) -> DataFrame:
    return _as_view(reports.recovery_progress(reports.national_trend(Pipeline(spark, base_dir).facts())), "v_recovery_progress")


def provider_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.provider_trend(Pipeline(spark, base_dir).facts())


def specialty_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.specialty_trend(Pipeline(spark, base_dir).facts())


def provider_recovery_progress(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.provider_recovery_progress(reports.provider_trend(Pipeline(spark, base_dir).facts()))


def specialty_rank_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.specialty_rank_history(Pipeline(spark, base_dir).facts())


def rtt_part_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.rtt_part_totals(Pipeline(spark, base_dir).facts())


def headline_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.headline_kpis(Pipeline(spark, base_dir).facts())


def parent_org_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.parent_org_rollup(Pipeline(spark, base_dir).facts())


def specialty_risk_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.specialty_risk_scores(Pipeline(spark, base_dir).facts())


# --- successions -----------------------------------------------------------

def merger_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    p = Pipeline(spark, base_dir)
    return mergers.merger_flags(p.raw(), p.tables.successions, p.register_bound())


def resolve_successor_chains(spark: SparkSession, base_dir: str) -> DataFrame:
    p = Pipeline(spark, base_dir)
    return mergers.resolve_successor_chains(p.tables.successions, p.register_bound())


def merger_adjusted_series(spark: SparkSession, base_dir: str) -> DataFrame:
    return mergers.merger_adjusted_series(Pipeline(spark, base_dir).facts())


def adjusted_backlog_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    return mergers.adjusted_backlog_growth(mergers.merger_adjusted_series(Pipeline(spark, base_dir).facts()))


def adjusted_risk_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return scores.rollup_risk_scores(mergers.merger_adjusted_series(Pipeline(spark, base_dir).facts()))


# --- audits and timeliness ----------------------------------------------------

def duplicate_key_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return audits.duplicate_key_audit(Pipeline(spark, base_dir).facts())


def series_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    return audits.series_gaps(Pipeline(spark, base_dir).facts())


def provider_name_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    return audits.provider_name_variants(Pipeline(spark, base_dir).facts())


def total_row_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    return audits.total_row_reconciliation(Pipeline(spark, base_dir).raw())


def release_calendar(spark: SparkSession, base_dir: str) -> DataFrame:
    p = Pipeline(spark, base_dir)
    return calendar.release_calendar(p.tables.files, p.raw())


def late_releases(spark: SparkSession, base_dir: str) -> DataFrame:
    return calendar.late_releases(read_release_tables(spark, base_dir).files)


def revision_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    return calendar.revision_diff(read_release_tables(spark, base_dir))


def write_forced_reload(spark: SparkSession, base_dir: str, path: str) -> DataFrame:
    """Write the raw table after a forced reload to the new folder ``path``; returns the table."""
    calendar.forced_reload(read_release_tables(spark, base_dir)).write.parquet(path)
    return spark.read.parquet(path)


# --- approximate dashboards -----------------------------------------------------

def provider_performance_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.provider_performance_quantiles(reports.provider_trend(Pipeline(spark, base_dir).facts()))


def approx_active_providers(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.approx_active_providers(Pipeline(spark, base_dir).facts())


# --- forecasting -------------------------------------------------------------------

def monthly_series(spark: SparkSession, base_dir: str) -> DataFrame:
    return forecast.monthly_series(Pipeline(spark, base_dir).facts())


def monthly_rate_series(spark: SparkSession, base_dir: str) -> DataFrame:
    return forecast.monthly_rate_series(Pipeline(spark, base_dir).facts())


def provider_monthly_series(spark: SparkSession, base_dir: str) -> DataFrame:
    return forecast.provider_monthly_series(Pipeline(spark, base_dir).facts())


def future_frame(spark: SparkSession, base_dir: str) -> DataFrame:
    panel = materialize(forecast.provider_monthly_series(Pipeline(spark, base_dir).facts()))
    return forecast.future_frame(panel, forecast.PANEL_KEYS)


def forecast_design_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    return forecast.forecast_design_matrix(Pipeline(spark, base_dir).national_series())


def forecast_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    return forecast.forecast_fit(forecast.all_series(Pipeline(spark, base_dir).facts()), forecast.SERIES_KEYS)


def forecast_predict(spark: SparkSession, base_dir: str) -> DataFrame:
    series, keys = forecast.all_series(Pipeline(spark, base_dir).facts()), forecast.SERIES_KEYS
    return forecast.forecast_predict(forecast.future_frame(series, keys), forecast.forecast_fit(series, keys), keys)


def forecast_national(spark: SparkSession, base_dir: str) -> DataFrame:
    return forecast.forecast_national(Pipeline(spark, base_dir).national_series())


def forecast_errors(spark: SparkSession, base_dir: str) -> DataFrame:
    series = Pipeline(spark, base_dir).national_series()
    return forecast.forecast_errors(series, forecast.forecast_national(series))


def forecast_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    return forecast.forecast_backtest(Pipeline(spark, base_dir).national_series())


def forecast_provider_series(spark: SparkSession, base_dir: str) -> DataFrame:
    return forecast.forecast_provider_series(forecast.provider_monthly_series(Pipeline(spark, base_dir).facts()))


def provider_forecast_errors(spark: SparkSession, base_dir: str) -> DataFrame:
    return forecast.provider_forecast_errors(forecast.provider_monthly_series(Pipeline(spark, base_dir).facts()))


def recovery_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    return forecast.recovery_forecast(Pipeline(spark, base_dir).facts())


def write_forecast_components(spark: SparkSession, base_dir: str, path: str) -> DataFrame:
    """Write the forecast components of every series to the new folder ``path``; returns the table."""
    forecast.forecast_components(forecast.all_series(Pipeline(spark, base_dir).facts())).write.parquet(path)
    return spark.read.parquet(path)


# --- publishing ------------------------------------------------------------------

def publish_report_views(spark: SparkSession, base_dir: str) -> DataFrame:
    facts = Pipeline(spark, base_dir).shared_facts()
    return pipeline.publish_report_views(spark, facts, scores.score_providers(facts), cache_base=True)
