"""The scheduled monthly refresh and the published report views.

``monthly_refresh`` first adds the landings that are new to a landing store,
which parses and cleans their lines only. Providers with changed releases get a
new state; the others keep the one of the refresh before. Scores, forecasts and
reports then come from the stored tables.

These later stages each write a table under a run folder named for its input:
the last batch in the store and the succession register. A stage whose table is
complete (``_SUCCESS``) is not recomputed, so a refresh that failed part-way
resumes at the failed stage.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waitwise.operators import forecast, reports, scores, transform
from waitwise.session import materialize
from waitwise.sources.tables import read_release_tables, row_count
from waitwise.streaming import landings
from waitwise.streaming.landings import LandingStore

REPORT_VIEWS = ("v_national_rtt_trend", "v_trust_rtt_latest", "v_specialty_rtt", "v_high_risk_trusts",
                "v_recovery_progress")


def publish_report_views(spark: SparkSession, facts: DataFrame, provider_scores: DataFrame,
                         cache_base: bool = True) -> DataFrame:
    """Register the base views and the five report views; return each view's row count.

    Base views: ``rtt_processed`` and ``trust_risk_scores``, cached by default
    since every report reads them. Report views: national trend, provider
    latest, specialty breakdown, high-risk providers and recovery progress.
    """
    if cache_base:
        facts, provider_scores = facts.persist(), provider_scores.persist()
    facts.createOrReplaceTempView("rtt_processed")
    provider_scores.createOrReplaceTempView("trust_risk_scores")
    base_facts = spark.table("rtt_processed")
    base_scores = spark.table("trust_risk_scores")
    reports.national_trend(base_facts).createOrReplaceTempView("v_national_rtt_trend")
    reports.provider_latest(base_facts, base_scores).createOrReplaceTempView("v_trust_rtt_latest")
    reports.specialty_breakdown(base_facts).createOrReplaceTempView("v_specialty_rtt")
    reports.high_risk_providers(spark.table("v_trust_rtt_latest")).createOrReplaceTempView("v_high_risk_trusts")
    reports.recovery_progress(spark.table("v_national_rtt_trend")).createOrReplaceTempView("v_recovery_progress")
    counts = [spark.table(v).agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(v).alias("view_name"), "n_rows")
              for v in REPORT_VIEWS]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def _complete_tables(spark: SparkSession, path: str) -> list[str]:
    """The folders of finished attempts that match ``path``, in order."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/*/_SUCCESS")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    return [f.getPath().getParent().toString() for f in found or []]


def _write_once(spark: SparkSession, path: str, build: Callable[[], DataFrame]) -> str:
    """The folder of the finished table under ``path``; if there is none, ``build()`` is written there first.

    Each attempt has a folder of its own, so one that failed is left as it is.
    """
    complete = _complete_tables(spark, path)
    if complete:
        return complete[0]
    table = f"{path}/{uuid.uuid4().hex}"
    build().write.parquet(table)
    return table


def _refreshed_states(spark: SparkSession, store: LandingStore, folder: str, batch: int) -> DataFrame:
    """The state of every provider after ``batch``, computed anew only where its releases changed.

    ``folder`` holds one table of states for each batch that a refresh ended with.
    """
    def build() -> DataFrame:
        earlier = [(int(path.split("/")[-2]), path) for path in _complete_tables(spark, f"{folder}/*")]
        earlier = max([e for e in earlier if e[0] < batch], default=None)
        facts = landings.loaded_facts(spark, store).select(*scores.SCORING_COLUMNS)
        if not earlier:
            return scores.provider_states(materialize(facts))
        changed = materialize(landings.providers_changed_since(spark, store, earlier[0]))
        states = scores.provider_states(materialize(facts.join(changed, "provider_code", "left_semi")))
        return states.unionByName(spark.read.parquet(earlier[1]).join(changed, "provider_code", "left_anti"))

    return spark.read.parquet(_write_once(spark, f"{folder}/{batch:012d}", build))


def monthly_refresh(spark: SparkSession, base_dir: str, store_dir: str) -> DataFrame:
    """Load new landings, score, forecast and publish views; resumable per stage.

    ``store_dir`` keeps what earlier refreshes loaded. Returns one row per
    written table with its path and row count.
    """
    tables, root = read_release_tables(spark, base_dir), store_dir.rstrip("/")
    store = LandingStore(f"{root}/landings")
    batch = landings.load_new_landings(spark, tables, store)
    register = row_count(tables.successions)
    # A changed register changes the merger flags, so it begins a new run as a new landing does.
    entries = tables.successions.agg(F.sum(F.xxhash64(*tables.successions.columns).cast("decimal(38,0)"))).first()[0] or 0
    run = f"{root}/run-{batch}-{register}-{int(entries) % (1 << 64):016x}"

    raw = landings.loaded_raw_rows(spark, store)
    facts = landings.loaded_facts(spark, store, tables.successions, register)
    written = {"raw_releases": (store.raw, raw), "rtt_processed": (store.facts, facts)}

    def stage(name: str, build: Callable[[], DataFrame]) -> DataFrame:
        path = _write_once(spark, f"{run}/{name}", build)
        written[name] = path, spark.read.parquet(path)
        return written[name][1]

    stage("rejected_files", lambda: landings.rejected_landings(spark, store))
    stage("bad_period_rows", lambda: transform.bad_period_rows(raw))
    provider_scores = stage("trust_risk_scores", lambda: scores.score_states(
        _refreshed_states(spark, store, f"{root}/provider_states", batch)))
    series = stage("national_series", lambda: forecast.national_series(facts))
    national = stage("national_forecast", lambda: forecast.forecast_national(series))
    stage("forecast_waiting_list", lambda: national.where("series = 'waiting_list'"))
    stage("forecast_rtt_rate", lambda: national.where("series = 'rtt_rate'"))
    stage("forecast_errors", lambda: forecast.forecast_errors(series, national))
    stage("provider_forecast", lambda: forecast.forecast_provider_series(forecast.provider_monthly_series(facts)))
    views = publish_report_views(spark, facts, provider_scores, cache_base=False)
    parts = [table.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("table_name"), F.lit(path).alias("path"), "n_rows")
             for name, (path, table) in written.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.unionByName(views.select(F.col("view_name").alias("table_name"),
                                        F.lit(None).cast("string").alias("path"), "n_rows"))
