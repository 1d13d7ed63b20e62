"""How each provider's risk moved between two refreshes of the stored processed table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waitwise.operators import scores
from waitwise.sources.tables import read_release_tables, row_count
from waitwise.streaming.landings import LandingLoader, LandingStore, loaded_facts

CUT_OFF = dt.datetime(2024, 8, 1, tzinfo=dt.timezone.utc)


def risk_movers(spark: SparkSession, base_dir: str, store_dir: str, cut_off: dt.datetime = CUT_OFF) -> DataFrame:
    """Provider scores before and after the landings from ``cut_off`` on.

    The landings before ``cut_off`` fill a landing store in the new folder
    ``store_dir``; the later ones are then added to it, and only their lines are
    parsed. Both times the providers are scored from the stored facts and the
    scores are written beside them.
    """
    tables, store = read_release_tables(spark, base_dir), LandingStore(store_dir)
    loader = LandingLoader(store, tables.lines, tables.successions, row_count(tables.successions), row_count(tables.files))
    early = F.coalesce(F.col("landed_at") < F.lit(cut_off.isoformat()).cast("timestamp"), F.lit(False))
    states = {}
    for refresh, (state, landed) in enumerate({"old": early, "new": ~early}.items()):
        loader.process(tables.files.where(landed), refresh)
        path = f"{store_dir}/provider_scores/{state}"
        scores.score_providers(loaded_facts(spark, store).select(*scores.SCORING_COLUMNS)).write.parquet(path)
        states[state] = spark.read.parquet(path).select(
            "provider_code", F.col("composite_risk_score").alias(f"{state}_score"),
            F.col("risk_band").alias(f"{state}_band"), F.col("on_track_by_mar_2025").alias(f"{state}_on_track"))
    return states["old"].join(states["new"], "provider_code", "full").select(
        "provider_code", "old_score", "new_score",
        F.round(F.col("new_score") - F.col("old_score"), 2).alias("score_change"), "old_band", "new_band",
        (~F.col("old_band").eqNullSafe(F.col("new_band"))).alias("band_changed"), "old_on_track", "new_on_track")
