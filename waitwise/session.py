"""Spark session settings and shared storage locations."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC timestamps, adaptive execution with skew
# splitting, and Arrow transfer for the one grouped pandas step (model fits).
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    # Checkpoint files of intermediates are removed once no DataFrame refers to them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "waitwise",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings above plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once for several consumers and cut its lineage.

    Uses a reliable checkpoint in the shared folder when
    ``spark.checkpoint.dir`` is set (it survives lost executors); otherwise
    persists to executor memory and disk, which Spark recomputes from
    lineage if an executor is lost.
    """
    spark = df.sparkSession
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if path:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(path)
        return df.checkpoint(eager=True)
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def spread(df: DataFrame, source: DataFrame | None = None) -> DataFrame:
    """Spread CPU-heavy row work over every core when the input has too few splits.

    Small inputs (a file with one or two row groups) scan as one or two
    tasks; a round-robin repartition then lets parsing use the whole
    cluster. Inputs that already have at least as many splits as the
    cluster's parallelism (any large table) are returned unchanged, so big
    data is never shuffled for this. ``source`` is the plain scan ``df``
    derives from; its split count is known without planning ``df``.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if (source if source is not None else df).rdd.getNumPartitions() < parallelism:
        return df.repartition(parallelism)
    return df
