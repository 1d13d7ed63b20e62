"""Reading the landing tables and size-checked broadcasting."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest row count we let a side of a join be broadcast with; beyond it the
# join shuffles (and adaptive execution splits skewed keys).
BROADCAST_MAX_ROWS = 200_000


@dataclass(frozen=True)
class ReleaseTables:
    """The three landing tables.

    files: one row per landing of a file (file_id, source_file, landed_at).
    lines: one row per text line of a landing (file_id, line_no, line).
    successions: register of provider successions (predecessor_code,
    successor_code, effective_date, change_type, recorded_at).
    """

    files: DataFrame
    lines: DataFrame
    successions: DataFrame

    @property
    def spark(self) -> SparkSession:
        return self.files.sparkSession


def read_release_tables(spark: SparkSession, base_dir: str) -> ReleaseTables:
    """Read ``release_files``, ``release_lines`` and ``org_successions`` under ``base_dir``."""
    base = base_dir.rstrip("/")
    return ReleaseTables(
        files=spark.read.parquet(f"{base}/release_files.parquet"),
        lines=spark.read.parquet(f"{base}/release_lines.parquet"),
        successions=spark.read.parquet(f"{base}/org_successions.parquet"),
    )


def broadcast_if_bounded(df: DataFrame, row_bound: int, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only when ``row_bound`` proves it small.

    ``row_bound`` must be an upper bound on the rows of ``df`` (for example
    the row count of the table it was derived from one-row-per-key). Above
    ``max_rows`` the frame is returned unchanged and Spark plans a shuffle
    join, so broadcast memory never grows with the data.
    """
    return F.broadcast(df) if row_bound <= max_rows else df


def row_count(df: DataFrame) -> int:
    """Row count of a small metadata table (answered from Parquet footers)."""
    return df.count()
