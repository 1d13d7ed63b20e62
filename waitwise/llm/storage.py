"""Folders for tables that an operator writes and reads again."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def new_folder(spark: SparkSession, name: str) -> str:
    """A path for a new folder in the cluster's shared one, ``spark.checkpoint.dir``.

    Without that setting, only a session on one machine can go on: it gets a
    temporary folder.
    """
    shared = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not shared:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        shared = tempfile.mkdtemp(prefix="waitwise-")
    return f"{shared.rstrip('/')}/{name}-{uuid.uuid4().hex}"
