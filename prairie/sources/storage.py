"""Intermediate tables in the folder that driver and executors share.

Cutting lineage by a written table means that a lost executor costs only the
tasks it was running: nothing that was finished has to be computed again.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder name under ``spark.checkpoint.dir``, unique to this call.

    Where the setting is missing, a local session gets a temporary folder; on a
    cluster that would be invisible to executors, so it is an error there.
    """
    root = spark.conf.get(CHECKPOINT_SETTING, None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(f"{CHECKPOINT_SETTING} must name a folder that all executors share")
        root = "file://" + tempfile.mkdtemp(prefix="prairie-")
        spark.conf.set(CHECKPOINT_SETTING, root)
    return f"{root.rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def written(frame: DataFrame, purpose: str) -> DataFrame:
    """``frame`` written as Parquet to a shared folder and read again."""
    spark = frame.sparkSession
    path = shared_folder(spark, purpose)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)
