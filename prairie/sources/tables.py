"""Landed tables: one Parquet dataset per table name inside a folder.

The analyses read three landed tables:

* ``provider_services`` - claim lines in 26 string columns plus ``source_file``.
* ``storm_details`` - raw storm lines with ``year``, ``source_file`` and
  ``landed_at``.
* ``state_seniors`` - population lines in named string columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PROVIDER_SERVICES = "provider_services"
STORM_DETAILS = "storm_details"
STATE_SENIORS = "state_seniors"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` (``<folder>/<name>.parquet``)."""
    return spark.read.parquet(table_path(folder, name))


def provider_services(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, PROVIDER_SERVICES)


def storm_details(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, STORM_DETAILS)


def state_seniors(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, STATE_SENIORS)
