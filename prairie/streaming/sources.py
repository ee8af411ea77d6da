"""File stream sources for landed claim and storm files.

Files are picked up as they appear in a folder; each file is read whole, in
one micro-batch. Progress (which files were read) is kept in the query's
checkpoint, so a restarted query neither loses nor re-reads a file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType, TimestampType

from prairie.functions.lookups import CLAIM_FIELDS

# Landed claim files: the 26 positional fields as strings, plus the file name.
CLAIM_SCHEMA = StructType(
    [StructField(name, StringType(), True) for name in CLAIM_FIELDS]
    + [StructField("source_file", StringType(), True)]
)

# Landed storm files: year label, file name, arrival time and the raw line.
STORM_SCHEMA = StructType([
    StructField("year", IntegerType(), True),
    StructField("source_file", StringType(), True),
    StructField("landed_at", TimestampType(), True),
    StructField("line", StringType(), True),
])


def parquet_file_stream(spark: SparkSession, folder: str, schema: StructType,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame over the Parquet files arriving in ``folder``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(folder)


def claim_stream(spark: SparkSession, folder: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    return parquet_file_stream(spark, folder, CLAIM_SCHEMA, max_files_per_trigger)


def storm_stream(spark: SparkSession, folder: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    return parquet_file_stream(spark, folder, STORM_SCHEMA, max_files_per_trigger)


def text_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The lines of text files arriving in ``folder`` or below it, as ``source_file, line``.

    ``source_file`` is the value of a ``source_file=...`` folder where the input has them,
    else the file's own name.
    """
    reader = spark.readStream.option("recursiveFileLookup", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    labelled = F.regexp_extract("_metadata.file_path", "/source_file=([^/]+)/", 1)
    name = F.when(labelled != "", labelled).otherwise(F.col("_metadata.file_name"))
    return reader.text(folder).select(name.alias("source_file"), F.col("value").alias("line"))


def start(stream_writer, checkpoint: str, trigger: dict | None = None):
    """Start a configured ``DataStreamWriter`` with a checkpoint and trigger.

    The default trigger processes what has arrived and stops
    (``availableNow``); pass e.g. ``{"processingTime": "1 minute"}`` to keep
    the query running.
    """
    trigger = {"availableNow": True} if trigger is None else trigger
    return stream_writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
