"""Streaming tornado counts per year and state.

Storm files are read as they arrive, each whole. The running counts live in
the query's state store (one row per year and state, so state stays small)
and the output table is rewritten after each arrival. A restarted query
resumes from its checkpoint: a file is counted exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prairie.plans.storms import flagged_lines
from prairie.streaming.sources import start, storm_stream


def tornado_counts(lines: DataFrame) -> DataFrame:
    """Counted tornado lines per (year, state), for a batch or a stream of lines."""
    counted = flagged_lines(lines.select("year", "line")).where(F.col("counted"))
    return counted.groupBy("year", "state").agg(F.count(F.lit(1)).alias("tornado_count"))


def start_tornado_counts(spark: SparkSession, source: str, out: str, checkpoint: str,
                         max_files_per_trigger: int | None = 1, trigger: dict | None = None):
    """Maintain ``out`` (``year, state, tornado_count``) as storm files arrive."""
    counts = tornado_counts(storm_stream(spark, source, max_files_per_trigger))
    writer = (counts.writeStream.outputMode("complete")
              .foreachBatch(lambda batch, batch_id: batch.write.mode("overwrite").parquet(out)))
    return start(writer, checkpoint, trigger)
