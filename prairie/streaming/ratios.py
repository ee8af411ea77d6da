"""Streaming seniors-per-provider ratios.

Distinct providers are kept across micro-batches in the query's state store:
``dropDuplicates`` on (state, group, npi) remembers every provider seen, so a
provider billing again in a later file never raises its group's count. The
counts (one row per state and group) are kept in complete mode, and after
each batch the ratio output is rewritten from them and the static population.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prairie.operators.derive import seniors_per_provider
from prairie.operators.joins import join_population
from prairie.plans.ratios import RATIO_COLUMNS, scoped_providers
from prairie.streaming.sources import claim_stream, start


def write_ratios(counts: DataFrame, seniors: DataFrame, out: str) -> None:
    """Rewrite the ratio output from the current provider counts: about 100 rows, in one file."""
    ratios = seniors_per_provider(join_population(counts, seniors)).select(*RATIO_COLUMNS)
    ratios.repartition(1).write.mode("overwrite").parquet(out)


def start_provider_ratios(spark: SparkSession, source: str, seniors: DataFrame, out: str,
                          checkpoint: str, max_files_per_trigger: int | None = None,
                          trigger: dict | None = None):
    """Keep ``out`` equal to the ratios over all claim files read so far.

    ``seniors`` is the static population (``state, seniors``), e.g. from
    ``prairie.plans.ratios.senior_population``.
    """
    providers = scoped_providers(claim_stream(spark, source, max_files_per_trigger))
    distinct = providers.dropDuplicates(["state", "provider_group", "npi"])
    counts = distinct.groupBy("state", "provider_group").agg(
        F.count(F.lit(1)).alias("providers"))
    writer = (counts.writeStream.outputMode("complete")
              .foreachBatch(lambda batch, batch_id: write_ratios(batch, seniors, out)))
    return start(writer, checkpoint, trigger)
