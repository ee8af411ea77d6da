"""Streaming claim jobs: landing of text lines, validation with quarantine, and the treatment upsert.

The last two use ``foreachBatch`` so each micro-batch is written with ordinary batch
writers, and all are safe to replay: a micro-batch that is run again after a
failure is recognised by the table's own log (landing), overwrites its own output
folder (validation) or inserts only the tuples not yet present (upsert).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prairie.functions.lookups import VALIDATION_COLUMNS
from prairie.operators.quality import quarantine_claims, valid_claims
from prairie.plans.claims import TREATMENT_COLUMNS, provider_treatments
from prairie.sources.claims import with_claim_fields
from prairie.streaming.sources import claim_stream, start, text_stream

TREATMENT_BUCKETS = 16


def validate_batch(batch: DataFrame, batch_id: int, valid_path: str,
                   quarantine_path: str) -> None:
    """Split one micro-batch into valid and quarantined rows and write both.

    Output goes to ``batch_id=<n>`` folders in overwrite mode, so running a
    batch twice leaves one copy of its rows.
    """
    rows = batch.select(*VALIDATION_COLUMNS)
    valid_claims(rows).write.mode("overwrite").parquet(f"{valid_path}/batch_id={batch_id}")
    quarantine_claims(rows).write.mode("overwrite").parquet(
        f"{quarantine_path}/batch_id={batch_id}")


def start_claim_validation(spark: SparkSession, source: str, valid_path: str,
                           quarantine_path: str, checkpoint: str,
                           max_files_per_trigger: int | None = None,
                           trigger: dict | None = None):
    """Validate claim files as they arrive; return the running ``StreamingQuery``.

    Valid rows (their eight checked columns) are appended under
    ``valid_path``, failing rows with ``failed_rules`` under
    ``quarantine_path``; read either back with ``read_batches``.
    """
    stream = claim_stream(spark, source, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(
        lambda batch, batch_id: validate_batch(batch, batch_id, valid_path, quarantine_path))
    return start(writer, checkpoint, trigger)


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """Rows written by micro-batches under ``path``, without the batch column."""
    return spark.read.parquet(path).drop("batch_id")


def _treatment_table(spark: SparkSession, name: str, path: str | None, buckets: int) -> DataFrame:
    """The catalog table, bucketed by all its columns; registers what is at ``path`` already."""
    columns = ", ".join(TREATMENT_COLUMNS)
    typed = ", ".join(f"{c} STRING" for c in TREATMENT_COLUMNS)
    location = f"LOCATION '{path}'" if path else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({typed}) USING parquet "
              f"CLUSTERED BY ({columns}) SORTED BY ({columns}) INTO {buckets} BUCKETS {location}")
    return spark.table(name)


def new_treatments(batch: DataFrame, known: DataFrame, buckets: int = TREATMENT_BUCKETS) -> DataFrame:
    """The batch's distinct treatment tuples that ``known`` does not hold.

    The tuples are dealt into the buckets of the table, so that the table itself is read in
    place and never shuffled, whatever its size. Plain equality allows that. It does not
    hold for NULL, so the few tuples with a missing value are compared apart from the rest.
    """
    columns = list(TREATMENT_COLUMNS)
    missing = F.expr(" or ".join(f"{c} is null" for c in columns))
    tuples = provider_treatments(batch)
    # An outer join, as the optimizer would move an anti-join ahead of the dealing.
    dealt = tuples.where(~missing).repartition(buckets, *columns)
    complete = dealt.join(known.withColumn("known", F.lit(True)), columns, "left").where("known is null").drop("known")
    partial, known_partial = tuples.where(missing), known.where(missing)
    same = [partial[c].eqNullSafe(known_partial[c]) for c in columns]
    return complete.unionByName(partial.join(known_partial, same, "left_anti"))


def merge_treatments(batch: DataFrame, table: str, path: str | None = None,
                     buckets: int = TREATMENT_BUCKETS) -> None:
    """Insert the batch's treatment tuples not yet in ``table``; replaying a batch inserts nothing."""
    known = _treatment_table(batch.sparkSession, table, path, buckets)
    writer = new_treatments(batch, known, buckets).write.mode("append").format("parquet")
    if path:
        writer = writer.option("path", path)
    writer.bucketBy(buckets, *TREATMENT_COLUMNS).sortBy(*TREATMENT_COLUMNS).saveAsTable(table)


def start_treatment_upsert(spark: SparkSession, source: str, checkpoint: str,
                           table: str = "prov_treatment", path: str | None = None,
                           max_files_per_trigger: int | None = None,
                           trigger: dict | None = None, buckets: int = TREATMENT_BUCKETS):
    """Merge each arriving claim file into the treatment table; return the query.

    ``buckets`` is fixed when the table is made; choose it so that a bucket of the finished
    table fits a task.
    """
    stream = claim_stream(spark, source, max_files_per_trigger).select(
        "npi", "state", "hcpcs_code")
    writer = stream.writeStream.foreachBatch(
        lambda batch, batch_id: merge_treatments(batch, table, path, buckets))
    return start(writer, checkpoint, trigger)


def start_text_landing(spark: SparkSession, source: str, checkpoint: str, table: str,
                       path: str, max_files_per_trigger: int | None = None,
                       trigger: dict | None = None):
    """Append the lines of arriving claims text files to a catalog table; return the query.

    Every line is kept whole, also header, blank, short and repeated ones, with its file, its
    number of fields and the fields that say who billed what. Spark's file sink logs which
    files belong to a finished micro-batch, so a restart loses and repeats nothing.
    """
    landed = with_claim_fields(text_stream(spark, source, max_files_per_trigger))
    writer = landed.writeStream.option("checkpointLocation", checkpoint).format("parquet").option("path", path)
    return writer.trigger(**({"availableNow": True} if trigger is None else trigger)).toTable(table)
