"""From raw documents to token files: the stages that a training corpus passes through.

Each stage takes the session, the documents that the stage before it kept, and the folder
of the other tables. All but the last return documents with their own columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prairie.llm import decontamination, mixing, near_duplicates, queries, toxicity
from prairie.sources.storage import written

ROW = "row_of_corpus"
KEEP_ALL_EPOCHS = 2.0  #: room to bring a domain down to half its share while every document stays


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out the documents that the toxicity classifier rejects."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(queries.fold() != 0)
    rejected = toxicity.score_toxicity(docs, labels).where("predicted = 1").select("doc_id")
    return docs.join(written(rejected, "toxic"), "doc_id", "left_anti")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first row of each class of near duplicates, also where ids repeat."""
    rows = written(docs.withColumn(ROW, F.monotonically_increasing_id()), "rows")
    classes = near_duplicates.near_duplicates(rows.select(F.col(ROW).alias("doc_id"), "text"))
    surplus = written(classes.where("doc_id <> class_id").select(F.col("doc_id").alias(ROW)), "surplus")
    return rows.join(surplus, ROW, "left_anti").drop(ROW)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out the documents that hold a benchmark item."""
    leaks = decontamination.find_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(written(leaks.select("doc_id").distinct(), "leaks"), "doc_id", "left_anti")


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents so that domains reach their target weights, and leave none out.

    Toxic text has no target: an earlier stage removes it, and what it missed is not to be repeated.
    """
    targets = {name: weight for name, weight in queries.DOMAIN_WEIGHTS.items() if name != "toxic"}
    return mixing.draw_copies(docs, queries.domain_mix(docs, sf_dir, targets, KEEP_ALL_EPOCHS, least_rate=1.0))


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token files and return each document's place in them."""
    return queries.encode_corpus(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("domain mixing", mix_domains),
    ("token files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents, each on what the one before it has written."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
