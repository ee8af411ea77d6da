"""Writing results: tab-separated record files, TSV reports and catalog tables.

Sinks are the only places that run actions. Every file sink refuses an output
folder that already exists, so a rerun never mixes two results. Output is
spread over many files by default; ``single_file=True`` gathers it into one
file, which is only sensible for small results.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from prairie.functions.fields import trailing_text


def write_records(df: DataFrame, path: str, columns: Sequence[str] | None = None,
                  single_file: bool = False) -> int:
    """Write each row as one tab-separated text line; return the number written.

    Fields are written as they are. Trailing NULL fields are left off, so a
    record read from a short line is written back as that short line. The
    count is taken while writing (an ``Observation``), not by a second job.
    """
    columns = list(columns or df.columns)
    lines = df.select(F.concat_ws("\t", *trailing_text(columns)).alias("value"))
    if single_file:
        lines = lines.repartition(1)
    observation = Observation("records_written")
    observed = lines.observe(observation, F.count(F.lit(1)).alias("n"))
    observed.write.mode("errorifexists").text(path)
    return int(observation.get["n"])


def write_tsv(df: DataFrame, path: str, order_by: Iterable[str | Column] | None = None,
              single_file: bool = False) -> None:
    """Write a tab-separated file set with a header line.

    With ``order_by`` the rows are written in that order: globally sorted
    (range-partitioned) across files, or sorted inside the one file when
    ``single_file``. Spaces inside values are kept.
    """
    out = df
    order = list(order_by or [])
    if single_file:
        out = out.repartition(1)
        if order:
            out = out.sortWithinPartitions(*order)
    elif order:
        out = out.orderBy(*order)
    (
        out.write.mode("errorifexists")
        .option("sep", "\t")
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("emptyValue", "")
        .csv(path)
    )


def save_table(df: DataFrame, name: str, path: str | None = None,
               bucket_by: Sequence[str] | None = None, buckets: int = 0) -> list[str]:
    """Overwrite catalog table ``name`` with ``df``; return the tables of its database.

    ``path`` stores the table at an explicit location, which also lets a new
    session overwrite a table an earlier one left behind. ``bucket_by`` with
    ``buckets`` > 0 hash-buckets the table, so later joins and aggregations on
    those columns read it without a shuffle.
    """
    writer = df.write.mode("overwrite").format("parquet")
    if path:
        writer = writer.option("path", path)
    if bucket_by and buckets > 0:
        writer = writer.bucketBy(buckets, *bucket_by).sortBy(*bucket_by)
    writer.saveAsTable(name)
    spark = df.sparkSession
    database = name.rsplit(".", 1)[0] if "." in name else spark.catalog.currentDatabase()
    return sorted(t.name for t in spark.catalog.listTables(database))


def publish_table(df: DataFrame, name: str) -> DataFrame:
    """Save ``df`` as the new version of catalog table ``name`` and return that version.

    Each version gets a folder of its own in the warehouse and is written in full before the
    table points to it, so readers see the old rows or the new ones, and a query that runs
    over the old version can finish. Old versions stay until someone deletes their folders.
    """
    spark = df.sparkSession
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    path = f"{warehouse}/{name.replace('.', '/')}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
        spark.catalog.refreshTable(name)
    else:
        spark.catalog.createTable(name, path=path, source="parquet", schema=df.schema)
    return spark.table(name)


def query_tables(spark: SparkSession, sql: str, **frames: DataFrame) -> DataFrame:
    """Run SQL over catalog tables, which it names, and frames, which it writes as ``{name}``.

    Frames are handed over with the statement. No view is left behind, and a view of the
    caller's that has the same name stays what it was.
    """
    return spark.sql(sql, **frames)
