"""Exact quartiles of raw rows, for groups of any size.

A group's rows never meet in one task. They are counted per band of values that agree in their
leading digits. Running counts over the bands, whose number has a fixed bound, show in which
band each wanted rank lies, and only there values are counted one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from prairie.sources.storage import written

BAND_DIGITS = 4  # at most 9,000 bands for each length of number


def _band(value: Column) -> Column:
    """The value with all but its leading digits set to zero."""
    width = F.greatest(F.length(value.cast("string")) - BAND_DIGITS, F.lit(0))
    return value - value % F.pow(F.lit(10), width).cast("bigint")


def _with_earlier(df: DataFrame, by: list[str], order: str) -> DataFrame:
    """Add ``earlier``, the rows that come before these in their group."""
    window = Window.partitionBy(*by).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return df.withColumn("earlier", F.coalesce(F.sum("n").over(window), F.lit(0)))


def quartiles(df: DataFrame, by: str, value: str) -> DataFrame:
    """First and third quartile per group, times four: ``by, q1_times_4, q3_times_4``.

    ``value`` is a non-negative whole number (bigint), and neither column is NULL. A quartile
    lies on a value or some quarters of the way to the next, so four times it is whole and
    comparisons with it are exact.

    The wanted bands, at most four per group, are written to ``spark.checkpoint.dir`` first.
    Spark then knows their size, and while they are few it drops all other rows before the
    values are counted and shuffled.
    """
    bands = _with_earlier(df.groupBy(by, _band(F.col(value)).alias("band")).agg(F.count("*").alias("n")), [by], "band")

    # A quartile is (4 - quarters) parts of the value at ``rank`` and ``quarters`` of the next.
    sized = bands.withColumn("size", F.sum("n").over(Window.partitionBy(by)))
    steps = (F.col("size") - 1) * F.col("quartile")
    ranked = sized.withColumn("quartile", F.explode(F.array(F.lit(1), F.lit(3)))).withColumns(
        {"quarters": steps % 4, "rank": F.floor(steps / 4)})
    parts = F.array(F.struct(F.col("rank"), (4 - F.col("quarters")).alias("weight")),
                    F.struct((F.col("rank") + 1).alias("rank"), F.col("quarters").alias("weight")))
    wanted = ranked.withColumn("part", F.explode(parts)).where(
        "part.weight > 0 and part.rank >= earlier and part.rank < earlier + n"
    ).select(by, "band", "quartile", "part.weight", (F.col("part.rank") - F.col("earlier")).alias("rank"))
    wanted = written(wanted, "quartile-bands")

    counts = df.groupBy(by, value).agg(F.count("*").alias("n")).withColumn("band", _band(F.col(value)))
    near = counts.join(wanted.select(by, "band").distinct(), [by, "band"], "left_semi")
    found = _with_earlier(near, [by, "band"], value).join(wanted, [by, "band"]).where(
        "rank >= earlier and rank < earlier + n")
    share = F.col(value).cast("decimal(18,0)") * F.col("weight")
    return found.groupBy(by).agg(*(
        F.sum(F.when(F.col("quartile") == q, share)).cast("decimal(20,0)").alias(f"q{q}_times_4") for q in (1, 3)))
