"""Aggregations: counts, distinct counts, summaries, histograms and box plots.

Summaries and box statistics use exact, linearly interpolated percentiles
(Spark's ``percentile``, which agrees with pandas and NumPy's default), never
``percentile_approx`` or ``DataFrame.summary``. Exact percentiles combine
partial results map-side but hold each group's distinct values in memory when
merging, so they are meant for already aggregated inputs such as one count
per state and year, not for raw fact rows. Box statistics take each group's
quartiles as a window aggregate so their input is read only once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F



def count_rows(df: DataFrame, name: str = "total_cnt") -> DataFrame:
    """One row: the number of rows of ``df``."""
    return df.agg(F.count(F.lit(1)).alias(name))


def distinct_count(df: DataFrame, by: Sequence[str], column: str = "npi",
                   name: str = "providers") -> DataFrame:
    """Exact distinct values of ``column`` per group (NULLs not counted, '' counted).

    Spark plans this as two aggregations: (group, value) pairs are first
    de-duplicated map-side, so a value repeated on many rows is shuffled once
    per task, then counted per group.
    """
    return df.groupBy(*by).agg(F.count_distinct(F.col(column)).alias(name))


def approx_distinct_count(df: DataFrame, by: Sequence[str], column: str = "npi",
                          name: str = "providers_approx", rsd: float = 0.01) -> DataFrame:
    """Estimated distinct values per group with a HyperLogLog++ sketch.

    Each task builds one fixed-size sketch per group and only sketches are
    shuffled, so the cost does not grow with the number of distinct values.
    With ``rsd=0.01`` the typical relative error is about 1%, and small counts
    are almost always exact.
    """
    return df.groupBy(*by).agg(
        F.approx_count_distinct(F.col(column), rsd).cast("bigint").alias(name))


def _quartiles(value: str):
    return F.percentile(F.col(value).cast("double"), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))


def summary_stats(df: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """n, mean, sample std, min, p25, p50, p75 and max of ``value`` per group."""
    v = F.col(value).cast("double")
    stats = df.groupBy(*by).agg(
        F.count(v).alias("n"),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("std"),
        F.min(v).alias("min"),
        _quartiles(value).alias("_q"),
        F.max(v).alias("max"),
    )
    return stats.select(
        *by, "n", "mean", "std", "min",
        F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75"),
        "max",
    )


def _group_keys(df: DataFrame, by: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Group keys to partition on; a constant key stands in for "no groups"."""
    if by:
        return df, list(by)
    return df.withColumn("_all", F.lit(0)), ["_all"]


def _with_fences(df: DataFrame, value: str, by: Sequence[str], whis: float) -> DataFrame:
    """Each row with its group's quartiles and fences, in one pass over ``df``.

    The quartiles are a window aggregate over the group, so the input is read
    once and shuffled once (by group); an aggregation on the same keys that
    follows needs no further exchange. A group's rows meet in one task, which
    suits the aggregated inputs these statistics are for (one value per state
    and year, or per state and provider group).
    """
    w = Window.partitionBy(*by)
    quartiles = F.percentile(F.col("_v"), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).over(w)
    rows = df.withColumn("_v", F.col(value).cast("double")).withColumn("_q", quartiles)
    q1, q3 = F.col("_q")[0], F.col("_q")[2]
    return (rows.withColumn("_lo_fence", q1 - F.lit(whis) * (q3 - q1))
            .withColumn("_hi_fence", q3 + F.lit(whis) * (q3 - q1)))


def describe(df: DataFrame, value: str, by: Sequence[str] = (), whis: float = 1.5) -> DataFrame:
    """Summary and box statistics in one row per group.

    Columns: n, mean, std, min, p25, p50, p75, max, whisker_lo, whisker_hi,
    n_outliers. A whisker is the furthest value within ``whis`` IQR of the
    box, clamped so it never lies inside the box; outliers lie strictly
    beyond the fences.
    """
    out_keys = list(by)
    keyed, keys = _group_keys(df, by)
    rows = _with_fences(keyed, value, keys, whis)
    v, lo, hi = F.col("_v"), F.col("_lo_fence"), F.col("_hi_fence")
    stats = rows.groupBy(*keys).agg(
        F.count(v).alias("n"),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("std"),
        F.min(v).alias("min"),
        F.first("_q").alias("_q"),
        F.max(v).alias("max"),
        F.min(F.when(v >= lo, v)).alias("_w_lo"),
        F.max(F.when(v <= hi, v)).alias("_w_hi"),
        F.count_if((v < lo) | (v > hi)).alias("n_outliers"),
    )
    p25, p50, p75 = F.col("_q")[0], F.col("_q")[1], F.col("_q")[2]
    return stats.select(
        *out_keys, "n", "mean", "std", "min",
        p25.alias("p25"), p50.alias("p50"), p75.alias("p75"), "max",
        F.least(F.col("_w_lo"), p25).alias("whisker_lo"),
        F.greatest(F.col("_w_hi"), p75).alias("whisker_hi"),
        F.col("n_outliers").cast("bigint").alias("n_outliers"),
    )


def box_stats(df: DataFrame, value: str, by: Sequence[str] = (), whis: float = 1.5) -> DataFrame:
    """Box-plot figures per group: n, q1, median, q3, whisker_lo, whisker_hi, n_outliers."""
    full = describe(df, value, by, whis)
    return full.select(*by, "n", F.col("p25").alias("q1"), F.col("p50").alias("median"),
                       F.col("p75").alias("q3"), "whisker_lo", "whisker_hi", "n_outliers")


def box_outliers(df: DataFrame, value: str, by: Sequence[str] = (), whis: float = 1.5,
                 side: str = "side") -> DataFrame:
    """Rows of ``df`` beyond their group's fences, with ``side`` 'low' or 'high'."""
    keyed, keys = _group_keys(df, by)
    rows = _with_fences(keyed, value, keys, whis)
    v = F.col("_v")
    labelled = rows.withColumn(
        side,
        F.when(v < F.col("_lo_fence"), F.lit("low")).when(v > F.col("_hi_fence"), F.lit("high")),
    )
    helper = ["_v", "_q", "_lo_fence", "_hi_fence"] + ([] if by else ["_all"])
    return labelled.where(F.col(side).isNotNull()).drop(*helper)


def histogram(df: DataFrame, value: str, lo: int = 0, hi: int = 160, width: int = 20,
              by: Sequence[str] = ()) -> DataFrame:
    """Rows per fixed-width bin of ``value``: ``[by...,] bin_lo, bin_hi, n``.

    Bins are half-open, [lo, lo+width), ..., except the last, which also
    holds ``hi``. Values outside [lo, hi] fall in no bin. Every bin appears,
    with 0 when empty, for every group present in ``df``.
    """
    by = list(by)
    bins = (hi - lo) // width
    v = F.col(value)
    index = F.least(F.floor((v - F.lit(lo)) / F.lit(width)).cast("int"), F.lit(bins - 1))
    in_range = (v >= F.lit(lo)) & (v <= F.lit(hi))
    counts = F.array(*(F.count_if(in_range & (index == i)) for i in range(bins)))
    filled = df.groupBy(*by).agg(counts.alias("_n")).select(*by, F.posexplode("_n").alias("_bin", "n"))
    return filled.select(
        *by,
        (F.lit(lo) + F.col("_bin") * F.lit(width)).cast("int").alias("bin_lo"),
        (F.lit(lo) + (F.col("_bin") + 1) * F.lit(width)).cast("int").alias("bin_hi"),
        F.col("n").cast("bigint").alias("n"),
    )
