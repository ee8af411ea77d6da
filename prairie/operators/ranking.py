"""Sorts, top-k and previews."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, value: str, k: int = 5, by: Sequence[str] = (),
          ties: Sequence[str] = ("state",), rank: str = "rank") -> DataFrame:
    """The ``k`` rows with the largest ``value`` per group, numbered 1..k in ``rank``.

    Ties are broken by ``ties`` ascending, so every position is taken by one
    row (``row_number``, not ``rank``). Spark cuts each group to ``k`` rows
    before the final sort, and without groups takes the top ``k`` with one
    bounded sort per task before numbering those ``k`` rows.
    """
    order = [F.col(value).desc()] + [F.col(t).asc() for t in ties]
    by = list(by)
    if by:
        w = Window.partitionBy(*by).orderBy(*order)
        return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= k)
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank, F.row_number().over(Window.orderBy(*order)))


def sort_by_measure(df: DataFrame, value: str, ties: Sequence[str] = ()) -> DataFrame:
    """All rows in ascending order of ``value``, then of ``ties``."""
    return df.orderBy(F.col(value).asc(), *[F.col(t).asc() for t in ties])


def preview_rows(df: DataFrame, columns: Sequence[str], n: int = 5,
                 order_by: Sequence[str] | None = None) -> DataFrame:
    """``n`` rows of the chosen columns, in a fixed order so the preview repeats."""
    order = list(order_by or columns)
    return df.select(*columns).orderBy(*order).limit(n)
