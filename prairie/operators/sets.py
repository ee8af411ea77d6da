"""Set operations."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_years(frames: Mapping[int, DataFrame], column: str = "year") -> DataFrame:
    """Tag each frame with its year label and append them all, duplicates kept."""
    if not frames:
        raise ValueError("union_years needs at least one frame")
    tagged = [df.withColumn(column, F.lit(int(year))) for year, df in frames.items()]
    out = tagged[0]
    for df in tagged[1:]:
        out = out.unionByName(df)
    return out
