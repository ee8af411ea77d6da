"""Derived columns: provider groups, cleaned population counts, ratios."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prairie.functions.groups import digits_only_count, provider_group


def classify_providers(df: DataFrame, groups: dict | None = None,
                       type_column: str = "provider_type") -> DataFrame:
    """Add ``provider_group`` ('GP', 'MHP' or 'else').

    For GP and MHP rows the state is upper-cased; other rows keep it as
    written.
    """
    grouped = df.withColumn("provider_group", provider_group(F.col(type_column), groups))
    counted = F.col("provider_group") != F.lit("else")
    return grouped.withColumn("state", F.when(counted, F.upper("state")).otherwise(F.col("state")))


def clean_population(df: DataFrame, raw: str = "seniors_raw") -> DataFrame:
    """Add ``seniors`` (bigint): the count without quotes and commas, NULL if not a number."""
    return df.withColumn("seniors", digits_only_count(F.col(raw)))


def seniors_per_provider(df: DataFrame) -> DataFrame:
    """Add ``ratio`` = seniors / providers, a double."""
    return df.withColumn("ratio", F.col("seniors").cast("double") / F.col("providers").cast("double"))
