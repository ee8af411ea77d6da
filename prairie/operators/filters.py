"""Row filters. Each keeps rows as they are; none changes a value."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prairie.functions.lookups import (
    CHECKUP_CODES,
    STATE_CODES_50,
    STATE_NAMES,
    TREATMENT_CODES,
)
from prairie.operators.derive import clean_population


def filter_event_type(df: DataFrame, text: str = "Tornado", column: str = "event_type") -> DataFrame:
    """Rows whose event type contains ``text`` (case-sensitive substring).

    'Tornado/Waterspout' and '"Tornado"' match 'Tornado'; 'TORNADO' does not.
    """
    return df.where(F.col(column).contains(text))


def filter_known_states(df: DataFrame, names: Iterable[str] = STATE_NAMES,
                        column: str = "state") -> DataFrame:
    """Rows whose state is exactly one of ``names`` (no trimming, no case change)."""
    return df.where(F.col(column).isin(*names))


def filter_state(df: DataFrame, state: str = "CA", column: str = "state") -> DataFrame:
    """Rows whose state equals ``state`` exactly ('ca' and 'CA ' do not match 'CA')."""
    return df.where(F.col(column) == F.lit(state))


def filter_name_prefix(df: DataFrame, prefix: str = "A", column: str = "last_org_name") -> DataFrame:
    """Rows whose name, upper-cased and untrimmed, starts with ``prefix``.

    'allen' matches 'A'; ' Avery' does not (the leading space stays).
    """
    return df.where(F.upper(F.col(column)).startswith(prefix.upper()))


def filter_checkups(df: DataFrame, codes: Iterable[str] = CHECKUP_CODES,
                    column: str = "hcpcs_code") -> DataFrame:
    """Rows billing one of the checkup codes, compared exactly."""
    return df.where(F.col(column).isin(*codes))


def filter_treatments(df: DataFrame, codes: Iterable[str] = TREATMENT_CODES,
                      column: str = "hcpcs_code") -> DataFrame:
    """Rows billing one of the radiation or immunology treatment codes, compared exactly."""
    return df.where(F.col(column).isin(*codes))


def filter_provider_scope(df: DataFrame, states: Iterable[str] = STATE_CODES_50,
                          groups: Iterable[str] = ("GP", "MHP")) -> DataFrame:
    """Rows of a counted provider group whose state is one of the 50 states."""
    return df.where(F.col("provider_group").isin(*groups) & F.col("state").isin(*states))


def filter_numeric_population(df: DataFrame, raw: str = "seniors_raw") -> DataFrame:
    """Rows whose population count is a plain number; adds it as ``seniors`` (bigint)."""
    return clean_population(df, raw).where(F.col("seniors").isNotNull())
