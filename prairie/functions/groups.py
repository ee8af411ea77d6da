"""Column expressions that classify providers and clean population counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from prairie.functions.lookups import PROVIDER_GROUPS


def provider_group(provider_type: Column, groups: dict | None = None) -> Column:
    """'GP', 'MHP' or 'else' for a written provider type.

    The type is upper-cased but not trimmed, so a trailing space keeps it out
    of its group. NULL gives 'else'.
    """
    groups = PROVIDER_GROUPS if groups is None else groups
    upper = F.upper(provider_type)
    expr = None
    for name, types in groups.items():
        cond = F.coalesce(upper.isin(*types), F.lit(False))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit("else"))


def digits_only_count(raw: Column) -> Column:
    """A population count as bigint, or NULL when it is not a plain number.

    Every double quote and comma is removed; what is left must be one or more
    ASCII digits (spaces are not removed, so ' 412905' is not a number).
    """
    cleaned = F.translate(raw, '",', "")
    return F.when(cleaned.rlike(r"\A[0-9]+\z"), cleaned.try_cast("bigint"))
