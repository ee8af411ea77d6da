"""Data-quality operators over claim rows: flag, split, profile and audit.

All of them are narrow (row-wise) except the profiles, which are single
aggregations whose partial results are combined map-side, so a file or state
holding most of the rows does not slow one task down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prairie.functions.rules import CLAIM_RULES, amount_ok, failed_flag_name, rule_failures


def flag_claims(df: DataFrame, rules: dict | None = None) -> DataFrame:
    """Add ``rN_failed`` for every rule and ``error_count`` (int).

    Every rule is evaluated on every row, so one failure never hides the
    next. Rules that only apply to individuals are false for other rows.
    """
    failures = rule_failures(rules)
    flags = [flag.alias(failed_flag_name(name)) for name, flag in failures.items()]
    flagged = df.select("*", *flags)
    count = sum((F.col(failed_flag_name(n)).cast("int") for n in failures), F.lit(0))
    return flagged.withColumn("error_count", count.cast("int"))


def _flag_names(rules: dict | None) -> list[str]:
    return [failed_flag_name(n) for n in (CLAIM_RULES if rules is None else rules)]


def valid_claims(df: DataFrame, rules: dict | None = None) -> DataFrame:
    """Rows passing every rule, with their columns unchanged."""
    flagged, flags = flag_claims(df, rules), _flag_names(rules)
    for flag in flags:
        flagged = flagged.where(~F.col(flag))
    return flagged.drop(*flags, "error_count")


def quarantine_claims(df: DataFrame, rules: dict | None = None) -> DataFrame:
    """Rows failing at least one rule, plus ``failed_rules`` (array of rule names)."""
    names = list(CLAIM_RULES if rules is None else rules)
    flagged = flag_claims(df, rules)
    failed = F.array_compact(F.array(*[
        F.when(F.col(failed_flag_name(n)), F.lit(n)) for n in names
    ]))
    return (flagged.where(F.col("error_count") > 0)
            .withColumn("failed_rules", failed)
            .drop(*_flag_names(rules), "error_count"))


def split_valid(df: DataFrame, rules: dict | None = None) -> tuple[DataFrame, DataFrame]:
    """(valid rows, quarantined rows with ``failed_rules``); together they are ``df``."""
    return valid_claims(df, rules), quarantine_claims(df, rules)


def claim_error_profile(df: DataFrame, rules: dict | None = None,
                        by: list[str] | None = None) -> DataFrame:
    """Rows failing each rule: ``[by...,] n_rows, rule, n_failed``, one row per rule.

    Without ``by`` this is one global aggregation of eight conditional
    counts; with ``by`` (e.g. ``source_file``) there is one row per group and
    rule. A row failing several rules counts under each.
    """
    by = list(by or [])
    failures = rule_failures(rules)
    aggs = [F.count(F.lit(1)).alias("n_rows")] + [
        F.count_if(flag).alias(name) for name, flag in failures.items()
    ]
    counted = df.groupBy(*by).agg(*aggs)
    long = counted.unpivot(by + ["n_rows"], list(failures), "rule", "n_failed")
    return long.select(*by, "n_rows", "rule", F.col("n_failed").cast("bigint").alias("n_failed"))


def audit_charge_amounts(df: DataFrame, column: str = "avg_submitted_chrg_amt") -> DataFrame:
    """Rows whose amount is not a plain money amount (R9), NULL and '' included."""
    return df.where(~amount_ok(F.col(column)))
