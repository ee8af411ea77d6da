"""Claim analyses: state counts, exports, checkups, treatments and profiles.

All of them read provider-service rows with the values as written. Counting
analyses aggregate map-side first, so the organisation that bills a tenth of
all rows, or a state holding a third of them, only adds one partial row per
task to the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prairie.functions.groups import provider_group
from prairie.functions.lookups import CLAIM_FIELDS, VALIDATION_COLUMNS
from prairie.functions.rules import provider_type_ok
from prairie.operators.aggregates import approx_distinct_count, count_rows, distinct_count
from prairie.operators.filters import (
    filter_checkups,
    filter_name_prefix,
    filter_state,
    filter_treatments,
)
from prairie.operators.joins import classify_treatments
from prairie.operators.quality import (
    audit_charge_amounts,
    claim_error_profile,
    flag_claims,
    quarantine_claims,
    valid_claims,
)
from prairie.sources.claims import project_claims

TREATMENT_COLUMNS = ("npi", "state", "treatment_class", "treatment_type")


def state_claim_count(claims: DataFrame, state: str = "CA") -> DataFrame:
    """Rows (not providers) whose state is exactly ``state``: one row, ``total_cnt``."""
    return count_rows(filter_state(claims.select("state"), state))


def state_claim_counts(claims: DataFrame) -> DataFrame:
    """Rows per state as written: ``state, total_cnt``; NULL forms its own row."""
    return claims.groupBy("state").agg(F.count(F.lit(1)).alias("total_cnt"))


def name_subset(claims: DataFrame, prefix: str = "A") -> DataFrame:
    """Rows whose last or organisation name starts with ``prefix``, all 26 fields."""
    return filter_name_prefix(project_claims(claims, "all"), prefix)


def rule_flags(claims: DataFrame) -> DataFrame:
    """The eight checked columns with one failure flag per rule and ``error_count``."""
    return flag_claims(project_claims(claims, "validation"))


def valid_rows(claims: DataFrame) -> DataFrame:
    """Rows passing all eight rules, as their eight checked columns."""
    return valid_claims(project_claims(claims, "validation"))


def quarantined_rows(claims: DataFrame) -> DataFrame:
    """Rows failing a rule, as their eight columns and ``failed_rules``."""
    return quarantine_claims(project_claims(claims, "validation"))


def error_profile(claims: DataFrame) -> DataFrame:
    """Rows failing each rule: ``rule, n_failed``, all eight rules listed."""
    profile = claim_error_profile(project_claims(claims, "validation"))
    return profile.select("rule", "n_failed")


def error_profile_by_file(claims: DataFrame) -> DataFrame:
    """Per landed file and rule: ``source_file, rule, n_rows, n_failed``."""
    profile = claim_error_profile(claims.select(*VALIDATION_COLUMNS, "source_file"),
                                  by=["source_file"])
    return profile.select("source_file", "rule", "n_rows", "n_failed")


def charge_amount_audit(claims: DataFrame) -> DataFrame:
    """Rows whose average submitted charge is not a plain money amount."""
    return audit_charge_amounts(claims.select("npi", "hcpcs_code", "avg_submitted_chrg_amt"))


def valid_checkups(claims: DataFrame) -> DataFrame:
    """Checkup claims passing all eight rules, as their eight columns.

    The cheap code test runs before the rules; the result is the same as
    validating first.
    """
    return valid_claims(filter_checkups(project_claims(claims, "validation")))


def checkup_counts_by_state(claims: DataFrame) -> DataFrame:
    """Valid checkup rows per state and code: ``state, hcpcs_code, n_rows``."""
    return valid_checkups(claims).groupBy("state", "hcpcs_code").agg(
        F.count(F.lit(1)).alias("n_rows"))


def checkup_providers_by_state(claims: DataFrame) -> DataFrame:
    """Distinct providers per state with a valid checkup: ``state, n_providers``."""
    return distinct_count(valid_checkups(claims), ["state"], "npi", "n_providers")


def treatment_lines(claims: DataFrame) -> DataFrame:
    """Rows billing a treatment code, with ``treatment_class`` and ``treatment_type``."""
    rows = filter_treatments(project_claims(claims, "treatment"))
    return classify_treatments(rows).select("npi", "state", "hcpcs_code", "treatment_class",
                                            "treatment_type")


def provider_treatments(claims: DataFrame) -> DataFrame:
    """Distinct ``npi, state, treatment_class, treatment_type``.

    Distinctness is taken after the lookup, so two codes of one treatment
    type collapse into one row.
    """
    return treatment_lines(claims).select(*TREATMENT_COLUMNS).distinct()


def treatment_provider_counts(claims: DataFrame) -> DataFrame:
    """Distinct providers per state and treatment: ``..., n_providers``."""
    return distinct_count(treatment_lines(claims),
                          ["state", "treatment_class", "treatment_type"], "npi", "n_providers")


def approx_treatment_provider_counts(claims: DataFrame, rsd: float = 0.01) -> DataFrame:
    """As ``treatment_provider_counts`` but estimated: ``n_providers_approx``."""
    return approx_distinct_count(treatment_lines(claims),
                                 ["state", "treatment_class", "treatment_type"], "npi",
                                 "n_providers_approx", rsd)


def providers_by_state_type(claims: DataFrame) -> DataFrame:
    """Rows and distinct providers per (state, provider_type) as written."""
    return claims.groupBy("state", "provider_type").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("npi").alias("n_providers"),
    )


def provider_type_groups(claims: DataFrame) -> DataFrame:
    """Per written provider type: its group, whether it fails R7, rows and providers."""
    counted = claims.groupBy("provider_type").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("npi").alias("n_providers"),
    )
    return counted.select(
        "provider_type",
        provider_group(F.col("provider_type")).alias("provider_group"),
        (~provider_type_ok(F.col("provider_type"))).alias("r7_failed"),
        "n_rows", "n_providers",
    )




def short_lines_by_file(claims: DataFrame) -> DataFrame:
    """Lines per landed file, and those that end before the procedure code."""
    last_fields = CLAIM_FIELDS[CLAIM_FIELDS.index("hcpcs_code"):]
    return claims.groupBy("source_file").agg(
        F.count("*").alias("n_lines"),
        F.count_if(F.coalesce(*last_fields).isNull()).alias("n_short"))
