"""Claim jobs over a folder of landed tables (``provider_services.parquet``).

Each function takes a SparkSession and the folder and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from prairie.plans import billing, years
from prairie.plans import claims as plan
from prairie.sources import tables
from prairie.sources.sinks import publish_table


def _claims(spark: SparkSession, folder: str) -> DataFrame:
    return tables.provider_services(spark, folder)


def california_claim_count(spark: SparkSession, folder: str) -> DataFrame:
    """Number of claim rows whose state is exactly 'CA'."""
    return plan.state_claim_count(_claims(spark, folder), "CA")


def state_claim_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Claim rows per state as written."""
    return plan.state_claim_counts(_claims(spark, folder))


def name_prefix_export(spark: SparkSession, folder: str) -> DataFrame:
    """Claim rows whose last or organisation name starts with A, all 26 fields."""
    return plan.name_subset(_claims(spark, folder), "A")


def claim_rule_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Every claim row with a failure flag per rule and its error count."""
    return plan.rule_flags(_claims(spark, folder))


def claim_error_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rows failing each of the eight rules."""
    return plan.error_profile(_claims(spark, folder))


def claim_error_profile_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed file: rows, and rows failing each rule."""
    return plan.error_profile_by_file(_claims(spark, folder))


def valid_claim_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Claim rows passing all eight rules."""
    return plan.valid_rows(_claims(spark, folder))


def claim_quarantine_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Claim rows failing a rule, with the names of the rules they fail."""
    return plan.quarantined_rows(_claims(spark, folder))


def charge_amount_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Claim rows whose average submitted charge is not a plain money amount."""
    return plan.charge_amount_audit(_claims(spark, folder))


def valid_checkups_export(spark: SparkSession, folder: str) -> DataFrame:
    """Valid annual-wellness and preventive checkup claims."""
    return plan.valid_checkups(_claims(spark, folder))


def checkup_counts_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Valid checkup rows per state and code."""
    return plan.checkup_counts_by_state(_claims(spark, folder))


def checkup_providers_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct providers per state with a valid checkup."""
    return plan.checkup_providers_by_state(_claims(spark, folder))


def treatment_claim_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Claim rows billing a radiation or immunology treatment, classified."""
    return plan.treatment_lines(_claims(spark, folder))


def provider_treatment_table(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct provider treatments (npi, state, class, type)."""
    return plan.provider_treatments(_claims(spark, folder))


def treatment_provider_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct providers per state and treatment type."""
    return plan.treatment_provider_counts(_claims(spark, folder))


def approx_treatment_provider_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct providers per state and treatment type."""
    return plan.approx_treatment_provider_counts(_claims(spark, folder))


def providers_by_state_type(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and distinct providers per state and written provider type."""
    return plan.providers_by_state_type(_claims(spark, folder))


def provider_type_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Profile of each written provider type."""
    return plan.provider_type_groups(_claims(spark, folder))


def claim_short_lines_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Lines per claims file and how many are too short to land."""
    return plan.short_lines_by_file(_claims(spark, folder))


def submitted_charge_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Claim rows whose submitted charge is far out of line for their procedure."""
    return billing.submitted_charge_outliers(_claims(spark, folder))


def treatment_type_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Save the provider treatments as table ``prov_treatment`` and pair the types in it."""
    publish_table(plan.provider_treatments(_claims(spark, folder)), "prov_treatment")
    return billing.treatment_type_pairs(spark, "prov_treatment")


def provider_directory(spark: SparkSession, folder: str) -> DataFrame:
    """Save one current record per provider as table ``provider_directory``."""
    return publish_table(billing.provider_directory(_claims(spark, folder)), "provider_directory")


def treatment_spending(spark: SparkSession, folder: str) -> DataFrame:
    """Services and payments per claims year, state and treatment type."""
    return billing.treatment_spending(_claims(spark, folder))


def payment_price_index(spark: SparkSession, folder: str) -> DataFrame:
    """Payments per service against the year before, per state."""
    return years.payment_price_index(_claims(spark, folder))


def provider_turnover(spark: SparkSession, folder: str) -> DataFrame:
    """Providers gained, lost and moved since the year before, per state and group."""
    return years.provider_turnover(_claims(spark, folder))


def claim_line_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Procedures that one provider reports in several differing lines."""
    return years.claim_line_conflicts(_claims(spark, folder))
