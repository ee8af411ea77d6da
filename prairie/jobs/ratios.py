"""Seniors-per-provider jobs over a folder of landed tables.

Each function takes a SparkSession and the folder holding
``provider_services.parquet`` and ``state_seniors.parquet`` and returns a
DataFrame; nothing runs until the caller acts on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from prairie.plans import ratios as plan
from prairie.sources import tables


def _claims(spark: SparkSession, folder: str) -> DataFrame:
    return tables.provider_services(spark, folder)


def _population(spark: SparkSession, folder: str) -> DataFrame:
    return tables.state_seniors(spark, folder)


def provider_ratios(spark: SparkSession, folder: str) -> DataFrame:
    """Seniors per GP or MHP provider by state and group, ascending by ratio."""
    return plan.provider_ratios(_claims(spark, folder), _population(spark, folder))


def provider_group_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct GP and MHP providers per state: the provider side of the ratios."""
    return plan.provider_group_counts(_claims(spark, folder))


def approx_provider_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct GP and MHP providers per state (HyperLogLog++)."""
    return plan.approx_provider_group_counts(_claims(spark, folder))


def senior_population(spark: SparkSession, folder: str) -> DataFrame:
    """States with a usable senior count, cleaned to a number."""
    return plan.senior_population(_population(spark, folder))


def senior_population_dropped(spark: SparkSession, folder: str) -> DataFrame:
    """Population rows left out for want of a usable senior count."""
    return plan.population_dropped(_population(spark, folder))


def provider_ratio_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summary statistics of the ratios per provider group."""
    return plan.ratio_summary(
        plan.provider_ratios_unordered(_claims(spark, folder), _population(spark, folder)))


def provider_ratio_box(spark: SparkSession, folder: str) -> DataFrame:
    """Box-plot figures of the ratios per provider group."""
    return plan.ratio_box(
        plan.provider_ratios_unordered(_claims(spark, folder), _population(spark, folder)))


def ratio_box_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Ratio rows beyond their group's box-plot fences."""
    return plan.ratio_outliers(
        plan.provider_ratios_unordered(_claims(spark, folder), _population(spark, folder)))


def provider_ratio_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """GP and MHP ratios side by side per state."""
    return plan.ratios_by_state(
        plan.provider_ratios_unordered(_claims(spark, folder), _population(spark, folder)))


def provider_ratio_unmatched(spark: SparkSession, folder: str) -> DataFrame:
    """Provider groups without population and population rows without providers."""
    return plan.ratio_join_unmatched(_claims(spark, folder), _population(spark, folder))


def provider_ratio_history(spark: SparkSession, folder: str) -> DataFrame:
    """Seniors per provider by claims year, state and group."""
    return plan.provider_ratio_history(_claims(spark, folder), _population(spark, folder))
