"""Seniors per provider: how many residents aged 65+ each general-practice or
mental-health provider serves, by state.

Provider side: claim rows are classified into GP and MHP by their written
specialty, kept for the 50 states, and distinct providers (npi) are counted
per state and group. Population side: the senior count is cleaned to a
number. The two meet in an exact inner join on the state code.

At scale the only heavy step is the provider count, a two-level aggregation
whose first level de-duplicates (state, group, npi) map-side; everything after
it has at most one row per state and group, so the join and sort are tiny.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prairie.functions.fields import claims_year
from prairie.functions.groups import digits_only_count, provider_group
from prairie.functions.lookups import PROVIDER_GROUPS, STATE_CODES_50
from prairie.operators.aggregates import (
    approx_distinct_count,
    box_outliers,
    box_stats,
    distinct_count,
    summary_stats,
)
from prairie.operators.derive import seniors_per_provider
from prairie.operators.filters import filter_numeric_population
from prairie.operators.joins import join_population
from prairie.operators.ranking import sort_by_measure

RATIO_COLUMNS = ("state", "provider_group", "seniors", "providers", "ratio")


def scoped_providers(claims: DataFrame, *carried: Column) -> DataFrame:
    """GP and MHP claim rows of the 50 states: ``npi, state, provider_group`` and what is carried.

    The same rows as ``classify_providers`` followed by
    ``filter_provider_scope``, written as one plain predicate so the scan
    filter stays a pair of set lookups.
    """
    counted_types = [t for types in PROVIDER_GROUPS.values() for t in types]
    in_scope = (F.upper("provider_type").isin(*counted_types)
                & F.upper("state").isin(*STATE_CODES_50))
    return claims.where(in_scope).select(
        "npi", F.upper("state").alias("state"),
        provider_group(F.col("provider_type")).alias("provider_group"), *carried)


def provider_group_counts(claims: DataFrame) -> DataFrame:
    """Distinct providers per state and group: ``state, provider_group, providers``.

    '' counts as a provider id, and one id may count in both groups.
    """
    return distinct_count(scoped_providers(claims), ["state", "provider_group"], "npi", "providers")


def approx_provider_group_counts(claims: DataFrame, rsd: float = 0.01) -> DataFrame:
    """As ``provider_group_counts`` but estimated: ``providers_approx``."""
    return approx_distinct_count(scoped_providers(claims), ["state", "provider_group"], "npi",
                                 "providers_approx", rsd)


def senior_population(population: DataFrame) -> DataFrame:
    """States with a usable senior count: ``state, seniors`` (state as written)."""
    return filter_numeric_population(population.select("state", "seniors_raw")).select(
        "state", "seniors")


def population_dropped(population: DataFrame) -> DataFrame:
    """Population rows without a usable senior count, for reporting."""
    return population.where(digits_only_count(F.col("seniors_raw")).isNull())


def provider_ratios_unordered(claims: DataFrame, population: DataFrame) -> DataFrame:
    counts = provider_group_counts(claims)
    joined = join_population(counts, senior_population(population))
    return seniors_per_provider(joined).select(*RATIO_COLUMNS)


def provider_ratios(claims: DataFrame, population: DataFrame) -> DataFrame:
    """``state, provider_group, seniors, providers, ratio`` in ascending ratio order."""
    return sort_by_measure(provider_ratios_unordered(claims, population), "ratio",
                           ["state", "provider_group"])


def ratio_summary(ratios: DataFrame) -> DataFrame:
    """Summary statistics of the ratios per provider group."""
    return summary_stats(ratios, "ratio", ["provider_group"])


def ratio_box(ratios: DataFrame) -> DataFrame:
    """Box-plot figures of the ratios per provider group."""
    return box_stats(ratios, "ratio", ["provider_group"])


def ratio_outliers(ratios: DataFrame) -> DataFrame:
    """Ratio rows beyond their group's box-plot fences, with ``side``."""
    return box_outliers(ratios, "ratio", ["provider_group"]).select(*RATIO_COLUMNS, "side")


def ratios_by_state(ratios: DataFrame) -> DataFrame:
    """GP and MHP figures side by side, one row per (state, seniors)."""
    wide = ratios.groupBy("state", "seniors").pivot("provider_group", ["GP", "MHP"]).agg(
        F.first("providers").alias("providers"), F.first("ratio").alias("ratio"))
    return wide.select(
        "state", "seniors",
        F.col("GP_providers").alias("gp_providers"),
        F.col("MHP_providers").alias("mhp_providers"),
        F.col("GP_ratio").alias("gp_ratio"),
        F.col("MHP_ratio").alias("mhp_ratio"),
    )


def ratio_join_unmatched(claims: DataFrame, population: DataFrame) -> DataFrame:
    """What the ratio join drops, from both sides.

    ``no_population``: provider-count rows whose state has no population row.
    ``no_providers``: population rows whose state has no provider row.
    One full outer join of the two small sides finds both, so the claims are
    read and counted once.
    """
    counts = provider_group_counts(claims).withColumnRenamed("state", "_c_state")
    seniors = senior_population(population).withColumnRenamed("state", "_p_state")
    both = counts.join(seniors, F.col("_c_state") == F.col("_p_state"), "full_outer")
    lonely = both.where(F.col("_c_state").isNull() | F.col("_p_state").isNull())
    no_population = F.col("_p_state").isNull()
    return lonely.select(
        F.when(no_population, F.lit("no_population")).otherwise(F.lit("no_providers"))
        .alias("side"),
        F.coalesce("_c_state", "_p_state").alias("state"),
        "provider_group", "providers",
        F.when(~no_population, F.col("seniors")).alias("seniors"),
    )


def provider_ratio_history(claims: DataFrame, population: DataFrame) -> DataFrame:
    """Seniors per provider for each claims year, which the file name gives.

    Every year is set against the same population; a provider counts once in each
    year, state and group.
    """
    providers = scoped_providers(claims, claims_year(F.col("source_file")).alias("claims_year"))
    counts = distinct_count(providers, ["claims_year", "state", "provider_group"], "npi", "providers")
    return counts.join(senior_population(population), "state").select(
        "claims_year", "state", "provider_group", "seniors", "providers",
        (F.col("seniors") / F.col("providers")).alias("ratio"))
