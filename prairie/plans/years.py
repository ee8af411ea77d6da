"""Claims compared from one year to the next: prices, providers and conflicting lines.

No plan joins the claims with themselves. What a state, provider or item has in two years is
brought together by one aggregate or window, after the rows have been counted down.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from prairie.functions.fields import claims_year
from prairie.functions.lookups import CLAIM_FIELDS, STATE_CODES_52
from prairie.operators.joins import likely_matches
from prairie.plans.ratios import scoped_providers

LINE_KEYS = ["claims_year", "npi", "hcpcs_code", "place_of_service"]
NUMBER_PATTERN = r"\A[0-9]+(\.[0-9]+)?\z"


def _fingerprint(columns: tuple[str, ...] | list[str]) -> list[Column]:
    """128 bits that tell rows apart, NULL being a value of its own."""
    values = [part for c in columns for part in (F.col(c), F.col(c).isNull())]
    return [F.xxhash64(F.lit(seed), *values).alias(f"version_{seed}") for seed in (1, 2)]


def payment_price_index(claims: DataFrame) -> DataFrame:
    """How payments per service moved since the year before, in each state, for a fixed mix of procedures.

    Items are procedures by place of service. ``price_index`` prices the year before's services
    at this year's average payments, 100 being no change; ``coverage`` is the part of the year
    before's payments that shared items make up. Rows equal in every column count once.
    """
    services, payment = F.col("line_srvc_cnt"), F.col("avg_payment_amt")
    usable = (F.upper("state").isin(*STATE_CODES_52) & F.col("hcpcs_code").isNotNull()
              & services.rlike(NUMBER_PATTERN) & payment.rlike(NUMBER_PATTERN))
    rows = claims.where(usable).select(
        claims_year(F.col("source_file")).alias("claims_year"), F.upper("state").alias("state"), "hcpcs_code", "place_of_service",
        services.cast("double").alias("services"), (services.cast("double") * payment.cast("double")).alias("payments"),
        *_fingerprint(claims.columns)).where("claims_year is not null").distinct()
    items = rows.groupBy("claims_year", "state", "hcpcs_code", "place_of_service").agg(
        F.sum("services").alias("services"), F.sum("payments").alias("payments")).where("services > 0")

    year_before = Window.partitionBy("state", "hcpcs_code", "place_of_service").orderBy("claims_year").rangeBetween(-1, -1)
    paired = items.withColumns({
        "services_before": F.first("services").over(year_before), "payments_before": F.first("payments").over(year_before)})
    shared = F.col("services_before").isNotNull()
    repriced = F.col("services_before") * F.col("payments") / F.col("services")
    states = paired.groupBy("claims_year", "state").agg(
        F.count_if(shared).alias("n_items"), F.sum(repriced).alias("repriced"), F.sum("payments_before").alias("payments_before"),
        F.sum("payments").alias("payments"))
    all_before = F.first("payments").over(Window.partitionBy("state").orderBy("claims_year").rangeBetween(-1, -1))
    return states.withColumn("all_before", all_before).where("n_items > 0").select(
        "claims_year", "state", "n_items", F.try_divide(F.col("repriced") * 100, "payments_before").alias("price_index"),
        F.try_divide("payments_before", "all_before").alias("coverage"))


def provider_turnover(claims: DataFrame) -> DataFrame:
    """Providers that joined, left or moved since the year before, per state and provider group.

    A provider is followed by its id within its group. ``moved_in`` are those joined ones that
    another state had the year before, ``moved_out`` those departed ones that another state has
    now. Years whose preceding year is missing from the table give no rows.
    """
    year = claims_year(F.col("source_file")).alias("claims_year")
    seen = scoped_providers(claims, year).where("claims_year is not null").distinct()
    sides = F.explode(F.array(
        F.struct("claims_year", F.col("state").alias("now"), F.lit(None).cast("string").alias("before")),
        F.struct((F.col("claims_year") + 1).alias("claims_year"), F.lit(None).cast("string").alias("now"), F.col("state").alias("before"))))
    # A provider has at most 50 states a year, so these sets stay small.
    providers = seen.select("npi", "provider_group", sides.alias("side")).groupBy("npi", "provider_group", "side.claims_year").agg(
        F.collect_set("side.now").alias("now"), F.collect_set("side.before").alias("before"))
    here = providers.withColumn("state", F.explode(F.array_union("now", "before")))
    now, before = F.array_contains("now", F.col("state")), F.array_contains("before", F.col("state"))
    years = claims.select(year).distinct()
    both = years.join(years.select((F.col("claims_year") + 1).alias("claims_year")), "claims_year")
    return here.groupBy("claims_year", "state", "provider_group").agg(
        F.count_if(before).alias("previous_providers"),
        F.count_if(now).alias("providers"),
        F.count_if(now & ~before).alias("joined"),
        F.count_if(before & ~now).alias("departed"),
        F.count_if(now & ~before & (F.size("before") > 0)).alias("moved_in"),
        F.count_if(before & ~now & (F.size("now") > 0)).alias("moved_out"),
    ).join(both, "claims_year")


def claim_line_conflicts(claims: DataFrame) -> DataFrame:
    """Procedures that a provider reports in differing lines for one year and place of service.

    Lines are the same version if all 26 fields agree, whatever their file. Only the lines
    that may be in conflict are moved and compared field by field; all others are told by
    their fingerprints.
    """
    line_key, version = _fingerprint(LINE_KEYS)[0].alias("line_key"), _fingerprint(CLAIM_FIELDS)
    rows = claims.where("hcpcs_code is not null").withColumn("claims_year", claims_year(F.col("source_file")))
    prints = rows.select(line_key, version[0].alias("version"))
    apart = prints.groupBy("line_key").agg(F.min("version").alias("low"), F.max("version").alias("high")).where("low <> high")
    lines = likely_matches(rows.select(*CLAIM_FIELDS, "source_file", "claims_year", line_key), apart, "line_key")
    lines = lines.select("*", *version)

    def differs(name: str) -> Column:
        some_missing = (F.count(name) > 0) & (F.count(name) < F.count(F.lit(1)))
        return F.coalesce(F.min(name) != F.max(name), F.lit(False)) | some_missing

    return lines.groupBy(*LINE_KEYS).agg(
        F.count("*").alias("n_lines"),
        F.count_distinct("version_1", "version_2").alias("n_versions"),
        F.count_distinct("source_file").alias("n_files"),
        F.array_compact(F.array(*(F.when(differs(c), F.lit(c)) for c in CLAIM_FIELDS if c not in LINE_KEYS))).alias("differing_fields"),
    ).where("n_versions > 1")
