"""File-to-file jobs: read raw text by field position, analyse, write results.

These are the runnable forms of the analyses, taking input and output paths
(see ``python -m prairie --help``). Inputs may be files, folders or globs,
plain or gzip. Every output folder must not exist yet; a job never writes
over an earlier result.

Claim lines too short for all their fields are kept by default, with NULL in the
missing ones, so a job sees every line whose needed fields are there.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from prairie.functions.fields import field, split_fields
from prairie.functions.lookups import CLAIM_FIELDS
from prairie.plans import claims as claim_plans
from prairie.plans import ratios as ratio_plans
from prairie.plans import storms as storm_plans
from prairie.operators.filters import filter_name_prefix
from prairie.operators.quality import split_valid
from prairie.sources.claims import (
    land_claims,
    parse_claim_lines,
    read_claim_lines,
    scan_claims,
)
from prairie.sources.population import scan_population
from prairie.sources.sinks import save_table, write_records, write_tsv
from prairie.sources.storms import read_storm_files, read_storm_years, short_line_counts
from prairie.operators.ranking import preview_rows
from prairie.operators.aggregates import count_rows

Paths = str | Iterable[str]


def _claims(spark: SparkSession, paths: Paths, on_short: str) -> DataFrame:
    return parse_claim_lines(read_claim_lines(spark, paths), on_short=on_short)


def provider_ratios(spark: SparkSession, claims: Paths, population: Paths, out: str,
                    box_out: str | None = None, on_short: str = "keep",
                    single_file: bool = False) -> DataFrame:
    """Write seniors per provider as TSV in ratio order; return the box statistics.

    With ``box_out`` the box statistics are also written there as TSV.
    """
    rows = _claims(spark, claims, on_short)
    pop = scan_population(spark, population, on_short=on_short)
    ratios = ratio_plans.provider_ratios_unordered(rows, pop)
    write_tsv(ratios, out, order_by=["ratio", "state", "provider_group"], single_file=single_file)
    saved = spark.read.option("sep", "\t").option("header", True).schema(
        "state string, provider_group string, seniors bigint, providers bigint, ratio double"
    ).csv(out)
    box = ratio_plans.ratio_box(saved)
    if box_out:
        write_tsv(box, box_out, order_by=["provider_group"], single_file=True)
    return box


def state_claim_count(spark: SparkSession, claims: Paths, out: str, state: str = "CA",
                      on_short: str = "keep") -> int:
    """Count claim rows of one state (exact match); write and return the count."""
    counted = claim_plans.state_claim_count(_claims(spark, claims, on_short), state)
    write_tsv(counted, out, single_file=True)
    return int(spark.read.option("sep", "\t").option("header", True)
               .schema("total_cnt bigint").csv(out).first()["total_cnt"])


def name_prefix_export(spark: SparkSession, claims: Paths, out: str, prefix: str = "A",
                       single_file: bool = False) -> int:
    """Write every claim line whose name starts with ``prefix``; return how many.

    Each line is written as it was read, whatever its number of fields.
    """
    name = field(split_fields(F.col("line"), "\t"), CLAIM_FIELDS.index("last_org_name"))
    lines = read_claim_lines(spark, claims).withColumn("last_org_name", name)
    subset = filter_name_prefix(lines, prefix).select("line")
    return write_records(subset, out, single_file=single_file)


def valid_checkups_export(spark: SparkSession, claims: Paths, out: str, on_short: str = "keep",
                          single_file: bool = False) -> int:
    """Write valid checkup claims (eight columns, tab-separated); return how many."""
    valid = claim_plans.valid_checkups(_claims(spark, claims, on_short))
    return write_records(valid, out, single_file=single_file)


def validate_claims(spark: SparkSession, claims: Paths, valid_out: str, quarantine_out: str,
                    on_short: str = "keep") -> dict:
    """Write valid claim rows and quarantined rows (with failed rule names) as Parquet.

    The eight checked columns are kept as written; quarantined rows add
    ``failed_rules``. Together the two outputs hold every input row once.
    Returns the number of rows written to each.
    """
    rows = scan_claims(spark, claims, "validation", on_short)
    valid, quarantined = split_valid(rows)
    counts = {}
    for name, frame, path in (("valid", valid, valid_out),
                              ("quarantined", quarantined, quarantine_out)):
        observation = Observation(f"{name}_rows")
        frame.observe(observation, F.count(F.lit(1)).alias("n")) \
            .write.mode("errorifexists").parquet(path)
        counts[name] = int(observation.get["n"])
    return counts


def provider_treatment_table(spark: SparkSession, claims: Paths, table: str = "prov_treatment",
                             path: str | None = None, on_short: str = "keep") -> dict:
    """Overwrite the treatment table; report the tables, its row count and a preview.

    Returns ``{"tables": [...], "total_cnt": n, "preview": [rows]}``, the
    preview being five rows of npi, state and treatment_type.
    """
    treatments = claim_plans.provider_treatments(_claims(spark, claims, on_short))
    listed = save_table(treatments, table, path)
    saved = spark.table(table)
    total = count_rows(saved).first()["total_cnt"]
    preview = preview_rows(saved, ["npi", "state", "treatment_type"], 5).collect()
    return {"tables": listed, "total_cnt": int(total), "preview": [tuple(r) for r in preview]}


def _storm_lines(spark: SparkSession, inputs: Paths | Mapping[int, Paths],
                 year: int | None) -> DataFrame:
    if isinstance(inputs, Mapping):
        return read_storm_years(spark, inputs)
    return read_storm_files(spark, inputs, year=year)


def tornado_report(spark: SparkSession, inputs: Paths | Mapping[int, Paths], out: str,
                   year: int | None = None) -> DataFrame:
    """Write the per-year top five and histogram as one long TSV table.

    ``inputs`` is either ``{year: paths}`` or paths whose file names carry
    the year. Lines under 13 fields are skipped; the returned DataFrame
    counts them per file.
    """
    lines = _storm_lines(spark, inputs, year)
    report = storm_plans.tornado_report(storm_plans.state_year_counts(lines))
    write_tsv(report, out, order_by=["year", "section", "position"])
    return short_line_counts(lines)


def tornado_year_comparison(spark: SparkSession, files_by_year: Mapping[int, Paths], out: str,
                            years: Iterable[int] | None = None) -> None:
    """Write summary and box statistics of state counts per labelled year."""
    lines = read_storm_years(spark, files_by_year)
    wanted = list(years or files_by_year)
    stats = storm_plans.compare_years(storm_plans.state_year_counts(lines), wanted)
    write_tsv(stats, out, order_by=["year"], single_file=True)


def claims_landing(spark: SparkSession, inputs: Paths, out: str) -> DataFrame:
    """Land claim text as Parquet; return the short lines dropped per file."""
    return land_claims(read_claim_lines(spark, inputs), out)
