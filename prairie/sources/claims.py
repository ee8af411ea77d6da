"""Provider-service claim files: tab-separated text, no quoting.

Each line holds one provider, one procedure code and one place of service in
26 positional fields (see ``CLAIM_FIELDS``). The scan keeps every value as
written: nothing is trimmed, upper-cased or parsed, and an empty field stays
''. Positions past the end of a short line are NULL.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prairie.functions.fields import field, split_fields
from prairie.functions.lookups import CLAIM_FIELDS, VALIDATION_COLUMNS
from prairie.sources.text import enforce_width, read_lines

# A claim line must reach the procedure code (field 16) to be read.
CLAIM_MIN_FIELDS = CLAIM_FIELDS.index("hcpcs_code") + 1

# Column subsets the analyses work on.
LAYOUTS: dict[str, tuple[str, ...]] = {
    "validation": VALIDATION_COLUMNS,
    "treatment": ("npi", "state", "hcpcs_code"),
    "provider": ("npi", "provider_type", "state"),
    "all": CLAIM_FIELDS,
}


def read_claim_lines(spark: SparkSession, paths: str | Iterable[str]) -> DataFrame:
    """Raw claim lines as ``source_file, line``."""
    return read_lines(spark, paths)


def parse_claim_lines(lines: DataFrame, on_short: str = "fail",
                      min_fields: int = CLAIM_MIN_FIELDS) -> DataFrame:
    """Claim lines cut into the 26 named string columns, plus ``source_file``.

    Lines with fewer than ``min_fields`` fields follow ``on_short``
    (``fail``, ``drop`` or ``keep``).
    """
    parts = lines.withColumn("_fields", split_fields(F.col("line"), "\t"))
    checked = enforce_width(parts, F.size("_fields"), min_fields, on_short, "claim")
    carried = [c for c in ("source_file",) if c in lines.columns]
    return checked.select(
        *[field(F.col("_fields"), i).alias(name) for i, name in enumerate(CLAIM_FIELDS)],
        *carried,
    )


def with_claim_fields(lines: DataFrame, names: Iterable[str] = VALIDATION_COLUMNS) -> DataFrame:
    """Whole lines with ``n_fields`` and the named fields, NULL where a line ends before them."""
    fields = split_fields(F.col("line"), "\t")
    return lines.select(
        "source_file", "line", F.size(fields).alias("n_fields"),
        *(field(fields, CLAIM_FIELDS.index(name)).alias(name) for name in names))


def scan_claims(spark: SparkSession, paths: str | Iterable[str], layout: str = "all",
                on_short: str = "fail") -> DataFrame:
    """Read claim text files straight into the columns of ``layout``."""
    records = parse_claim_lines(read_claim_lines(spark, paths), on_short=on_short)
    return project_claims(records, layout)


def project_claims(df: DataFrame, layout: str) -> DataFrame:
    """Keep the columns of a named layout (validation, treatment, provider, all)."""
    try:
        return df.select(*LAYOUTS[layout])
    except KeyError:
        raise ValueError(f"unknown layout {layout!r}; use one of {sorted(LAYOUTS)}") from None


def short_claim_lines(lines: DataFrame, min_fields: int = CLAIM_MIN_FIELDS) -> DataFrame:
    """Lines under ``min_fields`` fields per file: ``source_file, n_lines, n_short``."""
    size = F.size(split_fields(F.col("line"), "\t"))
    return lines.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(size < min_fields).alias("n_short"),
    )


def land_claims(lines: DataFrame, path: str, mode: str = "errorifexists",
                partition_by: str | None = None) -> DataFrame:
    """Write readable claim lines as a Parquet table; return short lines per file.

    Lines under 17 fields are dropped and counted. Writing Parquet once lets
    later jobs prune columns and push filters instead of re-splitting text.
    """
    records = parse_claim_lines(lines, on_short="drop")
    writer = records.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)
    return short_claim_lines(lines)
