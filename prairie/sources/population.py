"""State population files: tab-separated, one state per line.

Field 0 is the two-letter state code and field 5 the number of residents aged
65 and over, written with thousands commas and sometimes quoted.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prairie.functions.fields import field, split_fields
from prairie.functions.lookups import POPULATION_FIELDS
from prairie.sources.text import enforce_width, read_lines

POPULATION_MIN_FIELDS = POPULATION_FIELDS.index("seniors_raw") + 1


def parse_population_lines(lines: DataFrame, on_short: str = "fail") -> DataFrame:
    """Population lines cut into named string columns (``state`` ... ``seniors_pct``)."""
    parts = lines.withColumn("_fields", split_fields(F.col("line"), "\t"))
    checked = enforce_width(parts, F.size("_fields"), POPULATION_MIN_FIELDS, on_short,
                            "population")
    return checked.select(
        *[field(F.col("_fields"), i).alias(name) for i, name in enumerate(POPULATION_FIELDS)]
    )


def scan_population(spark: SparkSession, paths: str | Iterable[str],
                    on_short: str = "fail") -> DataFrame:
    """Read population text files into named string columns."""
    return parse_population_lines(read_lines(spark, paths), on_short=on_short)
