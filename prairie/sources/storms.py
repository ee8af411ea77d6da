"""Storm-event detail files: comma-separated lines, one event per line.

The scan is positional and ignores quoting on purpose: a quoted comma in an
early field shifts every later field, and such lines are read as they fall.
Callers holding clean CSV can build the same columns with ``spark.read.csv``.

Field positions (0-based) used here: 7 event id, 8 state name, 12 event type.
A line needs at least 13 fields to be read.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prairie.functions.fields import field, split_fields, strip_quotes
from prairie.functions.lookups import (
    STORM_EVENT_ID_FIELD,
    STORM_EVENT_TYPE_FIELD,
    STORM_MIN_FIELDS,
    STORM_STATE_FIELD,
)
from prairie.sources.text import as_path_list, enforce_width, read_lines

# The year label in storm file paths such as .../details_d1999_c20170717.csv.gz.
DEFAULT_YEAR_PATTERN = r"_d([0-9]{4})"

# Split only as far as the last field read; the rest of the line (narrative
# included) stays in one piece.
_SPLIT_LIMIT = STORM_MIN_FIELDS + 1


def read_storm_files(spark: SparkSession, paths: str | Iterable[str], year: int | None = None,
                     year_pattern: str = DEFAULT_YEAR_PATTERN) -> DataFrame:
    """Raw storm lines as ``year int, source_file string, line string``.

    ``year`` labels every file read by this call; without it the label is
    taken from each file's path with ``year_pattern`` (first group), so it may
    sit in the file name or in a folder name. A file without a label stops the job.
    """
    lines = read_lines(spark, paths, with_path=year is None)
    if year is not None:
        label = F.lit(int(year))
    else:
        found = F.regexp_extract(F.col("file_path"), year_pattern, 1)
        missing = F.concat(F.lit("no year label in the path of "), F.col("file_path"))
        label = F.when(found != F.lit(""), found).otherwise(F.raise_error(missing))
    return lines.select(label.cast("int").alias("year"), "source_file", "line")


def read_storm_years(spark: SparkSession,
                     files_by_year: Mapping[int, str | Iterable[str]]) -> DataFrame:
    """Storm lines of several labelled inputs appended together, duplicates kept."""
    from prairie.operators.sets import union_years

    frames = {y: read_lines(spark, as_path_list(p)) for y, p in files_by_year.items()}
    return union_years(frames).select("year", "source_file", "line")


def _with_parts(lines: DataFrame) -> DataFrame:
    return lines.withColumn("_fields", split_fields(F.col("line"), ",", _SPLIT_LIMIT))


def _named_fields(parts: DataFrame) -> DataFrame:
    return (
        parts.withColumn("event_id", field(F.col("_fields"), STORM_EVENT_ID_FIELD))
        .withColumn("state", strip_quotes(field(F.col("_fields"), STORM_STATE_FIELD)))
        .withColumn("event_type", field(F.col("_fields"), STORM_EVENT_TYPE_FIELD))
    )


def with_storm_fields(lines: DataFrame) -> DataFrame:
    """Add ``readable``, ``event_id``, ``state`` and ``event_type`` to storm lines.

    ``state`` is field 8 without surrounding double quotes; ``event_type`` is
    field 12 exactly as written, quotes included. ``readable`` is false for
    lines with fewer than 13 fields (blank lines included); their fields may
    be NULL.
    """
    parts = _with_parts(lines).withColumn("readable", F.size("_fields") >= STORM_MIN_FIELDS)
    return _named_fields(parts).drop("_fields")


def scan_storm_events(lines: DataFrame, on_short: str = "fail") -> DataFrame:
    """Storm lines read into ``year, state, event_type`` (plus carried columns).

    ``on_short`` decides what happens to lines under 13 fields: ``fail``
    stops the job, ``drop`` skips them (count them with ``short_line_counts``),
    ``keep`` leaves them with NULL fields.
    """
    parts = _with_parts(lines)
    checked = enforce_width(parts, F.size("_fields"), STORM_MIN_FIELDS, on_short, "storm")
    return _named_fields(checked).drop("_fields")


def short_line_counts(lines: DataFrame) -> DataFrame:
    """Lines under 13 fields per ``source_file``: ``source_file, n_lines, n_short``.

    Every file appears, with 0 when all its lines are readable.
    """
    size = F.size(split_fields(F.col("line"), ",", _SPLIT_LIMIT))
    return lines.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(size < STORM_MIN_FIELDS).alias("n_short"),
    )
