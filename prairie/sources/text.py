"""Reading raw delimited text files into DataFrames of lines.

Files may be plain or compressed (the codec follows the file extension, so
``.gz`` works); paths may be files, folders or globs. Gzip files are not
splittable, so parallelism comes from reading many files in one call.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SHORT_LINE_POLICIES = ("fail", "drop", "keep")


def as_path_list(paths: str | Iterable[str]) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def read_lines(spark: SparkSession, paths: str | Iterable[str],
               with_path: bool = False) -> DataFrame:
    """One row per text line: ``source_file`` and ``line``.

    ``source_file`` is the value of a ``source_file=...`` folder where the input has
    them, else the full path, so files of one name in different folders stay apart.
    Blank lines are kept as ''. ``with_path`` adds the full ``file_path`` as well.
    """
    raw = spark.read.text(as_path_list(paths))
    extra = [F.col("_metadata.file_path").alias("file_path")] if with_path else []
    name = "source_file" if "source_file" in raw.columns else "_metadata.file_path"
    return raw.select(
        F.col(name).cast("string").alias("source_file"),
        F.col("value").alias("line"),
        *extra,
    )


def enforce_width(df: DataFrame, size: Column, width: int, on_short: str,
                  what: str) -> DataFrame:
    """Apply a short-line policy to rows whose field count ``size`` < ``width``.

    ``fail`` raises while the data is read (the check sits in a filter, so
    column pruning cannot remove it), ``drop`` removes such rows and ``keep``
    leaves them with NULL fields.
    """
    if on_short not in SHORT_LINE_POLICIES:
        raise ValueError(f"on_short must be one of {SHORT_LINE_POLICIES}, not {on_short!r}")
    if on_short == "keep":
        return df
    if on_short == "drop":
        return df.where(size >= width)
    message = F.concat(F.lit(f"{what} line with fewer than {width} fields: "),
                       F.coalesce(F.substring(F.col("line"), 1, 200), F.lit("")))
    return df.where(F.when(size < width, F.raise_error(message)).otherwise(F.lit(True)))
