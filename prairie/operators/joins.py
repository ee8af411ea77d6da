"""Joins: filling a fixed key domain, the treatment lookup and the population join."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prairie.functions.lookups import TREATMENT_ROWS

#: Bits of the mark table of ``likely_matches``: half a million rows of 64 bits at most.
MARKS = 1 << 25


def fill_domain(counts: DataFrame, key: str, values: Sequence, groups: DataFrame | None = None,
                fill: Mapping[str, object] | None = None) -> DataFrame:
    """Every value of a fixed domain, with the matching counts or ``fill`` where absent.

    ``values`` is a literal list (state names, bin numbers). Without
    ``groups`` the result has one row per value; with ``groups`` (a DataFrame
    of group keys, e.g. years) one row per group and value, built by
    exploding the literal list per group row rather than by a cross join.
    Count rows whose key is outside the domain are dropped. ``counts`` must
    hold one row per (group, key); aggregate it first so both join sides stay
    small.
    """
    domain_values = F.array(*[F.lit(v) for v in values])
    if groups is None:
        spark = counts.sparkSession
        domain = spark.range(1).select(F.explode(domain_values).alias(key))
        join_keys = [key]
    else:
        group_cols = list(groups.columns)
        domain = groups.select(*group_cols, F.explode(domain_values).alias(key))
        join_keys = group_cols + [key]
    joined = domain.join(counts, join_keys, "left")
    if fill:
        joined = joined.fillna(dict(fill))
    return joined


def treatment_lookup(spark: SparkSession) -> DataFrame:
    """The 81-row code table: ``hcpcs_code, treatment_class, treatment_type``."""
    rows = ", ".join("('{}', '{}', '{}')".format(*row) for row in TREATMENT_ROWS)
    return spark.sql(f"SELECT * FROM VALUES {rows} AS t(hcpcs_code, treatment_class, treatment_type)")


def classify_treatments(df: DataFrame, lookup: DataFrame | None = None,
                        code: str = "hcpcs_code") -> DataFrame:
    """Rows billing a treatment code, with ``treatment_class`` and ``treatment_type``.

    The lookup has one row per code (a fixed 81 rows), so it is broadcast
    and the large side is never shuffled; each row matches at most once.
    """
    lookup = treatment_lookup(df.sparkSession) if lookup is None else lookup
    codes = lookup.withColumnRenamed("hcpcs_code", "_code")
    joined = df.join(F.broadcast(codes), F.col(code) == F.col("_code"), "inner")
    return joined.drop("_code")


def join_population(counts: DataFrame, population: DataFrame, key: str = "state") -> DataFrame:
    """Inner equi-join on the state, compared exactly.

    Counts whose state has no population row vanish; a state listed twice in
    the population gives two rows.
    """
    return counts.join(population, key, "inner")


def likely_matches(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """All rows whose ``key`` (a 64-bit hash) is in ``keys``, and few others.

    Keys set bits in a table of fixed size, which every task gets, so that ``rows`` stay where
    they are however many keys there are. Rows of one key all stay or all go. The more keys,
    the more other rows stay, so the caller has to tell them apart.
    """
    place = F.pmod(key, F.lit(MARKS))
    marked = keys.select(place.alias("place")).selectExpr("place div 64 AS word", "shiftleft(1L, int(place % 64)) AS bit")
    marks = marked.groupBy("word").agg(F.bit_or("bit").alias("bits"))
    placed = rows.withColumn("place", place).withColumn("word", F.expr("place div 64"))
    found = placed.join(F.broadcast(marks), "word").where("getbit(bits, int(place % 64)) = 1")
    return found.select(*rows.columns)


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    frames = list(frames)
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out
