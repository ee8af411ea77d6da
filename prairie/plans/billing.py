"""Charges, payments and providers over the landed years of claims.

Each plan aggregates before it shuffles, so a code, a provider or a state with a third of
all rows costs a task no more than its distinct values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from prairie.functions.fields import claims_year
from prairie.functions.rules import amount_ok, npi_ok
from prairie.operators.filters import filter_treatments
from prairie.operators.joins import classify_treatments
from prairie.operators.quartiles import quartiles
from prairie.sources import storage
from prairie.sources.sinks import query_tables

DIRECTORY_COLUMNS = ("last_org_name", "first_name", "credentials", "entity_code", "provider_type", "city", "state", "zip")

TREATMENT_PAIRS = """
WITH offers AS (
    SELECT npi, sort_array(collect_set(treatment_type)) AS types FROM {table} GROUP BY npi
),
combinations AS (SELECT types, count(*) AS n FROM offers GROUP BY types),
numbered AS (SELECT types, n, posexplode(types) AS (place, type_a) FROM combinations),
totals AS (SELECT type_a AS type, sum(n) AS n FROM numbered GROUP BY type_a),
pairs AS (
    SELECT type_a, type_b, sum(n) AS n_both
    FROM numbered LATERAL VIEW explode(slice(types, place + 2, size(types))) AS type_b
    GROUP BY type_a, type_b
)
SELECT type_a, type_b, n_both, a.n AS n_a, b.n AS n_b
FROM pairs JOIN totals a ON a.type = type_a JOIN totals b ON b.type = type_b
"""


def submitted_charge_outliers(claims: DataFrame) -> DataFrame:
    """Rows whose submitted charge lies beyond the box-plot fences of its procedure code.

    The charge is a plain money amount of up to 16 digits before the point; other rows and
    rows without a code are left out. Fences are compared exactly, so a charge that equals one
    is not an outlier. Repeated rows count each time and stay repeated.
    """
    written = F.ltrim(F.col("avg_submitted_chrg_amt"), F.lit("$"))
    short = F.length(F.substring_index(written, ".", 1)) <= 16
    usable = claims.where(F.col("hcpcs_code").isNotNull() & amount_ok(F.col("avg_submitted_chrg_amt")) & short)
    charges = usable.select("npi", "hcpcs_code", "place_of_service", written.try_cast("decimal(18,2)").alias("charge")).withColumn(
        "cents", (F.col("charge") * 100).cast("bigint"))
    q1, q3, eighths = F.col("q1_times_4"), F.col("q3_times_4"), F.col("cents").cast("decimal(18,0)") * 8
    side = F.when(eighths < q1 * 2 - (q3 - q1) * 3, "low").when(eighths > q3 * 2 + (q3 - q1) * 3, "high")
    # One row per code. Once it is written, Spark knows its size and need not shuffle the charges to join it.
    boxes = storage.written(quartiles(charges, "hcpcs_code", "cents"), "charge-quartiles")
    judged = charges.join(boxes, "hcpcs_code").withColumn("side", side)
    return judged.where("side is not null").select(
        "npi", "hcpcs_code", "place_of_service", "charge",
        (q1.cast("double") / 400).alias("q1"), (q3.cast("double") / 400).alias("q3"), "side")


def treatment_type_pairs(spark: SparkSession, table: str) -> DataFrame:
    """Treatment types offered by the same providers, from the saved table of provider treatments.

    ``type_a, type_b, n_both, n_a, n_b``. Providers are counted per set of types that they
    offer, and pairs are formed within those few sets, never by joining providers.
    """
    return query_tables(spark, TREATMENT_PAIRS.replace("{table}", table))


def _null_last(column: str) -> Column:
    return F.struct(F.col(column).isNull().alias("missing"), F.col(column).alias("value")).alias(column)


def provider_records(claims: DataFrame) -> DataFrame:
    """Each provider's combinations of name, specialty and place, one row per decade.

    ``n_rows`` counts a combination's rows in the decade, ``n`` those in the latest year that it
    has there. Most providers keep theirs for years, so rows per year would only be more to
    shuffle. Rows without a year are a decade of their own.
    """
    dated = claims.where(npi_ok(F.col("npi"))).withColumn("year", claims_year(F.col("source_file")))
    year = F.col("year")
    per_year = F.array(*(F.count_if(year % 10 == digit) for digit in range(10)))
    return dated.groupBy("npi", (year - year % 10).alias("decade"), *DIRECTORY_COLUMNS).agg(
        F.min(year).alias("first_year"), F.max(year).alias("last_year"), F.count("*").alias("n_rows"),
        F.coalesce(F.get(per_year, F.max(year) % 10), F.count("*")).alias("n"))


def provider_directory(claims: DataFrame) -> DataFrame:
    """One record per provider: its most frequent name, specialty and place in its latest year.

    All eight values come from one combination as written, NULL being a value. Ties take the
    combination that sorts first, NULL last. Rows whose file name has no year are used only
    for providers that have no others. Rows with a malformed provider id are left out.
    """
    # The least of these is the latest year, then the highest count, then the first values.
    rank = F.struct(F.coalesce(-F.col("last_year"), F.lit(1)).alias("year"), (-F.col("n")).alias("n"), *map(_null_last, DIRECTORY_COLUMNS))
    best = provider_records(claims).groupBy("npi").agg(
        F.min(rank).alias("best"), F.min("first_year").alias("first_year"), F.max("last_year").alias("last_year"),
        F.sum("n_rows").alias("n_rows"))
    return best.select("npi", *(F.col(f"best.{c}.value").alias(c) for c in DIRECTORY_COLUMNS),
                       "first_year", "last_year", "n_rows")


def treatment_spending(claims: DataFrame) -> DataFrame:
    """Providers, services and payments per claims year, state and treatment.

    Rows equal in every column, file name included, count once. A row is priced if its number
    of services and its average payment are plain numbers; the others are in ``n_unpriced``.
    Sums are exact for numbers of up to 11 digits before the point and 6 after it. Longer ones
    are added as doubles.
    """
    number = r"\A[0-9]+(\.[0-9]+)?\z"
    rows = classify_treatments(filter_treatments(claims).distinct())
    priced = F.coalesce(F.col("line_srvc_cnt").rlike(number) & F.col("avg_payment_amt").rlike(number), F.lit(False))
    services, payment = F.col("line_srvc_cnt"), F.col("avg_payment_amt")
    fits = services.rlike(r"\A[0-9]{1,11}(\.[0-9]{1,6})?\z") & payment.rlike(r"\A[0-9]{1,11}(\.[0-9]{1,6})?\z")

    def total(amount) -> Column:
        exact = F.sum(F.when(priced & fits, amount("decimal(17,6)")))
        rest = F.sum(F.when(priced & ~fits, amount("double")))
        return F.coalesce(exact.cast("double"), F.lit(0.0)) + F.coalesce(rest, F.lit(0.0))

    return rows.groupBy(
        claims_year(F.col("source_file")).alias("claims_year"), "state", "treatment_class", "treatment_type"
    ).agg(
        F.count_distinct("npi").alias("n_providers"),
        total(lambda kind: services.try_cast(kind)).alias("services"),
        total(lambda kind: services.try_cast(kind) * payment.try_cast(kind)).alias("payments"),
        F.count_if(~priced).alias("n_unpriced"),
    )
