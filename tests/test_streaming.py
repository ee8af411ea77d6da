"""Streaming jobs on small claim and storm files arriving in two groups.

Each test lands some files, runs the query to the end of what has arrived,
lands more files, and restarts the query from its checkpoint. Results must
equal the batch job over all the files, with nothing lost or counted twice.
"""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F

from prairie.functions.lookups import CLAIM_FIELDS
from prairie.plans import claims as claim_plans
from prairie.plans import ratios as ratio_plans
from prairie.streaming.claims import (
    merge_treatments,
    new_treatments,
    read_batches,
    start_claim_validation,
    start_text_landing,
    start_treatment_upsert,
)
from prairie.streaming.ratios import start_provider_ratios
from prairie.streaming.sources import CLAIM_SCHEMA, STORM_SCHEMA
from prairie.streaming.storms import start_tornado_counts, tornado_counts


def _claim(npi, state, ptype, code, name="Adams", entity="I", gender="F", first="Pat"):
    row = dict.fromkeys(CLAIM_FIELDS, "")
    row.update(npi=npi, last_org_name=name, first_name=first, gender=gender,
               entity_code=entity, state=state, provider_type=ptype, hcpcs_code=code)
    return row


# Made-up claim rows spread over three files; file b repeats a provider of
# file a and file c repeats a whole row and holds a failing one.
FILES = {
    "a.txt": [_claim("1", "FL", "Family Practice", "77385"),
              _claim("2", "FL", "Psychiatry", "G0438"),
              _claim("3", "ca", "Nurse Practitioner", "J9355")],
    "b.txt": [_claim("1", "FL", "Family Practice", "77386"),
              _claim("4", "TX", "family practice", "G0439"),
              _claim("", "TX", "Psychiatry", "77387")],
    "c.txt": [_claim("4", "TX", "family practice", "G0439"),
              _claim("M5", "XX", "Pathology", "1234!!", gender="U"),
              _claim("6", None, "Psychiatry", "J9355")],
}


def _frame(spark, names):
    rows = [dict(r, source_file=n) for n in names for r in FILES[n]]
    return spark.createDataFrame(rows, CLAIM_SCHEMA)


def _land(spark, names, landing):
    _frame(spark, names).write.mode("append").partitionBy("source_file").parquet(landing)


def _two_arrivals(spark, landing, run):
    _land(spark, ["a.txt"], landing)
    run().awaitTermination()
    _land(spark, ["b.txt", "c.txt"], landing)
    run().awaitTermination()


def _sorted(df):
    return sorted(tuple("" if v is None else v for v in r) for r in df.collect())


def _base(root):
    return f"{root}/stream-{uuid.uuid4().hex[:8]}"


def test_claim_validation_stream(spark, scratch_root):
    base = _base(scratch_root)
    _two_arrivals(spark, f"{base}/in", lambda: start_claim_validation(
        spark, f"{base}/in", f"{base}/valid", f"{base}/bad", f"{base}/cp"))
    every = _frame(spark, list(FILES))
    valid = read_batches(spark, f"{base}/valid")
    bad = read_batches(spark, f"{base}/bad")
    assert _sorted(valid) == _sorted(claim_plans.valid_rows(every))
    assert valid.count() + bad.count() == every.count()
    assert any("R1" in r.failed_rules for r in bad.collect())


def test_treatment_upsert_ignores_replays(spark, scratch_root):
    base = _base(scratch_root)
    table = f"prov_treatment_{uuid.uuid4().hex[:6]}"

    def run():
        return start_treatment_upsert(spark, f"{base}/in", f"{base}/cp", table=table,
                                      path=f"{base}/table")

    _two_arrivals(spark, f"{base}/in", run)
    _land(spark, ["a.txt", "c.txt"], f"{base}/in")  # the same files arrive again
    run().awaitTermination()
    got = spark.table(table)
    expected = claim_plans.provider_treatments(_frame(spark, list(FILES)))
    assert _sorted(got) == _sorted(expected)
    assert got.count() == got.distinct().count()


def test_treatment_upsert_keeps_a_table_that_the_catalog_forgot(spark, scratch_root):
    base = _base(scratch_root)
    table = f"prov_treatment_{uuid.uuid4().hex[:6]}"

    def run():
        start_treatment_upsert(spark, f"{base}/in", f"{base}/cp", table=table,
                               path=f"{base}/table").awaitTermination()

    _land(spark, ["a.txt"], f"{base}/in")
    run()
    spark.sql(f"DROP TABLE {table}")  # as after a restart: the files stay, the entry goes
    _land(spark, ["b.txt"], f"{base}/in")
    run()
    assert _sorted(spark.table(table)) == _sorted(
        claim_plans.provider_treatments(_frame(spark, ["a.txt", "b.txt"])))


@pytest.mark.parametrize("shuffle_partitions", ["4", "100"])
def test_merge_reads_the_table_in_place(spark, shuffle_partitions):
    table = f"prov_treatment_{uuid.uuid4().hex[:6]}"
    every = _frame(spark, list(FILES))
    merge_treatments(_frame(spark, ["a.txt"]), table)
    usual = {name: spark.conf.get(name) for name in ("spark.sql.shuffle.partitions", "spark.sql.autoBroadcastJoinThreshold")}
    spark.conf.set("spark.sql.shuffle.partitions", shuffle_partitions)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = new_treatments(every.where("state is not null"), spark.table(table))._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in usual.items():
            spark.conf.set(name, value)
    assert "Bucketed: true" in plan  # Spark says so only where no shuffle follows the scan
    merge_treatments(every, table)
    merge_treatments(every, table)
    assert _sorted(spark.table(table)) == _sorted(claim_plans.provider_treatments(every))


def test_text_lines_land_once_each(spark, scratch_root):
    base, table = _base(scratch_root), f"lines_{uuid.uuid4().hex[:6]}"
    long = "\t".join(["7", "Adams", "", *["v"] * 40])
    files = {"one.txt": ["npi\tlast_org_name", "", long, long], "two.txt": ["8"], "three.txt": ["", "\t" * 16]}
    for names in (["one.txt"], ["two.txt", "three.txt"], []):
        for name in names:
            os.makedirs(f"{base}/in", exist_ok=True)
            with open(f"{base}/in/{name}", "w") as out:
                out.write("\n".join(files[name]) + "\n")
        start_text_landing(spark, f"{base}/in", f"{base}/cp", table, f"{base}/table").awaitTermination()
    rows = spark.table(table).collect()
    assert sorted((r.source_file, r.line) for r in rows) == sorted((n, line) for n in files for line in files[n])
    found = {r.line: (r.n_fields, r.npi, r.last_org_name, r.first_name, r.hcpcs_code) for r in rows}
    assert found == {"npi\tlast_org_name": (2, "npi", "last_org_name", None, None), "": (1, "", None, None, None),
                     long: (43, "7", "Adams", "", "v"), "8": (1, "8", None, None, None), "\t" * 16: (17, "", "", "", "")}


def test_provider_ratios_stream(spark, scratch_root):
    base = _base(scratch_root)
    seniors = spark.createDataFrame([("FL", 1000), ("TX", 500), ("CA", 900)],
                                    "state string, seniors bigint")
    _two_arrivals(spark, f"{base}/in", lambda: start_provider_ratios(
        spark, f"{base}/in", seniors, f"{base}/out", f"{base}/cp"))
    got = spark.read.parquet(f"{base}/out")
    counts = ratio_plans.provider_group_counts(_frame(spark, list(FILES)))
    expected = counts.join(seniors, "state").select(
        "state", "provider_group", "seniors", "providers",
        (F.col("seniors") / F.col("providers")).alias("ratio"))
    assert _sorted(got) == _sorted(expected)
    fl_gp = [r.providers for r in got.collect() if r.state == "FL" and r.provider_group == "GP"]
    assert fl_gp == [1]


def _storm_row(year, source, landed, state, etype):
    line = ",".join(["1", "1", "1", "1", "1", "1", "1", "9", f'"{state}"', "1", str(year),
                     "May", f'"{etype}"', "C"])
    return (year, source, landed, line)


def test_tornado_counts_stream(spark, scratch_root):
    import datetime as dt
    base = _base(scratch_root)
    t0 = dt.datetime(2001, 2, 1)
    first = [_storm_row(2000, "d2000_r0", t0, "TEXAS", "Tornado"),
             _storm_row(2000, "d2000_r0", t0, "TEXAS", "Tornado"),
             _storm_row(2000, "d2000_r0", t0, "GULF OF MEXICO", "Tornado")]
    later = [_storm_row(2000, "d2000_r1", t0 + dt.timedelta(days=90), "TEXAS", "Tornado"),
             _storm_row(2000, "d2000_r1", t0 + dt.timedelta(days=90), "OHIO", "Hail"),
             (2000, "d2000_r1", t0, "")]
    landing = f"{base}/in"

    def land(rows):
        spark.createDataFrame(rows, STORM_SCHEMA).write.mode("append") \
            .partitionBy("source_file").parquet(landing)

    def run():
        return start_tornado_counts(spark, landing, f"{base}/out", f"{base}/cp")

    land(first)
    run().awaitTermination()
    land(later)
    run().awaitTermination()
    got = _sorted(spark.read.parquet(f"{base}/out"))
    assert got == [(2000, "TEXAS", 3)]
    batch = tornado_counts(spark.createDataFrame(first + later, STORM_SCHEMA))
    assert _sorted(batch) == got
