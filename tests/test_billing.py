"""Charges, treatments and the provider directory on small rows made up for the test."""

from __future__ import annotations

import random
from decimal import Decimal

import numpy as np
import pytest

from prairie.functions.lookups import CLAIM_FIELDS
from prairie.operators.quartiles import quartiles
from prairie.plans import billing
from prairie.plans.claims import provider_treatments
from prairie.sources.sinks import publish_table, query_tables


def _claims(spark, *rows):
    schema = ", ".join(f"{name} string" for name in (*CLAIM_FIELDS, "source_file"))
    usual = dict.fromkeys(CLAIM_FIELDS, "") | {"source_file": "psvc_2018_1.txt"}
    return spark.createDataFrame([tuple((usual | row).values()) for row in rows], schema)


def test_quartiles_equal_numpys(spark):
    pick = random.Random(3)
    groups = {f"{n}-{top}": [pick.randint(0, top) for _ in range(n)] for n in (1, 2, 3, 4, 5, 6, 50, 999) for top in (3, 10**5, 10**9)}
    groups["large"] = [10**18 - 1, 10**18 - 2, 0]
    rows = [(name, v) for name, values in groups.items() for v in values]
    found = quartiles(spark.createDataFrame(rows, "g string, v long").repartition(5), "g", "v")
    for name, q1, q3 in found.collect():
        wanted = np.percentile(np.array(groups.pop(name)), [25, 75])
        assert np.allclose([float(q1) / 4, float(q3) / 4], wanted, rtol=1e-12), name
    assert not groups


def test_charges_on_a_fence_are_no_outliers(spark):
    # Quartiles of 0, 10, 20, 30 and 60 are 10 and 30, so the fences are -20 and 60.
    charges = ["0", "$10", "20.00", "30", "60"]
    rows = [{"hcpcs_code": "A", "avg_submitted_chrg_amt": c} for c in charges]
    odd = [{"hcpcs_code": "A", "avg_submitted_chrg_amt": c} for c in ("1,000", "9" * 17, "", None, "5.1", "70\n")]
    single = [{"hcpcs_code": "B", "avg_submitted_chrg_amt": "7"}] * 3
    missing = [{"hcpcs_code": None, "avg_submitted_chrg_amt": c} for c in ("1", "1", "1", "1", "900")]
    assert billing.submitted_charge_outliers(_claims(spark, *rows, *odd, *single, *missing)).count() == 0
    rows[-1]["avg_submitted_chrg_amt"] = "60.01"
    [row] = billing.submitted_charge_outliers(_claims(spark, *rows)).collect()
    assert (row.charge, row.q1, row.q3, row.side) == (Decimal("60.01"), 10.0, 30.0, "high")


@pytest.mark.parametrize("broadcast", ["10m", "-1"])
def test_outliers_are_the_same_however_quartiles_are_joined(spark, broadcast):
    odd = {"npi": None, "place_of_service": None, "hcpcs_code": "", "avg_submitted_chrg_amt": "900"}
    rows = [{"hcpcs_code": code, "avg_submitted_chrg_amt": c} for code in ("", "A") for c in ("1", "2", "3", "3", "4", "5", "5", "6")]
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    try:
        found = billing.submitted_charge_outliers(_claims(spark, *rows, odd, odd)).collect()
        nothing = billing.submitted_charge_outliers(_claims(spark, *rows).limit(0)).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)
    # Of 1, 2, 3, 3, 4, 5, 5, 6, 900 and 900.
    assert [tuple(r) for r in found] == [(None, "", None, Decimal("900.00"), 3.0, 5.75, "high")] * 2
    assert nothing == []


def test_pairs_come_from_the_saved_table(spark):
    billed = [("1", "77520"), ("1", "J9035"), ("1", "J9035"), ("1", "77798"), ("2", "77520"), ("2", "J9035"), ("3", "J9035"), ("", "x")]
    table = "pairs_of_test"
    publish_table(provider_treatments(_claims(spark, *({"npi": n, "hcpcs_code": c} for n, c in billed))), table)
    found = {tuple(r) for r in billing.treatment_type_pairs(spark, table).collect()}
    assert found == {("Avastin", "Proton", 2, 3, 2), ("Avastin", "Surface", 1, 3, 1), ("Proton", "Surface", 1, 2, 1)}


def test_directory_takes_one_whole_combination(spark):
    def row(npi, name, city, year=2018):
        return {"npi": npi, "last_org_name": name, "city": city, "source_file": f"psvc_{year}_1.txt" if year else "other.txt"}

    claims = _claims(
        spark, row("1", "Old", "X", 2017), row("1", "Old", "X", 2017), row("1", "B", "Y"), row("1", "A", "Z"), row("1", "Zed", "X", None),
        row("2", None, "X"), row("2", "Z", "X"), row("3", "N", "X", None), row("3", "N", None, None), row("3", "N", None, None),
        row("x4", "N", "X"), row("", "N", "X"))
    found = {(r.npi, r.last_org_name, r.city, r.first_year, r.last_year, r.n_rows) for r in billing.provider_directory(claims).collect()}
    assert found == {("1", "A", "Z", 2017, 2018, 5), ("2", "Z", "X", 2018, 2018, 2), ("3", "N", None, None, None, 3)}


def test_a_record_kept_for_years_is_one_row_per_decade(spark):
    claims = _claims(spark, *({"npi": "1", "city": "X", "source_file": f"psvc_{year}_1.txt"} for year in (2009, 2011, 2012, 2018, 2018)))
    found = {(r.decade, r.first_year, r.last_year, r.n_rows, r.n) for r in billing.provider_records(claims).collect()}
    assert found == {(2000, 2009, 2009, 1, 1), (2010, 2011, 2018, 4, 2)}


def test_directory_equals_a_count_of_each_year(spark):
    pick = random.Random(5)
    rows = [(pick.choice("123456"), pick.choice(["X", "Y", "", None]), pick.choice([None, 0, 1999, 2009, 2010, 2011, 2019, 2020][:pick.randint(1, 8)]))
            for _ in range(300)] + [("7", None, None), ("7", "Y", None), ("7", None, None), ("8", None, 2019), ("8", "Y", 2019), ("8", None, 2018)]
    claims = _claims(spark, *({"npi": npi, "city": city, "source_file": "other.txt" if year is None else f"psvc_{year:04}_1.txt"} for npi, city, year in rows))
    wanted = set()
    for npi in {row[0] for row in rows}:
        own = [row[1:] for row in rows if row[0] == npi]
        years = [year for _, year in own if year is not None]
        latest = [city for city, year in own if year == max(years, default=None)]
        best = min(set(latest), key=lambda city: (-latest.count(city), city is None, city or ""))
        wanted.add((npi, best, min(years, default=None), max(years, default=None), len(own)))
    assert {(r.npi, r.city, r.first_year, r.last_year, r.n_rows) for r in billing.provider_directory(claims).collect()} == wanted


def test_spending_counts_equal_rows_once(spark):
    usual = {"npi": "1", "state": "TX", "hcpcs_code": "J9035", "line_srvc_cnt": "3", "avg_payment_amt": "0.1"}
    rows = [usual, usual, usual | {"npi": "2"}, usual | {"line_srvc_cnt": "1e3"}, usual | {"avg_payment_amt": None},
            usual | {"line_srvc_cnt": "2", "avg_payment_amt": "0.12345678"}, usual | {"state": None, "line_srvc_cnt": "x"}]
    found = {r.state: tuple(r)[4:] for r in billing.treatment_spending(_claims(spark, *rows)).collect()}
    assert found[None] == (1, 0.0, 0.0, 1)
    assert found["TX"][0::3] == (2, 2) and found["TX"][1] == 8.0
    assert abs(found["TX"][2] - (0.6 + 0.24691356)) < 1e-12


def test_a_published_table_leaves_running_readers_alone(spark):
    old = publish_table(spark.range(3), "versions_of_test")
    assert publish_table(spark.range(5), "versions_of_test").count() == 5
    assert spark.table("versions_of_test").count() == 5
    assert old.count() == 3


def test_frames_in_sql_leave_views_alone(spark):
    spark.range(4).createOrReplaceTempView("rows_of_test")
    assert query_tables(spark, "SELECT count(*) FROM {rows_of_test}", rows_of_test=spark.range(9)).first()[0] == 9
    assert spark.table("rows_of_test").count() == 4
