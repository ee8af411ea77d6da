"""Field rules R1-R9 on hand-made values, and the flag / split / profile operators."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from prairie.functions import rules
from prairie.operators.quality import (
    audit_charge_amounts,
    claim_error_profile,
    flag_claims,
    quarantine_claims,
    valid_claims,
)

CASES = [
    # (rule function, value, passes)
    (rules.npi_ok, "12345678", True),
    (rules.npi_ok, "12", True),
    (rules.npi_ok, "١٢٣", True),  # Arabic-Indic digits are decimal digits
    (rules.npi_ok, "M12345", False),
    (rules.npi_ok, "12345F", False),
    (rules.npi_ok, "", False),
    (rules.npi_ok, "123\n", False),
    (rules.npi_ok, None, False),
    (rules.name_ok, "JohnDoe", True),
    (rules.name_ok, "Lee-Ortiz", True),
    (rules.name_ok, " Avery", True),
    (rules.name_ok, "123Miss", False),
    (rules.name_ok, "Smith 3", False),
    (rules.name_ok, "", False),
    (rules.name_ok, None, False),
    (rules.gender_ok, "M", True),
    (rules.gender_ok, "F", True),
    (rules.gender_ok, "f", True),
    (rules.gender_ok, "A", False),
    (rules.gender_ok, "U", False),
    (rules.gender_ok, "", False),
    (rules.entity_code_ok, "I", True),
    (rules.entity_code_ok, "O", True),
    (rules.entity_code_ok, "i", False),
    (rules.entity_code_ok, "", False),
    (rules.state_ok, "CT", True),
    (rules.state_ok, "va", True),
    (rules.state_ok, "DC", True),
    (rules.state_ok, "PR", True),
    (rules.state_ok, "KR", False),
    (rules.state_ok, "test", False),
    (rules.state_ok, "CA ", False),
    (rules.provider_type_ok, "Pathology", True),
    (rules.provider_type_ok, "Path ology ", True),
    (rules.provider_type_ok, "Under_score-dash", True),
    (rules.provider_type_ok, "1bc", False),
    (rules.provider_type_ok, "Hematology/Oncology", False),
    (rules.provider_type_ok, "Psychologist (billing independently)", False),
    (rules.provider_type_ok, "", False),
    (rules.hcpcs_ok, "1234", True),
    (rules.hcpcs_ok, "CODE", True),
    (rules.hcpcs_ok, "12CODE34", True),
    (rules.hcpcs_ok, "1234!!", False),
    (rules.hcpcs_ok, "G0438 ", False),
    (rules.hcpcs_ok, "", False),
    (rules.amount_ok, "35.12", True),
    (rules.amount_ok, "$35.12", True),
    (rules.amount_ok, "35", True),
    (rules.amount_ok, "35,12", False),
    (rules.amount_ok, "ABCD", False),
    (rules.amount_ok, "35.1", False),
    (rules.amount_ok, "35.123", False),
    (rules.amount_ok, "-35", False),
    (rules.amount_ok, "1,234.56", False),
    (rules.amount_ok, "N/A", False),
    (rules.amount_ok, "35.12\n", False),
    (rules.amount_ok, "", False),
    (rules.amount_ok, None, False),
]


def test_rule_vectors(spark):
    df = spark.createDataFrame([(i, v) for i, (_, v, _) in enumerate(CASES)], "i int, v string")
    exprs = [F.when(F.col("i") == i, fn(F.col("v"))) for i, (fn, _, _) in enumerate(CASES)]
    got = dict(df.select("i", F.coalesce(*exprs).alias("ok")).collect())
    for i, (fn, value, expected) in enumerate(CASES):
        assert got[i] is expected, (fn.__name__, value, expected)


COLS = "npi string, last_org_name string, first_name string, gender string, " \
       "entity_code string, state string, provider_type string, hcpcs_code string"


def _rows(spark, rows):
    return spark.createDataFrame(rows, COLS)


def test_individual_rules_only_for_entity_i(spark):
    df = _rows(spark, [
        # organisation with empty first name and gender: valid
        ("1", "Acme Clinic", "", "", "O", "FL", "Family Practice", "G0438"),
        # lower-case 'i' is not an individual: R3/R4 skipped, R5 fails
        ("2", "Smith", "", "", "i", "FL", "Family Practice", "G0438"),
        # individual with a digit in the first name and bad gender
        ("3", "Smith", "Pat2", "X", "I", "FL", "Family Practice", "G0438"),
    ])
    flags = {r.npi: r for r in flag_claims(df).collect()}
    assert flags["1"].error_count == 0
    assert [flags["2"][f"r{i}_failed"] for i in range(1, 9)] == [
        False, False, False, False, True, False, False, False]
    assert flags["3"].r3_failed and flags["3"].r4_failed and flags["3"].error_count == 2


def test_null_fails_every_rule(spark):
    df = _rows(spark, [(None, None, None, None, "I", None, None, None)])
    row = flag_claims(df).first()
    assert row.error_count == 7 and not row.r5_failed


def test_valid_and_quarantine_partition_the_input(spark):
    df = _rows(spark, [
        ("1", "Adams", "Pat", "M", "I", "CA", "Family Practice", "G0438"),
        ("1", "Adams", "Pat", "M", "I", "CA", "Family Practice", "G0438"),  # repeat stays
        ("M1", "Adams", "Pat", "M", "I", "CA", "Family Practice", "G0438"),
        ("npi", "last_org_name", "first_name", "gender", "entity_code", "state",
         "provider_type", "hcpcs_code"),  # a header line landed as a row
    ])
    valid = valid_claims(df)
    bad = quarantine_claims(df)
    assert valid.count() == 2
    assert bad.count() == 2
    assert valid.columns == df.columns
    failed = {r.npi: r.failed_rules for r in bad.collect()}
    assert failed["M1"] == ["R1"]
    assert "R1" in failed["npi"] and "R6" in failed["npi"]


def test_error_profile_lists_every_rule(spark):
    df = _rows(spark, [("x", "Adams", "Pat", "M", "I", "CA", "Family Practice", "G0438")])
    profile = dict((r.rule, r.n_failed) for r in claim_error_profile(df).collect())
    assert profile == {"R1": 1, "R2": 0, "R3": 0, "R4": 0, "R5": 0, "R6": 0, "R7": 0, "R8": 0}


def test_charge_audit(spark):
    df = spark.createDataFrame(
        [("1", "A", v) for v in ["123", "$123.45", "1,234.56", "123.4", "N/A", "", None]],
        "npi string, hcpcs_code string, avg_submitted_chrg_amt string")
    bad = sorted("<null>" if r.avg_submitted_chrg_amt is None else r.avg_submitted_chrg_amt
                 for r in audit_charge_amounts(df).collect())
    assert bad == sorted(["1,234.56", "123.4", "N/A", "", "<null>"])


@pytest.mark.parametrize("raw,seniors", [
    ('"1,234,567"', 1234567), ("98765", 98765), ('" 412,905"', None), ("N/A", None),
    ("seniors", None), ("", None),
])
def test_population_cleaning(spark, raw, seniors):
    from prairie.functions.groups import digits_only_count
    df = spark.createDataFrame([(raw,)], "raw string")
    assert df.select(digits_only_count(F.col("raw")).alias("s")).first().s == seniors
