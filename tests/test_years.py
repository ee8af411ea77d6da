"""Comparisons of claims years on rows made up for the test."""

from __future__ import annotations

from prairie.functions.lookups import CLAIM_FIELDS
from prairie.operators.joins import likely_matches
from prairie.plans import years


def _claims(spark, *rows):
    schema = ", ".join(f"{name} string" for name in (*CLAIM_FIELDS, "source_file"))
    usual = dict.fromkeys(CLAIM_FIELDS, "") | {"state": "TX", "provider_type": "Psychiatry"}
    return spark.createDataFrame(
        [tuple((usual | row | {"source_file": f"psvc_{row.get('year', 2018)}_{row.get('file', 1)}.txt"})[c]
               for c in (*CLAIM_FIELDS, "source_file")) for row in rows], schema)


def _found(frame):
    return {tuple(tuple(v) if isinstance(v, list) else v for v in row) for row in frame.collect()}


def test_prices_change_without_the_mix(spark):
    def row(year, code, n, payment, state="tx"):
        return {"year": year, "hcpcs_code": code, "line_srvc_cnt": n, "avg_payment_amt": payment, "state": state}

    claims = _claims(
        spark, row(2018, "A", "10", "1"), row(2018, "A", "10", "1"), row(2018, "B", "1", "30"), row(2018, "C", "60", "1"),
        row(2019, "A", "1000", "2"), row(2019, "B", "1", "30"), row(2019, "D", "5", "5"), row(2019, "B", "x", "9"),
        row(2021, "A", "1", "1"), row(2019, "A", "1", "1", "XX"), row("x", "A", "1", "1"))
    assert _found(years.payment_price_index(claims)) == {(2019, "TX", 2, 125.0, 0.4)}


def test_providers_join_leave_and_move(spark):
    seen = [(2018, "1", "TX"), (2018, "2", "TX"), (2018, "3", "TX"), (2019, "1", "TX"), (2019, "1", "tx"), (2019, "2", "OH"),
            (2019, "4", "OH"), (2021, "4", "OH"), (2021, "4", "XX")]
    found = _found(years.provider_turnover(_claims(spark, *({"year": y, "npi": n, "state": s} for y, n, s in seen))))
    assert found == {(2019, "TX", "MHP", 3, 1, 0, 2, 0, 1), (2019, "OH", "MHP", 0, 2, 2, 0, 1, 0)}


def test_conflicting_lines_name_their_fields(spark):
    usual = {"npi": "1", "hcpcs_code": "A", "place_of_service": None}
    claims = _claims(
        spark, usual, usual | {"file": 2}, usual | {"city": None, "zip": "9"}, usual | {"year": 2019, "zip": "9"},
        usual | {"npi": None}, usual | {"npi": None}, usual | {"hcpcs_code": None}, usual | {"hcpcs_code": None, "zip": "9"})
    assert _found(years.claim_line_conflicts(claims)) == {(2018, "1", "A", None, 3, 2, 2, ("city", "zip"))}


def test_lines_without_conflict_are_not_moved(spark):
    usual = {"hcpcs_code": "A", "place_of_service": "F"}
    claims = _claims(spark, *(usual | {"npi": str(i)} for i in range(300)), usual | {"npi": "7", "city": "Y"})
    keys = claims.where("city = 'Y'").selectExpr("xxhash64(npi) AS key")
    likely = likely_matches(claims.selectExpr("npi", "xxhash64(npi) AS key"), keys, "key")
    assert [r.npi for r in likely.collect()] == ["7", "7"]

    # However many conflicts there are, and so however large their table is.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = years.claim_line_conflicts(claims)
        assert "SortMergeJoin" not in found._jdf.queryExecution().executedPlan().toString()
        assert _found(found) == {(2018, "7", "A", "F", 2, 2, 1, ("city",))}
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
