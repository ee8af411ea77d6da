"""Reports over years and files, on small rows worked out by hand."""

from __future__ import annotations

from prairie.functions.lookups import CLAIM_FIELDS
from prairie.plans import claims, ratios, storms


def _line(state: str, event: str = "Tornado") -> str:
    return ",".join([*["x"] * 8, state, *["x"] * 3, event])


def test_changes_need_the_year_before(spark):
    rows = [(2000, _line("TEXAS")), (2001, _line("TEXAS")), (2001, _line("TEXAS")), (2003, _line("OHIO"))]
    counts = storms.state_year_counts(spark.createDataFrame(rows, "year int, line string"))
    found = {tuple(r) for r in storms.state_year_changes(counts).collect()}
    assert len(found) == 50
    assert ("TEXAS", 2001, 2, 1, 1) in found
    assert ("OHIO", 2001, 0, 0, 0) in found


def test_ratio_history_counts_a_provider_once_a_year(spark):
    rows = [("1", "Family Practice", "FL", "psvc_2018_1.txt"), ("1", "family practice", "fl", "psvc_2018_2.txt"),
            ("2", "Family Practice", "FL", "psvc_2019_1.txt"), ("1", "Family Practice", "FL", "other.txt")]
    provided = spark.createDataFrame(rows, "npi string, provider_type string, state string, source_file string")
    seniors = spark.createDataFrame([("FL", '"1,000"')], "state string, seniors_raw string")
    found = sorted(map(tuple, ratios.provider_ratio_history(provided, seniors).collect()), key=str)
    assert found == [(2018, "FL", "GP", 1000, 1, 1000.0), (2019, "FL", "GP", 1000, 1, 1000.0),
                     (None, "FL", "GP", 1000, 1, 1000.0)]


def test_short_lines_end_before_the_procedure_code(spark):
    def row(n: int) -> tuple:
        return (*["v"] * n, *[None] * (26 - n), "a.txt")

    schema = ", ".join(f"{name} string" for name in (*CLAIM_FIELDS, "source_file"))
    found = claims.short_lines_by_file(spark.createDataFrame([row(1), row(16), row(17), row(26)], schema))
    assert [tuple(r) for r in found.collect()] == [("a.txt", 4, 2)]
