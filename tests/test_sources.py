"""Text scans and sinks: gzip storm files, claim and population text, round trips."""

from __future__ import annotations

import gzip
import os
import uuid

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from prairie.functions.lookups import CLAIM_FIELDS
from prairie.plans.storms import state_year_counts
from prairie.sources.claims import parse_claim_lines, read_claim_lines, short_claim_lines
from prairie.sources.population import scan_population
from prairie.sources.sinks import save_table, write_records, write_tsv
from prairie.sources.storms import read_storm_files, scan_storm_events, short_line_counts


def _fresh(root: str) -> str:
    path = f"{root}/t-{uuid.uuid4().hex[:10]}"
    os.makedirs(path)
    return path


def _storm_line(state, event_type, event_id="1", narrative="calm"):
    # Made-up storm detail line: 26 fields, state at 8, type at 12.
    fields = ["199901", "1", "100", "199901", "1", "110", "5", event_id, state, "48", "1999",
              "January", event_type, "C", "ZONE", "01-JAN-99", "CST", "0", "0", "10K", "Public",
              "F1", "1", "30.0", "-97.0", narrative]
    return ",".join(fields)


STORM_LINES = [
    "BEGIN_YEARMONTH,BEGIN_DAY,BEGIN_TIME,END_YEARMONTH,END_DAY,END_TIME,EPISODE_ID,EVENT_ID,"
    "STATE,STATE_FIPS,YEAR,MONTH_NAME,EVENT_TYPE,CZ_TYPE",
    _storm_line('"TEXAS"', '"Tornado"'),
    _storm_line("TEXAS", "Tornado/Waterspout"),
    _storm_line('"TEXAS"', '"TORNADO"'),
    _storm_line('"GULF OF MEXICO"', '"Tornado"'),
    _storm_line('"Texas "', '"Tornado"'),
    _storm_line('"KANSAS"', '"Hail"', narrative='"roof, barn"'),
    # a quoted thousands comma in the event id shifts every later field by one
    _storm_line('"TEXAS"', '"Tornado"', event_id='"7,001"'),
    "",
    "199901,1,100,short",
]


def test_storm_gzip_scan(spark, scratch_root):
    folder = _fresh(scratch_root)
    with gzip.open(f"{folder}/details_d1999_c2020.csv.gz", "wt") as fh:
        fh.write("\n".join(STORM_LINES) + "\n")
    lines = read_storm_files(spark, f"{folder}/*.csv.gz")
    assert lines.select("year").distinct().first().year == 1999
    events = scan_storm_events(lines, on_short="drop").collect()
    assert len(events) == len(STORM_LINES) - 2
    states = [e.state for e in events]
    assert "TEXAS" in states and "Texas " in states and "001" in states
    counts = {r.state: r.tornado_count for r in state_year_counts(lines).collect()}
    assert len(counts) == 50
    assert counts["TEXAS"] == 2 and counts["KANSAS"] == 0
    short = short_line_counts(lines).first()
    assert (short.n_lines, short.n_short) == (len(STORM_LINES), 2)


def test_storm_scan_fails_on_short_lines_by_default(spark, scratch_root):
    folder = _fresh(scratch_root)
    with open(f"{folder}/d2000.csv", "w") as fh:
        fh.write(_storm_line("TEXAS", "Tornado") + "\nshort,line\n")
    lines = read_storm_files(spark, folder, year=2000)
    with pytest.raises(Exception, match="fewer than 13 fields"):
        scan_storm_events(lines).select("year").collect()


def test_claim_text_fields_kept_as_written(spark, scratch_root):
    folder = _fresh(scratch_root)
    full = ["1234567890", "allen", "", "", "", "f", "I", "1 Main St", "", "TOWN", "12345",
            "ca", "US", "Family Practice ", "Y", "O", "G0438", 'desc, with "quotes"', "N",
            "1", "1", "1", "1.00", "$1.00", "1.00", "1.00"]
    short = full[:17]
    with open(f"{folder}/claims.txt", "w") as fh:
        fh.write("\t".join(full) + "\n" + "\t".join(short) + "\n" + "\n" + "a\tb\n")
    lines = read_claim_lines(spark, folder)
    rows = parse_claim_lines(lines, on_short="drop").collect()
    assert len(rows) == 2
    assert [rows[0][c] for c in CLAIM_FIELDS] == full
    assert rows[1].hcpcs_code == "G0438" and rows[1].hcpcs_description is None
    dropped = short_claim_lines(lines).first()
    assert (dropped.n_lines, dropped.n_short) == (4, 2)


def test_records_round_trip_short_lines(spark, scratch_root):
    folder = _fresh(scratch_root)
    src = "\n".join([
        "\t".join(["1"] + ["x"] * 25),
        "\t".join(["2", "y", ""] + ["z"] * 14),
        "\t".join(["3", "", "", "w"]),
    ]) + "\n"
    with open(f"{folder}/in.txt", "w") as fh:
        fh.write(src)
    rows = parse_claim_lines(read_claim_lines(spark, f"{folder}/in.txt"), on_short="keep")
    n = write_records(rows.select(*CLAIM_FIELDS), f"{folder}/out", single_file=True)
    assert n == 3
    back = sorted(r.value for r in spark.read.text(f"{folder}/out").collect())
    assert back == sorted(src.strip("\n").split("\n"))
    with pytest.raises(AnalysisException):
        write_records(rows, f"{folder}/out")


def test_tsv_keeps_spaces_and_order(spark, scratch_root):
    folder = _fresh(scratch_root)
    df = spark.createDataFrame([(" b ", 2.0), ("a", 1.0), ("c", 3.0)], "k string, v double")
    write_tsv(df, f"{folder}/out", order_by=["v"], single_file=True)
    text = "".join(open(os.path.join(f"{folder}/out", f)).read()
                   for f in sorted(os.listdir(f"{folder}/out")) if f.endswith(".csv"))
    assert text.splitlines() == ["k\tv", "a\t1.0", " b \t2.0", "c\t3.0"]
    with pytest.raises(AnalysisException):
        write_tsv(df, f"{folder}/out")


def test_population_scan(spark, scratch_root):
    folder = _fresh(scratch_root)
    with open(f"{folder}/pop.tsv", "w") as fh:
        fh.write('state\tname\tfips\ttotal\tadult\tseniors\tpct\n'
                 'CA\tCalifornia\t06\t"40,020,892"\t30,357,556\t"7,443,747"\t18.6\n')
    pop = scan_population(spark, folder).collect()
    assert [(r.state, r.seniors_raw) for r in pop] == [("state", "seniors"),
                                                       ("CA", '"7,443,747"')]


def test_save_table_lists_tables(spark, scratch_root):
    folder = _fresh(scratch_root)
    df = spark.range(3).select(F.col("id").cast("string").alias("npi"))
    name = f"t_{uuid.uuid4().hex[:8]}"
    listed = save_table(df, name, path=f"{folder}/table")
    assert name in listed
    listed = save_table(df.limit(1), name, path=f"{folder}/table")
    assert spark.table(name).count() == 1
