"""File-to-file jobs: text written from the landed tables, run, and compared.

Claims and population text are written back from the small tables in the
original layout (tab-separated, positional, short lines kept short), and
storm lines as gzip files per year. Each job's output must equal the table
job's result.
"""

from __future__ import annotations

import os
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from prairie import cli
from prairie.functions.fields import trailing_text
from prairie.functions.lookups import CLAIM_FIELDS, POPULATION_FIELDS
from prairie.jobs import claims, files, ratios, storms
from prairie.sources import tables
from prairie.sources.claims import read_claim_lines, short_claim_lines
from prairie.sources.storms import read_storm_files


@pytest.fixture(scope="module")
def text_inputs(spark, scratch_root, sf001):
    base = f"{scratch_root}/text-{uuid.uuid4().hex[:8]}"
    rows = tables.provider_services(spark, sf001)
    rows.select("source_file", F.concat_ws("\t", *trailing_text(list(CLAIM_FIELDS))).alias("v")) \
        .write.partitionBy("source_file").text(f"{base}/claims")
    pop = tables.state_seniors(spark, sf001).withColumnRenamed("seniors", "seniors_raw")
    pop.select(F.concat_ws("\t", *POPULATION_FIELDS)).write.text(f"{base}/population")
    storm = tables.storm_details(spark, sf001)
    storm.select("source_file", "line").write.partitionBy("source_file") \
        .option("compression", "gzip").text(f"{base}/storms")
    return base


def _rows(df):
    return sorted(tuple("" if v is None else v for v in r) for r in df.collect())


def test_provider_ratios_file_job(spark, text_inputs, sf001):
    out = f"{text_inputs}/out-ratios"
    box = files.provider_ratios(spark, f"{text_inputs}/claims", f"{text_inputs}/population",
                                out, box_out=f"{out}-box")
    saved = spark.read.option("sep", "\t").option("header", True).schema(
        "state string, provider_group string, seniors bigint, providers bigint, ratio double"
    ).csv(out)
    expected = ratios.provider_ratios(spark, sf001)
    assert _rows(saved) == _rows(expected)
    assert box.count() == expected.select("provider_group").distinct().count()
    with pytest.raises(Exception):
        files.provider_ratios(spark, f"{text_inputs}/claims", f"{text_inputs}/population", out)


def test_state_count_file_job(spark, text_inputs, sf001):
    n = files.state_claim_count(spark, f"{text_inputs}/claims", f"{text_inputs}/out-ca")
    assert n == claims.california_claim_count(spark, sf001).first().total_cnt


def _claim_line(n_fields: int) -> str:
    """A made-up claim line from California, cut or continued to ``n_fields`` fields."""
    fields = ["1", "Ames", *["x"] * 9, "CA", *["x"] * 40]
    return "\t".join(fields[:n_fields])


def test_text_jobs_lose_no_line(spark, scratch_root):
    folder = f"{scratch_root}/lengths-{uuid.uuid4().hex[:8]}"
    lines = ["", *map(_claim_line, (12, 14, 16, 27))]
    for part in ("a", "b"):
        os.makedirs(f"{folder}/in/{part}")
        with open(f"{folder}/in/{part}/claims.txt", "w") as file:
            file.write("\n".join(lines) + "\n")
    one = f"{folder}/in/a/claims.txt"
    assert files.state_claim_count(spark, one, f"{folder}/ca") == 4
    assert files.name_prefix_export(spark, one, f"{folder}/names") == 4
    assert sorted(r.value for r in spark.read.text(f"{folder}/names").collect()) == sorted(lines[1:])
    counts = files.validate_claims(spark, one, f"{folder}/valid", f"{folder}/bad")
    assert counts == {"valid": 0, "quarantined": 5}
    short = short_claim_lines(read_claim_lines(spark, [f"{folder}/in/a", f"{folder}/in/b"])).collect()
    assert [(r.n_lines, r.n_short) for r in short] == [(5, 4), (5, 4)]


def test_storm_file_without_a_year_is_named(spark, scratch_root):
    folder = tempfile.mkdtemp(dir=scratch_root)
    with open(f"{folder}/unlabelled.csv", "w") as file:
        file.write(",".join(["x"] * 13) + "\n")
    with pytest.raises(Exception, match="unlabelled.csv"):
        read_storm_files(spark, f"{folder}/unlabelled.csv").collect()


def test_name_prefix_file_job(spark, text_inputs, sf001):
    out = f"{text_inputs}/out-a"
    n = files.name_prefix_export(spark, f"{text_inputs}/claims", out)
    expected = claims.name_prefix_export(spark, sf001)
    assert n == expected.count()
    written = spark.read.text(out)
    assert written.count() == n


def test_valid_checkups_file_job(spark, text_inputs, sf001):
    out = f"{text_inputs}/out-checkups"
    n = files.valid_checkups_export(spark, f"{text_inputs}/claims", out)
    assert n == claims.valid_checkups_export(spark, sf001).count()
    back = spark.read.option("sep", "\t").csv(out)
    assert len(back.columns) == 8


def test_treatment_table_file_job(spark, text_inputs, sf001):
    name = f"prov_treatment_{uuid.uuid4().hex[:6]}"
    report = files.provider_treatment_table(spark, f"{text_inputs}/claims", name,
                                            path=f"{text_inputs}/table-{name}")
    assert name in report["tables"]
    assert report["total_cnt"] == claims.provider_treatment_table(spark, sf001).count()
    assert len(report["preview"]) == min(5, report["total_cnt"])


def test_tornado_report_file_job(spark, text_inputs, sf001):
    out = f"{text_inputs}/out-report"
    short = files.tornado_report(spark, f"{text_inputs}/storms", out)
    saved = spark.read.option("sep", "\t").option("header", True).schema(
        "year int, section string, position int, label string, n bigint").csv(out)
    assert _rows(saved) == _rows(storms.tornado_report(spark, sf001))
    assert short.agg(F.sum("n_lines")).first()[0] == tables.storm_details(spark, sf001).count()


def test_tornado_compare_cli(spark, text_inputs, sf001):
    out = f"{text_inputs}/out-compare"
    pairs = []
    for year in (2000, 1980):
        pairs += ["--year", f"{year}={text_inputs}/storms/source_file=storm_details_d{year}_*"]
    cli.run(cli.build_parser().parse_args(["tornado-compare", out] + pairs), spark)
    saved = spark.read.option("sep", "\t").option("header", True).csv(out)
    assert sorted(int(r.year) for r in saved.collect()) == [1980, 2000]
    assert os.path.isdir(out)


def test_validate_claims_file_job(spark, text_inputs, sf001):
    counts = files.validate_claims(spark, f"{text_inputs}/claims", f"{text_inputs}/out-valid",
                                   f"{text_inputs}/out-bad")
    valid = spark.read.parquet(f"{text_inputs}/out-valid")
    bad = spark.read.parquet(f"{text_inputs}/out-bad")
    assert counts == {"valid": valid.count(), "quarantined": bad.count()}
    landed = tables.provider_services(spark, sf001)
    assert counts["valid"] + counts["quarantined"] == landed.count()
    # Rows too short to reach the code fail R8 in the table, so both sides agree.
    assert _rows(valid) == _rows(claims.valid_claim_rows(spark, sf001))
