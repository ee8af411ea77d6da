"""Aggregation, ranking and domain operators on small hand-made inputs."""

from __future__ import annotations

import statistics

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from prairie.functions.lookups import STATE_NAMES
from prairie.operators.aggregates import box_outliers, describe, histogram, summary_stats
from prairie.operators.derive import classify_providers
from prairie.operators.joins import classify_treatments, fill_domain
from prairie.operators.ranking import top_k


def _values(spark, values, group="g"):
    return spark.createDataFrame([(group, float(v)) for v in values], "g string, v double")


def test_quartiles_interpolate_linearly(spark):
    row = describe(_values(spark, [0, 1, 2, 3, 10, 100]), "v", ["g"]).first()
    assert (row.p25, row.p50, row.p75) == (1.25, 2.5, 8.25)
    assert row.std == pytest.approx(39.677029, abs=1e-6)
    assert (row.whisker_lo, row.whisker_hi, row.n_outliers) == (0.0, 10.0, 1)


def test_whisker_is_clamped_to_the_box(spark):
    row = describe(_values(spark, [0, 0, 0, 100]), "v", ["g"]).first()
    assert row.p75 == 25.0
    assert row.whisker_hi == 25.0
    assert row.n_outliers == 1


def test_single_value_has_null_std(spark):
    row = summary_stats(_values(spark, [7]), "v", ["g"]).first()
    assert row.n == 1 and row.std is None and row.p50 == 7.0


def test_describe_without_groups(spark):
    row = describe(_values(spark, [0, 1, 2, 3, 10, 100]), "v").first()
    assert row.n == 6 and row.n_outliers == 1


@settings(max_examples=15, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=300), min_size=1, max_size=40))
def test_describe_matches_numpy(spark, values):
    row = describe(_values(spark, values), "v", ["g"]).first()
    q1, q2, q3 = np.percentile(values, [25, 50, 75])
    assert row.p25 == pytest.approx(q1) and row.p50 == pytest.approx(q2)
    assert row.p75 == pytest.approx(q3)
    assert row.mean == pytest.approx(statistics.fmean(values))
    lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
    inside = [v for v in values if lo <= v <= hi]
    assert row.whisker_lo == pytest.approx(min(min(inside), q1))
    assert row.whisker_hi == pytest.approx(max(max(inside), q3))
    assert row.n_outliers == sum(1 for v in values if v < lo or v > hi)


def test_histogram_edges(spark):
    df = spark.createDataFrame([("y", v) for v in [0, 19, 20, 159, 160, 161]],
                               "g string, v long")
    got = [r.n for r in histogram(df, "v", by=["g"]).orderBy("bin_lo").collect()]
    assert got == [2, 1, 0, 0, 0, 0, 0, 2]


def test_top_k_breaks_ties_by_state_and_keeps_zeros(spark):
    counts = spark.createDataFrame([(2000, s, 0) for s in STATE_NAMES],
                                   "year int, state string, tornado_count long")
    top = [r.state for r in top_k(counts, "tornado_count", 5, by=["year"]).orderBy("rank").collect()]
    assert top == ["ALABAMA", "ALASKA", "ARIZONA", "ARKANSAS", "CALIFORNIA"]
    ranks = [r["rank"] for r in top_k(counts, "tornado_count", 5).collect()]
    assert sorted(ranks) == [1, 2, 3, 4, 5]


def test_fill_domain_drops_outside_keys_and_fills_zero(spark):
    counts = spark.createDataFrame([(1999, "TEXAS", 3), (1999, "GULF OF MEXICO", 5)],
                                   "year int, state string, n long")
    years = spark.createDataFrame([(1999,), (2000,)], "year int")
    filled = fill_domain(counts, "state", list(STATE_NAMES), groups=years, fill={"n": 0})
    rows = filled.collect()
    assert len(rows) == 100
    assert sum(r.n for r in rows) == 3


def test_box_outliers_sides(spark):
    df = _values(spark, [0, 1, 2, 3, 10, 100])
    got = [(r.v, r.side) for r in box_outliers(df, "v", ["g"]).collect()]
    assert got == [(100.0, "high")]


def test_treatment_lookup_one_row_per_code(spark):
    df = spark.createDataFrame([("1", "CA", "77387"), ("1", "CA", "77385"), ("1", "CA", "77386"),
                                ("1", "CA", "g6015"), ("1", "CA", "J9355")],
                               "npi string, state string, hcpcs_code string")
    got = sorted((r.hcpcs_code, r.treatment_class, r.treatment_type)
                 for r in classify_treatments(df).collect())
    assert got == [("77385", "R", "Modulated"), ("77386", "R", "Modulated"),
                   ("77387", "R", "General"), ("J9355", "I", "Herceptin")]


def test_provider_groups(spark):
    df = spark.createDataFrame(
        [("Psychologist (billing independently)", "ca"), ("family practice", "fl"),
         ("Family Practice ", "fl"), (None, "tx")],
        "provider_type string, state string")
    got = [(r.provider_group, r.state) for r in classify_providers(df).collect()]
    assert got == [("MHP", "CA"), ("GP", "FL"), ("else", "fl"), ("else", "tx")]


def test_summary_over_empty_group_input(spark):
    df = _values(spark, [1, 2]).where(F.col("v") > 5)
    assert summary_stats(df, "v", ["g"]).count() == 0


def test_scoped_providers_equal_classify_then_scope(spark, odd):
    from prairie.operators.filters import filter_provider_scope
    from prairie.plans.ratios import scoped_providers
    from prairie.sources import tables

    claims = tables.provider_services(spark, odd)
    composed = filter_provider_scope(classify_providers(claims)).select(
        "npi", "state", "provider_group")
    direct = scoped_providers(claims)
    assert composed.exceptAll(direct).count() == 0
    assert direct.exceptAll(composed).count() == 0
