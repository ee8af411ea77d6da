"""Every table job against its result SQL run by DuckDB on the same tables."""

from __future__ import annotations

import pytest

from prairie.jobs import claims, ratios, storms
from prairie.jobs.result_sql import sql_names
from tests.compare import assert_same

JOBS = {
    name: getattr(module, name)
    for module in (claims, ratios, storms)
    for name in dir(module)
    if not name.startswith("_") and name in sql_names()
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_result_sql(spark, sf01, name):
    assert_same(JOBS[name](spark, sf01), sf01, name)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_result_sql_on_odd_rows(spark, odd, name):
    assert_same(JOBS[name](spark, odd), odd, name)


@pytest.mark.parametrize("approx,exact,column", [
    (ratios.approx_provider_counts, ratios.provider_group_counts, "providers"),
    (claims.approx_treatment_provider_counts, claims.treatment_provider_counts, "n_providers"),
])
def test_approximate_counts_are_close(spark, sf01, approx, exact, column):
    est = approx(spark, sf01)
    truth = exact(spark, sf01)
    keys = [c for c in truth.columns if c != column]
    est_col = [c for c in est.columns if c not in keys][0]
    joined = truth.join(est, keys, "full_outer").collect()
    assert joined
    for row in joined:
        n, guess = row[column], row[est_col]
        assert n is not None and guess is not None, row
        assert abs(guess - n) <= (1 if n < 20 else 0.05 * n), row


def test_ratio_rows_are_in_ratio_order(spark, sf01):
    rows = ratios.provider_ratios(spark, sf01).collect()
    keys = [(r.ratio, r.state, r.provider_group) for r in rows]
    assert keys == sorted(keys)


def test_top_states_numbered_in_count_order(spark, sf01):
    rows = storms.tornado_top_states_by_year(spark, sf01).orderBy("year", "rank").collect()
    by_year = {}
    for r in rows:
        by_year.setdefault(r.year, []).append((-r.tornado_count, r.state))
    for year, ranked in by_year.items():
        assert len(ranked) == 5 and ranked == sorted(ranked), year
