"""Physical plan checks: no Python in the hot path, no pair-producing joins,
the treatment lookup broadcast, and scans that read only the needed columns."""

from __future__ import annotations

import pytest

from prairie.jobs import claims, ratios, storms

ALL_JOBS = {
    module.__name__ + "." + name: fn
    for module in (claims, ratios, storms)
    for name, fn in vars(module).items()
    if callable(fn) and getattr(fn, "__module__", "") == module.__name__
    and not name.startswith("_")
}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(ALL_JOBS))
def test_no_python_evaluation_or_cartesian_product(spark, sf001, name):
    plan = _plan(ALL_JOBS[name](spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                "BroadcastNestedLoopJoin"):
        assert bad not in plan, (name, bad)


def test_treatment_lookup_is_broadcast(spark, sf001):
    plan = _plan(claims.treatment_claim_lines(spark, sf001))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_ratio_scan_reads_three_columns(spark, sf001):
    df = ratios.provider_ratios(spark, sf001)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<npi:string,state:string,provider_type:string>" in text \
        or "struct<npi:string,state:string,provider_type:string>" in text


def test_california_count_pushes_the_state_filter(spark, sf001):
    text = _plan(claims.california_claim_count(spark, sf001))
    assert "PushedFilters: [IsNotNull(state), EqualTo(state,CA)]" in text


def test_charges_are_judged_without_a_shuffle(spark, sf001):
    text = _plan(claims.submitted_charge_outliers(spark, sf001))
    assert "BroadcastHashJoin" in text
    assert "Exchange hashpartitioning" not in text
