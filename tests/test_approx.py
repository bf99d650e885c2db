"""Approximate statistics against exact values computed from the same facts."""

import math

from courtier.plans import exports


def test_active_agents_within_tolerance(spark, sf01):
    est = {r["ym"]: r["agents"] for r in exports.approx_active_agents(spark, sf01).collect()}
    exact = {}
    for r in exports.fact_deal(spark, sf01).select("ym", "agent_id").distinct().collect():
        if r["agent_id"] is not None:
            exact[r["ym"]] = exact.get(r["ym"], 0) + 1
    assert set(est) >= set(exact)
    for ym, n in exact.items():
        assert abs(est[ym] - n) <= (1 if n < 50 else 0.05 * n), (ym, est[ym], n)


def test_fee_quartiles_within_one_percent(spark, sf01):
    est = {r["ym"]: (r["p25"], r["p50"], r["p75"]) for r in exports.approx_fee_quantiles(spark, sf01).collect()}
    fees = {}
    for r in exports.fact_deal(spark, sf01).select("ym", "fees_ht").collect():
        if r["ym"] is not None and r["fees_ht"] is not None:
            fees.setdefault(r["ym"], []).append(float(r["fees_ht"]))
    assert set(est) == set(fees)
    for ym, values in fees.items():
        values.sort()
        for q, got in zip((0.25, 0.5, 0.75), est[ym]):
            want = values[max(0, math.ceil(q * len(values)) - 1)]
            assert abs(got - want) <= 0.01 * abs(want) + 1e-9, (ym, q, got, want)
