"""Analyses over time, persons, areas and streams against reference SQL and plain Python."""

import datetime as dt
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from courtier.operators import areas, persons
from courtier.plans import exports, insights, streams, trends
from courtier.streaming import agents
from helpers import assert_same_rows


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", [
    (insights.funnel_levels, insights.FUNNEL_LEVELS_SQL), (insights.funnel_as_reported, insights.FUNNEL_AS_REPORTED_SQL),
    (streams.mandate_deal_match, streams.MANDATE_DEAL_MATCH_SQL)], ids=["funnel_levels", "funnel_as_reported", "mandate_deal_match"])
def test_reference_sql(spark, data_root, folder, query, sql):
    assert_same_rows(query(spark, f"{data_root}/{folder}"), sql, f"{data_root}/{folder}")


def test_latest_report_is_the_current_funnel(spark, sf001):
    reported = insights.funnel_as_reported(spark, sf001)
    last = reported.where(F.col("em") == reported.agg(F.max("em")).first()[0]).drop("em")
    assert {tuple(r) for r in last.collect()} == {tuple(r) for r in exports.current_deal_funnel(spark, sf001).collect()}


def test_agents_as_they_were_at_signing(spark, sf001):
    versions = defaultdict(list)
    for v in trends.agent_history(spark, sf001).collect():
        versions[v.agent_id].append(v)
    got = insights.deal_agent_at_signing(spark, sf001).collect()
    assert len(got) == len({r.id_compromis for r in got}) == exports.raw_deals(spark, sf001).select("id_compromis").distinct().count()
    for r in got:
        at = r.compromise_signed_at
        valid = [v for v in versions[r.agent_id] if at and v.valid_from <= at and (v.valid_to is None or v.valid_to > at)]
        assert len(valid) <= 1
        want = tuple(valid[0][c] for c in r.__fields__[4:]) if valid else (None,) * 7
        assert tuple(r)[4:] == want


def within_one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_persons_against_all_pairs(spark):
    # Made-up agents with short names, so that many are one letter apart.
    rng = np.random.default_rng(6)
    rows = [(f"A{i:03}", None if i % 7 else f"{'xyz'[i % 3]}{i % 5}@mail.test", ["75", "1", None][i % 3],
             "".join(rng.choice(list("abcdefgh"), rng.integers(3, 6)))) for i in range(150)]
    rows += [("B1", "@", "75", "Zoé-Anne  ÉTÉ"), ("B2", "@", "75", "zoe anne ete"), ("B3", None, None, "zoe anne ete"), ("B4", None, "75", "--"),
             ("B5", None, "75", ""), ("B6", None, "75", None), ("B7", " Q@x ", "2", "q"), ("B8", "q@X", "3", "r"), ("C1", None, "75", "zoe ane etes")]
    got = {r.agent_id: (r.person_id, r.ids) for r in persons.agent_persons(
        spark.createDataFrame(rows, "agent_id string, email string, departement string, nom_complet string")).collect()}
    assert got["B1"] == got["B2"] == ("B1", 2) and got["B7"] == got["B8"] == ("B7", 2) and got["C1"] == ("C1", 1)
    group = {r[0]: r[0] for r in rows}
    plain = [r for r in rows if r[0][0] == "A"]
    for i, a in enumerate(plain):
        for b in plain[:i]:
            if (a[1] and a[1] == b[1]) or (a[2] and a[2] == b[2] and within_one_edit(a[3], b[3])):
                low, high = sorted((group[a[0]], group[b[0]]))
                group = {k: low if g == high else g for k, g in group.items()}
    assert {k: got[k][0] for k in group if k[0] == "A"} == {k: g for k, g in group.items() if k[0] == "A"}


def test_forecast_against_least_squares(spark):
    rng = np.random.default_rng(7)
    months = [f"{2020 + m // 12}-{m % 12 + 1:02}" for m in range(31)]
    fees = {z: {m: round(float(rng.uniform(-50, 900)), 2) for m in months if rng.random() < 0.8} for z in ("A", None)}
    fees["A"] |= {months[0]: 10.0, months[-1]: 20.0}
    rows = [(z, m, v) for z, of in fees.items() for m, v in of.items()] + [("A", "2031-01", 1e6), ("A", None, 5.0)]
    df = spark.createDataFrame(rows, "zone string, ym string, fees_ht double")
    got = {(r.zone, r.ym): r.fees_ht for r in areas.fee_forecast(df, "2022-09").collect()}
    t = np.arange(31 + 12)
    design = np.column_stack([t[:, None] % 12 == np.arange(12), t]).astype(float)
    for zone, of in fees.items():
        solved = np.linalg.lstsq(design[:31], np.array([of.get(m, 0.0) for m in months]), rcond=None)[0]
        for m in range(31, 43):
            assert got.pop((zone, f"{2020 + m // 12}-{m % 12 + 1:02}")) == pytest.approx(design[m] @ solved, rel=1e-6)
    assert not got and areas.fee_forecast(df, "2021-11").count() == 0


def test_active_agents_in_ranges(spark, sf01, tmp_dir):
    facts = exports.facts(spark, sf01).where("ym is not null").cache()
    active = defaultdict(set)
    for r in facts.select("ym", "agent_id").distinct().collect():
        active[r.ym] |= {r.agent_id} - {None}
    early = facts.where("ym < '2021-01'")
    areas.store_monthly_agents(early, f"{tmp_dir}/agents")
    areas.store_monthly_agents(facts.where("ym >= '2021-01'"), f"{tmp_dir}/agents")
    got = areas.active_agents(spark, f"{tmp_dir}/agents").collect()
    assert len(got) == len(active) * (len(active) + 1) // 2
    for r in got:
        exact = len(set().union(*(a for ym, a in active.items() if r.from_ym <= ym <= r.to_ym)))
        assert abs(r.agents - exact) <= (1 if exact < 50 else 0.05 * exact)


def test_quiet_agents_in_any_batches(spark, tmp_dir, sf001):
    whole = {tuple(r) for r in streams.quiet_agent_alerts(spark, sf001).collect()}
    facts = exports.facts(spark, sf001, keep=("exported_at",)).collect()
    end, days = max(r.exported_at for r in facts).date(), defaultdict(set)
    for r in facts:
        if r.agent_id and r.compromise_signed_at:
            days[r.agent_id].add(r.compromise_signed_at.date())
    want = set()
    for agent, own in days.items():
        own = sorted(own)
        for day, after in zip(own, [*own[1:], None]):
            until = day + dt.timedelta(90)
            if until < end and (after is None or after > until):
                want.add((agent, day, after))
    assert whole == want and want
    # The same lines in two files, late ones first, read one after the other, with a restart in between.
    raw = spark.read.parquet(f"{sf001}/deal_export.parquet")
    for i, part in enumerate((raw.where("exported_at >= '2022-06-01'"), raw.where("exported_at < '2022-06-01' or exported_at > '2023-01-01'"))):
        part.write.mode("append").parquet(f"{tmp_dir}/lines")
        lines = spark.readStream.schema(raw.schema).option("maxFilesPerTrigger", 1).parquet(f"{tmp_dir}/lines")
        agents.start_signing_days(lines, f"{tmp_dir}/days", f"{tmp_dir}/progress").awaitTermination()
    assert {tuple(r) for r in agents.alerts(spark, f"{tmp_dir}/days").collect()} == want


def test_level_totals_do_not_hold_agents_by_group(spark):
    from courtier.operators import areas

    # An agent with two departments, one without an id, and missing places and months.
    rows = [("a", "1", "N", "2024-01"), ("a", "1", "N", "2024-02"), ("a", "2", "N", "2024-01"), ("b", "2", "N", None), ("b", None, None, "2024-01"),
            (None, "1", "N", "2024-01")]
    months = spark.createDataFrame([(*r, 1, 0, 1) for r in rows], "agent_id string, department string, zone string, ym string, compromises long, deeds long, fees_ht int")
    levels = areas.funnel_levels(months)
    got = {tuple(r)[:6] for r in levels.collect()}
    assert {("network", False, None, None, None, 2), ("network", True, None, None, "2024-01", 2), ("network", True, None, None, None, 1),
            ("zone", False, "N", None, None, 2), ("zone", True, "N", None, "2024-01", 1), ("department", False, "N", "2", None, 2),
            ("department", False, None, None, None, 1), ("department", True, "N", "1", "2024-01", 1)} <= got
    plan = levels._jdf.queryExecution().optimizedPlan().toString()
    assert "agent_id" not in plan[:plan.index("Expand")]
