"""The library's scalar rules written as standard SQL text (DuckDB dialect).

They state, independently of Spark, what each conformed column holds; the
reference SQL of the queries is built from them and the tests compare the
Spark results with that SQL run on the same tables.
"""

from __future__ import annotations

from courtier.functions.parse import ISO_DATE, OFFSET, PLAIN_NUMBER, SLASH_DATE
from courtier.functions.text import STRIP_PATTERN


def strip(x: str) -> str:
    return f"regexp_replace({x}, '{STRIP_PATTERN}', '', 'g')"


def clean(x: str) -> str:
    return f"nullif({strip(x)}, '')"


def number(x: str) -> str:
    s = clean(x)
    v = f"(CASE WHEN regexp_full_match({s}, '{PLAIN_NUMBER}') THEN TRY_CAST({s} AS DOUBLE) END)"
    return f"(CASE WHEN isinf({v}) OR isnan({v}) THEN NULL ELSE {v} END)"


def fee(x: str) -> str:
    return f"TRY_CAST({number(x)} AS DECIMAL(18,2))"


def timestamp(x: str, day_first: bool = False) -> str:
    s = clean(x)
    parts = f"regexp_extract_all(regexp_replace({s}, '{OFFSET}', ''), '[0-9]+')"
    iso = f"regexp_full_match({s}, '{ISO_DATE}')"
    slash = f"regexp_full_match({s}, '{SLASH_DATE}')"
    sm, sd = ("2", "1") if day_first else ("1", "2")
    y = f"CASE WHEN {iso} THEN {parts}[1] ELSE {parts}[3] END"
    m = f"CASE WHEN {iso} THEN {parts}[2] ELSE {parts}[{sm}] END"
    d = f"CASE WHEN {iso} THEN {parts}[3] ELSE {parts}[{sd}] END"
    text = (f"printf('%04d-%02d-%02d %02d:%02d:%02d', TRY_CAST({y} AS INTEGER), TRY_CAST({m} AS INTEGER), "
            f"TRY_CAST({d} AS INTEGER), TRY_CAST(coalesce({parts}[4], '0') AS INTEGER), "
            f"TRY_CAST(coalesce({parts}[5], '0') AS INTEGER), TRY_CAST(coalesce({parts}[6], '0') AS INTEGER))")
    return f"(CASE WHEN {iso} OR {slash} THEN try_strptime({text}, '%Y-%m-%d %H:%M:%S') END)"


def lower_email(x: str) -> str:
    return f"lower({clean(x)})"


def pad_department(x: str) -> str:
    c = clean(x)
    return f"(CASE WHEN length({c}) < 2 THEN lpad({c}, 2, '0') ELSE {c} END)"


def number_text(v: str) -> str:
    return (f"(CASE WHEN {v} IS NULL THEN NULL WHEN {v} = floor({v}) THEN CAST(CAST({v} AS BIGINT) AS VARCHAR) "
            f"ELSE CAST({v} AS VARCHAR) END)")


def euros(x: str) -> str:
    whole = f"round_even(CAST({x} AS DECIMAL(38,2)), 0)"
    return f"(replace(format('{{:,}}', CAST({whole} AS HUGEINT)), ',', ' ') || ' €')"


def month(ts: str) -> str:
    return f"strftime({ts}, '%Y-%m')"


def tenure(ym_date: str, joined_at: str) -> str:
    return f"CAST(round_even((epoch({ym_date}) - epoch({joined_at})) / 2629746.0, 0) AS INTEGER)"


# Conformed deal facts, one per export line.
FACTS_SQL = f"""
SELECT {clean('id_conseiller')} AS agent_id,
       {timestamp('date_compromis')} AS compromise_signed_at,
       {timestamp('date_acte')} AS deed_at,
       {fee('honoraires_ht')} AS fees_ht,
       {month(timestamp('date_compromis'))} AS ym,
       exported_at
FROM deal_export
"""

# Conformed agent dimension: first line per stripped id in file order.
DIM_AGENT_SQL = f"""
SELECT agent_id,
       {lower_email('email')} AS email,
       {pad_department('departement')} AS department,
       {timestamp('date_entree')} AS joined_at,
       {timestamp('date_sortie')} AS left_at,
       {clean('sexe')} AS sex,
       {number('age')} AS age
FROM (
  SELECT *, row_number() OVER (PARTITION BY agent_id ORDER BY _rn) AS _first
  FROM (SELECT {clean('id_conseiller')} AS agent_id, *, row_number() OVER () AS _rn FROM agent_roster)
  WHERE agent_id IS NOT NULL
) WHERE _first = 1
"""

ROLLUP_SQL = f"""
SELECT agent_id, ym, count(compromise_signed_at) AS compromises, count(deed_at) AS deeds,
       CAST(coalesce(sum(fees_ht), 0) AS DECIMAL(18,2)) AS fees_ht
FROM ({FACTS_SQL}) GROUP BY agent_id, ym
"""

AGENT_MONTH_SQL = f"""
SELECT r.agent_id, r.ym, r.compromises, r.deeds, r.fees_ht, d.joined_at, d.department, d.age, d.sex, d.left_at,
       CAST(strptime(r.ym || '-01', '%Y-%m-%d') AS TIMESTAMP) AS ym_date,
       {tenure("CAST(strptime(r.ym || '-01', '%Y-%m-%d') AS TIMESTAMP)", 'd.joined_at')} AS tenure_months
FROM ({ROLLUP_SQL}) r LEFT JOIN ({DIM_AGENT_SQL}) d ON r.agent_id = d.agent_id
"""

CHURN_FEATURES_SQL = f"""
SELECT agent_id, CAST(sum(fees_ht) AS DECIMAL(18,2)) AS fees_0_6, CAST(sum(compromises) AS BIGINT) AS compromises_0_6,
       count(DISTINCT ym) AS months_obs
FROM ({AGENT_MONTH_SQL}) WHERE tenure_months BETWEEN 0 AND 6 GROUP BY agent_id
"""

CHURN_FRAME_SQL = f"""
SELECT d.agent_id, CAST(d.left_at IS NOT NULL AS INTEGER) AS churned,
       coalesce(f.fees_0_6, CAST(0 AS DECIMAL(18,2))) AS fees_0_6,
       coalesce(f.compromises_0_6, 0) AS compromises_0_6, coalesce(f.months_obs, 0) AS months_obs
FROM ({DIM_AGENT_SQL}) d LEFT JOIN ({CHURN_FEATURES_SQL}) f ON d.agent_id = f.agent_id
"""
