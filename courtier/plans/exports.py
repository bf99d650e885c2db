"""Queries over the raw exports of a data folder.

Each public function takes ``(spark, data_dir)``; ``data_dir`` holds the
``agent_roster``, ``deal_export`` and ``mandate_export`` Parquet tables.  The
``*_SQL`` constants state the same results in standard SQL over those tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtier.functions.dates import month_start as month_start_col
from courtier.functions.parse import parse_number as parse_number_col
from courtier.functions.parse import parse_timestamp as parse_timestamp_col
from courtier.functions.text import lower_email as lower_email_col
from courtier.functions.text import number_to_text
from courtier.functions.text import pad_department as pad_department_col
from courtier.operators import approx, churn, conform, marts, quality, reports, upsert
from courtier.plans import sql_expressions as sx
from courtier.session import new_run_dir
from courtier.sources.exports import AGENT_ROSTER, DEAL_EXPORT, MANDATE_EXPORT, ORDER, read_table, in_file_order

# ---------------------------------------------------------------- loaders


def raw_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, DEAL_EXPORT, ordered=True)


def raw_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, AGENT_ROSTER, ordered=True)


def raw_mandates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, MANDATE_EXPORT, ordered=True)


def facts(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Deal facts; the file-order column is read only when asked for in ``keep``."""
    raw = read_table(spark, data_dir, DEAL_EXPORT, ordered=ORDER in keep)
    return conform.fact_deal(raw, keep=keep)


def dim(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform.dim_agent(raw_agents(spark, data_dir))


def agent_month_df(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.agent_month(marts.agent_month_rollup(facts(spark, data_dir)), dim(spark, data_dir))


def stored_mart(spark: SparkSession, df: DataFrame, name: str, order: bool = False) -> DataFrame:
    """Write ``df`` as mart table ``name`` in a fresh folder and read it back.

    With ``order`` the rows are stored in file order, and the table keeps the
    hidden ``_order`` column.
    """
    path = f"{new_run_dir(spark, name)}/{name}"
    (in_file_order(df) if order else df).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- conformed tables

FACT_DEAL_SQL = f"SELECT agent_id, compromise_signed_at, deed_at, fees_ht, ym FROM ({sx.FACTS_SQL})"


def fact_deal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed deal facts, one per export line, stored as a mart in file order."""
    stored = stored_mart(spark, facts(spark, data_dir, keep=(ORDER,)), "fact_deal", order=True)
    return stored.select(*conform.FACT_DEAL_COLUMNS)


DIM_AGENT_SQL = sx.DIM_AGENT_SQL


def dim_agent(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per agent id, attributes from its first export line, stored as a mart."""
    return stored_mart(spark, dim(spark, data_dir), "dim_agent")


DEDUP_KEEP_FIRST_SQL = f"""
SELECT agent_id, nom_complet, email, departement, date_entree, date_sortie, sexe, age, statut, exported_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY agent_id ORDER BY _rn) AS _first
  FROM (SELECT {sx.clean('id_conseiller')} AS agent_id, *, row_number() OVER () AS _rn FROM agent_roster)
  WHERE agent_id IS NOT NULL
) WHERE _first = 1
"""


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """First whole roster line per stripped agent id."""
    return conform.dedup_keep_first(raw_agents(spark, data_dir))


TRIM_STRINGS_SQL = f"""
SELECT {', '.join(f"{sx.strip(c)} AS {c}" for c in ['id_compromis', 'id_conseiller', 'id_mandat', 'date_compromis',
                                                     'date_acte', 'honoraires_ht', 'prix_net_vendeur', 'type_bien',
                                                     'departement_bien', 'commentaire'])}, exported_at
FROM deal_export
"""


def trim_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The deal export with every text value stripped, as ingest stores it."""
    return conform.trim_strings(read_table(spark, data_dir, DEAL_EXPORT))


# ---------------------------------------------------------------- value-level rules

LOWER_EMAIL_SQL = f"SELECT raw, {sx.lower_email('raw')} AS email FROM (SELECT DISTINCT email AS raw FROM agent_roster)"


def lower_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raw e-mails and their lower-cased form."""
    roster = read_table(spark, data_dir, AGENT_ROSTER)
    return quality.value_map([(roster, "email")], "email", lower_email_col)


PAD_DEPARTMENT_SQL = f"""
SELECT raw, {sx.pad_department('raw')} AS department FROM (
  SELECT departement AS raw FROM agent_roster UNION SELECT departement_bien FROM deal_export
  UNION SELECT departement FROM mandate_export)
"""


def pad_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raw area codes and their padded form."""
    return quality.value_map([(read_table(spark, data_dir, AGENT_ROSTER), "departement"),
                              (read_table(spark, data_dir, DEAL_EXPORT), "departement_bien"),
                              (read_table(spark, data_dir, MANDATE_EXPORT), "departement")],
                             "department", pad_department_col)


PARSE_NUMBER_SQL = f"""
SELECT raw, {sx.number('raw')} AS value FROM (
  SELECT age AS raw FROM agent_roster UNION SELECT honoraires_ht FROM deal_export
  UNION SELECT prix_net_vendeur FROM deal_export UNION SELECT prix_affiche FROM mandate_export)
"""


def parse_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raw numeric texts and their parsed values."""
    deals = read_table(spark, data_dir, DEAL_EXPORT)
    return quality.value_map([(read_table(spark, data_dir, AGENT_ROSTER), "age"), (deals, "honoraires_ht"),
                              (deals, "prix_net_vendeur"), (read_table(spark, data_dir, MANDATE_EXPORT), "prix_affiche")],
                             "value", parse_number_col)


PARSE_TIMESTAMP_SQL = f"""
SELECT raw, {sx.timestamp('raw')} AS parsed FROM (
  SELECT date_entree AS raw FROM agent_roster UNION SELECT date_sortie FROM agent_roster
  UNION SELECT date_compromis FROM deal_export UNION SELECT date_acte FROM deal_export
  UNION SELECT date_mandat FROM mandate_export)
"""


def parse_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raw date texts and their parsed timestamps."""
    roster, deals = read_table(spark, data_dir, AGENT_ROSTER), read_table(spark, data_dir, DEAL_EXPORT)
    return quality.value_map([(roster, "date_entree"), (roster, "date_sortie"), (deals, "date_compromis"),
                              (deals, "date_acte"), (read_table(spark, data_dir, MANDATE_EXPORT), "date_mandat")],
                             "parsed", parse_timestamp_col)


TO_TEXT_SQL = f"SELECT raw, {sx.number('raw')} AS number, {sx.number_text(sx.number('raw'))} AS text FROM (SELECT DISTINCT age AS raw FROM agent_roster)"


def to_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raw ages, parsed, and rendered back as id-style text."""
    values = quality.distinct_values([(read_table(spark, data_dir, AGENT_ROSTER), "age")])
    number = parse_number_col(F.col("raw"))
    return values.select("raw", number.alias("number"), number_to_text(number).alias("text"))


# ---------------------------------------------------------------- marts

AGENT_MONTH_ROLLUP_SQL = sx.ROLLUP_SQL


def agent_month_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Agreements, deeds and fees per agent and signing month."""
    return marts.agent_month_rollup(facts(spark, data_dir))


MONTHLY_FUNNEL_SQL = f"""
SELECT ym, count(compromise_signed_at) AS compromises, count(deed_at) AS deeds,
       CAST(coalesce(sum(fees_ht), 0) AS DECIMAL(18,2)) AS fees_ht
FROM ({sx.FACTS_SQL}) GROUP BY ym
"""


def funnel_df(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.monthly_funnel(facts(spark, data_dir))


def monthly_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Agreements, deeds and fees per signing month over the network, stored as mart_funnel."""
    return stored_mart(spark, funnel_df(spark, data_dir), "mart_funnel")


AGENT_MONTH_SQL = sx.AGENT_MONTH_SQL


def agent_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per agent and signing month: activity, agent attributes, tenure; stored as mart_agent_month."""
    return stored_mart(spark, agent_month_df(spark, data_dir), "mart_agent_month")


EARLY_TENURE_FILTER_SQL = f"SELECT * FROM ({sx.AGENT_MONTH_SQL}) WHERE tenure_months BETWEEN 0 AND 6"


def early_tenure_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Agent-months in tenure 0..6."""
    return churn.early_tenure_filter(agent_month_df(spark, data_dir), 6)


TENURE_MONTHS_SQL = f"""
SELECT DISTINCT joined_at, ym_date, {sx.tenure('ym_date', 'joined_at')} AS tenure_months
FROM ({sx.AGENT_MONTH_SQL}) WHERE joined_at IS NOT NULL AND ym_date IS NOT NULL
"""


def tenure_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (joined_at, ym_date) pairs and their tenure."""
    return marts.tenure_pairs(agent_month_df(spark, data_dir))


FUNNEL_BY_DEPARTMENT_SQL = f"""
SELECT department, ym, CAST(sum(compromises) AS BIGINT) AS compromises, CAST(sum(deeds) AS BIGINT) AS deeds,
       CAST(sum(fees_ht) AS DECIMAL(18,2)) AS fees_ht
FROM ({sx.AGENT_MONTH_SQL}) GROUP BY department, ym
"""


def funnel_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly funnel per agent department."""
    return marts.funnel_by_department(agent_month_df(spark, data_dir))


TENURE_COHORT_ACTIVITY_SQL = f"""
SELECT {sx.month('joined_at')} AS cohort, tenure_months, count(DISTINCT agent_id) AS agents,
       CAST(sum(compromises) AS BIGINT) AS compromises, CAST(sum(deeds) AS BIGINT) AS deeds,
       CAST(sum(fees_ht) AS DECIMAL(18,2)) AS fees_ht
FROM ({sx.AGENT_MONTH_SQL}) WHERE joined_at IS NOT NULL AND tenure_months IS NOT NULL
GROUP BY cohort, tenure_months
"""


def tenure_cohort_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity by joining cohort and month of tenure."""
    return marts.tenure_cohort_activity(agent_month_df(spark, data_dir))


# ---------------------------------------------------------------- reports

KPI_TOTALS_SQL = f"""
SELECT fees_ht, compromises, deeds, {sx.euros('fees_ht')} AS formatted FROM (
  SELECT CAST(coalesce(sum(fees_ht), 0) AS DECIMAL(18,2)) AS fees_ht, count(compromise_signed_at) AS compromises,
         count(deed_at) AS deeds FROM ({sx.FACTS_SQL}))
"""


def kpi_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline fee, agreement and deed totals."""
    return reports.kpi_totals(facts(spark, data_dir))


FORMAT_EUROS_SQL = f"SELECT ym, fees_ht AS amount, {sx.euros('fees_ht')} AS text FROM ({MONTHLY_FUNNEL_SQL})"


def format_euros(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's fee total as display text."""
    return reports.euro_labels(funnel_df(spark, data_dir))


FUNNEL_SERIES_SQL = f"""
SELECT ym, metric, value FROM (
  SELECT ym, 'compromises' AS metric, CAST(compromises AS DOUBLE) AS value FROM ({MONTHLY_FUNNEL_SQL}) UNION ALL
  SELECT ym, 'deeds', CAST(deeds AS DOUBLE) FROM ({MONTHLY_FUNNEL_SQL}) UNION ALL
  SELECT ym, 'fees_ht', CAST(fees_ht AS DOUBLE) FROM ({MONTHLY_FUNNEL_SQL}))
"""


def funnel_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly funnel as (ym, metric, value) series."""
    return reports.funnel_series(funnel_df(spark, data_dir))


DISTINCT_DEPARTMENTS_SQL = f"""
SELECT department, CAST(row_number() OVER (ORDER BY department) AS INTEGER) AS pos FROM (
  SELECT DISTINCT department FROM ({sx.AGENT_MONTH_SQL}) WHERE department IS NOT NULL ORDER BY department LIMIT 200)
"""


def distinct_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Department choices of the agent-month view."""
    return reports.distinct_departments(agent_month_df(spark, data_dir))


DASHBOARD_DEPARTMENTS = ["75", "971", "2A"]
DEPARTMENT_FILTER_SQL = f"SELECT * FROM ({sx.AGENT_MONTH_SQL}) WHERE department IN ('75', '971', '2A')"


def department_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Agent-months of departments 75, 971 and 2A."""
    return reports.department_filter(agent_month_df(spark, data_dir), DASHBOARD_DEPARTMENTS)


HEAD_ROWS_SQL = """
SELECT CAST(_rn AS BIGINT) AS pos, id_compromis, id_conseiller, id_mandat, date_compromis, date_acte, honoraires_ht,
       prix_net_vendeur, type_bien, departement_bien, commentaire, exported_at
FROM (SELECT *, row_number() OVER () AS _rn FROM deal_export) WHERE _rn <= 5
"""


def head_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first five deal export lines in file order."""
    return reports.head_rows(raw_deals(spark, data_dir), n)


# ---------------------------------------------------------------- quality

ORPHAN_DEALS_SQL = f"""
SELECT f.agent_id, count(*) AS lines, CAST(coalesce(sum(f.fees_ht), 0) AS DECIMAL(18,2)) AS fees_ht
FROM ({sx.FACTS_SQL}) f WHERE f.agent_id IS NULL OR f.agent_id NOT IN (
  SELECT agent_id FROM ({sx.DIM_AGENT_SQL}))
GROUP BY f.agent_id
"""


def orphan_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal lines whose agent is unknown, per agent id."""
    return quality.orphan_deals(facts(spark, data_dir), dim(spark, data_dir))


def _dup_sql(tbl: str, key: str) -> str:
    return f"""
SELECT '{tbl}' AS tbl,
       (SELECT count(*) FROM {tbl}) AS lines,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM {tbl})) AS distinct_lines,
       (SELECT count(DISTINCT k) FROM (SELECT {key} AS k FROM {tbl}) WHERE k IS NOT NULL AND k <> '') AS keys,
       (SELECT count(*) FROM (SELECT k FROM (SELECT DISTINCT {key} AS k, * FROM {tbl})
                              WHERE k IS NOT NULL AND k <> '' GROUP BY k HAVING count(*) > 1)) AS varied_keys
"""


DUPLICATE_LINES_REPORT_SQL = " UNION ALL ".join([
    _dup_sql("agent_roster", sx.strip("id_conseiller")),
    _dup_sql("deal_export", "id_compromis"),
    _dup_sql("mandate_export", "id_mandat"),
])


def duplicate_lines_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated lines and re-exported keys per export table."""
    from courtier.functions.text import strip_ws
    parts = [
        quality.duplicate_lines(read_table(spark, data_dir, AGENT_ROSTER), "agent_roster", strip_ws("id_conseiller")),
        quality.duplicate_lines(read_table(spark, data_dir, DEAL_EXPORT), "deal_export", F.col("id_compromis")),
        quality.duplicate_lines(read_table(spark, data_dir, MANDATE_EXPORT), "mandate_export", F.col("id_mandat")),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


LATE_DEAL_REPORT_SQL = f"""
SELECT strftime(exported_at, '%Y-%m') AS em, count(*) AS lines, count(compromise_signed_at) AS dated,
       count(*) FILTER (WHERE epoch_us(exported_at) - epoch_us(compromise_signed_at) >= 90 * 86400000000) AS late,
       CAST(max(floor((epoch_us(exported_at) - epoch_us(compromise_signed_at)) / 86400000000)) AS BIGINT) AS max_lag_days
FROM ({sx.FACTS_SQL}) GROUP BY em
"""


def late_deal_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late deal lines arrive, per export month."""
    return quality.late_deal_report(facts(spark, data_dir, keep=("exported_at",)))


def _export_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name) for name in (AGENT_ROSTER, DEAL_EXPORT, MANDATE_EXPORT)}


PARSE_QUALITY_REPORT_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS tbl, '{f}' AS field, count(*) FILTER (WHERE {sx.clean(f)} IS NOT NULL) AS present,
       count(*) FILTER (WHERE {sx.clean(f)} IS NOT NULL AND {sx.timestamp(f) if k == 'date' else sx.number(f)} IS NOT NULL) AS parsed,
       count(*) FILTER (WHERE {sx.clean(f)} IS NOT NULL AND {sx.timestamp(f) if k == 'date' else sx.number(f)} IS NULL) AS failed
FROM {t}""" for t, f, k in quality.TYPED_FIELDS)


def parse_quality_report(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Present, parsed and failed values per typed field; failures quarantined.

    Every failing value is first written as (tbl, field, raw) Parquet to
    ``quarantine_dir`` (default: a fresh folder under the shared folder).
    """
    tables = _export_tables(spark, data_dir)
    target = quarantine_dir or f"{new_run_dir(spark, 'quarantine')}/quarantine"
    quality.quarantine(tables).write.mode("overwrite").parquet(target)
    return quality.parse_quality_report(tables)


# ---------------------------------------------------------------- approximate statistics

def approx_active_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct agents per signing month."""
    return approx.approx_active_agents(facts(spark, data_dir))


def approx_fee_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated fee quartiles per signing month."""
    return approx.approx_fee_quantiles(facts(spark, data_dir))


# ---------------------------------------------------------------- current agreements

DEAL_UPSERT_SQL = """
SELECT id_compromis, id_conseiller, id_mandat, date_compromis, date_acte, honoraires_ht, prix_net_vendeur, type_bien,
       departement_bien, commentaire, exported_at
FROM (SELECT *, row_number() OVER (PARTITION BY id_compromis ORDER BY exported_at DESC, _rn DESC) AS _w
      FROM (SELECT *, row_number() OVER () AS _rn FROM deal_export))
WHERE _w = 1
"""


def current_deals(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    """``columns`` of the current line of each agreement id (with ``_order``), merged in one pass."""
    return upsert.latest_per_key(raw_deals(spark, data_dir).select(upsert.KEY, "exported_at", ORDER, *columns))


def current_deal_funnel_df(current: DataFrame) -> DataFrame:
    return marts.monthly_funnel(conform.fact_deal(current))


CURRENT_DEAL_FUNNEL_SQL = MONTHLY_FUNNEL_SQL.replace("FROM deal_export", f"FROM ({DEAL_UPSERT_SQL})")


def current_deal_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly funnel over current agreements, re-exports merged."""
    return current_deal_funnel_df(current_deals(
        spark, data_dir, ["id_conseiller", "date_compromis", "date_acte", "honoraires_ht"]))




# ---------------------------------------------------------------- mandates and zones

MANDATE_CONVERSION_SQL = f"""
WITH m AS (
  SELECT {sx.clean('id_mandat')} AS id_mandat, {sx.month(sx.timestamp('date_mandat'))} AS mandate_month,
         regexp_replace(lower({sx.clean('type_mandat')}), '[\\s\\-]+', '_', 'g') AS mandate_type
  FROM (SELECT *, row_number() OVER (PARTITION BY id_mandat ORDER BY exported_at DESC, _rn DESC) AS _w
        FROM (SELECT *, row_number() OVER () AS _rn FROM mandate_export)) WHERE _w = 1),
s AS (
  SELECT DISTINCT {sx.clean('id_mandat')} AS id_mandat FROM ({DEAL_UPSERT_SQL})
  WHERE {sx.timestamp('date_compromis')} IS NOT NULL AND {sx.clean('id_mandat')} IS NOT NULL)
SELECT mandate_month, mandate_type, count(*) AS mandates, count(s.id_mandat) AS converted,
       count(s.id_mandat) / count(*) AS rate
FROM m LEFT JOIN s ON m.id_mandat = s.id_mandat GROUP BY mandate_month, mandate_type
"""


def mandate_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of listing mandates that led to a signed agreement, per mandate month and type."""
    from courtier.operators import mandates
    return mandates.mandate_conversion(mandates.current_mandates(raw_mandates(spark, data_dir)),
                                       current_deals(spark, data_dir, ["id_mandat", "date_compromis"]))


ZONE_FUNNEL_SQL = f"""
SELECT z.zone, a.ym, CAST(sum(a.compromises) AS BIGINT) AS compromises, CAST(sum(a.deeds) AS BIGINT) AS deeds,
       CAST(sum(a.fees_ht) AS DECIMAL(18,2)) AS fees_ht
FROM ({sx.AGENT_MONTH_SQL}) a LEFT JOIN department_ref z ON a.department = z.code GROUP BY z.zone, a.ym
"""


def zone_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly agreements, deeds and fees per sales zone of the agents' area codes."""
    from courtier.operators import mandates
    from courtier.sources.exports import DEPARTMENT_REF
    return mandates.zone_funnel(agent_month_df(spark, data_dir), read_table(spark, data_dir, DEPARTMENT_REF, spread=False))


# ---------------------------------------------------------------- scalar rules over the exports

MONTH_KEY_SQL = f"""
SELECT DISTINCT compromise_signed_at, ym FROM ({sx.FACTS_SQL}) WHERE compromise_signed_at IS NOT NULL
"""


def month_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct parsed signing dates with their yyyy-MM month."""
    return (facts(spark, data_dir).where(F.col("compromise_signed_at").isNotNull())
            .select("compromise_signed_at", "ym").distinct())


MONTH_START_SQL = f"""
SELECT ym, CAST(strptime(ym || '-01', '%Y-%m-%d') AS TIMESTAMP) AS ym_date
FROM (SELECT DISTINCT ym FROM ({sx.FACTS_SQL}) WHERE ym IS NOT NULL)
"""


def month_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct signing months with midnight on their first day."""
    return (facts(spark, data_dir).where(F.col("ym").isNotNull()).select("ym").distinct()
            .select("ym", month_start_col("ym").alias("ym_date")))


IS_PRESENT_SQL = f"""
SELECT field, present, total - present AS missing FROM (
  SELECT 'agent_id' AS field, count(agent_id) AS present, count(*) AS total FROM ({sx.FACTS_SQL}) UNION ALL
  SELECT 'compromise_signed_at', count(compromise_signed_at), count(*) FROM ({sx.FACTS_SQL}) UNION ALL
  SELECT 'deed_at', count(deed_at), count(*) FROM ({sx.FACTS_SQL}) UNION ALL
  SELECT 'fees_ht', count(fees_ht), count(*) FROM ({sx.FACTS_SQL}))
"""


def is_present(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per conformed fact column: present and missing values, in one scan."""
    cols = ["agent_id", "compromise_signed_at", "deed_at", "fees_ht"]
    wide = facts(spark, data_dir).agg(F.count(F.lit(1)).alias("_n"), *[F.count(c).alias(c) for c in cols])
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).alias("present")) for c in cols]))
    return wide.select("_n", pairs.alias("p")).select(
        "p.field", "p.present", (F.col("_n") - F.col("p.present")).alias("missing"))
