"""Jobs on agents and agreements over time, persons behind agent ids, areas, and deals in every raw file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtier.functions.naming import clean_header
from courtier.operators import areas, conform, history, persons
from courtier.operators.semantic import DEAL_FIELDS, FIELD_ALIASES
from courtier.operators.upsert import KEY, latest_per_key
from courtier.plans import exports, sql_expressions as sx
from courtier.plans.ingest import UNREADABLE, stage_rows
from courtier.plans.trends import agent_history
from courtier.session import ensure_checkpoint_dir, new_run_dir
from courtier.sources import landing as lf
from courtier.sources.exports import DEAL_EXPORT, DEPARTMENT_REF, LANDING_FILES, ORDER, read_table

DEAL_COLUMNS = ["id_conseiller", "date_compromis", "date_acte", "honoraires_ht"]


def deal_agent_at_signing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every current agreement with its agent's attributes as they were at signing."""
    deals = conform.fact_deal(exports.current_deals(spark, data_dir, DEAL_COLUMNS), keep=(KEY,))
    return history.with_agent_at_signing(deals.select(KEY, "agent_id", "compromise_signed_at", "fees_ht"), agent_history(spark, data_dir)).select(
        KEY, "agent_id", "compromise_signed_at", "fees_ht", "version", "email", "department", "joined_at", "left_at", "sex", "age")


_REPORTED_LINES = exports.DEAL_UPSERT_SQL.replace("SELECT *, row_number() OVER (PARTITION BY id_compromis", """SELECT d.*, e.em,
      row_number() OVER (PARTITION BY e.em, id_compromis""").replace("FROM deal_export)", """FROM deal_export) d
      JOIN (SELECT DISTINCT strftime(exported_at, '%Y-%m') AS em FROM deal_export) e ON strftime(d.exported_at, '%Y-%m') <= e.em""").replace(
          "SELECT id_compromis", "SELECT em, id_compromis", 1)
FUNNEL_AS_REPORTED_SQL = f"""
SELECT em, ym, count(compromise_signed_at) AS compromises, count(deed_at) AS deeds, CAST(coalesce(sum(fees_ht), 0) AS DECIMAL(18,2)) AS fees_ht
FROM ({sx.FACTS_SQL.replace('FROM deal_export', f'FROM ({_REPORTED_LINES})').replace('SELECT', 'SELECT em,', 1)}) GROUP BY em, ym
"""


def funnel_as_reported(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly funnel as it was known at the end of each export month, to explain figures of earlier reports."""
    lines = exports.raw_deals(spark, data_dir).select(KEY, "exported_at", ORDER, *DEAL_COLUMNS)
    keyed = lines.withColumn("key", F.struct(KEY, F.date_format("exported_at", "yyyy-MM").alias("em"))).drop(KEY)
    current = latest_per_key(keyed, "key").select("key.*", *DEAL_COLUMNS)
    return history.funnel_as_reported(conform.fact_deal(current, keep=(KEY, "em")))


def agent_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Agent ids grouped by person, so that one who comes back under a new id isn't counted as lost and new."""
    ensure_checkpoint_dir(spark)
    return persons.agent_persons(conform.dedup_keep_first(exports.raw_agents(spark, data_dir)))


def _zoned(spark: SparkSession, data_dir: str) -> DataFrame:
    return areas.with_zone(exports.agent_month_df(spark, data_dir), read_table(spark, data_dir, DEPARTMENT_REF, spread=False))


def _level_sql(level: str, by_month: bool) -> str:
    zone, department = level != "network", level == "department"
    groups = [c for c, on in (("zone", zone), ("department", department), ("ym", by_month)) if on]
    said = ", ".join(c if c in groups else f"NULL AS {c}" for c in ("zone", "department", "ym"))
    return f"""SELECT '{level}' AS area_level, {by_month} AS by_month, {said}, count(DISTINCT agent_id) AS agents,
       CAST(sum(compromises) AS BIGINT) AS compromises, CAST(sum(deeds) AS BIGINT) AS deeds, CAST(sum(fees_ht) AS DECIMAL(18,2)) AS fees_ht
FROM zoned {'GROUP BY ' + ', '.join(groups) if groups else 'HAVING count(*) > 0'}"""


FUNNEL_LEVELS_SQL = f"""
WITH zoned AS (SELECT a.*, z.zone FROM ({sx.AGENT_MONTH_SQL}) a LEFT JOIN department_ref z ON a.department = z.code)
{' UNION ALL '.join(_level_sql(level, m) for level in ('network', 'zone', 'department') for m in (False, True))}
"""


def funnel_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funnel totals and active agents of the network, each zone and each department, overall and by month."""
    return areas.funnel_levels(_zoned(spark, data_dir))


def zone_fee_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sales zone's fees in the next twelve months, from its trend and season."""
    exported = read_table(spark, data_dir, DEAL_EXPORT, spread=False).agg(F.date_format(F.max("exported_at"), "yyyy-MM")).first()[0]
    return areas.fee_forecast(_zoned(spark, data_dir), exported or "")


def active_agents_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate number of distinct active agents over any range of months, from stored monthly sketches."""
    path = f"{new_run_dir(spark, 'monthly-agents')}/agents"
    areas.store_monthly_agents(exports.facts(spark, data_dir), path)
    return areas.active_agents(spark, path)


def latest_listing(landing: DataFrame) -> DataFrame:
    """Of a path listed more than once, the file of the latest time."""
    latest = landing.groupBy("path").agg(F.max(F.struct("modified_at", "file_id")).alias("f")).select(F.col("f.file_id").alias("file_id"))
    return landing.join(latest, "file_id", "left_semi")


def deal_lines_of_files(rows: DataFrame, landing: DataFrame) -> DataFrame:
    """Lines of every decoded table with a column for the signing date, under common names, with their file and sheet.

    ``rows`` are decoded row records.  Each table's columns are bound through its own header.
    """
    def place(field: str):
        aliases = dict.fromkeys(map(clean_header, FIELD_ALIASES[field]))
        return F.coalesce(*[F.nullif(F.array_position("names", a), F.lit(0)) for a in aliases]).cast("int")

    sheet = F.coalesce("sheet_pos", F.lit(-1)).alias("sheet_no")
    tables = (rows.where("row_idx = -1").select("file_id", sheet, *[place(f).alias(f"at_{f}") for f in DEAL_FIELDS])
              .where("at_compromise_signed_at is not null").join(landing.select("file_id", "path"), "file_id"))
    lines = rows.where("row_idx >= 0").select("file_id", sheet, "sheet", "values").join(tables, ["file_id", "sheet_no"])
    return lines.select("path", "file_id", "sheet_no", "sheet", *[F.get("values", F.col(f"at_{f}") - 1).alias(FIELD_ALIASES[f][0]) for f in DEAL_FIELDS])


def all_files_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly funnel over every deals table among the raw files, whatever its header and format."""
    run = new_run_dir(spark, "all-files")
    landing = latest_listing(read_table(spark, data_dir, LANDING_FILES))
    rows = stage_rows(landing, f"{run}/staging")
    lf.unreadable(rows, landing).write.mode("overwrite").json(f"{run}/{UNREADABLE}")
    deal_lines_of_files(rows, landing).write.parquet(f"{run}/deal_lines")
    facts = conform.fact_deal(spark.read.parquet(f"{run}/deal_lines"), keep=("file_id", "sheet_no"))
    return facts.groupBy("ym").agg(
        F.countDistinct("file_id", "sheet_no").alias("sources"), F.count("compromise_signed_at").alias("compromises"),
        F.count("deed_at").alias("deeds"), F.coalesce(F.sum("fees_ht"), F.lit(0)).cast("decimal(18,2)").alias("fees_ht"))
