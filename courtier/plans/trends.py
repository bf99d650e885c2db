"""Jobs on how agents and agreements develop, the churn model's held-out quality, and marts from named tables."""

from __future__ import annotations

import json

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtier.operators import conform, trends
from courtier.plans import exports, sql_expressions as sx
from courtier.plans.churn import churn_run
from courtier.plans.warehouse import build_marts_job, export_tables, read_aliases
from courtier.functions.text import clean_text
from courtier.session import new_run_dir
from courtier.sources.exports import AGENT_ROSTER, DEAL_EXPORT, ORDER

#: Column names for marts of sale prices: fees are read from the price column, unknown fields stay null.
SALE_PRICE_ALIASES = {
    "agent_id": ["id_conseiller"], "agent_department": ["departement"], "agent_joined_at": ["date_entree"],
    "agent_left_at": ["date_sortie"], "compromise_signed_at": ["date_compromis"], "deed_at": ["date_acte"],
    "fees_ht": ["prix_net_vendeur"],
}

AGENT_ACTIVITY_GAPS_SQL = f"""
WITH active AS (SELECT DISTINCT agent_id, ym FROM ({sx.FACTS_SQL}) WHERE agent_id IS NOT NULL AND ym IS NOT NULL),
     steps AS (SELECT *, lead(ym) OVER (PARTITION BY agent_id ORDER BY ym) AS next_ym FROM active)
SELECT s.agent_id, ym, next_ym, CAST(date_diff('month', CAST(ym || '-01' AS DATE), CAST(next_ym || '-01' AS DATE)) AS INTEGER)
       AS gap_months, d.left_at
FROM steps s LEFT JOIN ({sx.DIM_AGENT_SQL}) d ON d.agent_id = s.agent_id
"""


def agent_activity_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months between an agent's signing months, beside its leave date, to spot agents going quiet."""
    return trends.activity_gaps(exports.facts(spark, data_dir), exports.dim(spark, data_dir))


DEED_TIMING_SQL = f"""
WITH lags AS (
  SELECT ym, CAST(date_diff('month', compromise_signed_at, deed_at) AS INTEGER) AS lag_months, count(*) AS agreements,
         CAST(coalesce(sum(fees_ht), 0) AS DECIMAL(18,2)) AS fees_ht
  FROM ({sx.FACTS_SQL.replace('FROM deal_export', f'FROM ({exports.DEAL_UPSERT_SQL})')}) WHERE ym IS NOT NULL GROUP BY ALL)
SELECT *, CASE WHEN lag_months IS NOT NULL THEN sum(agreements) OVER (PARTITION BY ym ORDER BY lag_months NULLS LAST)
       / sum(agreements) OVER (PARTITION BY ym) END AS reached FROM lags
"""


def deed_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long each month's agreements take to the deed, to foresee when their fees come in."""
    current = exports.current_deals(spark, data_dir, ["id_conseiller", "date_compromis", "date_acte", "honoraires_ht"])
    return trends.deed_timing(conform.fact_deal(current))


def agent_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions of every agent's attributes over the re-exports of the roster."""
    raw = exports.raw_agents(spark, data_dir).select(
        clean_text("id_conseiller").alias("agent_id"), "exported_at", ORDER, "email", F.col("departement").alias("department"),
        F.col("date_entree").alias("joined_at"), F.col("date_sortie").alias("left_at"), F.col("sexe").alias("sex"), "age")
    return trends.agent_versions(raw.where(F.col("agent_id").isNotNull()))


def agent_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retention of each joining cohort, observed up to the latest roster export."""
    end = exports.raw_agents(spark, data_dir).agg(F.max("exported_at")).first()[0]
    return trends.retention(exports.dim(spark, data_dir), end)


def churn_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the churn model ranks and predicts the agents it was not trained on; no row if it was not trained."""
    schema = "agents long, churned long, auc double, log_loss double, base_log_loss double"
    run = churn_run(spark, data_dir, membership_dir=f"{new_run_dir(spark, 'churn-evaluation')}/membership")
    if not run.trained:
        return spark.createDataFrame([], schema)
    share = run.split.where("part = 'train'").agg(F.avg("churned")).first()[0]
    test = run.predictions.join(run.split.where("part = 'test'").select("agent_id"), "agent_id").checkpoint()

    def loss(p):
        return F.avg(-F.log(F.when(F.col("churned") == 1, p).otherwise(1 - p)))

    row = test.agg(F.count(F.lit(1)), F.sum("churned"), loss(F.col("churn_proba")), loss(F.lit(share))).first()
    ranks = BinaryClassificationEvaluator(rawPredictionCol="churn_proba", labelCol="churned", numBins=0)
    auc = ranks.evaluate(test.withColumn("churned", F.col("churned").cast("double"))) if 0 < (row[1] or 0) < row[0] else None
    return spark.createDataFrame([(row[0], row[1], auc, row[2], row[3])], schema)


def custom_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Agent-month mart of sale prices: named tables, an alias map from a file, and day-first dates."""
    run = new_run_dir(spark, "custom-marts")
    spark.createDataFrame([(json.dumps(SALE_PRICE_ALIASES),)], "value string").coalesce(1).write.text(f"{run}/aliases")
    build_marts_job(export_tables(spark, data_dir, ordered=True), f"{run}/marts", AGENT_ROSTER, DEAL_EXPORT,
                    aliases=read_aliases(spark, f"{run}/aliases"), day_first=True)
    return spark.read.parquet(f"{run}/marts/mart_agent_month")
