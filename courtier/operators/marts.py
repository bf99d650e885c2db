"""Monthly marts over the deal fact.

Every measure is aggregated before any join, so the hot agent that holds a
large share of the deal lines collapses to one row per month before it meets
the agent dimension.  Deeds and fees count in the month the agreement was
signed (a cohort view); facts without a signing date form their own null month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtier.functions.dates import month_key, month_start, tenure_months

MONEY = "decimal(18,2)"
AGENT_ATTRIBUTES = ["joined_at", "department", "age", "sex", "left_at"]
AGENT_MONTH_COLUMNS = ["agent_id", "ym", "compromises", "deeds", "fees_ht", "joined_at", "department", "age",
                       "sex", "left_at", "ym_date", "tenure_months"]


def _measures():
    return [F.count("compromise_signed_at").alias("compromises"),
            F.count("deed_at").alias("deeds"),
            F.coalesce(F.sum("fees_ht"), F.lit(0)).cast(MONEY).alias("fees_ht")]


def agent_month_rollup(facts: DataFrame) -> DataFrame:
    """Agreements, deeds and fees per (agent_id, ym); null keys are groups too."""
    return facts.groupBy("agent_id", "ym").agg(*_measures())


def monthly_funnel(facts: DataFrame) -> DataFrame:
    """Agreements, deeds and fees per signing month, the null month included."""
    return facts.groupBy("ym").agg(*_measures())


def agent_month(rollup: DataFrame, dim: DataFrame) -> DataFrame:
    """Rollup rows with agent attributes and tenure; unknown agents keep nulls.

    The dimension has one row per agent, so the left join neither loses nor
    repeats rollup rows.  Adaptive execution broadcasts the dimension when its
    measured size is under the broadcast threshold, and sort-merges otherwise.
    """
    joined = rollup.join(dim.select("agent_id", *AGENT_ATTRIBUTES), "agent_id", "left")
    ym_date = month_start("ym")
    return joined.select(
        "agent_id", "ym", "compromises", "deeds", "fees_ht", *AGENT_ATTRIBUTES,
        ym_date.alias("ym_date"),
        tenure_months(ym_date, F.col("joined_at")).alias("tenure_months"),
    )


def funnel_by_department(agent_month_df: DataFrame) -> DataFrame:
    """Funnel measures per (department, ym); null department and month included."""
    return agent_month_df.groupBy("department", "ym").agg(
        F.sum("compromises").cast("bigint").alias("compromises"),
        F.sum("deeds").cast("bigint").alias("deeds"),
        F.sum("fees_ht").cast(MONEY).alias("fees_ht"))


def tenure_cohort_activity(agent_month_df: DataFrame) -> DataFrame:
    """Activity per joining cohort (yyyy-MM) and month of tenure, negatives kept."""
    rows = agent_month_df.where(F.col("joined_at").isNotNull() & F.col("tenure_months").isNotNull())
    return rows.groupBy(month_key("joined_at").alias("cohort"), "tenure_months").agg(
        F.countDistinct("agent_id").alias("agents"),
        F.sum("compromises").cast("bigint").alias("compromises"),
        F.sum("deeds").cast("bigint").alias("deeds"),
        F.sum("fees_ht").cast(MONEY).alias("fees_ht"))


def tenure_pairs(agent_month_df: DataFrame) -> DataFrame:
    """Distinct (joined_at, ym_date) pairs with their tenure in months."""
    pairs = agent_month_df.where(F.col("joined_at").isNotNull() & F.col("ym_date").isNotNull())
    return (pairs.select("joined_at", "ym_date").distinct()
            .select("joined_at", "ym_date", tenure_months("ym_date", "joined_at").alias("tenure_months")))
