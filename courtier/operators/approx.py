"""Approximate monthly statistics for very large deal facts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_active_agents(facts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct agents per signing month (HyperLogLog++).

    Each task keeps a fixed-size sketch per month, so the cost does not grow
    with the number of agents; small months are counted almost exactly.
    """
    return facts.groupBy("ym").agg(F.approx_count_distinct("agent_id", rsd).cast("double").alias("agents"))


def approx_fee_quantiles(facts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimated fee quartiles per signing month (Greenwald-Khanna sketches).

    ``accuracy`` bounds the rank error at 1/accuracy of a month's fees; fees
    are dense enough that this stays far inside 1% of the value.
    """
    fees = facts.where(F.col("ym").isNotNull() & F.col("fees_ht").isNotNull())
    q = F.percentile_approx(F.col("fees_ht").cast("double"), [0.25, 0.5, 0.75], accuracy)
    return fees.groupBy("ym").agg(q.alias("_q")).select(
        "ym", F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75"))
