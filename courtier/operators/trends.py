"""How agents and agreements develop over time: gaps, versions, retention, time to the deed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtier.operators.conform import typed_agents
from courtier.sources.exports import ORDER

#: Seconds of an average Gregorian month.
MONTH_SECONDS = 2_629_746
ATTRIBUTES = ["email", "department", "joined_at", "left_at", "sex", "age"]


def months_from(start: Column, end: Column) -> Column:
    """Calendar months from one date's month to the other's."""
    return ((F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)).cast("int")


def activity_gaps(facts: DataFrame, dim: DataFrame) -> DataFrame:
    """Each agent's signing months, the next one, and the months between them."""
    active = facts.where(F.col("agent_id").isNotNull() & F.col("ym").isNotNull()).select("agent_id", "ym").distinct()
    following = F.lead("ym").over(Window.partitionBy("agent_id").orderBy("ym"))
    gaps = active.withColumn("next_ym", following).withColumn(
        "gap_months", months_from(F.to_date("ym", "yyyy-MM"), F.to_date("next_ym", "yyyy-MM")))
    return gaps.join(dim.select("agent_id", "left_at"), "agent_id", "left")


def deed_timing(current: DataFrame) -> DataFrame:
    """Per signing month, agreements by the months they took to the deed, and the share that got there by then.

    ``current`` are the facts of current agreements.  Aggregated before the
    running share, so a window holds one row per lag.
    """
    lags = (current.where(F.col("ym").isNotNull())
            .withColumn("lag_months", months_from(F.col("compromise_signed_at"), F.col("deed_at")))
            .groupBy("ym", "lag_months").agg(F.count(F.lit(1)).alias("agreements"), F.coalesce(
                F.sum("fees_ht"), F.lit(0)).cast("decimal(18,2)").alias("fees_ht")))
    by_month = Window.partitionBy("ym")
    so_far = F.sum("agreements").over(by_month.orderBy(F.asc_nulls_last("lag_months")))
    return lags.withColumn("reached", F.when(F.col("lag_months").isNotNull(), so_far / F.sum("agreements").over(by_month)))


def agent_versions(lines: DataFrame) -> DataFrame:
    """Every version of an agent's attributes with its period of validity.

    ``lines`` are raw roster lines under the canonical names, with
    ``exported_at`` and ``_order``.  A version is a run of successive lines whose
    conformed attributes are equal; of lines exported together the last counts.
    """
    latest = (lines.groupBy("agent_id", "exported_at").agg(F.max(F.struct(ORDER, *ATTRIBUTES)).alias("line"))
              .select("agent_id", "exported_at", *[F.col(f"line.{a}").alias(a) for a in ATTRIBUTES]))
    in_time = Window.partitionBy("agent_id").orderBy("valid_from")
    now = F.struct(*ATTRIBUTES)
    changes = (typed_agents(latest, keep=("exported_at",)).withColumnRenamed("exported_at", "valid_from")
               .withColumn("changed", ~now.eqNullSafe(F.lag(now).over(in_time))).where("changed"))
    return changes.select("agent_id", F.row_number().over(in_time).alias("version"), "valid_from",
                          F.lead("valid_from").over(in_time).alias("valid_to"), *ATTRIBUTES)


def retention(dim: DataFrame, end) -> DataFrame:
    """Share of each joining cohort still there after each month (Kaplan-Meier).

    ``end`` is the time up to which agents were observed; those still there then
    count as long as they were seen, and no longer.
    """
    last = F.lit(end).cast("timestamp_ntz")
    has_left = F.coalesce(F.col("left_at") <= last, F.lit(False))
    until = F.when(has_left, F.col("left_at")).otherwise(last)
    seen = (dim.where((F.col("joined_at") <= last) & F.coalesce(F.col("left_at") >= F.col("joined_at"), F.lit(True)))
            .select(F.date_format("joined_at", "yyyy-MM").alias("cohort"), has_left.alias("has_left"),
                    F.floor(F.timestamp_diff("SECOND", F.col("joined_at"), until) / MONTH_SECONDS).cast("int").alias("month"))
            .groupBy("cohort", "month").agg(F.count(F.lit(1)).alias("ending"), F.count_if("has_left").alias("leavers")))
    months = seen.groupBy("cohort").agg(F.max("month").alias("longest")).select(
        "cohort", F.explode(F.sequence(F.lit(0), "longest")).alias("month"))
    by_cohort = Window.partitionBy("cohort")
    onwards = by_cohort.orderBy("month").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    stays = (months.join(seen, ["cohort", "month"], "left").withColumn("at_risk", F.sum("ending").over(onwards))
             .withColumn("leavers", F.coalesce("leavers", F.lit(0))))
    share = 1 - F.col("leavers") / F.col("at_risk")
    so_far = by_cohort.orderBy("month")
    return stays.select("cohort", "month", "at_risk", "leavers", F.when(F.min(share).over(so_far) <= 0, 0.0).otherwise(
        F.exp(F.sum(F.log(F.greatest(share, F.lit(1e-300)))).over(so_far))).alias("retained"))
