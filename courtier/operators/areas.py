"""Network, zones and departments: totals at every level, fee forecasts, and active agents over ranges of months."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtier.operators.mandates import broadcast_if_small

MONEY = "decimal(18,2)"
#: Sketches have 2 to this power registers: a standard error of 0.8%, 16 kB each.
SKETCH_SIZE = 14


def with_zone(agent_month: DataFrame, departments: DataFrame) -> DataFrame:
    """Agent months with the zone of their department, null if it isn't a known one."""
    return agent_month.join(broadcast_if_small(departments.select(F.col("code").alias("department"), "zone")), "department", "left")


def funnel_levels(agent_month: DataFrame) -> DataFrame:
    """Totals of the network, each zone and each department, over all time and by month, in one pass.

    A null zone, department or month is a group of its own; which columns are summed over is told by
    ``area_level`` and ``by_month``.  Agents are counted by marking the first of an agent's rows in each
    group, so the totals are plain sums and no task holds the agents of every group.
    """
    areas = {"network": [], "zone": ["zone"], "department": ["zone", "department"]}
    sets = {(level, by_month): [*(["ym"] if by_month else []), *area] for level, area in areas.items() for by_month in (False, True)}
    own = Window.partitionBy("agent_id")
    orders = {False: own.orderBy("zone", "department"), True: own.orderBy("ym", "zone", "department")}

    def first(by_month: bool, group: list[str]):
        here = F.struct(F.lit(0), *group)
        return F.when(F.col("agent_id").isNotNull() & ~here.eqNullSafe(F.lag(here).over(orders[by_month])), 1).otherwise(0)

    def marked(level: str, by_month: bool) -> str:
        return f"first_in_{level}" + "_month" * by_month

    marks = agent_month.select("zone", "department", "ym", "compromises", "deeds", "fees_ht",
                               *[first(by_month, group).alias(marked(level, by_month)) for (level, by_month), group in sets.items()])
    totals = marks.groupingSets([[F.col(c) for c in group] for group in sets.values()], "zone", "department", "ym").agg(
        F.grouping("zone").alias("all_zones"), F.grouping("department").alias("all_departments"), F.grouping("ym").alias("all_months"),
        F.count(F.lit(1)).alias("n"), *[F.sum(marked(*key)).alias(marked(*key)) for key in sets],
        *[F.sum(c).cast(kind).alias(c) for c, kind in (("compromises", "bigint"), ("deeds", "bigint"), ("fees_ht", MONEY))])
    level = F.when(F.col("all_departments") == 0, "department").when(F.col("all_zones") == 0, "zone").otherwise("network")
    named = totals.where("n > 0").withColumns({"area_level": level, "by_month": F.col("all_months") == 0})
    agents = F.coalesce(*[F.when((F.col("area_level") == key[0]) & (F.col("by_month") == key[1]), F.col(marked(*key))) for key in sets])
    return named.select("area_level", "by_month", "zone", "department", "ym", agents.alias("agents"), "compromises", "deeds", "fees_ht")


def fee_forecast(agent_month: DataFrame, last_month: str, months_ahead: int = 12, least_history: int = 24) -> DataFrame:
    """Fees per ``zone`` for the months after the history, by least squares on a level per calendar month and one trend.

    The history ends with the latest month up to ``last_month``; months without fees count as 0.
    The trend follows from how values and months deviate from their calendar month's
    means, so each zone's model is a handful of sums, and all zones are fitted in one aggregation.
    A history under ``least_history`` months gives no rows.
    """
    def number(ym):
        return F.year(F.to_date(ym, "yyyy-MM")) * 12 + F.month(F.to_date(ym, "yyyy-MM")) - 1

    values = (agent_month.where(F.col("ym") <= last_month).groupBy("zone", number("ym").alias("t"))
              .agg(F.sum("fees_ht").cast("double").alias("y")))
    span = values.agg(F.min("t").alias("first"), F.max("t").alias("last"))
    grid = values.select("zone").distinct().crossJoin(F.broadcast(span)).where(F.col("last") - F.col("first") + 1 >= least_history)  # span: one row
    history = grid.select("zone", "last", F.explode(F.sequence("first", "last")).alias("t"))
    known = history.join(values.select(F.col("zone").alias("z"), F.col("t").alias("at"), "y"),
                         F.col("zone").eqNullSafe(F.col("z")) & (F.col("t") == F.col("at")), "left").select(
        "zone", "last", "t", (F.col("t") % 12).alias("month"), F.coalesce("y", F.lit(0.0)).alias("y"))
    same = Window.partitionBy("zone", "month")
    centred = known.withColumn("mean_t", F.avg("t").over(same)).withColumn("mean_y", F.avg("y").over(same))
    off = F.col("t") - F.col("mean_t")
    trend = F.sum(off * (F.col("y") - F.col("mean_y"))).over(Window.partitionBy("zone")) / F.sum(off * off).over(Window.partitionBy("zone"))
    models = centred.withColumn("trend", trend).select("zone", "last", "month", "mean_t", "mean_y", "trend").distinct()
    ahead = models.withColumn("t", F.explode(F.sequence(F.col("last") + 1, F.col("last") + months_ahead))).where("t % 12 = month")
    ym = F.concat_ws("-", F.lpad(F.floor(F.col("t") / 12).cast("string"), 4, "0"), F.lpad((F.col("t") % 12 + 1).cast("string"), 2, "0"))
    return ahead.select("zone", ym.alias("ym"), (F.col("mean_y") + F.col("trend") * (F.col("t") - F.col("mean_t"))).alias("fees_ht"))


def store_monthly_agents(facts: DataFrame, path: str) -> None:
    """Store a sketch of each signing month's agents; months that ``facts`` doesn't hold stay as they are."""
    months = facts.where(F.col("ym").isNotNull()).groupBy("ym").agg(F.hll_sketch_agg("agent_id", F.lit(SKETCH_SIZE)).alias("agents"))
    months.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("ym").parquet(path)


def active_agents(spark: SparkSession, path: str) -> DataFrame:
    """Approximate distinct agents in every range of stored months, from the stored sketches alone."""
    try:
        stored = spark.read.schema("agents binary, ym string").parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], "from_ym string, to_ym string, agents double")
    ranges = stored.select(F.col("ym").alias("from_ym")).join(stored.withColumnRenamed("ym", "to_ym"), F.col("from_ym") <= F.col("to_ym"))
    # Each range is the one before it and one more month.
    so_far = F.hll_union_agg("agents").over(Window.partitionBy("from_ym").orderBy("to_ym"))
    return ranges.select("from_ym", "to_ym", F.hll_sketch_estimate(so_far).cast("double").alias("agents"))
