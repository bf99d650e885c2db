"""Agreements as they were: agents' attributes at signing, and the funnel known at each export."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtier.operators.trends import ATTRIBUTES


def with_agent_at_signing(deals: DataFrame, versions: DataFrame) -> DataFrame:
    """``deals`` with the agent's version that was valid when each was signed; nulls where none was.

    An agent's few versions are gathered in one row, so each agreement meets one
    row, not one per version, and an agent with very many agreements is an ordinary skewed join.
    """
    fields = ["version", *ATTRIBUTES]
    periods = versions.groupBy("agent_id").agg(F.collect_list(F.struct("valid_from", "valid_to", *fields)).alias("versions"))
    signed = F.col("compromise_signed_at")
    valid = F.get(F.filter("versions", lambda v: (v["valid_from"] <= signed) & (v["valid_to"].isNull() | (v["valid_to"] > signed))), F.lit(0))
    return (deals.join(periods, "agent_id", "left").withColumn("valid", valid)
            .select(*deals.columns, *[F.col(f"valid.{c}").alias(c) for c in fields]))


def funnel_as_reported(facts: DataFrame) -> DataFrame:
    """The monthly funnel over the lines that were current at the end of each export month.

    ``facts`` has the current line of every (``id_compromis``, ``em``).  A new line of an agreement
    takes back what its last one added, so every line counts twice at most, and the
    running sums are over months, not lines.
    """
    measures = {"lines": F.lit(1), "compromises": F.col("compromise_signed_at").isNotNull().cast("int"),
                "deeds": F.col("deed_at").isNotNull().cast("int"), "fees_ht": F.coalesce("fees_ht", F.lit(0))}
    now = F.struct("ym", *[value.alias(name) for name, value in measures.items()])
    lines = facts.select("id_compromis", "em", now.alias("now"))
    before = F.lag("now").over(Window.partitionBy("id_compromis").orderBy("em"))
    changes = (lines.withColumn("before", before)
               .select("em", F.explode(F.array(F.struct(F.lit(1).alias("sign"), F.col("now").alias("line")),
                                               F.struct(F.lit(-1).alias("sign"), F.col("before").alias("line")))).alias("c"))
               .where("c.line is not null").select("em", "c.line.ym", *[(F.col(f"c.line.{m}") * F.col("c.sign")).alias(m) for m in measures])
               .groupBy("em", "ym").agg(*[F.sum(m).alias(m) for m in measures]))
    months = facts.select("em").distinct().crossJoin(changes.select("ym").distinct())  # months by months
    grid = months.join(changes, (months["em"] == changes["em"]) & months["ym"].eqNullSafe(changes["ym"]), "left").select(
        months["em"], months["ym"], *measures)
    so_far = Window.partitionBy("ym").orderBy("em")
    known = grid.select("em", "ym", *[F.sum(m).over(so_far).alias(m) for m in measures])
    return known.where("lines > 0").select("em", "ym", F.col("compromises").cast("bigint"), F.col("deeds").cast("bigint"),
                                           F.col("fees_ht").cast("decimal(18,2)"))
