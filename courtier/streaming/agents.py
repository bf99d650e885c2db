"""Agents who have gone quiet, and mandates met by agreements, kept current while export lines stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from courtier.functions.parse import parse_timestamp
from courtier.functions.text import clean_text
from courtier.operators import conform
from courtier.streaming.store import MergedTable, read_or_empty

DAYS_SCHEMA = "agent_id string, day date"


def signing_days(lines: DataFrame) -> DataFrame:
    """Distinct (agent_id, day) of signed agreements, and the latest export day under a null agent."""
    facts = conform.fact_deal(lines, keep=("exported_at",))
    days = facts.select("agent_id", F.to_date("compromise_signed_at").alias("day")).where("agent_id is not null and day is not null").distinct()
    return days.unionAll(facts.agg(F.max(F.to_date("exported_at")).alias("day")).select(F.lit(None).cast("string"), "day").where("day is not null"))


def start_signing_days(lines: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Keep the table of signing days current; a batch merged twice after a restart changes nothing."""
    table = MergedTable(lines.sparkSession, out_dir, by="agent_id")

    def merge(batch: DataFrame, batch_id: int) -> None:
        table.merge(signing_days(batch), lambda old, new: (new if old is None else old.unionByName(new)).distinct())

    writer = lines.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(merge)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def quiet_agents(days: DataFrame, quiet_days: int = 90) -> DataFrame:
    """Alerts as of the latest export: (agent_id, quiet_since, resumed_on) of agents without a signing day for so long.

    Time passes with the export days of all lines, so an agent's alert comes up without a further line
    of its own, and one that a late line refutes is gone at the next look.
    """
    end = days.where("agent_id is null").agg(F.max("day").alias("end"))
    following = F.lead("day").over(Window.partitionBy("agent_id").orderBy("day"))
    until = F.date_add("quiet_since", quiet_days)
    return (days.where("agent_id is not null").select("agent_id", F.col("day").alias("quiet_since"), following.alias("resumed_on"))
            .crossJoin(F.broadcast(end))  # one row
            .where((until < F.col("end")) & (F.col("resumed_on").isNull() | (F.col("resumed_on") > until))).drop("end"))


def alerts(spark, out_dir: str, quiet_days: int = 90) -> DataFrame:
    """Current alerts from the stored signing days."""
    return quiet_agents(read_or_empty(MergedTable(spark, out_dir, by="agent_id"), DAYS_SCHEMA), quiet_days)


def matched_mandates(mandates: DataFrame, deals: DataFrame, within_days: int = 365) -> DataFrame:
    """Mandates and the agreements signed on them within ``within_days``, as a join of two streams or two tables.

    Repeated lines are dropped first, so each match comes out once. Exports may be years late, so both
    sides' distinct lines stay in the state for good; it grows with mandates and agreements, not with re-exports.
    """
    listed = mandates.select(clean_text("id_mandat").alias("id_mandat"), F.to_date(parse_timestamp("date_mandat")).alias("mandated_on"))
    signed = deals.select(clean_text("id_mandat").alias("on_mandate"), "id_compromis", F.to_date(parse_timestamp("date_compromis")).alias("signed_on"))
    listed = listed.where("id_mandat is not null and mandated_on is not null").dropDuplicates()
    signed = signed.where("on_mandate is not null and signed_on is not null").dropDuplicates()
    days = F.date_diff("signed_on", "mandated_on")
    return listed.join(signed, (F.col("id_mandat") == F.col("on_mandate")) & days.between(0, within_days)).select(
        "id_mandat", "id_compromis", "mandated_on", "signed_on", days.alias("days"))


def start_mandate_matches(mandates: DataFrame, deals: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Append every match to ``out_dir`` once, whichever of its two lines comes first."""
    writer = matched_mandates(mandates, deals).writeStream.format("parquet").option("path", out_dir).option("checkpointLocation", checkpoint_dir)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()
