"""Agent ids that belong to one person: equal e-mail addresses, or nearly equal names in one department."""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtier.functions.text import lower_email, pad_department


def accent_pairs() -> tuple[str, str]:
    """All characters that decompose into one letter and marks, and those letters."""
    pairs = []
    for code in range(0xC0, sys.maxunicode + 1):
        letters = [c for c in unicodedata.normalize("NFD", chr(code)) if not unicodedata.combining(c)]
        if len(letters) == 1 and letters[0] != chr(code) and code < 0x10000:
            pairs.append((chr(code), letters[0]))
    accented, plain = zip(*pairs)
    return "".join(accented), "".join(plain)


def folded_name(name: Column) -> Column:
    """Lower case without accents, each run of other characters than letters as one blank; null if nothing is left."""
    plain = F.regexp_replace(F.translate(name, *accent_pairs()), r"\p{M}+", "")
    return F.nullif(F.trim(F.regexp_replace(F.lower(plain), r"[^\p{L}]+", " ")), F.lit(""))


def person_links(agents: DataFrame) -> DataFrame:
    """(a, b): links enough to connect all ids of a person, at most a few per agent and letter.

    ``agents`` has ``agent_id, email, department, name``.  Names of equal length differ in one place
    at most if they agree once that place is masked; names of lengths one apart, if the longer
    one without one of its letters is the shorter.  So ids meet under shared keys, and no
    two agents are compared.
    """
    named = agents.where(F.col("name").isNotNull() & F.col("department").isNotNull())
    places = F.sequence(F.lit(1), F.length("name"))

    def without(i: Column, mask: str) -> Column:
        return F.concat(F.substring("name", F.lit(1), i - 1), F.lit(mask), F.substring("name", i + 1, F.length("name")))

    keys = named.select("agent_id", F.lit("name").alias("kind"), "department", F.explode(
        F.concat(F.array("name"), F.transform(places, lambda i: without(i, "*")))).alias("key"))
    mails = agents.where(F.col("email").rlike("(?s).@.")).select("agent_id", F.lit("mail").alias("kind"), F.lit("").alias("department"),
                                                                 F.col("email").alias("key"))
    shared = keys.unionAll(mails)
    first = shared.groupBy("kind", "department", "key").agg(F.min("agent_id").alias("b"))
    same = shared.join(first, ["kind", "department", "key"]).select(F.col("agent_id").alias("a"), "b")
    names = named.groupBy("department", "name").agg(F.min("agent_id").alias("b"))
    shorter = (names.select("department", F.col("b").alias("a"), F.explode(F.transform(places, lambda i: without(i, ""))).alias("name"))
               .join(names, ["department", "name"]).select("a", "b"))
    return same.unionAll(shorter).where("a != b").distinct()


def smallest_linked(links: DataFrame) -> DataFrame:
    """(agent_id, person_id): the smallest id that each linked id reaches over ``links`` (a, b).

    Each pass gives every id the smallest label among its neighbours, then the label of that
    label, so chains shrink by half or more; it ends when nothing changes.
    """
    both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().checkpoint()
    labels = both.select(F.col("a").alias("agent_id"), F.col("a").alias("person_id")).distinct()
    while True:
        near = both.join(labels.withColumnRenamed("agent_id", "b"), "b").groupBy("a").agg(F.min("person_id").alias("near"))
        nearer = labels.join(near, labels["agent_id"] == near["a"]).select("agent_id", "person_id", F.least("person_id", "near").alias("near"))
        jump = nearer.select(F.col("agent_id").alias("near"), F.col("near").alias("further"))
        moved = nearer.join(jump, "near").select("agent_id", F.least("near", "further").alias("new"), "person_id").checkpoint()
        labels = moved.select("agent_id", F.col("new").alias("person_id"))
        if moved.where("new != person_id").isEmpty():
            return labels


def agent_persons(roster: DataFrame) -> DataFrame:
    """Each agent with the smallest id of its person and the person's number of ids.

    ``roster`` has one line per ``agent_id`` with the export's ``email, departement, nom_complet``.
    """
    agents = roster.select("agent_id", lower_email("email").alias("email"), pad_department("departement").alias("department"),
                           folded_name(F.col("nom_complet")).alias("name")).checkpoint()
    persons = agents.select("agent_id").join(smallest_linked(person_links(agents)), "agent_id", "left").select(
        "agent_id", F.coalesce("person_id", "agent_id").alias("person_id"))
    return persons.join(persons.groupBy("person_id").agg(F.count(F.lit(1)).alias("ids")), "person_id").select("agent_id", "person_id", "ids")
