"""Licence notices found by the positions of their rare words.

Every document is read once for the words that licence notices are made of.  For
each notice the rarest word of its key phrase is looked up; where the other words
stand at the right distances, the notice's key phrase is complete, and enough of
the notice is in place by the rarity of its words, the notice is there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtier.llm.tables import ascii_lower, documents, staged

BREAK = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Phrases that name a licence on their own: (label, phrase).
NAMES = [("gpl", "gnu general public license"), ("apache", "apache license"), ("cc-by", "cc by"), ("mit", "mit license")]
#: Longer notices: (label, notice, key phrase in it, least share).  Words of the key phrase must all be there, and words
#: with that share of the notice's weight by rarity.  A key phrase that is a licence's full name needs no more than itself.
NOTICES = [
    ("agpl", "gnu affero general public license", "gnu affero general public license", 0.0),
    ("apache-2.0", "licensed under the apache license version 2 0", "apache license version 2", 0.0),
    ("bsd", "redistribution and use in source and binary forms with or without modification", "binary forms", 0.6),
    ("cc-by-nc", "licensed under cc by nc", "cc by nc", 0.0),
    ("cc-by-nd", "licensed under cc by nd", "cc by nd", 0.0),
    ("cc-by-sa", "licensed under cc by sa", "cc by sa", 0.0),
    ("gpl-2.0", "licensed under the gnu general public license version 2", "gnu general public license version 2", 0.0),
    ("gpl-3.0", "licensed under the gnu general public license version 3", "gnu general public license version 3", 0.0),
    ("lgpl", "gnu lesser general public license", "gnu lesser general public license", 0.0),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy", "hereby granted free", 0.6),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",
     "without fee is hereby granted", 0.6),
    ("mpl", "this source code form is subject to the terms of the mozilla public license", "mozilla public license", 0.0),
]
#: The usual notice of the GNU licence in its versions, and tags that name a licence by its identifier.
NOTICES += [(f"gpl-{version}.0", notice, notice, 0.0) for version in (2, 3) for notice in (
    f"gnu general public license as published by the free software foundation either version {version} of the license",
    f"gnu general public license as published by the free software foundation version {version}")]
NOTICES += [(label, f"spdx license identifier {words}", f"spdx license identifier {words}", 0.0) for label, words in [
    ("agpl", "agpl"), ("apache-2.0", "apache 2 0"), ("bsd", "bsd"), ("gpl-2.0", "gpl 2 0"), ("gpl-3.0", "gpl 3 0"), ("isc", "isc"),
    ("lgpl", "lgpl"), ("mit", "mit"), ("mpl", "mpl")]]
#: Words too frequent to look up; their places count, their presence does not.
FREQUENT = {"a", "and", "any", "as", "in", "is", "of", "or", "the", "this", "to", "under", "with"}


def postings(names: list, notices: list) -> list[tuple]:
    """(notice, label, is a name, word, place in the notice, belongs to the key phrase, least share) for every word looked up."""
    rows = []
    for number, (label, notice, key, least) in enumerate([(a, b, b, 0.0) for a, b in names] + notices):
        words, must = notice.split(), key.split()
        at = next(i for i in range(len(words)) if words[i:i + len(must)] == must)
        rows += [(number, label, number < len(names), w, i, at <= i < at + len(must), least) for i, w in enumerate(words)
                 if w not in FREQUENT]
    return rows


def find_licenses(docs: DataFrame, text: str = "text", id_col: str = "doc_id", names: list = NAMES,
                  notices: list = NOTICES) -> DataFrame:
    """Licence names and notices in every whole text, whatever the case of A-Z.

    Returns, per row: ``doc_id``, ``n_words``, ``n_base`` (places of a licence
    name), ``first_word`` and ``last_word`` (the first and last such place, in
    words from 0, else null), ``base_labels`` (from names), ``labels`` (from names
    and notices; both sorted and joined by commas, empty without any) and
    ``score``: the share, by rarity, of the best notice's words that are there.
    Null texts count as empty.  Rows with null or repeated ids stay apart.
    """
    spark, index = docs.sparkSession, postings(names, notices)
    words = F.array_remove(F.split(ascii_lower(F.coalesce(F.col(f"`{text}`"), F.lit(""))), BREAK), "")
    vocabulary = sorted({row[3] for row in index})
    read = (docs.select(F.col(f"`{id_col}`").alias("doc_id"), words.alias("words"))
            .select("doc_id", F.size("words").cast("long").alias("n_words"), F.array_compact(F.transform(
                "words", lambda w, i: F.when(w.isin(vocabulary), F.struct(i.cast("long").alias("at"), w.alias("word"))))).alias("hits"))
            .withColumn("row", F.monotonically_increasing_id()))
    read = staged(read, "licence-words")

    total = read.count()
    spread = {r["word"]: r["n"] for r in read.select(F.explode(F.array_distinct("hits.word")).alias("word"))
              .groupBy("word").agg(F.count(F.lit(1)).alias("n")).collect()}  # one row for each word of the notices
    rarity = F.create_map(*[F.lit(x) for w in vocabulary for x in (w, -spread.get(w, 0))])
    table = spark.range(1).select(F.inline(F.array(*[F.struct(*[F.lit(v).alias(k) for k, v in zip(
        ("notice", "label", "named", "word", "place", "key", "least"), row)]) for row in index])))
    table = table.withColumn("idf", F.log((F.lit(total) + 1.0) / (1 - rarity[F.col("word")])) + 0.01)
    notice = table.groupBy("notice").agg(F.max_by("word", F.when(F.col("key"), F.col("idf"))).alias("rarest"), F.sum("idf").alias("weight"),
                                         F.sum(F.col("key").cast("int")).alias("keys"))
    table = table.join(notice, "notice")
    rarest = [r[0] for r in table.select("rarest").distinct().collect()]

    # Only documents with some notice's rarest word can hold a notice.
    near = (read.filter(F.exists("hits", lambda h: h["word"].isin(rarest)))
            .select("row", F.explode("hits").alias("hit")).select("row", "hit.at", "hit.word")
            .join(F.broadcast(table), "word"))
    found = (near.groupBy("row", "notice", "label", "named", "weight", "keys", "least", (F.col("at") - F.col("place")).alias("start"))
             .agg(F.sum("idf").alias("there"), F.sum(F.col("key").cast("int")).alias("complete"),
                  F.max(F.col("word") == F.col("rarest")).alias("looked_up"))
             .filter(F.col("looked_up") & (F.col("complete") == F.col("keys"))
                     & (F.col("there") >= F.col("least") * F.col("weight")))
             .groupBy("row").agg(
                 F.count_if("named").alias("n_base"), F.min(F.when(F.col("named"), F.col("start"))).alias("first_word"),
                 F.max(F.when(F.col("named"), F.col("start"))).alias("last_word"),
                 F.array_join(F.array_sort(F.collect_set(F.when(F.col("named"), F.col("label")))), ",").alias("base_labels"),
                 F.array_join(F.array_sort(F.collect_set("label")), ",").alias("labels"),
                 F.max(F.least(F.lit(1.0), F.col("there") / F.col("weight"))).alias("score")))
    return read.join(found, "row", "left").select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"), "first_word", "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence names and notices of every document."""
    return find_licenses(documents(spark, data_dir))
