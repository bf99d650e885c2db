"""Reading corpus tables, staging intermediate ones, and shared text expressions."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtier.session import new_run_dir


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def staged(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    Later steps then start from files that every executor can read, so a lost
    executor never costs more than the step it was working on, and the planner
    knows the table's true size when it chooses joins.
    """
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def as_record(df: DataFrame) -> Column:
    """The whole input row as one struct, so no input column can clash with an operator's own."""
    return F.struct(*[F.col("`" + name.replace("`", "``") + "`") for name in df.columns]).alias("record")


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; every other character stays as it is."""
    return (F.when(F.octet_length(text) == F.char_length(text), F.lower(text))
            .otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase)))


def uniform(key: Column, seed: int) -> Column:
    """A number in (0, 1) that depends on ``key`` and ``seed`` alone."""
    return (F.shiftrightunsigned(F.xxhash64(key, F.lit(seed)), 11) + F.lit(0.5)) * F.lit(2.0 ** -53)
