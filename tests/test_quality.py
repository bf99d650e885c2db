"""The quarantine holds exactly the values the report counts as failed."""

from pyspark.sql import functions as F

from courtier.plans import exports
from courtier.session import new_run_dir


def test_quarantine_matches_failures(spark, odd_dir):
    target = f"{new_run_dir(spark, 'test-quarantine')}/q"
    report = {(r["tbl"], r["field"]): r["failed"] for r in exports.parse_quality_report(spark, odd_dir, target).collect()}
    held = spark.read.parquet(target)
    counts = {(r["tbl"], r["field"]): r["count"] for r in held.groupBy("tbl", "field").count().collect()}
    assert {k: v for k, v in report.items() if v} == counts
    assert held.where(F.col("raw").isNull()).count() == 0
