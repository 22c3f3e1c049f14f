"""The line audit job keeps skipped lines, with their text, as a quarantine."""

from __future__ import annotations

from pyspark.sql import functions as F

from hourfold.operators.ingest import SKIPPED
from hourfold.plans import jobs


def test_quarantine_holds_every_skipped_line_with_its_text(spark, sf001):
    audit = jobs.log_line_audit_job(spark, sf001)
    root = audit.inputFiles()[0].split("/outcome=")[0]
    table = spark.read.parquet(root)
    quarantine = table.filter(F.col("outcome").isin(*SKIPPED))
    skipped = audit.filter(F.col("outcome").isin(*SKIPPED)).count()
    assert skipped > 0
    assert quarantine.count() == skipped
    assert quarantine.filter(F.col("value").isNull()).count() == 0
    assert table.filter(~F.col("outcome").isin(*SKIPPED) & F.col("value").isNotNull()).count() == 0
    lines = spark.read.parquet(f"{sf001}/access_lines.parquet")
    joined = quarantine.join(lines.withColumnRenamed("value", "line"), on=["segment", "line_no"])
    assert joined.filter(F.col("value") != F.col("line")).count() == 0
