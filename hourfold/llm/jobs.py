"""The corpus operators applied to whole tables of a folder.

Every job takes ``(spark, root)``, reads ``documents``, ``pages``,
``labels``, ``benchmark`` or ``embeddings`` there, and returns one row per
document, page, piece or match.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourfold.llm import contamination, licences, near_duplicates, nearest_vectors, packing, page_text, quality, repeated_spans, toxicity, url_rules

URL_RULES = [
    url_rules.Rule("allow", "com"),
    url_rules.Rule("block", "example.com", "/en/"),
    url_rules.Rule("allow", "www.example.com", "/en/"),
    url_rules.Rule("block", "net", "/es/"),
    url_rules.Rule("block", "net", "/fr/"),
]


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def tokenizer_file(folder: str | None = None) -> str:
    """The tokenizer as JSON text, from ``folder`` or else ``$TOKENIZER_DIR``, read once on the driver."""
    return Path(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text(encoding="utf-8")


def contamination_job(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document that stand in a passage of a benchmark item, and a digest of the items found."""
    found = contamination.find_contamination(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        F.size("hits").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )


def repeated_spans_job(spark: SparkSession, root: str) -> DataFrame:
    """Every document's text without the passages that occurred before."""
    return repeated_spans.remove_repeated_spans(_table(spark, root, "documents").select("doc_id", "text"))


def licences_job(spark: SparkSession, root: str) -> DataFrame:
    """Known licences that a document is, or names in a line."""
    return licences.scan_licences(_table(spark, root, "documents"))


def packing_job(spark: SparkSession, root: str) -> DataFrame:
    """Place of every piece of every document in the training sequences."""
    return packing.pack_documents(_table(spark, root, "documents"), tokenizer_file())


def toxicity_job(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document."""
    return toxicity.score_toxicity(_table(spark, root, "documents"), _table(spark, root, "labels"))


def near_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    """Group of near duplicates of every document."""
    return near_duplicates.near_duplicate_groups(_table(spark, root, "documents"))


def page_text_job(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every web page."""
    return page_text.extract_main_text(_table(spark, root, "pages"))


def url_rules_job(spark: SparkSession, root: str) -> DataFrame:
    """Verdict on every page's URL."""
    return url_rules.judge_urls(_table(spark, root, "pages"), URL_RULES)


def quality_job(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document."""
    return quality.score_quality(_table(spark, root, "documents"), _table(spark, root, "labels"))


def nearest_vectors_job(spark: SparkSession, root: str) -> DataFrame:
    """The 20 best matches of every twentieth vector among all others."""
    vectors = nearest_vectors.whole_vectors(_table(spark, root, "embeddings"))
    return nearest_vectors.top_k(vectors, F.col("vec_id") % 20 == 0)
