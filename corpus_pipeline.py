"""From raw documents to packed training sequences, stage by stage.

Each stage reads what the one before it wrote.  All but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourfold.llm.contamination import drop_contaminated
from hourfold.llm.jobs import tokenizer_file
from hourfold.llm.near_duplicates import drop_near_duplicates
from hourfold.llm.packing import pack_documents
from hourfold.llm.quality import drop_low_quality
from hourfold.llm.repeated_spans import remove_repeated_spans
from hourfold.llm.tables import stored


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return drop_low_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")).select(docs.columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs).select(docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without passages that occurred before."""
    cut = remove_repeated_spans(docs)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def keep_unseen(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark."""
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place of every piece of the remaining documents in the training sequences."""
    return pack_documents(docs, tokenizer_file())


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_copy),
    ("repeated_spans", cut_repeats),
    ("contamination", keep_unseen),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
