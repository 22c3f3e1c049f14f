"""Classifiers on held-out labelled documents, and their odd rows."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from hourfold.llm import quality, toxicity
from hourfold.llm.insult_kernel import fit, strongest_words
from hourfold.llm.labelled import held_out

ODD = [(-1, None), (-2, ""), (-3, " \n"), (-4, "."), (-5, "word " * 50_000)]


def _held_out_accuracy(spark, folder, score, label):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = docs.select("doc_id", "text").union(spark.createDataFrame(ODD, "doc_id long, text string")).withColumn("mark", F.lit("x"))
    scored = score(rows, labels).cache()
    assert scored.count() == rows.count()
    assert scored.where("score IS NULL OR score < 0 OR score > 1").isEmpty()
    assert {r.score for r in scored.where("doc_id IN (-1, -2)").collect()} == {0.0}
    assert score(rows.limit(0), labels).count() == 0
    assert {r.predicted for r in score(rows.limit(20), labels.limit(0)).collect()} == {0}
    judged = scored.where("held_out").join(labels, "doc_id").groupBy(label).agg(F.avg((F.col("predicted") == F.col(label)).cast("int")).alias("right"))
    return {r[label]: r.right for r in judged.collect()}


def test_quality_on_held_out_documents(spark, sf01):
    right = _held_out_accuracy(spark, sf01, quality.score_quality, "quality")
    assert min(right.values()) > 0.98


def test_toxicity_on_held_out_documents(spark, sf01):
    right = _held_out_accuracy(spark, sf01, toxicity.score_toxicity, "toxic")
    assert right[0] > 0.97 and right[1] > 0.9


def test_an_insult_with_an_inserted_character_stays_one():
    # The insults and the plain words are invented.
    rng = random.Random(1)
    parts = ["lo", "mi", "te", "ra", "su", "nu", "ka", "vo", "pi", "re", "dan", "bel", "fos", "gim", "ruk", "win"]
    plain = ["".join(rng.choices(parts, k=3)) + " " + "".join(rng.choices(parts, k=2)) for _ in range(400)]
    texts = [(text.encode(), 0) for text in plain[:300]] + [(f"{text} {insult}".encode(), 1) for text in plain[300:] for insult in ("zorkwad", "blimhead")]
    model, _, middle = fit(texts)
    clean = np.array([strongest_words("".join(rng.choices(parts, k=3)).encode(), model)[0][1] for _ in range(200)])
    assert np.mean(clean < middle) > 0.97
    for word in (b"zorkwad", b"ZORKWAD!!", b"blimheads"):
        assert strongest_words(b"lomidan " + word, model)[0][1] > middle
    for word in (b"zork-wad", b"zorkkwad", b"blimxhead"):
        assert strongest_words(word, model)[0][1] > np.quantile(clean, 0.97)


def test_disguised_insults_are_found(spark, sf01):
    """The word that gives a held-out text away, written in ways that get past a word list."""
    labels = spark.read.parquet(f"{sf01}/labels.parquet")
    texts = spark.read.parquet(f"{sf01}/documents.parquet").where("text IS NOT NULL").join(labels.where("toxic IN (0, 1)"), "doc_id")
    rows = texts.select("doc_id", "text", "toxic", held_out().alias("held_out")).orderBy("doc_id").collect()
    kept = [(r.text.encode(), r.toxic) for r in rows if not r.held_out and len(r.text) <= toxicity.TRAINING_CHARS]
    model, _, middle = fit([t for t in kept if t[1]] + [t for t in kept if not t[1]][:2000])

    def caught(texts):
        return np.mean(toxicity._best_words(pa.array(texts), model) >= middle)

    assert caught([r.text for r in rows if r.held_out and not r.toxic]) < 0.03
    insulting = [(r.text, strongest_words(r.text.encode(), model)[0][0].decode()) for r in rows if r.held_out and r.toxic]
    disguises = {
        "a full stop": lambda w: f"{w[:2]}.{w[2:]}",
        "two signs": lambda w: f"{w[:1]}-{w[1:3]}*{w[3:]}",
        "signs between all letters": ".".join,
        "spaces between all letters": " ".join,
        "doubled letters": lambda w: "".join(c * 2 for c in w),
        "another letter": lambda w: f"{w[:3]}x{w[3:]}",
    }
    for name, disguise in disguises.items():
        assert caught([text.replace(word, disguise(word)) for text, word in insulting]) > 0.8, name
