"""Document quality by a vote of the nearest labelled documents.

A text is described by how it is written: runs of kinds of characters and
how often it repeats words.  A singular value decomposition turns these
terms into a few latent dimensions, as in latent semantic analysis.  Every
document is compared with all labelled ones, and the closest vote with a
weight that grows with their cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourfold.llm.labelled import held_out, training_sample
from hourfold.llm.text_terms import TERMS, term_shares
from hourfold.llm.textbytes import slices

TRAINING_TEXTS = 1_500  # of each label, at most
DIMENSIONS = 32
NEIGHBOURS = 15
ACCEPTED = 0.3


class Voters(NamedTuple):
    """The map from terms to latent dimensions, and the labelled vectors there, of length 1."""

    axes: np.ndarray
    vectors: np.ndarray
    marks: np.ndarray


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def fit_voters(terms: np.ndarray, marks: np.ndarray) -> Voters:
    rarity = np.log((1 + len(terms)) / (1 + (terms > 0).sum(axis=0))) + 1
    used = np.flatnonzero(terms.any(axis=0))
    weighted = terms[:, used] * rarity[used]
    _, axes = np.linalg.eigh(weighted.T @ weighted)
    axes = axes[:, ::-1][:, :DIMENSIONS] * rarity[used, None]
    every = np.zeros((TERMS, axes.shape[1]))
    every[used] = axes
    return Voters(every, _unit(terms @ every), marks.astype(np.float64))


def vote(terms: np.ndarray, voters: Voters) -> np.ndarray:
    """Weighted share of label 1 among the nearest labelled vectors; 0 without any term or voter."""
    if len(voters.marks) == 0:
        return np.zeros(len(terms))
    cosines = _unit(terms @ voters.axes) @ voters.vectors.T
    count = min(NEIGHBOURS, len(voters.marks))
    nearest = np.argpartition(-cosines, count - 1, axis=1)[:, :count]
    weights = np.maximum(np.take_along_axis(cosines, nearest, axis=1), 1e-6) ** 8
    return np.where(terms.any(axis=1), (weights * voters.marks[nearest]).sum(axis=1) / weights.sum(axis=1), 0.0)


def _term_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            terms = term_shares(part.column("text")).astype("<f4")
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("mark"), pa.array([row.tobytes() for row in terms], pa.binary())],
                ["doc_id", "mark", "terms"],
            )


def train_voters(docs: DataFrame, labels: DataFrame) -> Voters:
    """Voters from a sample of the labelled documents."""
    sample = training_sample(docs, labels, "quality", TRAINING_TEXTS)
    rows = sample.mapInArrow(_term_batches, "doc_id long, mark int, terms binary").orderBy("doc_id").collect()
    terms = np.frombuffer(b"".join(row["terms"] for row in rows), "<f4").reshape(-1, TERMS)
    if not rows:
        return Voters(np.zeros((TERMS, 1)), np.zeros((0, 1)), np.zeros(0))
    return fit_voters(terms, np.array([row["mark"] for row in rows]))


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document (``doc_id``, ``text``) as ``labels`` (``doc_id``, ``quality``) marks them.

    Returns ``doc_id``, ``held_out`` (never trained on), ``score`` from 0 to
    1 and ``predicted``, 1 from a score of ``ACCEPTED`` on.  Null and empty
    texts, and all texts if there are no labels, score 0.  Other columns are
    ignored; an empty table gives an empty result.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(train_voters(docs, labels))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                scores = vote(term_shares(part.column("text")), shipped.value)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    scored = docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= ACCEPTED).cast("int").alias("predicted")
    )


def drop_low_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Keep the documents that the vote accepts; all columns stay as they are."""
    shipped = docs.sparkSession.sparkContext.broadcast(train_voters(docs, labels))

    def accept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                yield part.filter(pa.array(vote(term_shares(part.column("text")), shipped.value) >= ACCEPTED))

    return docs.mapInArrow(accept, docs.schema)
