"""Toxicity scores from a support vector machine with a subsequence string kernel."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourfold.llm import insult_kernel
from hourfold.llm.labelled import held_out, training_sample
from hourfold.llm.textbytes import slices, utf8

TRAINING_TEXTS = 2_000  # of each label, at most
# In a short text fewer words can be the reason for its label.
TRAINING_CHARS = 5_000


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document (``doc_id``, ``text``) as ``labels`` (``doc_id``, ``toxic``) marks them.

    Returns ``doc_id``, ``held_out`` (never trained on), ``score`` from 0 to
    1 and ``predicted``, 1 from a score of 0.5 on.  A text scores as its
    most insulting word does; null, empty and wordless texts score 0.
    Without labels of both kinds no text is toxic.  Other columns are
    ignored; an empty table gives an empty result.
    """
    short = docs.where(F.length("text") <= TRAINING_CHARS)
    sample = training_sample(short, labels, "toxic", TRAINING_TEXTS).orderBy("doc_id").collect()
    fitted = insult_kernel.fit([(row["text"].encode(), row["mark"]) for row in sample])
    shipped = docs.sparkSession.sparkContext.broadcast(fitted)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, slope, middle = shipped.value
        for batch in batches:
            for part in slices(batch, "text"):
                best = _best_words(part.column("text"), model)
                scores = np.where(np.isfinite(best), 1 / (1 + np.exp(np.clip(slope * (middle - best), -700, 700))), 0.0)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    scored = docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def _best_words(texts: pa.Array, model: np.ndarray) -> np.ndarray:
    """Per text the highest score of a word, or minus infinity."""
    data, bounds = utf8(texts)
    joined = np.insert(data, bounds[1:-1], insult_kernel.END_OF_TEXT) if len(texts) > 1 else data
    codes, places = insult_kernel.letters(joined)
    spaces, scores = insult_kernel.word_scores(codes, model[:-1])
    is_word = np.diff(np.append(spaces, len(codes))) > 1
    # Text k ends at bounds[k + 1] and the k bytes put in before.
    owner = np.searchsorted(bounds[1:] + np.arange(len(texts)), places[spaces[is_word] + 1], side="right")
    best = np.full(len(texts), -np.inf)
    np.maximum.at(best, owner, scores[is_word] + model[-1])
    return best
