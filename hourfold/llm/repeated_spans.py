"""Removal of passages that occur more than once in a corpus.

A span is the shortest run of consecutive sentences that has at least
``MIN_SPAN_WORDS`` words, from each sentence on and, where no such run ends,
back from each sentence; a long sentence can be one by itself.  Every span
is hashed and looked up among those of all documents.  A passage stays
where it occurs first, in the document with the smallest doc_id; sentences
that any other occurrence covers are removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hourfold.llm.tables import stored
from hourfold.llm.textbytes import lower_ascii, run_hashes, slices, span_hashes, utf8, word_spans

MIN_SPAN_WORDS = 20

_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
_STOP = np.zeros(256, bool)
_STOP[[ord(c) for c in ".!?"]] = True


class Spans:
    """The sentence spans of a batch of texts, as word numbers over the whole batch."""

    def __init__(self, texts: pa.Array) -> None:
        self.data, self.bounds = utf8(texts)
        self.starts, self.ends, self.words = word_spans(self.data, self.bounds, _SPACE)
        opens = np.append(self._sentence_starts(), True)
        opens[self.words] = True
        edges = np.flatnonzero(opens)
        row = np.searchsorted(self.words, edges, side="right") - 1
        limit = np.append(self.words, self.words[-1])[row + 1]
        # Forward: from each sentence to the first edge that makes it long enough.
        last = edges[np.minimum(np.searchsorted(edges, edges + MIN_SPAN_WORDS), len(edges) - 1)]
        good = (edges + MIN_SPAN_WORDS <= limit) & (last <= limit)
        forward = np.stack([edges[good], last[good]])
        # Backward, to the sentence ends that no forward span has.
        begin = np.append(0, self.words)[np.searchsorted(self.words, edges, side="left")]
        first = edges[np.maximum(np.searchsorted(edges, edges - MIN_SPAN_WORDS, side="right") - 1, 0)]
        good = (edges - MIN_SPAN_WORDS >= begin) & ~np.isin(edges, forward[1])
        self.first, self.last = np.concatenate([forward, np.stack([first[good], edges[good]])], axis=1)
        self.row = np.searchsorted(self.words, self.first, side="right") - 1
        words = span_hashes(lower_ascii(self.data), self.starts, self.ends)
        self.hashes = run_hashes(words, self.first, self.last).view(np.int64)
        # Whether an earlier span of the same text is the same.
        order = np.lexsort((self.first, self.hashes, self.row))
        same = (np.diff(self.hashes[order]) == 0) & (np.diff(self.row[order]) == 0)
        self.again = np.zeros(len(order), bool)
        self.again[order[1:][same]] = True

    def without(self, removed: np.ndarray, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """The texts without the words of the ``removed`` spans, and how many words each lost."""
        change = np.zeros(len(self.starts) + 1, np.int64)
        np.add.at(change, self.first[removed], 1)
        np.add.at(change, self.last[removed], -1)
        cut = np.cumsum(change)[:-1] > 0
        gone = np.diff(np.append(0, np.cumsum(cut))[self.words])
        if not gone.any():
            return texts.cast(pa.string()), gone
        left = texts.to_pylist()
        for row in np.flatnonzero(gone).tolist():
            first, last = self.words[row], self.words[row + 1]
            # A removed word goes with the white space after it.
            edges = np.append(self.starts[first:last], self.bounds[row + 1])
            sizes = np.diff(edges)
            keep = np.repeat(~cut[first:last], sizes)
            lead = self.data[self.bounds[row] : edges[0]].tobytes()
            left[row] = (lead + self.data[edges[0] : edges[-1]][keep].tobytes()).decode().rstrip()
        return pa.array(left, pa.string()), gone

    def _sentence_starts(self) -> np.ndarray:
        """Words after a full stop or line break, or with a capital letter.

        A pasted passage may begin in the middle of another sentence, and
        only its capital letter shows where.
        """
        data, starts = self.data, self.starts
        if len(starts) == 0:
            return np.zeros(0, bool)
        lead = data[starts]
        second = data[np.minimum(starts + 1, len(data) - 1)]
        capital = (lead >= 65) & (lead <= 90) | (lead == 0xC3) & (second >= 0x80) & (second <= 0x9E)
        after_stop = np.append(True, _STOP[data[self.ends[:-1] - 1]])
        breaks = np.append(0, np.cumsum(data == 10))
        after_break = np.append(True, breaks[starts[1:]] > breaks[self.ends[:-1]])
        return capital | after_stop | after_break


def _span_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            spans = Spans(part.column("text"))
            once = ~spans.again
            doc_ids = part.column("doc_id").take(pa.array(spans.row[once]))
            yield pa.RecordBatch.from_arrays([pa.array(spans.hashes[once]), doc_ids], ["span", "doc_id"])


def _cut_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            spans = Spans(part.column("text"))
            repeated = part.column("repeated")
            ends = np.cumsum(pc.fill_null(pc.list_value_length(repeated), 0).to_numpy())
            known = repeated.flatten().to_numpy()
            removed = spans.again.copy()
            for row in np.flatnonzero(np.diff(ends, prepend=0)).tolist():
                own = np.flatnonzero(spans.row == row)
                removed[own] |= np.isin(spans.hashes[own], known[ends[row - 1] if row else 0 : ends[row]])
            texts, gone = spans.without(removed, part.column("text"))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), texts, part.column("others"), pa.array(np.diff(spans.words)), pa.array(gone)],
                ["doc_id", "text", "others", "n_words", "n_removed"],
            )


def remove_repeated_spans(docs: DataFrame) -> DataFrame:
    """Cut every passage of ``docs`` (``doc_id``, ``text``) that occurred before.

    Returns all columns, with the remaining ``text``, and ``n_words`` and
    ``n_removed``, the number of words before and removed; input columns of
    these two names are replaced.  Texts without a repeated passage, null
    and empty ones included, come back unchanged, and a text of which
    nothing is left is empty.  Rows that share a doc_id count as one
    document, so none of them is cut for the other's sake.  An empty table
    gives an empty result.
    """
    spans = docs.select("doc_id", "text").mapInArrow(_span_batches, "span long, doc_id long")
    origins = stored(
        spans.groupBy("span").agg(F.min("doc_id").alias("origin"), F.max("doc_id").alias("latest"))
        .where("origin < latest").select("span", "origin"),
        "origins",
    )
    later = spans.join(origins, "span").where("doc_id > origin")
    per_document = later.groupBy("doc_id").agg(F.collect_set("span").alias("repeated"))
    others = [c for c in docs.columns if c not in ("doc_id", "text", "n_words", "n_removed")]
    rows = docs.select("doc_id", "text", F.struct(F.lit(0).alias("_"), *others).alias("others")).join(
        per_document, "doc_id", "left"
    )
    schema = StructType([rows.schema[c] for c in ("doc_id", "text", "others")]).add("n_words", "long").add("n_removed", "long")
    cut = rows.mapInArrow(_cut_batches, schema)
    order = [c for c in docs.columns if c not in ("n_words", "n_removed")]
    return cut.select(*(F.col(f"others.{c}") if c in others else c for c in order), "n_words", "n_removed")
