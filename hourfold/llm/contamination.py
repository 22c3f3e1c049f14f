"""Benchmark decontamination by Wu-Manber search for many strings at once.

Every run of ``WINDOW_WORDS`` consecutive words of a benchmark item is a
search string.  A table of shifts tells from a block of bytes how far the
search may jump without missing any of them; where it may not jump, the
block's hash selects the strings that could end there, and a direct
comparison decides.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourfold.llm.textbytes import mix, slices

WINDOW_WORDS = 10
# Search strings of one pass over the documents come from about this many
# characters of benchmark text; a larger benchmark takes more passes.
ITEM_CHARS_PER_PASS = 20_000_000

# What is not a word character becomes a space, and A-Z lower case.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)
_SHORT = 24
_TABLE_BITS = 20


def normal_words(text: str | None) -> list[bytes]:
    """Lower-cased words: runs of digits, letters and all non-ASCII characters."""
    return (text or "").encode().translate(_WORD_BYTES).split()


class StringSearch:
    """Finds all occurrences of a set of byte strings in a buffer."""

    def __init__(self, strings: list[bytes]) -> None:
        self.strings = strings
        self.reach = min(map(len, strings))
        self.block = min(8, self.reach)
        heads = np.frombuffer(b"".join(s[: self.reach] for s in strings), np.uint8).reshape(-1, self.reach)
        self.shifts = np.full(1 << _TABLE_BITS, self.reach - self.block + 1, np.int64)
        self.buckets: dict[int, list[bytes]] = defaultdict(list)
        for end in range(self.block, self.reach + 1):
            slots = self._slots(np.ascontiguousarray(heads[:, end - self.block : end]))
            np.minimum.at(self.shifts, slots, self.reach - end)
        for slot, string in zip(slots.tolist(), strings):
            self.buckets[slot].append(string)

    def _slots(self, blocks: np.ndarray) -> np.ndarray:
        padded = np.zeros((len(blocks), 8), np.uint8)
        padded[:, : self.block] = blocks
        return (mix(padded.view(np.uint64)[:, 0]) >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)

    def find(self, text: bytes) -> Iterator[tuple[int, bytes]]:
        """Start and string of every occurrence, in no given order.

        Many places of the buffer are searched side by side; each covers a
        stretch of its own.
        """
        if len(text) < self.reach:
            return
        data = np.frombuffer(text, np.uint8)
        blocks = np.lib.stride_tricks.sliding_window_view(data, self.block)
        stretch = 256
        places = np.arange(self.reach, len(text) + 1, stretch)
        limits = np.minimum(places + stretch, len(text) + 1)
        while len(places):
            slots = self._slots(blocks[places - self.block])
            shifts = self.shifts[slots]
            for k in np.flatnonzero(shifts == 0).tolist():
                start = int(places[k]) - self.reach
                for string in self.buckets[int(slots[k])]:
                    if text.startswith(string, start):
                        yield start, string
            places = places + np.maximum(shifts, 1)
            open_places = places < limits
            places, limits = places[open_places], limits[open_places]


class Benchmark:
    """Search strings of benchmark items, and which items each belongs to."""

    def __init__(self, items: list[tuple[str | None, str | None]]) -> None:
        owners: dict[bytes, set[str]] = defaultdict(set)
        for item_id, text in items:
            words = normal_words(text)
            for k in range(max(len(words) - WINDOW_WORDS, 0) + 1 if words else 0):
                window = b" %b " % b" ".join(words[k : k + WINDOW_WORDS])
                owners[window].update([] if item_id is None else [item_id])
        self.owners = dict(owners)
        # A few short items would shorten every jump, so they are searched for apart.
        groups = ([s for s in owners if len(s) >= _SHORT], [s for s in owners if len(s) < _SHORT])
        self.searches = [StringSearch(group) for group in groups if group]

    def scan(self, texts: list[str | None]) -> tuple[list[int], list[list[int]], list[list[str]]]:
        """Per text: its number of words, the places of the hit ones and the items found."""
        words = [normal_words(text) for text in texts]
        joined = [b" %b " % b" ".join(w) for w in words]
        starts = np.concatenate([[0], np.cumsum([len(j) for j in joined])])
        buffer = b"".join(joined)
        hits: dict[int, set[int]] = defaultdict(set)
        items: dict[int, set[str]] = defaultdict(set)
        spaces = None
        for search in self.searches:
            for start, string in search.find(buffer):
                if spaces is None:
                    spaces = np.flatnonzero(np.frombuffer(buffer, np.uint8) == 32)
                row = int(np.searchsorted(starts, start, side="right")) - 1
                first = int(np.searchsorted(spaces, start) - np.searchsorted(spaces, starts[row]))
                hits[row].update(range(first, first + string.count(b" ") - 1))
                items[row] |= self.owners[string]
        rows = range(len(texts))
        return [len(w) for w in words], [sorted(hits.get(r, ())) for r in rows], [sorted(items.get(r, ())) for r in rows]


def _passes(items: DataFrame) -> list[DataFrame]:
    """The items in parts whose text a task can hold in memory."""
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    count = 1 + size // ITEM_CHARS_PER_PASS
    part = F.pmod(F.xxhash64("text"), F.lit(count))
    return [items.where(part == k) for k in range(count)] if count > 1 else [items]


def _shipped(items: DataFrame):
    return items.sparkSession.sparkContext.broadcast([tuple(row) for row in items.collect()])


def find_contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Search documents (``doc_id``, ``text``) for passages of ``items`` (``item_id``, ``text``).

    Returns one row per document: ``doc_id``, ``n_words``, ``hits`` (places
    of the words inside any occurrence, counted from 0) and ``item_ids`` (as
    sorted strings).  An item of fewer words than a window is one window.
    Null and empty texts have no words and find nothing; windows of an item
    without an id are found, but name no item.  Other columns are ignored.
    """
    nothing = [F.lit(0).cast("long").alias("n_words"), F.array().cast("array<int>").alias("hits"), F.array().cast("array<string>").alias("item_ids")]
    found = docs.select("doc_id", "text", *nothing)
    for part in _passes(items.select(F.col("item_id").cast("string").alias("item_id"), "text")):
        found = found.mapInArrow(_scanner(_shipped(part)), found.schema)
    return found.drop("text")


def _scanner(items):
    """Adds what ``items`` find in each row to what earlier passes found."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        benchmark = Benchmark(items.value)
        for batch in batches:
            for part in slices(batch, "text"):
                counts, hits, found = benchmark.scan(part.column("text").to_pylist())
                known = [part.column(name).to_pylist() for name in ("hits", "item_ids")]
                hits, found = ([sorted({*a, *b}) if a else b for a, b in zip(*both)] for both in zip(known, (hits, found)))
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"),
                        part.column("text"),
                        pa.array(counts, pa.int64()),
                        pa.array(hits, pa.list_(pa.int32())),
                        pa.array(found, pa.list_(pa.string())),
                    ],
                    ["doc_id", "text", "n_words", "hits", "item_ids"],
                )

    return scan


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Keep the documents that hold no passage of ``items``; all columns stay as they are."""
    for part in _passes(items.select(F.col("item_id").cast("string").alias("item_id"), "text")):
        docs = docs.mapInArrow(_clean_rows(_shipped(part)), docs.schema)
    return docs


def _clean_rows(items):
    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        benchmark = Benchmark(items.value)
        for batch in batches:
            for part in slices(batch, "text"):
                _, hits, _ = benchmark.scan(part.column("text").to_pylist())
                yield part.filter(pa.array([not places for places in hits]))

    return clean
