"""Periodic runs of words: loops, boilerplate and other text that repeats itself back to back.

A run is a stretch of words in which every word equals the one a period
later.  All words of a run come up at least twice in it, so a word that is
alone in its text belongs to no run and splits the text there.  In the
shorter segments further words are alone, and they split again, until
nothing changes.  Ordinary text is gone by then.  The surviving segments
are compared with themselves at every lag.

A run of period q has at least q places in a row where the words q apart
agree, so one of the places 0, q, 2q, ... of its segment is among them.
Only those are tried for a long lag, and the runs through them are measured
by binary search on hashes of whole stretches.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import nlargest

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourfold.llm.textbytes import Stretches, slices, span_hashes, utf8, word_spans

MIN_WORDS = 12
MIN_PERIODS = 2
# Up to this lag all places are compared.  A longer lag's runs agree at WINDOW places in a row before or after each place.
SHORT_LAG = 16
WINDOW = SHORT_LAG // 2
PLACES = 1 << 20  # tried at a time
KNOWN_RUNS = 8  # long runs in which no multiple of their period is tried

_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True


def surviving_segments(words: np.ndarray, firsts: np.ndarray) -> Iterator[tuple[int, int]]:
    """Stretches of ``words`` (start, end) that may hold runs; texts begin at ``firsts``."""
    place = np.arange(len(words))
    segment = np.searchsorted(firsts, place, side="right")
    while len(place):
        order = np.lexsort((words[place], segment))
        own, word = segment[order], words[place][order]
        same = (own[1:] == own[:-1]) & (word[1:] == word[:-1])
        often = np.zeros(len(place), bool)
        often[order] = np.append(same, False) | np.append(False, same)
        kept, segment = place[often], segment[often]
        opens = np.ones(len(kept), bool)
        opens[1:] = (np.diff(kept) > 1) | (np.diff(segment) > 0)
        segment = np.cumsum(opens)
        long = np.bincount(segment)[segment] >= MIN_WORDS
        kept, segment = kept[long], segment[long]
        if len(kept) == len(place):
            edges = np.append(np.flatnonzero(np.append(True, np.diff(segment) > 0)), len(kept))
            yield from ((int(kept[a]), int(kept[b - 1]) + 1) for a, b in zip(edges, edges[1:]))
            return
        place = kept


def runs_of(words: np.ndarray) -> list[tuple[int, int, int]]:
    """All runs (start, length, period) of a segment by start and period, each with its smallest period."""
    size = len(words)
    found: dict[tuple[int, int], int] = {}

    def keep(starts: np.ndarray, ends: np.ndarray, lags: np.ndarray) -> None:
        # Words agree with those ``lag`` later from ``start`` to before ``end``.
        long = ends - starts >= np.maximum(MIN_WORDS - lags, (MIN_PERIODS - 1) * lags)
        for start, end, lag in sorted(set(zip(starts[long].tolist(), ends[long].tolist(), lags[long].tolist())), key=lambda r: r[2]):
            found.setdefault((start, end + lag - start), lag)

    for lag in range(1, min(SHORT_LAG, size // MIN_PERIODS) + 1):
        agree = np.zeros(size - lag + 2, np.int8)
        agree[1:-1] = words[lag:] == words[:-lag]
        edges = np.flatnonzero(np.diff(agree))
        keep(edges[::2], edges[1::2], np.full(len(edges) // 2, lag))
    stretches = Stretches(words)
    for places, lags in _tried_places(size, stretches):
        for (start, length), period in nlargest(KNOWN_RUNS, found.items(), key=lambda run: run[0][1]):
            new = (lags % period > 0) | (places < start) | (places + lags >= start + length)
            places, lags = places[new], lags[new]
        keep(places - _agreeing(size, stretches, places, lags, -1), places + _agreeing(size, stretches, places, lags, 1), lags)
    return sorted((start, length, period) for (start, length), period in found.items())


def _tried_places(size: int, stretches: Stretches) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and long lags at which a run may pass."""
    if size < MIN_PERIODS * (SHORT_LAG + 1):
        return
    starts = np.arange(size - WINDOW + 1)
    windows = np.append(stretches.hashes(starts, starts + WINDOW), np.zeros(WINDOW - 1, np.uint64))
    first = SHORT_LAG + 1
    while first <= size // MIN_PERIODS:
        # So many lags that their places are about PLACES.
        last = min(size // MIN_PERIODS, first + max(PLACES * first // size, 1) - 1)
        counts = (size - 1) // np.arange(first, last + 1)
        lags = np.repeat(np.arange(first, last + 1), counts)
        places = (np.arange(len(lags)) - np.repeat(np.cumsum(counts) - counts, counts)) * lags
        after = (places + lags + WINDOW <= size) & (windows[places] == windows[np.minimum(places + lags, size - 1)])
        behind = np.maximum(places - WINDOW + 1, 0)
        before = (places >= WINDOW - 1) & (windows[behind] == windows[behind + lags])
        passed = after | before
        yield places[passed], lags[passed]
        first = last + 1


def _agreeing(size: int, stretches: Stretches, places: np.ndarray, lags: np.ndarray, side: int) -> np.ndarray:
    """How many words from each place on (``side`` 1), or before it (-1), equal those ``lags`` later."""
    low = np.zeros(len(places), np.int64)
    high = size - places - lags if side > 0 else places.copy()
    while (low < high).any():
        middle = (low + high + 1) // 2
        starts = places if side > 0 else places - middle
        equal = stretches.hashes(starts, starts + middle) == stretches.hashes(starts + lags, starts + lags + middle)
        low, high = np.where(equal, middle, low), np.where(equal, high, middle - 1)
    return low


def _found_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
    for batch in batches:
        for part in slices(batch, "text"):
            data, bounds = utf8(part.column("text"))
            starts, ends, firsts = word_spans(data, bounds, _SPACE)
            words = span_hashes(data, starts, ends)
            runs: list[list[tuple[int, int, int]]] = [[] for _ in range(part.num_rows)]
            dropped = np.zeros(len(words) + 1, np.int64)
            for start, end in surviving_segments(words, firsts):
                owner = int(np.searchsorted(firsts, start, side="right")) - 1
                for at, length, period in runs_of(words[start:end]):
                    runs[owner].append((start + at - int(firsts[owner]), length, period))
                    dropped[start + at + period] += 1
                    dropped[start + at + length] -= 1
            kept = np.cumsum(dropped[:-1]) == 0
            texts = []
            for row, text in enumerate(part.column("text").to_pylist()):
                said = (text or "").encode().split()  # at the same characters as above
                own = kept[firsts[row] : firsts[row + 1]]
                texts.append(b" ".join(said if own.all() else [said[k] for k in np.flatnonzero(own)]).decode())
            rows = [[dict(zip(("start", "length", "period"), r)) for r in own] for own in runs]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(rows, pa.list_(run)), pa.array(texts, pa.string())], ["doc_id", "runs", "text"])


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Find every document's periodic runs, and leave one period of each.

    A run has ``MIN_WORDS`` words or more and at least ``MIN_PERIODS`` of its
    smallest period, and no neighbouring word continues it.  Returns
    ``doc_id``, ``runs`` (``start``, ``length`` and ``period`` in words, by
    start and period) and ``text``: the words outside runs and those of each
    run's first period, unless another run drops them, joined by single
    spaces.  Null and empty texts have no runs and an empty text.  Repeated
    rows are treated alike, other columns are ignored, and an empty table
    gives an empty result.
    """
    return docs.select("doc_id", "text").mapInArrow(
        _found_batches, "doc_id long, runs array<struct<start long, length long, period long>>, text string"
    )


def summarise_runs(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, its longest one, and digests of all runs and of the collapsed text."""
    found = collapse_runs(docs)
    best = F.element_at(F.array_sort(F.transform("runs", lambda r: F.struct((-r["length"]).alias("less"), r["start"], r["period"]))), 1)
    best = F.when(F.size("runs") > 0, best)
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    named = found.select("doc_id", "runs", "text", best.alias("best"))
    length, period = -F.col("best.less"), F.col("best.period")
    return named.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        F.col("best.start").alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )
