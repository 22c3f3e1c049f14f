"""Counts of the terms that describe how a text is written."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from hourfold.llm.textbytes import lower_ascii, span_hashes, utf8, word_spans

# Bytes by kind: 0 other punctuation, 1 lower-case letters, 2 capitals, 3 digits, 4 spaces, 5 line breaks,
# 6 full stops and commas, 7 letters outside ASCII, then some punctuation of its own.
KINDS = 16
_KIND = np.zeros(256, np.int64)
_KIND[97:123], _KIND[65:91], _KIND[48:58] = 1, 2, 3
_KIND[[9, 11, 12, 13, 32]], _KIND[10] = 4, 5
_KIND[[ord(c) for c in ".,"]], _KIND[128:] = 6, 7
for _number, _characters in enumerate(["!?", "|", "<>", "/\\", "{}[]()", "=+*#%&$@~^_", "'\"", ":;"], start=8):
    _KIND[[ord(c) for c in _characters]] = _number

# After the runs of three kinds: words, words just like the one before, and words that the text had already.
TERMS = KINDS**3 + 3
_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True


def term_shares(texts: pa.Array) -> np.ndarray:
    """One row per text: the square roots of its terms' shares; an empty text has zeros only."""
    data, bounds = utf8(texts)
    rows = len(bounds) - 1
    if len(data) == 0:
        return np.zeros((rows, TERMS))
    kinds = _KIND[data]
    owner = np.repeat(np.arange(rows), np.diff(bounds))
    runs = (kinds[:-2] * KINDS + kinds[1:-1]) * KINDS + kinds[2:]
    inside = owner[:-2] == owner[2:]
    counts = np.bincount(owner[:-2][inside] * TERMS + runs[inside], minlength=rows * TERMS).reshape(rows, TERMS).astype(float)
    starts, ends, firsts = word_spans(lower_ascii(data), bounds, _SPACE)
    hashes = span_hashes(lower_ascii(data), starts, ends)
    for row, (a, b) in enumerate(zip(firsts[:-1], firsts[1:])):
        own = hashes[a:b]
        counts[row, -3:] = 1, np.count_nonzero(own[1:] == own[:-1]), len(own) - len(np.unique(own))
    words = np.maximum(np.diff(firsts), 1)[:, None]
    runs_total = np.maximum(counts[:, :-3].sum(axis=1, keepdims=True), 1)
    return np.sqrt(np.hstack([counts[:, :-3] / runs_total, counts[:, -3:] / words]))
