"""Periodic runs against a search that tries every period at every place."""

from __future__ import annotations

import random
from hashlib import sha256

import numpy as np

from hourfold.llm.periodic_runs import MIN_WORDS, collapse_runs, runs_of, summarise_runs

SCHEMA = "doc_id long, text string, runs int"


def _all_runs(words):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(MIN_WORDS, 2 * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def _collapsed(words, runs):
    gone = {k for start, length, period in runs for k in range(start + period, start + length)}
    return " ".join(word for k, word in enumerate(words) if k not in gone)


def _made_texts():
    """Words with planted loops, short alphabets, palindromes and loops inside loops."""
    rng = random.Random(5)
    texts = [[], ["a"] * 11, ["a"] * 12, ["a"] * 500, ["a", "b"] * 6, ["a", "b"] * 5 + ["a"], [str(k) for k in range(50)] * 2, [str(k) for k in range(50)] + [str(k) for k in range(49)]]
    for _ in range(150):
        letters = [chr(97 + k) for k in range(rng.choice([2, 3, 8, 40]))]
        words = [rng.choice(letters) for _ in range(rng.randrange(5, 90))]
        for _ in range(rng.randrange(3)):
            at, period = rng.randrange(len(words)), rng.randrange(1, 45)
            words[at:at] = (words[at : at + period] or ["x"]) * rng.randrange(2, 6)
        texts.append(words + words[::-1] if rng.random() < 0.1 else words)
    return texts


def test_runs_and_collapsed_texts_equal_brute_force(spark):
    texts = _made_texts()
    spaces = [" ", "\n", "\t \r", "  "]
    rows = [(k, spaces[k % 4] + spaces[k % 4].join(words) + " ", 1) for k, words in enumerate(texts)]
    found = {r.doc_id: r for r in collapse_runs(spark.createDataFrame(rows, SCHEMA)).collect()}
    for k, words in enumerate(texts):
        expected = _all_runs(words)
        assert [tuple(r) for r in found[k].runs] == expected, words
        assert found[k].text == _collapsed(words, expected)


def test_long_runs_take_no_quadratic_time():
    rng = np.random.default_rng(3)
    block = rng.integers(0, 1 << 62, 60_000).astype(np.uint64)
    words = np.concatenate([block, block, block[:100]])
    assert runs_of(words) == [(0, 120_100, 60_000)]
    assert runs_of(np.full(200_000, 7, np.uint64)) == [(0, 200_000, 1)]


def test_summary_of_odd_rows(spark):
    rows = [(1, None, 1), (2, "", 1), (3, "é b " * 12, 1), (3, "é b " * 12, 1), (4, "x " + "a b " * 8 + "c c c c c c c c c c c c c c c c", 1), (5, "a b " * 500_000, 1)]
    found = {r.doc_id: tuple(r)[1:] for r in summarise_runs(spark.createDataFrame(rows, SCHEMA)).collect()}

    def digest(text):
        return sha256(text.encode()).hexdigest()

    assert found[1] == found[2] == (0, None, None, None, None, digest(""), digest(""))
    assert found[3] == (1, 0, 12, 1, 12000, digest("0,12,1\n"), digest("é b"))
    assert found[4] == (2, 1, 16, 2, 8000, digest("1,16,2\n17,16,1\n"), digest("x a b c"))
    assert found[5] == (1, 0, 1_000_000, 2, 500_000_000, digest("0,1000000,2\n"), digest("a b"))
    assert summarise_runs(spark.createDataFrame([], SCHEMA)).count() == 0
