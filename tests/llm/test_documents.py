"""Corpus operators on small tables against brute force.

All texts are made up for the test.
"""

from __future__ import annotations

import random
import re
import zlib
from itertools import product
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from hourfold.llm import contamination, licences, near_duplicates, packing, repeated_spans
from hourfold.llm.idsets import rows_with_ids
from hourfold.llm.jobs import tokenizer_file
from hourfold.llm.licence_texts import LICENCE_TEXTS

DOCS = "doc_id long, text string"
WORDS = [a + b for a in ("ba", "co", "di", "fu", "ge", "hi", "jo", "ku") for b in ("ran", "sel", "tim", "vod", "wug", "é", "x")]


def _prose(seed: int, words: int) -> list[str]:
    rng = random.Random(seed)
    return [rng.choice(WORDS) for _ in range(words)]


def _sentences(seed: int, count: int) -> str:
    return " ".join(" ".join(_prose(seed * 1000 + k, 8)).capitalize() + "." for k in range(count))


def _odd_rows() -> list[tuple[int, str | None]]:
    return [(900, None), (901, ""), (902, " \n\t "), (903, "one"), (904, "one two, three"), (905, "!!! ??? ...")]


def test_near_duplicate_groups_match_brute_force(spark):
    rng = random.Random(5)
    rows = _odd_rows() + [(906, "ONE")]
    for base in range(6):
        words = _prose(base, 120)
        for copy in range(12):
            edited = list(words)
            for _ in range(copy % 6):
                edited[rng.randrange(len(edited))] = f"edit{rng.random()}"
            rows.append((base * 100 + copy, " ".join(edited)))
    sets = {}
    for doc_id, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[doc_id] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {doc_id: doc_id for doc_id in sets}
    for _ in range(len(rows)):
        for a in sets:
            for b in sets:
                common = len(sets[a] & sets[b])
                if common and 100 * common >= 75 * (len(sets[a]) + len(sets[b]) - common):
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[group[a]] == group[a] for a in group):
            break
    docs = spark.createDataFrame(rows, DOCS).withColumn("bands", F.lit("a column of this name")).withColumn("id", F.lit(None))
    found = {r.doc_id: r for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert {d: r.component_id for d, r in found.items()} == group
    assert {d: r.n_shingles for d, r in found.items()} == {d: len(s) for d, s in sets.items()}
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {d for d, g in group.items() if d == g}
    assert near_duplicates.near_duplicate_groups(docs.limit(0)).count() == 0


def test_repeated_rows_and_documents_without_an_id_stay_once(spark):
    text, other = _sentences(1, 5), _sentences(2, 5)
    rows = [(1, text), (1, text), (2, text), (3, other), (None, "one"), (None, "one"), (None, None), (4, None), (4, None), (4, "")]
    kept = near_duplicates.drop_near_duplicates(spark.createDataFrame(rows, DOCS))
    assert sorted(map(str, map(tuple, kept.collect()))) == sorted(map(str, [(1, text), (3, other), (None, "one"), (None, None), (4, None), (4, "")]))


def test_every_sketch_coordinate_estimates_similarity():
    shingles = np.arange(1, 1201, dtype=np.uint64)
    both = np.concatenate([shingles[:1000], shingles[200:]])
    rows = near_duplicates.sketches(near_duplicates.mix(both), np.array([0, 1000, 2000]))
    assert (rows != np.uint64(2**64 - 1)).all()
    assert abs((rows[0] == rows[1]).mean() - 800 / 1200) < 0.15
    assert (near_duplicates.sketches(near_duplicates.mix(shingles[:1]), np.array([0, 1])) != np.uint64(2**64 - 1)).all()


@pytest.mark.parametrize("per_pass", [contamination.ITEM_CHARS_PER_PASS, 150])
def test_contamination_matches_brute_force(spark, monkeypatch, per_pass):
    monkeypatch.setattr(contamination, "ITEM_CHARS_PER_PASS", per_pass)
    item = _prose(1, 25)
    items = [(1, " ".join(item)), (2, " ".join(item[5:18])), (3, "Short item"), (4, None), (5, ""), (None, " ".join(_prose(2, 12))), (1, " ".join(item))]
    docs = _odd_rows() + [
        (1, " ".join(_prose(3, 40))),
        (2, " ".join(_prose(4, 7) + [w.upper() + ",-" for w in item[3:16]] + _prose(5, 7))),
        (3, "a short ITEM here; short\nitem"),
        (4, " ".join(_prose(2, 12))),
        (5, " ".join(item * 400)),
    ]

    def words(text):
        return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (text or "").lower())

    expected = {}
    for doc_id, text in docs:
        own, hits, ids = words(text), set(), set()
        for item_id, passage in items:
            parts = words(passage)
            windows = {tuple(parts[k : k + 10]) for k in range(max(len(parts) - 9, 1))} if parts else set()
            for size in {len(w) for w in windows}:
                for k in range(len(own) - size + 1):
                    if tuple(own[k : k + size]) in windows:
                        hits.update(range(k, k + size))
                        ids |= {str(item_id)} - {"None"}
        expected[doc_id] = (len(own), sorted(hits), sorted(ids))
    texts = spark.createDataFrame(docs, DOCS)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = contamination.find_contamination(texts, benchmark).collect()
    assert {r.doc_id: (r.n_words, list(r.hits), list(r.item_ids)) for r in found} == expected
    twice = contamination.find_contamination(texts.union(texts.where("doc_id = 2").withColumn("text", F.lit("clean"))), benchmark)
    assert sorted((r.n_words, len(r.hits)) for r in twice.where("doc_id = 2").collect()) == [(1, 0), (27, 13)]
    clean = {r.doc_id for r in contamination.drop_contaminated(texts, benchmark).collect()}
    assert clean == {d for d, (_, hits, _) in expected.items() if not hits}
    assert contamination.find_contamination(texts, benchmark.limit(0)).where(F.size("hits") > 0).isEmpty()


def test_repeated_passages_stay_once(spark):
    passage = _sentences(50, 7)
    rows = _odd_rows() + [
        (1, _sentences(1, 4) + " " + passage + " " + _sentences(2, 4)),
        (2, " ".join(_prose(9, 5)) + " " + passage + " " + _sentences(3, 4)),
        (3, _sentences(4, 5)),
        (4, passage),
        (5, _sentences(6, 4) + "\n" + _sentences(7, 1) + "\n" + _sentences(6, 4)),
        (6, _sentences(8, 3) + " " + _sentences(50, 1)),
    ]
    docs = spark.createDataFrame(rows, DOCS).withColumn("others", F.lit(7)).withColumn("n_words", F.lit("x"))
    result = repeated_spans.remove_repeated_spans(docs)
    assert result.columns == ["doc_id", "text", "others", "n_words", "n_removed"]
    found = {r.doc_id: r for r in result.collect()}
    before = dict(rows)
    for untouched in (1, 3, 6, *dict(_odd_rows())):
        assert (found[untouched].text, found[untouched].n_removed) == (before[untouched], 0)
    assert found[2].text == " ".join(_prose(9, 5)) + " " + _sentences(3, 4)
    assert (found[4].text, found[4].n_removed) == ("", 56)
    assert found[5].text == _sentences(6, 4) + "\n" + _sentences(7, 1)
    assert repeated_spans.remove_repeated_spans(docs.limit(0)).count() == 0


def test_packing_round_trip(spark):
    from tokenizers import Tokenizer

    file = tokenizer_file()
    tokenizer = Tokenizer.from_str(file)
    rows = _odd_rows() + [(k, " ".join(_prose(k, 20 + 37 * k))) for k in range(60)]
    rows += [(200, "a  b\n\n c  d   'tis 12,5 \x1c\x1d x<|endoftext|>y "), (201, " ".join(_prose(7, 9000))), (3, "repeated id")]
    found = packing.pack_documents(spark.createDataFrame(rows, DOCS), file).collect()
    ids = [[*tokenizer.encode(text or "", add_special_tokens=False).ids, 0] for _, text in rows]
    expected = []
    for (doc_id, _), own in zip(rows, ids):
        first = len(own) % packing.SEQUENCE_TOKENS or packing.SEQUENCE_TOKENS
        edges = [0, *range(first, len(own) + 1, packing.SEQUENCE_TOKENS)]
        expected += [(doc_id, k, a, b - a, zlib.crc32(np.array(own[a:b], "<u4").tobytes())) for k, (a, b) in enumerate(zip(edges, edges[1:]))]
    assert sorted((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in found) == sorted(expected)
    sequences: dict[int, list[tuple[int, int]]] = {}
    for r in found:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        parts.sort()
        assert [offset for offset, _ in parts] == [sum(n for _, n in parts[:k]) for k in range(len(parts))]
        assert sum(n for _, n in parts) <= packing.SEQUENCE_TOKENS
    assert len(sequences) <= -(-sum(map(len, ids)) // packing.SEQUENCE_TOKENS) + 1
    assert packing.pack_documents(spark.createDataFrame([], DOCS), file).count() == 0


def test_two_pieces_replace_the_shortest():
    # Greedy filling takes 6 and 3; 2 + 2 fill the gap without the 3.
    assert packing.plan_sequences({6: 1, 3: 1, 2: 2}, 10) == [([6, 2, 2], 1), ([3], 1)]
    assert packing.plan_sequences({}, 10) == []


def test_long_white_space_is_tokenised_like_any_other():
    from tokenizers import Tokenizer

    source = tokenizer_file()
    tokenizer, encoder = Tokenizer.from_str(source), packing.TextEncoder(source)
    for space in (" ", "\n", "\t ", "\u2003"):
        for size in (999, 1000, 1001, 5000):
            for text in (space * size, f"a{space * size}b", f"{space * size}\nb", f"a{space * size}. {space * size} b"):
                assert encoder.encode(text) == tokenizer.encode(text, add_special_tokens=False).ids
    text = "a" + " " * 3_000_000 + "b" + "\n" * 3_000_000
    assert encoder.encode(text) == tokenizer.encode(text, add_special_tokens=False).ids


def test_licences_are_found_in_any_dress(spark):
    mit = LICENCE_TEXTS["MIT"][0]
    rows = _odd_rows() + [
        (1, "MIT Licence\n\nCopyright (c) 2020 A. Person\n\n" + mit.upper().replace(",", " ,").replace("\n", "\r\n")),
        (2, "Some text.\n  *licensed under the APACHE licence (version 2.0)*\nMore text. Released under the MIT License"),
        (3, mit[:-40]),
    ]
    found = {r.doc_id: (r.licence, r.notices) for r in licences.scan_licences(spark.createDataFrame(rows, DOCS)).collect()}
    assert found.pop(1) == ("MIT", [])
    assert found.pop(2) == (None, ["Apache-2.0"])
    assert set(map(str, found.values())) == {"(None, [])"} and len(found) == len(rows) - 2


def test_copyright_notices_in_any_place(spark):
    # The holders are made up.
    mit, bsd = (re.sub(r"(?m)^.*opyright \(c\).*$", "", LICENCE_TEXTS[name][0]).strip() for name in ("MIT", "BSD-2-Clause"))
    notices = ["Copyright (c) 2020 Jane Person", "Copyright Jane Person", "© Jane Person, 2020. All rights reserved.", "Copyright 2020-2021 by Jane and others, All Rights Reserved."]
    grant = mit[mit.index("Permission is hereby") :]
    rows = [(k, f"{notice}{between}{grant}") for k, (notice, between) in enumerate(product(notices, ["\n", " ", "\n\n"]))]
    rows += [(100 + k, " ".join(f"MIT License {notice} {grant}".split())) for k, notice in enumerate(notices[:2])]
    rows += [(200, f"Copyright Jane Person {bsd[bsd.index('Redistribution and') :]}"), (300, f"Copyright holders are kind. {grant}"), (301, f"{grant} Copyright is a right.")]
    found = {r.doc_id: r.licence for r in licences.scan_licences(spark.createDataFrame(rows, DOCS)).collect()}
    assert {doc_id: "MIT" if doc_id < 200 else "BSD-2-Clause" if doc_id == 200 else None for doc_id in found} == found


def test_full_texts_of_long_licences_are_found(spark):
    folder = Path(licences.__file__).parent / "licence_files"
    rows, names = [], []
    for file in sorted(folder.glob("*.txt")):
        text = file.read_text()
        # As a file, and as a web page with every paragraph on one line.
        for dress in (text, re.sub(r"(?<=\S)\n[ \t]*(?=\S)", " ", text) if file.stem in ("Apache-2.0", "MPL-2.0", "CC0-1.0") else text.upper()):
            rows.append((len(rows), dress))
            names.append(file.stem)
    apache = (folder / "Apache-2.0.txt").read_text()
    rows.append((len(rows), apache.split("   APPENDIX:")[0]))
    rows.append((len(rows), apache.replace("[yyyy] [name of copyright owner]", "2020 A. Person")))
    bsd = next(text for text in LICENCE_TEXTS["BSD-3-Clause"] if text.startswith("BSD 3"))
    rows.append((len(rows), bsd.replace("License\n", "License\n\nCopyright (c) 2020, A. Person\nAll rights reserved.\n\n").replace("COPYRIGHT HOLDER OR", "COPYRIGHT\nOWNER OR")))
    names += ["Apache-2.0", "Apache-2.0", "BSD-3-Clause"]
    found = {r.doc_id: r.licence for r in licences.scan_licences(spark.createDataFrame(rows, DOCS)).collect()}
    assert [found[k] for k in range(len(rows))] == names


def test_rows_with_ids_by_bitmap_and_by_join(spark, monkeypatch):
    ids = [0, 7, 8, 32767, 32768, 32769, 10**15, -1, -40000]
    rows = spark.createDataFrame([(i, "x") for n in ids for i in (n, n + 1)] + [(None, "x")], "doc_id long, _bits string")
    wanted = spark.createDataFrame([(n,) for n in [*ids, 7, None]], "id long")
    expected = sorted(r.doc_id for r in rows.collect() if r.doc_id in ids)
    for limit in (100, 0):
        monkeypatch.setattr("hourfold.llm.idsets.BROADCAST_BITMAPS", limit)
        found = rows_with_ids(rows, "doc_id", wanted)
        assert found.columns == rows.columns
        assert sorted(r.doc_id for r in found.collect()) == expected
