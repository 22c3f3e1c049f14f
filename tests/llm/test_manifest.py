"""The Merkle manifest against trees built by hand."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import functions as F

from hourfold.llm.manifest import verify_documents
from hourfold.llm.ranking import numbered

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, digest string, tree long"


def _h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def _leaf(doc_id, text, lang, source, n_chars):
    values = [doc_id, source, lang, n_chars, text]
    return _h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def _tree(nodes):
    """The root over ``nodes``, and for each of them the others met on the way up."""
    ways = [[] for _ in nodes]
    places = list(range(len(nodes)))
    while len(nodes) > 1:
        for k, place in enumerate(places):
            other = place ^ 1
            if other < len(nodes):
                ways[k].append(nodes[other])
            places[k] = place // 2
        nodes = [_h(*nodes[k : k + 2]) for k in range(0, len(nodes), 2)]
    return nodes[0], ways


def _expected(rows):
    trees = {}
    for row in rows:
        trees.setdefault(row[2], []).append((row[0], _leaf(*row[:5])))
    langs = sorted(trees, key=lambda lang: (lang is not None, (lang or "").encode()))
    grown = {lang: _tree([leaf for _, leaf in sorted(trees[lang])]) for lang in langs}
    root, upper = _tree([grown[lang][0] for lang in langs])
    return {
        (doc_id, leaf, grown[lang][0], root, _h(*way, *above))
        for lang, above in zip(langs, upper)
        for (doc_id, leaf), way in zip(sorted(trees[lang]), grown[lang][1])
    }


def test_proofs_equal_trees_built_by_hand(spark):
    # One language needs two layers of records; others have one, two and five documents, one has no name.
    sizes = {"en": 700, None: 1, "é": 2, "de": 5, "": 3}
    rows = []
    for lang, size in sizes.items():
        for _ in range(size):
            k = len(rows) * 7919 % 10007
            rows.append((k, None if k % 11 == 0 else f"tëxt {k}", lang, None if k % 5 == 0 else "web", None if k % 3 == 0 else k, "x", 1))
    docs = spark.createDataFrame(rows, SCHEMA)
    odd_ids = F.col("doc_id") % 2 == 1
    found = verify_documents(docs, {"n_chars": F.when(odd_ids, F.col("n_chars") + 1).otherwise(F.col("n_chars"))}).collect()
    assert len(found) == len(rows)
    assert {tuple(r)[:5] for r in found} == _expected(rows)
    chars = {row[0]: row[4] for row in rows}
    for row in found:
        changed = row.doc_id % 2 == 1 and chars[row.doc_id] is not None
        assert row.verified == (not changed) == (row.folded_root == row.root)


def test_repeated_rows_single_documents_and_empty_tables(spark):
    rows = [(1, "same", "en", "web", 4, "x", 1)] * 5 + [(2, "other", "en", "web", 5, "x", 1)]
    found = verify_documents(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == 6 and all(r.verified for r in found)
    assert {tuple(r)[:5] for r in found} == _expected(rows)
    alone = verify_documents(spark.createDataFrame(rows[-1:], SCHEMA)).first()
    assert alone.leaf == alone.subroot == alone.root == alone.folded_root and alone.proof_sha256 == _h()
    assert verify_documents(spark.createDataFrame([], SCHEMA)).count() == 0


def test_rows_are_numbered_within_groups(spark):
    rows = [(k % 3 or None, k * 37 % 101) for k in range(101)]
    found = numbered(spark.createDataFrame(rows, "g long, v long"), ["g"], [F.col("v").desc()]).collect()
    for group in (None, 1, 2):
        own = sorted((r for r in found if r.g == group), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == list(range(len(own)))
        assert [r.v for r in own] == sorted((v for g, v in rows if g == group), reverse=True)
