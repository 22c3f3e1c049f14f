"""Near-duplicate documents by fast similarity sketches.

A document is the set of its distinct five-word shingles.  Two documents
are linked when their sets' Jaccard similarity is 0.75 or more, and a group
is everything reachable over links.

1. Each set gets a sketch of ``BINS`` coordinates.  In every round each
   shingle is hashed to a bin and a value, and a bin keeps its least value;
   rounds go on until no bin is empty, the last ones filling one given bin
   each, so every coordinate is always filled.
2. Documents with the same set are one class, whatever their number.
3. Bands of the sketch are hashed into buckets.  Every class of a bucket is
   compared on its full set with the bucket's smallest class only.
4. Classes that stay apart from others of the same smallest class are then
   compared with each other.  Jaccard distance obeys the triangle
   inequality, so only classes at a similar distance from that common class
   are, and only true links leave the join.

A pair at the threshold itself misses all buckets with a chance of about
five in a million.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourfold.llm.components import connected_components
from hourfold.llm.idsets import rows_with_ids
from hourfold.llm.tables import stored
from hourfold.llm.textbytes import lower_ascii, mix, slices, span_hashes, utf8, word_spans

SHINGLE_WORDS = 5
MIN_SIMILARITY = 75  # per cent
BINS = 128
BAND_ROWS = 4
PART_CLASSES = 250

SEPARATORS = np.zeros(256, bool)
SEPARATORS[[32, *range(9, 14)]] = True
_WORD_FACTORS = mix(np.arange(1, SHINGLE_WORDS + 1, dtype=np.uint64)) | np.uint64(1)
_ROUND_SEEDS = mix(np.arange(1, 2 * BINS + 1, dtype=np.uint64))
_EMPTY = np.uint64(2**64 - 1)


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's distinct shingles in ascending order, end to end, and where each text's begin."""
    data, bounds = utf8(texts)
    data = lower_ascii(data)
    starts, ends, firsts = word_spans(data, bounds, SEPARATORS)
    words = np.concatenate([span_hashes(data, starts, ends), np.zeros(SHINGLE_WORDS - 1, np.uint64)])
    counts = np.diff(firsts)
    place = np.arange(len(starts))
    last = np.repeat(firsts[1:], counts)
    shingles = np.zeros(len(starts), np.uint64)
    for k, factor in enumerate(_WORD_FACTORS):
        shingles += np.where(place + k < last, words[k : k + len(starts)] * factor, np.uint64(0))
    # A text of fewer words than a shingle has is one shingle as a whole.
    whole = (place + SHINGLE_WORDS <= last) | (place == np.repeat(firsts[:-1], counts))
    shingles = mix(shingles[whole])
    sizes = np.where(counts > 0, np.maximum(counts - SHINGLE_WORDS + 1, 1), 0)
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        shingles[a:b].sort()
    new = np.ones(len(shingles), bool)
    new[1:] = shingles[1:] != shingles[:-1]
    new[bounds[:-1][sizes > 0]] = True
    return shingles[new], np.concatenate([[0], np.cumsum(new)])[bounds]


def sketches(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One row of ``BINS`` filled coordinates per non-empty set; rows of empty sets mean nothing."""
    sizes = np.diff(bounds)
    found = np.full((len(sizes), BINS), _EMPTY)
    flat = found.reshape(-1)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    for step, seed in enumerate(_ROUND_SEEDS):
        if len(shingles) == 0:
            break
        hashed = mix(shingles + seed)
        if step < BINS:
            bin_of = ((hashed >> np.uint64(40)) * np.uint64(BINS)) >> np.uint64(24)
        else:
            bin_of = np.uint64(step - BINS)
        value = (np.uint64(step) << np.uint64(40)) | (hashed & np.uint64(2**40 - 1))
        np.minimum.at(flat, owner * BINS + bin_of.astype(np.int64), value)
        open_rows = (found == _EMPTY).any(axis=1)[owner]
        shingles, owner = shingles[open_rows], owner[open_rows]
    return found


def _signature_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    bands = BINS // BAND_ROWS
    factors = mix(np.arange(11, 11 + BAND_ROWS, dtype=np.uint64)) | np.uint64(1)
    for batch in batches:
        for part in slices(batch, "text"):
            shingles, bounds = shingle_sets(part.column("text"))
            sizes = np.diff(bounds)
            sums = [np.concatenate([[np.uint64(0)], np.cumsum(x, dtype=np.uint64)]) for x in (shingles, mix(shingles))]
            keys = [(x[bounds[1:]] - x[bounds[:-1]]).view(np.int64) for x in sums]
            rows = sketches(shingles, bounds).reshape(len(sizes), bands, BAND_ROWS)
            hashed = mix((rows * factors).sum(axis=2, dtype=np.uint64) + np.arange(bands, dtype=np.uint64))
            offsets = np.concatenate([[0], np.cumsum(np.where(sizes > 0, bands, 0))]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id"),
                    pa.array(sizes.astype(np.int64)),
                    pa.array(keys[0]),
                    pa.array(keys[1]),
                    pa.ListArray.from_arrays(offsets, pa.array(hashed[sizes > 0].reshape(-1).view(np.int64))),
                ],
                ["doc_id", "n_shingles", "set_key", "set_check", "bands"],
            )


def _set_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            shingles, bounds = shingle_sets(part.column("text"))
            sets = pa.ListArray.from_arrays(bounds.astype(np.int32), pa.array(shingles.view(np.int64)))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), sets], ["id", "shingles"])


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Group documents (``doc_id``, ``text``) that are linked, directly or through others.

    Returns one row per document: ``doc_id``, ``n_shingles``,
    ``component_id`` (the group's smallest doc_id) and ``kept`` (whether the
    document is that one).  Null, empty and blank texts have no shingles and
    stand alone.  Rows that repeat a doc_id are members of each group that
    one of them is in.  Other columns are ignored; an empty table gives an
    empty result.
    """
    texts = docs.select("doc_id", "text")
    signatures = stored(
        texts.mapInArrow(
            _signature_batches,
            "doc_id long, n_shingles long, set_key long, set_check long, bands array<long>",
        ),
        "signatures",
    )
    key = ["set_key", "set_check", "n_shingles"]
    classes = stored(
        signatures.where("n_shingles > 0").groupBy(*key).agg(F.min("doc_id").alias("id"), F.min("bands").alias("bands")),
        "classes",
    )
    rows = classes.select("id", F.explode("bands").alias("band"))
    shared = (
        rows.groupBy("band")
        .agg(F.min("id").alias("first"), F.max("id").alias("last"), F.ceil(F.count("*") / PART_CLASSES).alias("parts"))
        .where("first < last")
    )
    # A large bucket's pairs are dealt into parts, which different tasks compare.
    pairs = stored(
        rows.join(shared.select("band", "first", "parts"), "band")
        .where("id > first")
        .groupBy("first", "id")
        .agg(F.max(F.pmod(F.xxhash64("id"), F.col("parts"))).alias("part")),
        "pairs",
    )
    candidates = rows_with_ids(texts, "doc_id", pairs.select("id").union(pairs.select("first")))
    sets = stored(candidates.mapInArrow(_set_batches, "id long, shingles array<long>"), "sets").dropDuplicates(["id"])
    compared = stored(_compared(pairs, sets), "compared")
    links = compared.where("linked").select(F.col("first").alias("a"), F.col("id").alias("b"))
    groups = connected_components(links)
    more = stored(_links_between_groups(compared, groups, sets), "more-links")
    if not more.isEmpty():
        groups = connected_components(links.union(more))
    members = classes.join(groups, "id", "left").select(*key, F.coalesce("component", "id").alias("component"))
    return (
        signatures.drop("bands")
        .join(members, key, "left")
        .select(
            "doc_id",
            "n_shingles",
            F.coalesce("component", "doc_id").alias("component_id"),
            (F.coalesce("component", "doc_id") == F.col("doc_id")).alias("kept"),
        )
    )


def _similar(common: str, a: str, b: str) -> str:
    return f"100 * {common} >= {MIN_SIMILARITY} * ({a} + {b} - {common})"


def _compared(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Each pair with its exact Jaccard distance and whether that makes a link."""
    own = sets.select("id", F.col("shingles").alias("own"))
    firsts = pairs.select("first", "part").distinct().join(
        sets.select(F.col("id").alias("first"), F.col("shingles").alias("theirs")), "first"
    )
    sized = (
        pairs.join(own, "id")
        .join(firsts, ["first", "part"])
        .select("first", "id", F.size("own").alias("n"), F.size("theirs").alias("m"), F.size(F.array_intersect("own", "theirs")).alias("common"))
    )
    return sized.select(
        "first", "id", "n", (1 - F.col("common") / (F.col("n") + F.col("m") - F.col("common"))).alias("distance"),
        F.expr(_similar("common", "n", "m")).alias("linked"),
    )


def _links_between_groups(compared: DataFrame, groups: DataFrame, sets: DataFrame) -> DataFrame:
    """Links between classes that share a smallest class but not, so far, a group."""
    placed = compared.join(groups, "id", "left").select(
        "first", "id", "n", "distance", F.coalesce("component", "id").alias("component")
    )
    # A class that nothing else of its bucket could reach needs no comparison.
    mixed = (
        placed.groupBy("first")
        .agg(F.min("component").alias("low"), F.max("component").alias("high"), F.ceil(F.count("*") / PART_CLASSES).alias("parts"))
        .where("low < high")
        .select("first", "parts")
    )
    rows = placed.join(mixed, "first").join(sets, "id")
    # The classes of a large block are compared part by part, in as many tasks.
    a = rows.withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts"))).alias("a")
    b = rows.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).alias("b")
    reach = 1 - MIN_SIMILARITY / 100 + 1e-9
    common = "size(array_intersect(a.shingles, b.shingles))"
    return (
        a.join(
            b,
            (F.col("a.first") == F.col("b.first"))
            & (F.col("a.part") == F.col("b.part"))
            & (F.col("a.id") < F.col("b.id"))
            & (F.col("a.component") != F.col("b.component"))
            & (F.abs(F.col("a.distance") - F.col("b.distance")) <= reach)
            & F.expr(f"100 * least(a.n, b.n) >= {MIN_SIMILARITY} * greatest(a.n, b.n)")
            & F.expr(_similar(common, "a.n", "b.n")),
        )
        .select(F.col("a.id").alias("a"), F.col("b.id").alias("b"))
        .distinct()
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """Keep the document with the smallest doc_id of every group; all columns stay as they are.

    A row that repeats both doc_id and text stays once.  Documents without
    an id have no place in a group: each different text of theirs stays.
    """
    kept = stored(near_duplicate_groups(docs).where("kept").select(F.col("doc_id").alias("id")), "kept")
    repeated = stored(kept.groupBy("id").count().where("count > 1").select("id"), "repeated")
    others = docs.where("doc_id IS NULL")
    if not repeated.isEmpty():
        kept = kept.join(repeated, "id", "left_anti")
        others = others.unionByName(rows_with_ids(docs, "doc_id", repeated))
    return rows_with_ids(docs, "doc_id", kept).unionByName(others.dropDuplicates(["doc_id", "text"]))
