"""A Merkle manifest of a dataset, and each document's proof that it belongs to it.

Every document is a leaf: the SHA-256 of its columns.  The leaves of a
language, in the order of their ids, form a binary tree, and the roots of
all languages another one, whose root stands for the whole dataset.

The manifest is content-addressed: a record gives the children of a node
by the node's digest, so equal subtrees share their records.  Records of
``LEVELS`` levels are stored together under the digest on top of them.  A
proof is found from the root down.  The binary digits of a leaf's rank say
which child to enter at each node, and the children left aside are
collected; put in reverse, they lead from the leaf back to the root.
Requests travel together as long as they share their way.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourfold.llm.ranking import numbered
from hourfold.llm.tables import stored
from hourfold.session import bounded_broadcast

LEVELS = 8
LEAF_COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]

# What stands left and right of the way at each level, from the leaf up; both are empty beside a lone node.
PATH = "array<struct<before string, after string>>"


@dataclass(frozen=True)
class Forest:
    """Records of trees: ``layers`` of ``LEVELS`` levels each, lowest first, and one row per tree in ``roots``."""

    layers: list[DataFrame]
    roots: DataFrame


def leaf_digest(columns: list[Column]) -> Column:
    """SHA-256 of the columns, each with its length before it, so that no two rows read alike."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _height(size: Column) -> Column:
    """Levels above ``size`` leaves: the binary digits of ``size - 1``."""
    return F.when(size > 1, F.length(F.bin(size - 1))).otherwise(0).cast("int")


def _records(nodes: list[str], levels: int) -> tuple[str, list[tuple[str, list[str]]]]:
    """The digest ``levels`` above ``nodes``, and every digest on the way with its children."""
    found = []
    for _ in range(levels):
        pairs = [nodes[k : k + 2] for k in range(0, len(nodes), 2)]
        nodes = [sha256("".join(pair).encode()).hexdigest() for pair in pairs]
        found += zip(nodes, pairs)
    return nodes[0], found


def _record_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    children = pa.struct([("digest", pa.string()), ("children", pa.list_(pa.string()))])
    for batch in batches:
        for start in range(0, batch.num_rows, 500):
            part = batch.slice(start, 500)
            heights = part.column("height").to_pylist()
            found = [_records(n, min(h, LEVELS)) for n, h in zip(part.column("nodes").to_pylist(), heights)]
            records = [[{"digest": d, "children": c} for d, c in own] for _, own in found]
            yield pa.RecordBatch.from_arrays(
                [
                    *(part.column(name) for name in ("tree", "rank", "height")),
                    pa.array([root for root, _ in found], pa.string()),
                    pa.array(records, pa.list_(children)),
                ],
                ["tree", "rank", "height", "digest", "records"],
            )


def grow(nodes: DataFrame, height: int) -> Forest:
    """Build trees over ``nodes`` (``tree``, ``rank``, ``height`` of the tree, ``digest``), at most ``height`` high."""
    layers = []
    schema = "tree long, rank long, height int, digest string, records array<struct<digest string, children array<string>>>"
    roots = None
    for _ in range(0, max(height, 1), LEVELS):
        below = F.sort_array(F.collect_list(F.struct("rank", "digest")))["digest"]
        gathered = nodes.groupBy("tree", "height", F.shiftright("rank", LEVELS).alias("up")).agg(below.alias("nodes"))
        layer = stored(gathered.withColumnRenamed("up", "rank").mapInArrow(_record_batches, schema), "records")
        done = layer.where(F.col("height") <= LEVELS).select("tree", "digest", F.lit(len(layers)).alias("layer"), F.col("height").alias("levels"))
        roots = done if roots is None else roots.union(done)
        layers.append(layer.select("digest", F.least("height", F.lit(LEVELS)).alias("levels"), "records"))
        nodes = layer.where(F.col("height") > LEVELS).select("tree", "rank", (F.col("height") - LEVELS).alias("height"), "digest")
    return Forest(layers, roots)


def _descend(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Follow each row's wanted digits down from its digest."""
    wanted = batch.column("wanted")
    sizes = np.diff(wanted.offsets.to_numpy())
    asked = wanted.flatten()
    digits = asked.field("digit").to_pylist()
    digests, befores, afters, ends = [], [], [], [0]
    place = 0
    columns = [batch.column(name).to_pylist() for name in ("digest", "levels", "records", "path")]
    for (top, levels, records, path), size in zip(zip(*columns), sizes.tolist()):
        children = {record["digest"]: record["children"] for record in records}
        above = [step["before"] for step in path], [step["after"] for step in path]
        for digit in digits[place : place + size]:
            digest, left, right = top, [], []
            for level in range(levels - 1, -1, -1):
                run = children[digest]
                side = digit >> level & 1
                left.append("".join(run[:side]))
                right.append("".join(run[side + 1 :]))
                digest = run[side]
            digests.append(digest)
            befores += left[::-1] + above[0]
            afters += right[::-1] + above[1]
            ends.append(len(befores))
        place += size
    steps = pa.StructArray.from_arrays([pa.array(befores, pa.string()), pa.array(afters, pa.string())], ["before", "after"])
    rank = (np.repeat(batch.column("rank").to_numpy(), sizes) << LEVELS) + np.array(digits, np.int64)
    tree = np.repeat(batch.column("tree").to_numpy(), sizes)
    return pa.RecordBatch.from_arrays(
        [pa.array(tree), pa.array(rank), pa.array(digests, pa.string()), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), steps), asked.field("member")],
        ["tree", "rank", "digest", "path", "member"],
    )


def _descent_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, 50):
            yield _descend(batch.slice(start, 50))


def find_paths(forest: Forest, requests: DataFrame, paths: DataFrame | None = None) -> DataFrame:
    """Descend to every requested leaf (``tree``, ``rank`` and any ``member`` that comes along).

    Returns ``tree``, ``rank``, ``digest``, ``path`` and ``member``.
    ``paths`` (``tree``, ``path``) continue the way above the trees' roots.
    Each leaf is to be requested a bounded number of times.
    """
    nothing = F.from_json(F.lit("[]"), PATH)
    wanted = []
    for _ in forest.layers:
        asked = F.collect_list(F.struct((F.col("rank") % (1 << LEVELS)).cast("int").alias("digit"), "member"))
        requests = requests.groupBy("tree", F.shiftright("rank", LEVELS).alias("up")).agg(asked.alias("wanted")).withColumnRenamed("up", "rank")
        wanted.append(requests)
        requests = requests.select("tree", "rank", F.lit(None).cast("int").alias("member"))
    starts = forest.roots.select("tree", F.lit(0).cast("long").alias("rank"), "digest", "levels", "layer")
    starts = starts.withColumn("path", nothing) if paths is None else starts.join(paths, "tree")
    reached = None
    for layer in range(len(forest.layers) - 1, -1, -1):
        columns = ["tree", "rank", "digest", "levels", "path"]
        at = starts.where(F.col("layer") == layer).select(*columns)
        if reached is not None:
            at = at.union(reached.withColumn("levels", F.lit(LEVELS)).select(*columns))
        # Equal subtrees have equal records, of which one is enough.
        records = forest.layers[layer].dropDuplicates(["digest", "levels"])
        met = at.join(wanted[layer], ["tree", "rank"]).join(records, ["digest", "levels"])
        member = wanted[layer].schema["wanted"].dataType.elementType["member"]
        schema = T.StructType.fromDDL(f"tree long, rank long, digest string, path {PATH}").add(member)
        reached = met.select(*columns, "wanted", "records").mapInArrow(_descent_batches, schema)
    return reached


def fold(leaf: Column, path: Column) -> Column:
    """The root that ``leaf`` and the ``path`` beside it lead to."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def prove_documents(docs: DataFrame, received: dict[str, Column] | None = None) -> DataFrame:
    """Every document's proof, and whether a received copy of it passes.

    ``received`` gives the columns in which the copy differs, as expressions
    on ``docs``; without it the documents themselves are tested.  Returns
    ``doc_id``, ``leaf``, ``subroot`` (of its language), ``root`` (of all),
    ``path`` and ``folded_root``, to which the copy leads.

    A null in any column is told from an empty text.  Documents without a
    language form a tree of their own, and repeated rows are leaves of their
    own.  Other columns are ignored; an empty table gives an empty result.
    """
    copy = [(received or {}).get(name, F.col(name)) for name in LEAF_COLUMNS]
    hashed = docs.select("doc_id", "lang", leaf_digest([F.col(c) for c in LEAF_COLUMNS]).alias("leaf"), leaf_digest(copy).alias("received"))
    ranked = numbered(stored(hashed, "leaves"), ["lang"], [F.col("doc_id"), F.col("leaf")])
    sizes = stored(ranked.groupBy("lang").agg(F.count("*").alias("size")), "languages")
    trees = stored(numbered(sizes, [], [F.col("lang")], "tree").select(F.col("lang").alias("of"), "tree", _height(F.col("size")).alias("height")), "trees")
    highest, number = trees.agg(F.max("height"), F.count("*")).first()
    leaves = ranked.join(bounded_broadcast(trees), ranked["lang"].eqNullSafe(F.col("of")))
    leaves = stored(leaves.select("tree", "rank", "height", "doc_id", "leaf", "received"), "ranked-leaves")
    languages = grow(leaves.select("tree", "rank", "height", F.col("leaf").alias("digest")), highest or 0)

    top_height = max(number - 1, 0).bit_length()
    subroots = languages.roots.select(F.lit(0).cast("long").alias("one"), F.col("tree").alias("rank"), F.lit(top_height).alias("height"), "digest")
    top = grow(subroots.withColumnRenamed("one", "tree"), top_height)
    asked = subroots.select(F.col("one").alias("tree"), "rank", F.lit(None).cast("int").alias("member"))
    ways = find_paths(top, asked).select(F.col("rank").alias("tree"), "path", F.col("digest").alias("subroot"))
    ways = stored(ways, "subroots")
    root = top.roots.select("digest").first()

    requests = leaves.select("tree", "rank", F.struct("doc_id", "leaf", "received").alias("member"))
    proofs = find_paths(languages, requests, ways.select("tree", "path"))
    return proofs.join(bounded_broadcast(ways.select("tree", "subroot")), "tree").select(
        "member.doc_id", "member.leaf", "subroot", F.lit(root["digest"] if root else None).cast("string").alias("root"), "path", fold(F.col("member.received"), F.col("path")).alias("folded_root")
    )


def verify_documents(docs: DataFrame, received: dict[str, Column] | None = None) -> DataFrame:
    """Digest of every document's proof, and whether its copy is ``verified``; see :func:`prove_documents`."""
    siblings = F.transform("path", lambda step: F.concat(step["before"], step["after"]))
    return prove_documents(docs, received).select(
        "doc_id", "leaf", "subroot", "root",
        F.sha2(F.array_join(siblings, ""), 256).alias("proof_sha256"),
        "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
