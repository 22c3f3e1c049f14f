"""Packing of tokenised documents into sequences of fixed length.

How to fill sequences depends only on how many pieces there are of each
length, so the plan is made from that small table and then applied to all
pieces in parallel.

The plan is best-two-fit: fill a sequence greedily with the longest piece
that still fits, then take out its shortest piece if two others together
fill the gap better.
"""

from __future__ import annotations

import json
import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourfold.llm.tables import stored

SEQUENCE_TOKENS = 2048
END_ID = 0
ROWS_PER_BUCKET = 200_000

# How a text is split before its parts are merged into tokens.  Where no two
# white-space characters meet, the look-ahead changes nothing, and without
# it splitting takes half the time.
_PARTS = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|"
_SPACES = re.compile(r"\s\s")
# White space too long for the look-ahead, which takes a step back for every character.
_LONG_SPACES = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{1000,}")


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary.

    Printable bytes stand for themselves, the others for the letters from
    U+0100 on.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


class TextEncoder:
    """Token ids of texts by a byte-level BPE tokenizer file."""

    def __init__(self, tokenizer_json: str) -> None:
        import tiktoken

        file = json.loads(tokenizer_json)
        letters = byte_letters()
        special = {token["content"]: token["id"] for token in file["added_tokens"]}
        vocabulary = {token: n for token, n in file["model"]["vocab"].items() if token not in special}
        ranks = {bytes(letters[c] for c in token): n for token, n in vocabulary.items()}
        self.general = tiktoken.Encoding("general", pat_str=_PARTS + r"\s+(?!\S)|\s+", mergeable_ranks=ranks, special_tokens=special)
        self.simple = tiktoken.Encoding("simple", pat_str=_PARTS + r"\s", mergeable_ranks=ranks, special_tokens={})
        self.spaces = tiktoken.Encoding("spaces", pat_str=r"\s+", mergeable_ranks=ranks, special_tokens={})
        self.special = list(special)

    def encode(self, text: str) -> list[int]:
        ids: list[int] = []
        place = 0
        for found in _LONG_SPACES.finditer(text):
            # The last character before a word goes with the word.
            end = found.end() - (found.end() < len(text))
            ids += self._encode(text[place : found.start()])
            ids += self.spaces.encode_ordinary(text[found.start() : end])
            place = end
        return ids + self._encode(text[place:])

    def _encode(self, text: str) -> list[int]:
        if _SPACES.search(text) or any(token in text for token in self.special):
            return self.general.encode(text, allowed_special="all")
        return self.simple.encode_ordinary(text)


def tokenised_pieces(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """Cut every document's ids, with ``END_ID`` at the end, into pieces of at most ``SEQUENCE_TOKENS``.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids_crc32``.
    Only the first piece of a long document may be shorter than a sequence.
    """
    source = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(source.value)
        for batch in batches:
            for first in range(0, batch.num_rows, 1000):
                part = batch.slice(first, 1000)
                rows = []
                for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist()):
                    ids = np.array([*encoder.encode(text or ""), END_ID], "<u4").tobytes()
                    size = len(ids) // 4
                    cut = size % SEQUENCE_TOKENS or SEQUENCE_TOKENS
                    edges = [0, *range(cut, size + 1, SEQUENCE_TOKENS)]
                    for piece, (a, b) in enumerate(zip(edges, edges[1:])):
                        rows.append((doc_id, piece, a, b - a, zlib.crc32(ids[4 * a : 4 * b])))
                columns = list(zip(*rows)) or [()] * 5
                kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, kinds)], ["doc_id", "piece", "start", "length", "ids_crc32"]
                )

    return docs.select("doc_id", "text").mapInArrow(
        pieces, "doc_id long, piece int, start long, length long, ids_crc32 long"
    )


def plan_sequences(counts: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> list[tuple[list[int], int]]:
    """Fill sequences from ``counts`` pieces per length: (lengths in one sequence, number of such sequences).

    The same filling is right as long as none of its lengths runs out, so
    the plan has about as many entries as there are lengths.
    """
    left = np.zeros(capacity + 1, np.int64)
    for length, count in counts.items():
        left[length] = count
    plan = []
    while left.any():
        # fits[g]: the longest piece left that fits into a gap of g.
        fits = np.maximum.accumulate(np.where(left > 0, np.arange(capacity + 1), 0))
        used: Counter[int] = Counter()
        gap = capacity

        def longest(room: int) -> int:
            length = int(fits[room])
            while length and used[length] >= left[length]:
                length = int(fits[length - 1])
            return length

        while length := longest(gap):
            used[length] += 1
            gap -= length
        if gap:
            shortest = min(used)
            used[shortest] -= 1
            used[shortest] or used.pop(shortest)
            used.update(_best_two(left, used, fits, gap + shortest, shortest))
        times = min(int(left[length]) // count for length, count in used.items())
        for length, count in used.items():
            left[length] -= times * count
        plan.append((sorted(used.elements(), reverse=True), times))
    return plan


def _best_two(left: np.ndarray, used: Counter[int], fits: np.ndarray, gap: int, single: int) -> list[int]:
    """The two free pieces that fill ``gap`` best, if they beat the single one."""
    longer = np.flatnonzero(left[: gap + 1])
    partner = fits[gap - longer]
    best = [single]
    for k in np.argsort(-(longer + partner), kind="stable").tolist():
        a, b = int(longer[k]), int(partner[k])
        if a + b <= sum(best):
            break
        if b and left[a] > used[a] and left[b] > used[b] + (a == b):
            best = [a, b]
    return best


def pack(pieces: DataFrame) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces (``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``)."""
    counted = pieces.groupBy("length").count().collect()  # at most SEQUENCE_TOKENS rows
    plan = plan_sequences({row["length"]: row["count"] for row in counted})
    slots = []
    taken: Counter[int] = Counter()
    sequence = 0
    for lengths, times in plan:
        offset = 0
        for length in lengths:
            slots.append((length, taken[length], sequence, offset))
            taken[length] += times
            offset += length
        sequence += times
    # Slot: from this piece of its length on, sequences count up from the given one.
    table = pieces.sparkSession.sparkContext.broadcast(np.array(sorted(slots), np.int64).reshape(-1, 4))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        length, first, sequence, offset = table.value.T
        keys = length << 48 | first
        for batch in batches:
            rank = batch.column("rank").to_numpy()
            at = np.searchsorted(keys, batch.column("length").to_numpy() << 48 | rank, side="right") - 1
            kept = [batch.column(name) for name in names]
            yield pa.RecordBatch.from_arrays(
                [*kept, pa.array(sequence[at] + rank - first[at]), pa.array(offset[at])], [*names, "sequence_id", "offset"]
            )

    names = ["doc_id", "piece", "start", "length", "ids_crc32"]
    return _ranked(pieces, sum(row["count"] for row in counted)).mapInArrow(
        place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    )


def _ranked(pieces: DataFrame, total: int) -> DataFrame:
    """Number the pieces of each length from 0, in buckets, so that a frequent length is no single task's work."""
    buckets = 8 + total // ROWS_PER_BUCKET
    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    dealt = pieces.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(buckets)))
    sizes = dealt.groupBy("length", "bucket").agg(F.count("*").alias("size"))
    before = Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("length", "bucket", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before"))
    own = Window.partitionBy("length", "bucket").orderBy("doc_id", "piece", "start", "ids_crc32")
    return (
        dealt.withColumn("own", F.row_number().over(own) - 1)
        .join(sizes, ["length", "bucket"])
        .select(*columns, (F.col("before") + F.col("own")).alias("rank"))
    )


def pack_documents(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """Tokenise and pack all documents (``doc_id``, ``text``) into as few sequences as best-two-fit finds.

    Returns one row per piece: ``doc_id``, ``piece``, ``start``, ``length``,
    ``ids_crc32``, ``sequence_id`` and ``offset``.  A null or empty text is
    the end id alone.  Repeated rows are packed as often as they occur.
    Other columns are ignored; an empty table gives an empty result.
    """
    return pack(stored(tokenised_pieces(docs, tokenizer_json), "pieces"))
