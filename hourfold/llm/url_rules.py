"""Allow and block rules for URLs by a sort-merge range join.

A host's labels in reverse order, ``com.example.www.``, put all subdomains
of ``example.com`` next to each other, so a rule covers one interval of the
sorted hosts.  URLs are sorted the same way and swept together with the
rules; a stack holds the rules whose interval is open, outer ones below the
ones nested in them.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rules are shipped to every task in blocks of this many.
RULES_PER_BLOCK = 500_000


class Rule(NamedTuple):
    """``verdict`` ("allow" or "block") for a host, its subdomains and all paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    @property
    def key(self) -> str:
        return host_key(self.host)


def host_key(host: str) -> str:
    """``www.example.com`` as ``com.example.www.``"""
    return "".join(f"{label}." for label in reversed(host.split("."))) if host else ""


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z in lower case, and path of a URL; both are empty without ``://``."""
    url = F.coalesce(url, F.lit(""))
    host = F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def sweep(rows: Iterator[tuple[str, str]], rules: list[Rule]) -> Iterator[Rule | None]:
    """The longest fitting rule of every (host key, path), which must come in order of their keys."""
    waiting = sorted(rules, key=lambda rule: (rule.key, rule.path))[::-1]
    open_rules: list[Rule] = []
    for key, path in rows:
        while waiting and waiting[-1].key <= key:
            rule = waiting.pop()
            while open_rules and not rule.key.startswith(open_rules[-1].key):
                open_rules.pop()
            open_rules.append(rule)
        while open_rules and not key.startswith(open_rules[-1].key):
            open_rules.pop()
        fitting = [rule for rule in open_rules if path.startswith(rule.path)]
        yield max(fitting, key=lambda rule: (len(rule.name), len(rule.host)), default=None)


def judge_urls(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """Judge the ``url`` of every page (``page_id``, ``url``).

    Returns ``page_id``, ``host``, ``path``, ``rule`` and ``verdict``.  The
    longest rule that fits wins; where none fits, ``rule`` is null and the
    page is allowed, as is a null or malformed URL, whose host and path are
    empty.  Other columns are ignored; an empty table gives an empty result.
    """
    host, path = url_parts(F.col("url"))
    labels = F.reverse(F.split(host.alias("host"), r"\."))
    key = F.when(host == "", "").otherwise(F.concat(F.array_join(labels, "."), F.lit(".")))
    judged = pages.select("page_id", host.alias("host"), path.alias("path"), key.alias("key"), F.lit(None).cast("string").alias("rule"), F.lit("allow").alias("verdict"))
    judged = judged.sortWithinPartitions("key")
    for start in range(0, len(rules), RULES_PER_BLOCK):
        judged = judged.mapInArrow(_sweeper(judged, rules[start : start + RULES_PER_BLOCK]), judged.schema)
    return judged.drop("key")


def _sweeper(judged: DataFrame, rules: list[Rule]):
    shipped = judged.sparkSession.sparkContext.broadcast([tuple(rule) for rule in rules])

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[pa.RecordBatch] = []

        def rows() -> Iterator[tuple[str, str]]:
            for batch in batches:
                kept.append(batch)
                yield from zip(batch.column("key").to_pylist(), batch.column("path").to_pylist())

        names, verdicts = [], []
        for rule in sweep(rows(), [Rule(*fields) for fields in shipped.value]):
            batch = kept[0]
            k = len(names)
            # An earlier block's rule stays where it is longer.
            before = batch.column("rule")[k].as_py()
            better = rule is not None and (before is None or len(rule.name) > len(before))
            names.append(rule.name if better else before)
            verdicts.append(rule.verdict if better else batch.column("verdict")[k].as_py())
            if len(names) == batch.num_rows:
                columns = [*(batch.column(c) for c in ("page_id", "host", "path", "key")), pa.array(names, pa.string()), pa.array(verdicts, pa.string())]
                yield pa.RecordBatch.from_arrays(columns, batch.schema.names)
                kept.pop(0)
                names, verdicts = [], []

    return judge
