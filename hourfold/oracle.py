"""Reference SQL of the queries, for checking them with another engine.

Each ``*_sql`` module beside an operator module holds constants named
``<QUERY>_SQL``: DuckDB SQL over the store's tables, registered as views
under their own names, stating what one query returns.  ``{as_of}`` and
``{cutoff}`` stand for the store's query time and last compaction cutoff.
"""

from __future__ import annotations

import importlib

_MODULES = [
    "hourfold.operators.ingest_sql",
    "hourfold.operators.rollup_sql",
    "hourfold.operators.stats_sql",
    "hourfold.operators.chart_sql",
    "hourfold.operators.tiers_sql",
    "hourfold.operators.catalog_sql",
    "hourfold.operators.health_sql",
    "hourfold.operators.logs_sql",
    "hourfold.plans.jobs_sql",
    "hourfold.plans.reports_sql",
]


def reference_sql() -> dict[str, str]:
    """Query name to its reference SQL, with ``{as_of}``/``{cutoff}`` unfilled."""
    found: dict[str, str] = {}
    for module_name in _MODULES:
        module = importlib.import_module(module_name)
        for attribute, value in vars(module).items():
            if attribute.endswith("_SQL") and isinstance(value, str):
                found[attribute[: -len("_SQL")].lower()] = value
    return found


def fill(sql: str, as_of: int | None = None, cutoff: int | None = None) -> str:
    """Replace ``{as_of}`` and ``{cutoff}`` (default: the store's moment)."""
    from hourfold.plans.jobs import STORE_AS_OF, STORE_CUTOFF

    as_of = STORE_AS_OF if as_of is None else as_of
    cutoff = STORE_CUTOFF if cutoff is None else cutoff
    return sql.replace("{as_of}", str(as_of)).replace("{cutoff}", str(cutoff))


def oracle_queries(as_of: int | None = None, cutoff: int | None = None) -> dict[str, str]:
    """Reference SQL of every query that has one, parameters filled in."""
    return {name: fill(sql, as_of, cutoff) for name, sql in reference_sql().items()}
