"""Reference SQL (DuckDB) of the catalog queries."""

KEY_CATALOG_SQL = """
WITH hosts AS (SELECT network, service, CAST(count(*) AS BIGINT) AS hosts FROM host_map GROUP BY ALL),
ep AS (SELECT DISTINCT network, service, url, label, ordinal FROM endpoints)
SELECT h.network, h.service, h.hosts, ep.url, ep.label, ep.ordinal
FROM hosts h LEFT JOIN ep USING (network, service)"""
