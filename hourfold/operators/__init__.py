"""DataFrame operators: import, rollups, period reports, charts, catalog and health."""
