"""Web server log parsing, enrichment, and request and error dashboards."""
