"""Network flows: normalisation, enrichment, traffic dashboards and host analysis."""
