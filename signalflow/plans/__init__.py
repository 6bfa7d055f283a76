"""Physical plan helpers: lineage truncation, size-aware joins and skew handling."""
