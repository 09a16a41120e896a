"""DataFrame operators: cohort selection, enrichment, quality rules, audits,
deduplication, run monitoring and request handling."""
