"""DataFrame operators: dimensions, resolution, enrichment, records, delivery, health."""
