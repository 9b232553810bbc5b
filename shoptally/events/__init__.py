"""Web events: validation, enrichment, and exact and approximate rollups."""
