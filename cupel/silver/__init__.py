"""Silver layer: deduplicated, standardized and repaired versions of the raw tables."""
