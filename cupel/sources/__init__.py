"""Data sources and sinks: extracts, CSV feeds, the warehouse and scratch storage."""
