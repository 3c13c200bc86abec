"""Data quality: standard checks, integrity checks, cleansing audits and data profiling."""
