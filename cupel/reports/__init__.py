"""Business reports, each computed from the fact table and, where needed, a dimension table."""
