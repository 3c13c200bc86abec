"""Incremental loads that apply new CRM deliveries to stored tables without a full reload."""
