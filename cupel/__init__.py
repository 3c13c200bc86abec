"""Cupel loads CRM and ERP extracts into a validated bronze, silver and gold warehouse on Spark."""

__version__ = "0.1.0"
