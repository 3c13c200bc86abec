"""Gold layer: a star schema that integrates CRM and ERP data."""
