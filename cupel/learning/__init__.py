"""Machine learning on warehouse data. Training and scoring run on Spark over the full dataset."""
