"""Model training, persistence, scoring and evaluation with Spark ML."""
