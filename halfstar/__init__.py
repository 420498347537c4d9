"""Load, profile, model and score star ratings with Apache Spark."""
