"""Predefined queries: each takes a SparkSession and a raw feed directory and returns a DataFrame."""
