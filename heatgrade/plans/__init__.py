"""Batch jobs. Each takes a SparkSession and the directory containing the source tables."""
