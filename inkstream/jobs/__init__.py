"""Batch jobs. Each takes DataFrames as input and writes its tables under an output directory."""
