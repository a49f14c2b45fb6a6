"""Train and evaluate image classifiers on Spark, from folders, tables and message streams."""

__version__ = "0.1.0"
