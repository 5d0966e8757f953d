"""Emergency-department capacity analytics on Spark, using a star schema of weekly report data."""

__version__ = "0.1.0"
