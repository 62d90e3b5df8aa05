"""Rule-based filtering, change data capture and running counts for batch and streaming data on Spark."""

__version__ = "0.1.0"
