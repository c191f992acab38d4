"""Order analytics on Apache Spark: from a raw message feed to deduplicated revenue."""

__version__ = "0.1.0"
