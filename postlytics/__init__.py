"""Analytics for streams and archives of short posts, built on PySpark."""

__version__ = "0.1.0"
