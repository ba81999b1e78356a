"""Log analytics, word pairs, sparse matrix algebra and clustering on PySpark."""

__version__ = "0.1.0"
