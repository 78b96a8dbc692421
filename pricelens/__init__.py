"""Extract, clean and compare product prices from several shops with PySpark."""

__version__ = "0.1.0"
