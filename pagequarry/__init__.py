"""Layout analytics, OCR, embedding, search and search evaluation for document pages, on Apache Spark."""

__version__ = "0.1.0"
