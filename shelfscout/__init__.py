"""Marketplace product research on Spark: collect listings, score them, report and alert."""

__version__ = "0.1.0"
