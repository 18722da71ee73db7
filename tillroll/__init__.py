"""Point-of-sale analytics for a chain of fuel and convenience stores, on Apache Spark."""

__version__ = "0.1.0"
