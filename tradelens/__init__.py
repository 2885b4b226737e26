"""Trade-transaction cleaning and analytics as Spark DataFrame jobs."""

__version__ = "0.1.0"
