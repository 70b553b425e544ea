"""Route-delay analytics over traffic-incident history, on Apache Spark."""

__version__ = "0.1.0"
