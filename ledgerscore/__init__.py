"""Payment analytics and customer risk scoring on Apache Spark."""

__version__ = "0.1.0"
