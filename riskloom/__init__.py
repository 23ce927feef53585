"""Point-in-time features, credit-risk models and drift monitoring on Apache Spark."""

__version__ = "0.1.0"
