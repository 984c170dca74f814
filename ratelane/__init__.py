"""Profile, repair, model and price truck loads with Apache Spark."""

__version__ = "0.1.0"
