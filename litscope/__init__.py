"""Search, load and report on bibliographic records with Apache Spark."""

__version__ = "0.2.0"
