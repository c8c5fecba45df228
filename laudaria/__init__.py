"""Turn free-text mammography reports into typed, validated and queryable tables with Spark."""

__version__ = "0.1.0"
