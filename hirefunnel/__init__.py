"""Job-application funnel analytics on Spark, from manually maintained files to privacy-safe reports."""

__version__ = "0.1.0"
