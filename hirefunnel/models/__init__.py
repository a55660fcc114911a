"""Spark ML models. They use feature hashing, so no vocabulary has to fit in memory."""
