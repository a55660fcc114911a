"""Aggregates and rates shared by the funnel reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    call_function,
    coalesce,
    count,
    count_if,
    lit,
    try_divide,
    try_sum,
    when,
)

from hirefunnel.functions.text import as_column
from hirefunnel.vocabulary import POSITIVE_STATUSES, SUBMITTED_STATUSES, UNKNOWN


def status_or_unknown(status: Column | str) -> Column:
    return coalesce(status, lit(UNKNOWN))


def is_actioned(status: Column | str) -> Column:
    """Check whether a decision was made, i.e. the status is neither null nor 'unknown'."""
    status = as_column(status)
    return status.isNotNull() & (status != UNKNOWN)


def count_status(status: Column | str, *statuses: str) -> Column:
    """Count the rows whose status exactly matches one of ``statuses``."""
    return count_if(as_column(status).isin(*statuses))


def percent(part: Column | str, whole: Column | str) -> Column:
    """Compute a percentage rounded half up to one decimal place, or 0.0 if ``whole`` is 0.

    Rounding uses integer arithmetic so that floating-point error cannot affect ties.
    """
    part, whole = as_column(part), as_column(whole)
    tenths = call_function("div", part * 2000 + whole, whole * 2)
    return when(whole > 0, tenths / 10).otherwise(0.0)


def response_counts(status: Column | str) -> list[Column]:
    """Return the ``submitted`` and ``positive`` aggregates, the response rate's denominator and numerator."""
    return [
        count_status(status, *SUBMITTED_STATUSES).alias("submitted"),
        count_status(status, *POSITIVE_STATUSES).alias("positive"),
    ]


def response_rate() -> Column:
    """Compute ``response_rate_pct`` from the columns produced by :func:`response_counts`."""
    return percent("positive", "submitted").alias("response_rate_pct")


def finite_or_null(number: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(number) < float("inf"), as_column(number))


def rounded_mean(number: Column | str, scale: int) -> Column:
    """Compute the mean of the finite values, rounded half up to ``scale`` decimal places.

    Values are summed as decimals, so the result does not depend on partitioning. Only magnitudes
    that would overflow a decimal fall back to floating point.
    """
    value = finite_or_null(number)
    decimal_mean = try_divide(try_sum(value.try_cast("decimal(38,17)")), count(value))
    fits_decimal = F.sum(F.abs(value)) < 1e20
    return when(fits_decimal, F.round(decimal_mean, scale).cast("double")).otherwise(
        F.round(avg(value), scale)
    )
