"""Numeric helpers shared by the reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, try_divide


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is zero or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def percentage(part: Column, total: Column | str) -> Column:
    """Return ``part`` as a percentage of ``total``, or 0 if the total is zero or either input is null."""
    return safe_divide(part * 100.0, total)


def is_finite(value: Column) -> Column:
    """Return false for infinities and for NaN, which Spark orders above infinity."""
    return F.abs(value) < float("inf")
