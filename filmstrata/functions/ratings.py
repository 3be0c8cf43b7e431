"""Exact rating aggregates that can be rolled up to a coarser grain."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, try_divide

RATING_SUM_TYPE = "decimal(20,1)"


def sum_ratings(rating: Column) -> Column:
    """Return the exact sum of ratings.

    A plain sum of ``decimal(2,1)`` overflows after about 20 billion ratings. Precision 8 is the
    highest at which Spark still sums 64-bit integers instead of BigDecimals.
    """
    return F.sum(rating.cast("decimal(8,1)")).cast(RATING_SUM_TYPE)


def rating_totals() -> list[Column]:
    """Aggregate individual ratings into ``rating_count`` and ``rating_sum``."""
    return [
        count("*").alias("rating_count"),
        sum_ratings(col("rating")).alias("rating_sum"),
    ]


def combined_totals() -> list[Column]:
    """Roll up pre-aggregated ``rating_count`` and ``rating_sum``, defaulting to 0 for empty input."""
    return [
        coalesce(F.sum("rating_count"), lit(0)).alias("rating_count"),
        coalesce(F.sum("rating_sum"), lit(0)).cast(RATING_SUM_TYPE).alias("rating_sum"),
    ]


def mean_of(rating_sum: Column, rating_count: Column) -> Column:
    """Return the double nearest the exact mean, or null with no ratings. Operands are scaled to integers first."""
    return try_divide((rating_sum * 10).cast("double"), rating_count * 10)


def mean_rating() -> Column:
    """Compute ``mean_rating`` from a row's ``rating_sum`` and ``rating_count``."""
    return mean_of(col("rating_sum"), col("rating_count")).alias("mean_rating")
