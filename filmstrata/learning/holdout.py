"""Train/holdout split shared by all rating models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import second


def split_ratings(ratings_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return a deterministic 80/20 (train, holdout) split based on the seconds field of ``rated_at``."""
    is_holdout = second("rated_at") % 5 == 0
    return ratings_df.filter(~is_holdout), ratings_df.filter(is_holdout)
