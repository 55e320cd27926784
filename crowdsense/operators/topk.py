"""The first or last rows by distinct keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_rows(df: DataFrame, keys: list[str], n: int, descending: bool = False) -> DataFrame:
    """All rows with the ``n`` best distinct key tuples, ascending unless
    ``descending``; rows with a null key are skipped.

    Copies share a rank, so they don't crowd out other keys. Spark applies the
    limit on the rank in every task before anything is moved.
    """
    order = [F.col(k).desc() if descending else F.col(k).asc() for k in keys]
    ranked = df.dropna(subset=keys).withColumn("_rank", F.dense_rank().over(Window.orderBy(*order)))
    return ranked.where(F.col("_rank") <= n).drop("_rank")
