"""Repeatable train/test split that does not depend on partitioning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SPAN = 4294967296  # 2**32, the range of the first 8 hex digits of a digest


def keyed_bucket(key: Column, seed: int = 42, word: int = 0) -> Column:
    """Eight hex digits of MD5('<seed>:<key>') as an unsigned number in [0, 2**32): the first eight, or those of a
    later `word` for a draw that is independent of the first."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 8 * word + 1, 8), 16, 10).cast("long")


def keyed_split(df: DataFrame, key: str, train_weight: float = 0.7, seed: int = 42) -> DataFrame:
    """Add `split`: 'train' when the key's digest falls below train_weight, else 'test'.

    Rows with the same key always land together, whatever the partitioning or row order.
    """
    u = keyed_bucket(F.col(key), seed)
    return df.withColumn(
        "split", F.when(u < F.lit(train_weight * _SPAN), F.lit("train")).otherwise(F.lit("test"))
    )


def train_test_split(
    df: DataFrame, weights=(0.7, 0.3), seed: int = 42, key: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Seeded split. With `key` it is the keyed split; without, Spark's randomSplit."""
    if key is None:
        train, test = df.randomSplit(list(weights), seed)
        return train, test
    s = keyed_split(df, key, weights[0] / sum(weights), seed)
    return s.where(F.col("split") == "train").drop("split"), s.where(F.col("split") == "test").drop("split")
