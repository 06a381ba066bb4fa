"""Reading the project's Parquet tables from a folder, and keeping intermediate ones."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from flowlens.session import fresh_dir


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table `name` stored as `<folder>/<name>.parquet`."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def landed(df: DataFrame, name: str) -> DataFrame:
    """Write `df` to the shared folder and read it back, for costly rows that several later steps scan."""
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
