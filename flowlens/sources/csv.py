"""CSV sources and sinks for flow tables."""

from __future__ import annotations

import csv
import re
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# How non-finite doubles and nulls are spelled in flow CSV files. Text is kept exactly: the writer
# would otherwise trim spaces, and a label such as 'BENIGN ' differs from 'BENIGN'.
CSV_SPELLING = {
    "nanValue": "NaN",
    "positiveInf": "Infinity",
    "negativeInf": "-Infinity",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def _literal(file: str) -> str:
    """A file's path as the reader takes it: not URL-encoded, and with no character read as a pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", unquote(file))


def csv_scan(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read headed CSV files.

    With a declared schema, each file's header names are matched to schema columns by name, in any
    order; finding the headers costs an extra pass over the lines. Without one, types are inferred.
    """
    reader = spark.read.option("header", True).options(**CSV_SPELLING)
    if schema is None:
        return reader.option("inferSchema", True).csv(path)
    declared = {f.name: f.dataType for f in schema.fields}
    lines = spark.read.text(path).select("value", F.col("_metadata.file_path").alias("file"))
    # Only a header names every declared column.
    names_all = reduce(lambda a, b: a & b, (F.contains(F.col("value"), F.lit(n)) for n in declared))
    found = lines.groupBy("file").agg(F.min(F.when(names_all, F.col("value"))).alias("header"))
    by_header = {r.header: r.files for r in found.groupBy("header").agg(F.collect_list("file").alias("files")).collect()}
    parts = []
    for header, files in by_header.items():
        columns = next(csv.reader([header or ""]), [])
        missing = [n for n in declared if n not in columns]
        if missing:
            raise ValueError(f"CSV files lack declared columns: {missing}")
        file_schema = T.StructType([T.StructField(h, declared.get(h, T.StringType())) for h in columns])
        parts.append(reader.schema(file_schema).csv([_literal(f) for f in files]).select(*[F.col(f.name) for f in schema.fields]))
    return reduce(DataFrame.unionAll, parts) if parts else spark.createDataFrame([], schema)


def csv_sink(df: DataFrame, path: str, mode: str = "overwrite", header: bool = False) -> None:
    """Write CSV to a Hadoop-compatible path; overwrite replaces what is there."""
    df.write.mode(mode).options(**CSV_SPELLING).option("header", header).csv(path)


def flow_csv_export(flows: DataFrame, path: str) -> None:
    """Write every flow column with a header and no index column."""
    csv_sink(flows, path, mode="overwrite", header=True)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the text files under `path`, without line ends."""
    return spark.read.text(path).withColumnRenamed("value", "line")
