"""Projections, missing-value handling and label mapping for flow tables.

Two cleaning policies exist because exploration and training differ:

* exploration (``explored_clean``) drops rows with a null in any feature or the application name, or
  a NaN in a float feature; infinities stay;
* training (``training_ready``) drops rows with a null feature or label, or a non-finite float
  feature, since infinities make the scaler's standard deviation NaN.

Scoring never drops a row: ``fill_defaults`` imputes instead.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowlens.schema import ANOMALY, BENIGN, FEATURES

_FLOATS = (T.FloatType, T.DoubleType)
_NUMERIC = (T.IntegerType, T.LongType, T.FloatType, T.DoubleType)


def find_column(df: DataFrame, name: str) -> str:
    """The column called `name`, matched ignoring case; an error if there is none."""
    for c in df.columns:
        if c.lower() == name.lower():
            return c
    raise ValueError(f"no column named {name!r} (ignoring case) among {df.columns}")


def select_features(df: DataFrame, cols: list[str] = FEATURES, label: str | None = "label") -> DataFrame:
    """Ordered projection onto `cols` and, if given, the label (matched ignoring case).

    A missing feature column is an error.
    """
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError(f"missing feature columns: {missing}")
    out = [F.col(c) for c in cols]
    if label is not None:
        out.append(F.col(find_column(df, label)).alias(label))
    return df.select(*out)


def select_available(df: DataFrame, cols: list[str] = FEATURES, label: str = "label") -> DataFrame:
    """Ordered projection onto those of `cols` that the table has, and its label (matched ignoring case), if any."""
    labels = [F.col(c).alias(label) for c in df.columns if c.lower() == label.lower() and c not in cols]
    return df.select(*[c for c in cols if c in df.columns], *labels[:1])


def pad_features(df: DataFrame, cols: list[str] = FEATURES, dtype: str = "double") -> DataFrame:
    """Ordered projection that yields null for columns the table lacks."""
    return df.select(
        *[F.col(c) if c in df.columns else F.lit(None).cast(dtype).alias(c) for c in cols]
    )


def _dtype(df: DataFrame, name: str) -> T.DataType:
    return df.schema[name].dataType


def missing(df: DataFrame, name: str) -> Column:
    """True when the column is null, or NaN for a float column. Text is never tested for NaN."""
    c = F.col(name)
    if isinstance(_dtype(df, name), _FLOATS):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def non_finite(df: DataFrame, name: str) -> Column:
    c = F.col(name)
    if isinstance(_dtype(df, name), _FLOATS):
        return c.isNull() | F.isnan(c) | (F.abs(c) == float("inf"))
    return c.isNull()


def _any(conds: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conds, F.lit(False))


def explored_columns(df: DataFrame) -> list[str]:
    """The 42 features, application_name and label, as far as the table has them."""
    label = [find_column(df, "label")] if any(c.lower() == "label" for c in df.columns) else []
    return [c for c in FEATURES + ["application_name"] if c in df.columns] + label


def missing_rows(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Rows with a missing value in any of `cols`, with how many of those columns are missing."""
    cols = cols or explored_columns(df)
    count = reduce(
        lambda a, b: a + b, [F.when(missing(df, c), 1).otherwise(0) for c in cols], F.lit(0)
    ).cast("int")
    return df.select("flow_id", count.alias("missing_columns")).where(F.col("missing_columns") > 0)


def drop_missing(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Drop rows with a null, or a NaN in a float column, among `cols` (all columns by default)."""
    cols = cols or df.columns
    return df.where(~_any([missing(df, c) for c in cols]))


def explored_clean(df: DataFrame) -> DataFrame:
    """Exploration's clean rows: no null in the 42 features and application_name, no NaN floats."""
    return drop_missing(df, FEATURES + ["application_name"])


def training_ready(df: DataFrame, label: str = "label") -> DataFrame:
    """Training's clean rows: features and label present, every float feature finite."""
    lab = find_column(df, label)
    return df.where(~(_any([non_finite(df, c) for c in FEATURES]) | F.col(lab).isNull()))


def binarize_label(label: Column, normal: str = BENIGN) -> Column:
    """An exact match of `normal` stays normal; everything else, null included, is ANOMALY."""
    return F.when(label.eqNullSafe(F.lit(normal)), F.lit(normal)).otherwise(F.lit(ANOMALY))


def with_binary_label(df: DataFrame, label: str = "label") -> DataFrame:
    return df.withColumn("label_binary", binarize_label(F.col(find_column(df, label))))


def fill_defaults(df: DataFrame, cols: list[str] = FEATURES) -> DataFrame:
    """Scoring defaults: a null or NaN protocol becomes -1.0, any other null or NaN feature 0.0."""
    out = []
    for c in df.columns:
        if c in cols:
            default = -1.0 if c == "protocol" else 0.0
            v = F.col(c).cast("double")
            out.append(F.when(v.isNull() | F.isnan(v), F.lit(default)).otherwise(v).alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


def cast_columns(df: DataFrame, cols: list[str], dtype: str = "double") -> DataFrame:
    """Cast `cols` to `dtype` in place, for example predictions and labels for an evaluator that
    rejects integer columns."""
    return df.select(*[F.col(c).cast(dtype).alias(c) if c in cols else F.col(c) for c in df.columns])


def model_frame(df: DataFrame, features: str, label: str | None = None) -> DataFrame:
    """Keep the feature vector as `features` and, if present, the label as `label`."""
    cols = [F.col(features).alias("features")]
    if label is not None and label in df.columns:
        cols.append(F.col(label).alias("label"))
    return df.select(*cols)


def numeric_feature_columns(df: DataFrame, exclude: list[str]) -> tuple[list[str], list[str], list[str]]:
    """Split columns by type: (categorical text, numeric, ignored), excluding `exclude`."""
    cat, num, ignored = [], [], []
    for f in df.schema.fields:
        if f.name in exclude:
            continue
        if isinstance(f.dataType, T.StringType):
            cat.append(f.name)
        elif isinstance(f.dataType, _NUMERIC):
            num.append(f.name)
        else:
            ignored.append(f.name)
    return cat, num, ignored


def feature_column_roles(df: DataFrame) -> DataFrame:
    """How each explored column feeds a model: categorical, numeric, label or ignored, and its slot.

    Slots number categorical columns first, then numeric ones, each in explored order.
    """
    spark = df.sparkSession
    label = find_column(df, "label")
    order = ["protocol", "application_name"] + [c for c in FEATURES[1:]] + [label]
    order = [c for c in order if c in df.columns]
    roles = []
    for c in order:
        dt = _dtype(df, c)
        if c == label:
            roles.append("label")
        elif isinstance(dt, T.StringType):
            roles.append("categorical")
        elif isinstance(dt, _NUMERIC):
            roles.append("numeric")
        else:
            roles.append("ignored")
    slots: dict[str, int] = {}
    for kind in ("categorical", "numeric"):
        for c, r in zip(order, roles):
            if r == kind:
                slots[c] = len(slots)
    rows = [(c, i, r, slots.get(c)) for i, (c, r) in enumerate(zip(order, roles))]
    return spark.createDataFrame(rows, "column_name string, position int, role string, slot int")

