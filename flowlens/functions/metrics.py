"""Detector scores from (label, prediction) pairs, computed as one distributed aggregate.

Confusion counts are aggregated with map-side partial aggregation, so any table size reduces to a
handful of rows before the scores are derived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.schema import ANOMALY, BENIGN

CLASSES = (BENIGN, ANOMALY)


def confusion_counts(pred: DataFrame, label: str = "label_binary", prediction: str = "prediction") -> DataFrame:
    """One row per (label, prediction) pair that occurs, with its row count."""
    return pred.groupBy(F.col(label).alias("label_binary"), F.col(prediction).alias("prediction")).agg(
        F.count(F.lit(1)).cast("long").alias("rows")
    )


def _safe_div(a, b):
    return F.when(b == 0, F.lit(0.0)).otherwise(a.cast("double") / b)


def class_precision_recall(
    pred: DataFrame, label: str = "label_binary", prediction: str = "prediction", classes=CLASSES
) -> DataFrame:
    """Per class: true, predicted and correct rows, precision, recall and F1 (0 where undefined)."""
    aggs = []
    for i, c in enumerate(classes):
        t = F.col(label) == c
        p = F.col(prediction) == c
        aggs += [
            F.sum(F.when(t, 1).otherwise(0)).cast("long").alias(f"t{i}"),
            F.sum(F.when(p, 1).otherwise(0)).cast("long").alias(f"p{i}"),
            F.sum(F.when(t & p, 1).otherwise(0)).cast("long").alias(f"c{i}"),
        ]
    counts = pred.agg(*aggs)
    rows = counts.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("class_name"),
                        F.coalesce(F.col(f"t{i}"), F.lit(0)).alias("true_rows"),
                        F.coalesce(F.col(f"p{i}"), F.lit(0)).alias("predicted_rows"),
                        F.coalesce(F.col(f"c{i}"), F.lit(0)).alias("correct_rows"),
                    )
                    for i, c in enumerate(classes)
                ]
            )
        ).alias("s")
    ).select("s.*")
    prec = _safe_div(F.col("correct_rows"), F.col("predicted_rows"))
    rec = _safe_div(F.col("correct_rows"), F.col("true_rows"))
    out = rows.select("*", prec.alias("precision"), rec.alias("recall"))
    return out.select(
        "*",
        F.when(F.col("precision") + F.col("recall") == 0, F.lit(0.0))
        .otherwise(2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall")))
        .alias("f1"),
    )


def detection_scores(
    pred: DataFrame, label: str = "label_binary", prediction: str = "prediction", classes=CLASSES
) -> DataFrame:
    """rows, accuracy and F1 per class weighted by true-class share."""
    per = class_precision_recall(pred, label, prediction, classes)
    return per.agg(
        F.sum("true_rows").cast("long").alias("rows"),
        F.sum("correct_rows").alias("_correct"),
        F.sum(F.col("true_rows") * F.col("f1")).alias("_wf1"),
    ).select(
        "rows",
        _safe_div(F.col("_correct"), F.col("rows")).alias("accuracy"),
        _safe_div(F.col("_wf1"), F.col("rows")).alias("weighted_f1"),
    )
