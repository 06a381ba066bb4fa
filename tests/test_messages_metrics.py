"""Flow messages and detector metrics."""

import json

import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowlens.functions import metrics
from flowlens.sources.csv import csv_scan


def test_scores_on_hand_case_match_the_evaluator(spark):
    pairs = [(0, 0)] * 3 + [(0, 1), (1, 1)] + [(1, 0)] * 2
    names = {0: "BENIGN", 1: "ANOMALY"}
    df = spark.createDataFrame([(names[a], names[b]) for a, b in pairs], "label_binary string, prediction string")
    s = metrics.detection_scores(df).first()
    assert s.rows == 7
    assert s.accuracy == pytest.approx(0.5714, abs=1e-4)
    assert s.weighted_f1 == pytest.approx(0.5524, abs=1e-4)
    num = spark.createDataFrame([(float(a), float(b)) for a, b in pairs], "label double, prediction double")
    ev = MulticlassClassificationEvaluator(metricName="f1")
    assert s.weighted_f1 == pytest.approx(ev.evaluate(num))
    cm = {(r.label_binary, r.prediction): r.rows for r in metrics.confusion_counts(df).collect()}
    assert sum(cm.values()) == 7 and cm[("ANOMALY", "BENIGN")] == 2
    per = {r.class_name: r for r in metrics.class_precision_recall(df).collect()}
    assert per["BENIGN"].precision == pytest.approx(3 / 5) and per["ANOMALY"].recall == pytest.approx(1 / 3)
    empty = metrics.detection_scores(df.where(F.lit(False))).first()
    assert (empty.rows, empty.accuracy) == (0, 0.0) or empty.rows is None


def test_csv_columns_are_matched_by_name_in_every_file(spark, tmp_path):
    (tmp_path / "a.csv").write_text("x,y\n1,2\n")
    (tmp_path / "b.csv").write_text("y,x\n4,3\n")
    rows = csv_scan(spark, str(tmp_path), T.StructType([T.StructField("x", T.LongType()), T.StructField("y", T.LongType())]))
    assert sorted(map(tuple, rows.collect())) == [(1, 2), (3, 4)]


def test_csv_paths_may_hold_spaces_and_pattern_characters(spark, tmp_path):
    folder = tmp_path / "flow files"
    folder.mkdir()
    for i, name in enumerate(["a b.csv", "c[1]+%20.csv", "d.csv"]):
        (folder / name).write_text(f"x\n{i}\n")
    rows = csv_scan(spark, str(folder), T.StructType([T.StructField("x", T.LongType())]))
    assert sorted(r.x for r in rows.collect()) == [0, 1, 2]
