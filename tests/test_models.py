"""Detectors: mixture, tree, training job, save and reload, batch scoring."""

import tempfile

import pytest
from pyspark.ml.linalg import Vectors
from flowlens.plans.features import scaler


def test_mixture_separates_blobs(spark):
    from pyspark.ml.clustering import GaussianMixture

    rows = [(Vectors.dense([0.0 + i * 0.01, 0.0]),) for i in range(30)] + [
        (Vectors.dense([10.0 + i * 0.01, 10.0]),) for i in range(30)
    ]
    df = spark.createDataFrame(rows, ["features_scaled"])
    gm = GaussianMixture(featuresCol="features_scaled", k=2, seed=42, maxIter=100, tol=0.01).fit(df)
    pred = [r.prediction for r in gm.transform(df).collect()]
    assert len(set(pred[:30])) == 1 and len(set(pred[30:])) == 1 and pred[0] != pred[-1]
