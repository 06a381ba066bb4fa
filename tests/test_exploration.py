"""Cleaning, profiles, indexes, scaling and lookups against their reference SQL, plus hand cases."""

import pytest
from helpers import assert_same_rows, data_dir, duck
from pyspark.sql import functions as F

from flowlens.operators import clean
from flowlens.plans import exploration as ex
from flowlens.plans import exploration_sql as sql
from flowlens.plans import features as fe
from flowlens.plans import metering

CASES = [
    (ex.feature_select, sql.FEATURE_SELECT_SQL),
    (ex.missing_value_rows, sql.MISSING_VALUE_ROWS_SQL),
    (ex.drop_incomplete_flows, sql.DROP_INCOMPLETE_FLOWS_SQL),
    (ex.label_binarize, sql.LABEL_BINARIZE_SQL),
    (metering.flow_application, sql.FLOW_APPLICATION_SQL),
    (ex.category_index, sql.CATEGORY_INDEX_SQL),
    (ex.label_index, sql.LABEL_INDEX_SQL),
    (ex.holdout_split, sql.HOLDOUT_SPLIT_SQL),
    (ex.category_encoding_keep, sql.CATEGORY_ENCODING_KEEP_SQL),
    (ex.clean_flow_count, sql.CLEAN_FLOW_COUNT_SQL),
    (ex.application_flow_counts, sql.APPLICATION_FLOW_COUNTS_SQL),
    (ex.application_share, sql.APPLICATION_SHARE_SQL),
    (ex.label_class_counts, sql.LABEL_CLASS_COUNTS_SQL),
    (ex.feature_box_stats, sql.FEATURE_BOX_STATS_SQL),
    (ex.scaled_box_stats, sql.SCALED_BOX_STATS_SQL),
    (ex.flow_preview, sql.FLOW_PREVIEW_SQL),
    (ex.feature_assemble, sql.FEATURE_ASSEMBLE_SQL),
    (ex.feature_standard_scale, sql.FEATURE_STANDARD_SCALE_SQL),
    (ex.feature_scale_factors, sql.FEATURE_SCALE_FACTORS_SQL),
]


@pytest.mark.parametrize("query, reference", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, query, reference):
    folder = data_dir("odd")
    assert_same_rows(query(spark, folder), duck(folder, reference))


def test_missing_values_and_labels(spark):
    df = spark.createDataFrame(
        [(1, None, "BENIGN"), (2, float("nan"), "benign"), (3, float("inf"), "DoS"), (4, 1.0, None), (5, 2.0, "NaN")],
        "flow_id long, x double, label string",
    )
    kept = clean.drop_missing(df, ["x"]).select("flow_id").collect()
    assert sorted(r.flow_id for r in kept) == [3, 4, 5]
    labels = df.select(clean.binarize_label(F.col("label")).alias("b")).collect()
    assert [r.b for r in labels] == ["BENIGN", "ANOMALY", "ANOMALY", "ANOMALY", "ANOMALY"]


def test_category_ties_are_alphabetical_and_unseen_gets_next_index(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",), ("c",)], "application_name string")
    idx = {r.application_name: r.idx for r in fe.category_index(df, "application_name").collect()}
    assert idx == {"c": 0, "a": 1, "b": 2}
    model = fe.index_categories(["application_name"], invalid="keep").fit(df)
    unseen = spark.createDataFrame([("z",), (None,)], "application_name string")
    assert [r.application_name_idx for r in model.transform(unseen).collect()] == [3.0, 3.0]


def test_scaler_uses_sample_stddev_without_centring(spark):
    from pyspark.ml.functions import vector_to_array

    df = spark.createDataFrame([(1.0, 7.0), (2.0, 7.0), (3.0, 7.0), (4.0, 7.0)], "a double, b double")
    vec = fe.assembler(["a", "b"]).transform(df)
    out = fe.scaler().fit(vec).transform(vec).select(vector_to_array("features_scaled").alias("v")).first().v
    assert out[0] == pytest.approx(0.7745967) and out[1] == 0.0


def test_approximate_box_stats_stay_within_rank_error(spark):
    folder = data_dir("sf0.001")
    cleaned = ex.clean_flows(spark, folder)
    approx = {r.column_name: r for r in ex.feature_box_stats_approx(spark, folder).collect()}
    for c in ["src2dst_packets", "src2dst_bytes", "bidirectional_duration_ms"]:
        values = sorted(float(r[0]) for r in cleaned.select(c).collect())
        n = len(values)
        for p, q in [(0.25, approx[c].q1), (0.5, approx[c].median), (0.75, approx[c].q3)]:
            ranks = [i for i, v in enumerate(values) if v == q]
            assert ranks and min(abs(i - p * n) for i in ranks) <= 0.01 * n + 1


def test_exploration_job_reports(spark):
    folder = data_dir("sf0.001")
    out = ex.exploration_job(ex.flow_records(spark, folder))
    assert set(out) >= {"projection", "missing_rows", "clean_rows", "application_share", "box_stats", "scaled_box_stats"}
    shares = out["application_share"].agg(F.sum("share_pct")).first()[0]
    assert shares == pytest.approx(100.0)
    assert out["projection"].count() == out["clean_rows"].first().rows


def test_pca_matches_numpy_up_to_sign(spark):
    import numpy as np
    from pyspark.ml.functions import vector_to_array

    folder = data_dir("sf0.001")
    exp = fe.explore(ex.flow_records(spark, folder))
    x = np.array([r.v for r in exp.rows.select(vector_to_array("pca_input").alias("v")).collect()])
    w, v = np.linalg.eigh(np.cov(x, rowvar=False))
    top = v[:, np.argsort(w)[::-1][:3]]
    pc = exp.pca.pc.toArray()
    for k in range(3):
        assert min(np.abs(pc[:, k] - top[:, k]).max(), np.abs(pc[:, k] + top[:, k]).max()) < 1e-6
    ev = {r.component: r for r in fe.pca_explained_variance(exp).collect()}
    assert ev[1].eigenvalue == pytest.approx(sorted(w)[::-1][0], rel=1e-6)
    assert ev[1].explained_variance >= ev[2].explained_variance >= ev[3].explained_variance


def test_label_index_assembly_by_type_and_casts(spark):
    df = spark.createDataFrame(
        [("a", 1, 2.0, True, "x"), ("b", 2, 3.0, False, "y"), ("a", 3, 4.0, True, "x")],
        "app string, n int, v double, flag boolean, label string",
    )
    indexed = fe.index_categories(["app"]).fit(df).transform(df)
    labelled = fe.index_label(indexed)
    assert {r.label: r.label_idx for r in labelled.collect()} == {"x": 0.0, "y": 1.0}
    numeric = fe.index_label(df.select(F.col("n").alias("label")))
    assert [r.label_idx for r in numeric.collect()] == [1.0, 2.0, 3.0]
    out, used, ignored = fe.assemble_features(labelled)
    assert used == ["app_idx", "n", "v"] and ignored == ["flag"]
    assert out.first().features_vec.size == 3
    cast = clean.cast_columns(df, ["n"], "double")
    assert dict(cast.dtypes)["n"] == "double" and dict(cast.dtypes)["v"] == "double"
