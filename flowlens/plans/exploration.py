"""Exploration jobs over a labelled flow table: projection, cleaning, profiles, features and PCA.

Each function takes a session and the folder holding the project's tables and returns a DataFrame.
``flow_preprocess`` is the whole exploration job and also returns its reports.
"""

from __future__ import annotations

import os

from pyspark.ml.feature import StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.functions.messages import json_encode
from flowlens.operators import clean, profile
from flowlens.operators.split import keyed_split
from flowlens.plans import features as fe
from flowlens.schema import BOX_COLUMNS, FEATURES
from flowlens.session import fresh_dir
from flowlens.sources import csv
from flowlens.sources.tables import read_table


def flow_records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "flow_records")


def distinct_flows(spark: SparkSession, folder: str) -> DataFrame:
    """One row per flow_id: repeated rows of the export are identical copies."""
    return flow_records(spark, folder).dropDuplicates(["flow_id"])


def feature_select(spark: SparkSession, folder: str) -> DataFrame:
    return clean.select_features(flow_records(spark, folder))


def missing_value_rows(spark: SparkSession, folder: str) -> DataFrame:
    return clean.missing_rows(flow_records(spark, folder))


def drop_incomplete_flows(spark: SparkSession, folder: str) -> DataFrame:
    ready = clean.training_ready(flow_records(spark, folder))
    return ready.select("flow_id", *FEATURES, clean.find_column(ready, "label"))


def label_binarize(spark: SparkSession, folder: str) -> DataFrame:
    f = distinct_flows(spark, folder)
    return clean.with_binary_label(f).select("flow_id", "label", "label_binary")


def feature_column_roles(spark: SparkSession, folder: str) -> DataFrame:
    return clean.feature_column_roles(flow_records(spark, folder))


def clean_flows(spark: SparkSession, folder: str) -> DataFrame:
    return clean.explored_clean(flow_records(spark, folder))


def category_index(spark: SparkSession, folder: str) -> DataFrame:
    return fe.category_index(clean_flows(spark, folder), fe.APP)


def label_index(spark: SparkSession, folder: str) -> DataFrame:
    ready = clean.with_binary_label(clean.training_ready(flow_records(spark, folder)))
    return fe.category_index(ready, "label_binary", "rows", "label_idx")


def _exploration(spark: SparkSession, folder: str) -> fe.Exploration:
    return fe.explore(flow_records(spark, folder))


def feature_assemble(spark: SparkSession, folder: str) -> DataFrame:
    _, rows = fe.assemble_explored(flow_records(spark, folder))
    return rows.select("flow_id", vector_to_array("features_vec").alias("features_vec"))


def feature_standard_scale(spark: SparkSession, folder: str) -> DataFrame:
    _, rows = fe.scale_explored(flow_records(spark, folder))
    return rows.select("flow_id", vector_to_array("features_scaled").alias("features_scaled"))


def scaled_volume_columns(spark: SparkSession, folder: str, names: list[str] = BOX_COLUMNS) -> DataFrame:
    """The named columns out of every clean flow's scaled vector, for plotting after normalisation."""
    _, rows = fe.scale_explored(flow_records(spark, folder))
    return rows.select("flow_id", *fe.vector_slots("features_scaled", names, fe.EXPLORATION_SLOTS, "_scaled"))


def feature_scale_factors(spark: SparkSession, folder: str) -> DataFrame:
    return fe.scale_factors(spark, fe.scale_explored(flow_records(spark, folder))[0])


def flow_pca_projection(spark: SparkSession, folder: str) -> DataFrame:
    exp = _exploration(spark, folder)
    return exp.rows.select("flow_id", *fe.vector_slots("pca_features", fe.COMPONENTS, fe.COMPONENTS))


def pca_explained_variance(spark: SparkSession, folder: str) -> DataFrame:
    return fe.pca_explained_variance(_exploration(spark, folder))


def pca_components(spark: SparkSession, folder: str) -> DataFrame:
    return fe.pca_components(_exploration(spark, folder))


def holdout_split(spark: SparkSession, folder: str) -> DataFrame:
    ready = clean.training_ready(flow_records(spark, folder)).select("flow_id").distinct()
    return keyed_split(ready, "flow_id")


def category_encoding_keep(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct flow's application index, fitted on clean rows; unseen and null get one
    extra index."""
    model = StringIndexer(
        inputCol=fe.APP, outputCol=fe.APP_IDX, handleInvalid="keep", stringOrderType="frequencyDesc"
    ).fit(clean_flows(spark, folder))
    out = model.transform(distinct_flows(spark, folder))
    return out.select("flow_id", fe.APP, F.col(fe.APP_IDX).cast("int").alias(fe.APP_IDX))


def clean_flow_count(spark: SparkSession, folder: str) -> DataFrame:
    return profile.row_count(clean_flows(spark, folder))


def application_flow_counts(spark: SparkSession, folder: str) -> DataFrame:
    return profile.value_counts(clean_flows(spark, folder), fe.APP)


def application_share(spark: SparkSession, folder: str) -> DataFrame:
    return profile.category_share(clean_flows(spark, folder), fe.APP)


def label_class_counts(spark: SparkSession, folder: str) -> DataFrame:
    f = clean.with_binary_label(flow_records(spark, folder))
    return f.groupBy("label", "label_binary").agg(F.count(F.lit(1)).cast("long").alias("flows"))


def feature_box_stats(spark: SparkSession, folder: str) -> DataFrame:
    return profile.box_stats(clean_flows(spark, folder), BOX_COLUMNS)


def feature_box_stats_approx(spark: SparkSession, folder: str) -> DataFrame:
    return profile.box_stats_approx(clean_flows(spark, folder), BOX_COLUMNS)


def scaled_box_stats(spark: SparkSession, folder: str) -> DataFrame:
    return profile.scaled_box_stats(clean_flows(spark, folder), BOX_COLUMNS)


def flow_preview(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    cols = ["flow_id", "application_name", "protocol", "src2dst_packets", "dst2src_packets", "label"]
    return profile.preview(flow_records(spark, folder).select(*cols), n, ["flow_id"])


def flow_json_encode(spark: SparkSession, folder: str) -> DataFrame:
    return json_encode(distinct_flows(spark, folder), keep=["flow_id"])


def headerless_csv_write(spark: SparkSession, folder: str) -> DataFrame:
    """Write the service table as headerless CSV (replacing earlier output) and read its lines."""
    path = fresh_dir(spark, "services-csv")
    services = read_table(spark, folder, "services").select(
        "service_id", "protocol", "port", "application_name", "category"
    )
    csv.csv_sink(services, path, mode="overwrite")
    return csv.read_lines(spark, path)


def exploration_job(flows: DataFrame) -> dict[str, DataFrame]:
    """The exploration job: reports on the raw table, then index, assemble, scale and reduce the
    clean rows to three principal components.

    Returns the projection and every report as DataFrames (nothing is collected).
    """
    cleaned = clean.explored_clean(flows)
    exp = fe.explore(flows)
    projection = exp.rows.select(
        "flow_id",
        F.col(fe.APP_IDX).cast("int").alias(fe.APP_IDX),
        vector_to_array("features_scaled").alias("features_scaled"),
        *fe.vector_slots("pca_features", fe.COMPONENTS, fe.COMPONENTS),
    )
    return {
        "projection": projection,
        "missing_rows": clean.missing_rows(flows),
        "clean_rows": profile.row_count(cleaned),
        "application_counts": profile.value_counts(cleaned, fe.APP),
        "application_share": profile.category_share(cleaned, fe.APP),
        "box_stats": profile.box_stats(cleaned, BOX_COLUMNS),
        "scaled_box_stats": profile.scaled_box_stats(cleaned, BOX_COLUMNS),
    }


def flow_preprocess(spark: SparkSession, folder: str) -> DataFrame:
    """The exploration job: write the projection (application index, scaled vector, three components) and every
    report beside it, each to a folder of its own; return the projection."""
    out = fresh_dir(spark, "exploration")
    for name, table in exploration_job(flow_records(spark, folder)).items():
        table.write.parquet(os.path.join(out, name))
    return spark.read.parquet(os.path.join(out, "projection"))
