"""Feature engineering with stock Spark ML stages: category index, assembler, scaler and PCA.

The scaler divides by the sample standard deviation without centring, and a constant slot becomes
0. PCA takes the eigenvectors of the sample covariance of the scaled vectors and projects the
uncentred vectors on them; its covariance is aggregated on the executors and only the 43 x 43
matrix is decomposed on the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import PCA, PCAModel, StandardScaler, StandardScalerModel, StringIndexer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowlens.operators.clean import explored_clean, numeric_feature_columns
from flowlens.schema import FEATURES

APP = "application_name"
APP_IDX = "application_name_idx"
EXPLORATION_SLOTS = [APP_IDX] + FEATURES
COMPONENTS = ["pc1", "pc2", "pc3"]


def category_index(df: DataFrame, col: str, count_name: str = "flows", idx_name: str = "idx") -> DataFrame:
    """Distinct values of `col` numbered from 0 by falling row count, ties by ascending text.

    The distinct values meet in one ordered window; the index is a vocabulary, as bounded as
    the fitted StringIndexer's own label list.
    """
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).cast("long").alias(count_name))
    w = Window.orderBy(F.col(count_name).desc(), F.col(col).asc())
    return counts.select(col, count_name, (F.row_number().over(w) - 1).cast("int").alias(idx_name))


def index_categories(cols: list[str], invalid: str = "error") -> StringIndexer:
    """One StringIndexer for all categorical columns, writing `<col>_idx`, most frequent first."""
    return StringIndexer(
        inputCols=cols,
        outputCols=[f"{c}_idx" for c in cols],
        handleInvalid=invalid,
        stringOrderType="frequencyDesc",
    )


def index_label(df: DataFrame, label: str = "label", output: str = "label_idx") -> DataFrame:
    """Index a text label as `output`, most frequent class first; a numeric label passes through
    as a double. Decode predictions with IndexToString and the fitted labels."""
    if isinstance(df.schema[label].dataType, T.StringType):
        model = StringIndexer(inputCol=label, outputCol=output, stringOrderType="frequencyDesc").fit(df)
        return model.transform(df)
    return df.withColumn(output, F.col(label).cast("double"))


def assemble_features(df: DataFrame, cols: list[str] | None = None, label: str = "label", output: str = "features_vec"):
    """Pack columns into a vector. By default: indexed text columns (`<col>_idx`) first, then the
    integer, long, float and double columns, each in table order; the label never counts.

    Returns (assembled frame, columns used, columns ignored for their type).
    """
    if cols is None:
        skip = {label, f"{label}_idx"}
        cat, num, ignored = numeric_feature_columns(df, exclude=list(skip))
        indexed = [c for c in num if c.endswith("_idx") and c[: -len("_idx")] in cat]
        cols = indexed + [c for c in num if c not in indexed]
    else:
        ignored = []
    return assembler(cols, output).transform(df), cols, ignored


def assembler(cols: list[str], output: str = "features_vec") -> VectorAssembler:
    return VectorAssembler(inputCols=cols, outputCol=output, handleInvalid="error")


def scaler(input_col: str = "features_vec", output: str = "features_scaled") -> StandardScaler:
    return StandardScaler(inputCol=input_col, outputCol=output, withMean=False, withStd=True)


@dataclass
class Exploration:
    """The fitted exploration stages and the transformed clean rows."""

    model: PipelineModel
    scaler: StandardScalerModel
    pca: PCAModel
    rows: DataFrame


def defined_slots(scaled: str = "features_scaled"):
    """PCA input: the scaled vector with undefined slots set to 0.

    Exploration keeps infinite values, and a slot holding one has an undefined (NaN) standard
    deviation, so every scaled value in it is NaN. Such a slot is treated like a constant slot:
    it carries no variance into the components.
    """
    return array_to_vector(F.transform(vector_to_array(scaled), lambda x: F.nanvl(x, F.lit(0.0))))


def assemble_explored(flows: DataFrame, invalid: str = "error") -> tuple[PipelineModel, DataFrame]:
    """Fit and apply the application index and the assembler on the exploration's clean rows."""
    clean = explored_clean(flows)
    stages = [
        StringIndexer(inputCol=APP, outputCol=APP_IDX, handleInvalid=invalid, stringOrderType="frequencyDesc"),
        assembler(EXPLORATION_SLOTS),
    ]
    model = Pipeline(stages=stages).fit(clean)
    # Dense vectors, so the scaler divides every slot (zeros of a sparse vector are left alone).
    return model, model.transform(clean).withColumn("features_vec", array_to_vector(vector_to_array("features_vec")))


def scale_explored(flows: DataFrame) -> tuple[StandardScalerModel, DataFrame]:
    """Fit and apply index, assembler and scaler on the exploration's clean rows."""
    _, assembled = assemble_explored(flows)
    fitted = scaler().fit(assembled)
    return fitted, fitted.transform(assembled)


def explore(flows: DataFrame, k: int = 3, invalid: str = "error") -> Exploration:
    """Fit and apply index, assembler, scaler and PCA on the exploration's clean rows."""
    model, assembled = assemble_explored(flows, invalid)
    # Cached only while the scaler and PCA are fitted; the returned rows are recomputed lazily.
    cached = assembled.persist()
    sc = scaler().fit(cached)
    pca = PCA(k=k, inputCol="pca_input", outputCol="pca_features").fit(
        sc.transform(cached).withColumn("pca_input", defined_slots())
    )
    cached.unpersist()
    scaled = sc.transform(assembled).withColumn("pca_input", defined_slots())
    return Exploration(model, sc, pca, pca.transform(scaled))


def vector_slots(vector: str, names: list[str], slots: list[str], suffix: str = "") -> list:
    """Columns `<name><suffix>` for the slots called `names` of a vector whose slots are called `slots`, in order."""
    arr = vector_to_array(vector)
    return [arr[slots.index(n)].alias(n + suffix) for n in names]


def scale_factors(spark: SparkSession, fitted: StandardScalerModel) -> DataFrame:
    """The fitted scaler: one row per slot with its sample standard deviation."""
    rows = [(i, n, float(s)) for i, (n, s) in enumerate(zip(EXPLORATION_SLOTS, fitted.std.toArray()))]
    return spark.createDataFrame(rows, "slot int, column_name string, stddev double")


def pca_components(exp: Exploration) -> DataFrame:
    """Loadings of each slot in the top components (sign of each component is arbitrary)."""
    spark = exp.rows.sparkSession
    pc = exp.pca.pc.toArray()
    rows = [(i, n, *[float(x) for x in pc[i]]) for i, n in enumerate(EXPLORATION_SLOTS)]
    cols = ", ".join(f"pc{j + 1} double" for j in range(pc.shape[1]))
    return spark.createDataFrame(rows, f"slot int, column_name string, {cols}")


def pca_explained_variance(exp: Exploration) -> DataFrame:
    """Eigenvalue and explained share of each top component.

    The share comes from the fitted PCA; the eigenvalue is that share times the total variance of
    the scaled vectors (the covariance trace), aggregated over all clean rows.
    """
    arr = vector_to_array("pca_input")
    n = len(EXPLORATION_SLOTS)
    trace = exp.rows.select(arr.alias("v")).agg(
        sum((F.var_samp(F.col("v")[i]) for i in range(n)), F.lit(0.0)).alias("trace")
    ).first()["trace"]
    ratios = [float(x) for x in exp.pca.explainedVariance.toArray()]
    rows = [(i + 1, r * trace, r) for i, r in enumerate(ratios)]
    return exp.rows.sparkSession.createDataFrame(rows, "component int, eigenvalue double, explained_variance double")
