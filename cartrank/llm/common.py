"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartrank.sources.workspace import new_run_folder, share_package

#: Parts that each label's rows are cut in before a sample is chosen.
SAMPLE_PARTS = 32


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a folder."""
    share_package(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


class Stages:
    """Tables written by one run under the session's shared checkpoint folder.

    A written table is computed once, cuts the lineage and survives lost executors.
    """

    def __init__(self, spark: SparkSession, name: str):
        share_package(spark)
        self.spark = spark
        self.folder = new_run_folder(spark, name)

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.folder}/{name}"
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)


def fold_of(key: str, folds: int) -> Column:
    """A stable fold number of a row: CRC-32 of the key's decimal text, modulo ``folds``."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, training: Column, per_label: int, key: str = "doc_id"
) -> DataFrame:
    """At most ``per_label`` labelled training documents of each label value, as (key, text, label).

    Rows are chosen on the narrow label table by a hash of the key, so the choice is the same
    in every run, and only the chosen documents' texts leave the scan. Each label is cut to size in
    many parts first, so the task that makes the last choice never holds more than those parts keep.
    """
    order = [F.xxhash64(key), F.col(key)]
    part = F.pmod(F.xxhash64(key, F.lit("part")), F.lit(SAMPLE_PARTS))
    chosen = (
        labels.where(training & F.col(label).isNotNull())
        .select(key, label, part.alias("_part"))
        .withColumn("_n", F.row_number().over(Window.partitionBy(label, "_part").orderBy(*order)))
        .where(F.col("_n") <= per_label)
        .withColumn("_n", F.row_number().over(Window.partitionBy(label).orderBy(*order)))
        .where(F.col("_n") <= per_label)
        .drop("_n", "_part")
    )
    return docs.select(key, "text").join(F.broadcast(chosen), key).where(F.length("text") > 0)


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-2, steps: int = 40) -> np.ndarray:
    """Weights (the last is the constant) of a ridge-penalised logistic regression, by Newton steps."""
    a = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(a.shape[1])
    penalty = np.full(a.shape[1], ridge)
    penalty[-1] = 1e-6
    for _ in range(steps):
        p = logistic(a @ w)
        slope = a.T @ (p - y) + penalty * w
        curve = (a * (p * (1 - p) + 1e-9)[:, None]).T @ a + np.diag(penalty)
        step = np.linalg.solve(curve, slope)
        w -= step * min(1.0, 5.0 / (np.abs(step).max() + 1e-12))
        if np.abs(step).max() < 1e-8:
            break
    return w


def logistic(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -40, 40)))
