"""Cluster students by grade distribution."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradehouse.sources.scratch import materialize_with_metrics
from gradehouse.warehouse import Warehouse


def cluster_students(
    warehouse: Warehouse, n_clusters: int = 5, min_graded: int = 10, seed: int = 1
) -> DataFrame:
    """Assign a zero-based k-means ``cluster`` to each student with at least ``min_graded`` results.

    A student's feature vector holds the fraction of their results at each grade on the scale.
    """
    grade_keys = sorted(
        key for (key,) in warehouse.dim_grade.select("grade_sk").collect()
    )
    grade_shares = [
        F.count_if(F.col("grade_sk") == key) / F.count("*") for key in grade_keys
    ]
    profiles = (
        warehouse.enrollments("grade")
        .groupBy("student_sk")
        .agg(F.count("*").alias("n_graded"), F.array(*grade_shares).alias("profile"))
        .filter(F.col("n_graded") >= min_graded)
    )
    students, metrics = materialize_with_metrics(
        warehouse.describe(profiles, "student").select(
            "student_id", "n_graded", "profile"
        ),
        n_students=F.count("*"),
    )
    if metrics["n_students"] == 0:
        return students.select("student_id", "n_graded", F.lit(0).alias("cluster"))

    features = students.withColumn("features", array_to_vector("profile"))
    # The block solver fails when there are fewer distinct profiles than clusters.
    k_means = KMeans(
        k=n_clusters, seed=seed, tol=1e-3, solver="row", predictionCol="cluster"
    )
    return (
        k_means.fit(features)
        .transform(features)
        .select("student_id", "n_graded", "cluster")
    )
