"""Hospital models: expected spending by hospital size, and peer group clustering."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count_distinct,
    exp,
    least,
    lit,
    log,
    log1p,
    max_by,
    stddev_pop,
    when,
)

from waitmark.functions.measures import avg_compliance, wait_total_aggs
from waitmark.operators.skew import broadcast_if_small, colocate_by_keys
from waitmark.schema import FINANCIALS, HOSPITALS, PERIODS, WAITS
from waitmark.sources.storage import materialize, read_table

HOSPITAL_YEAR_KEY = ["hospital_id", "period_id"]
SIZE_COLUMNS = (
    "bed_count",
    "nursing_fte",
    "physician_fte",
    "admin_fte",
    "or_rooms",
    "patients",
)

# Eigenvalues of the feature covariance matrix below this threshold are treated as floating-point noise.
NEGLIGIBLE_VARIANCE = 1e-11

PEER_FEATURES = ["size", "volume", "breadth", "compliance"]

Centroid = Sequence[float]


def expected_spend_model(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compare each hospital-year's spending with a log-linear regression on year, beds, staff and patients.

    Excludes hospital-years without positive spending, or with a null or negative staff or room count.
    """
    financials = read_table(spark, warehouse, FINANCIALS)
    waits = read_table(spark, warehouse, WAITS)
    hospitals = read_table(spark, warehouse, HOSPITALS)
    periods = read_table(spark, warehouse, PERIODS)
    spend = col("actual_spend_cad")
    observations = materialize(
        financials.drop("fiscal_year")
        .join(
            waits.groupBy(HOSPITAL_YEAR_KEY).agg(
                F.sum("patient_count").alias("patients")
            ),
            HOSPITAL_YEAR_KEY,
            "left",
        )
        .join(hospitals, "hospital_id")
        .join(broadcast_if_small(periods), "period_id")
        .fillna({"patients": 0})
        .dropna(subset=SIZE_COLUMNS)
        .filter((spend > 0) & (least(*SIZE_COLUMNS) >= 0))
        .select(*HOSPITAL_YEAR_KEY, spend, "fiscal_year", *SIZE_COLUMNS)
    )
    features = [col("fiscal_year").cast("double"), *map(log1p, SIZE_COLUMNS)]
    expected = exp(fit_least_squares(observations, features, log(spend)))
    return observations.select(
        *HOSPITAL_YEAR_KEY,
        spend,
        expected.alias("expected_spend_cad"),
        (spend / expected).alias("spend_ratio"),
    )


def fit_least_squares(
    df: DataFrame, features: Sequence[Column], label: Column
) -> Column:
    """Fit a linear model with an intercept, and return a column expression for the fitted values.

    Means and covariances are computed in a single aggregation, so only summary statistics are collected. Solving
    with the pseudo-inverse gives correct fitted values even when features are constant or collinear.
    """
    columns = [*features, label]
    if (origin := df.select(columns).first()) is None:
        return lit(None).cast("double")
    # Shift the data by an arbitrary row to keep the sums of products numerically stable.
    shifted = df.select(
        *((column - origin[i]).alias(f"value_{i}") for i, column in enumerate(columns))
    )
    upper_indices = np.triu_indices(len(columns))
    products = (
        F.sum(col(f"value_{i}") * col(f"value_{j}")) for i, j in zip(*upper_indices)
    )
    count, *sums = shifted.agg(
        F.count("*"), *map(F.sum, shifted.columns), *products
    ).first()

    shifted_means, moments = np.split(np.array(sums) / count, [len(columns)])
    *feature_means, label_mean = (np.array(origin) + shifted_means).tolist()
    covariance = np.zeros((len(columns), len(columns)))
    covariance[upper_indices] = covariance.T[upper_indices] = moments
    covariance -= np.outer(shifted_means, shifted_means)
    eigenvalues, eigenvectors = np.linalg.eigh(covariance[:-1, :-1])
    nonzero_mask = eigenvalues > NEGLIGIBLE_VARIANCE
    eigenvectors = eigenvectors[:, nonzero_mask]
    coefficients = eigenvectors @ (
        eigenvectors.T @ covariance[:-1, -1] / eigenvalues[nonzero_mask]
    )
    terms = (
        (feature - mean) * coef
        for feature, mean, coef in zip(features, feature_means, coefficients.tolist())
    )
    return sum(terms, lit(label_mean))


def hospital_peer_groups(
    spark: SparkSession, warehouse: str, *, num_groups: int = 6, seed: int = 1
) -> DataFrame:
    """Cluster hospitals that report compliance into peer groups, using k-means on four standardized features.

    The features are log bed count, log patient count, number of distinct procedures, and mean compliance.
    """
    waits = read_table(spark, warehouse, WAITS)
    hospitals = read_table(spark, warehouse, HOSPITALS)
    profiles = materialize(
        colocate_by_keys(waits, "hospital_id", "procedure_id")
        .groupBy("hospital_id")
        .agg(
            *wait_total_aggs(),
            count_distinct("procedure_id").alias("procedures_offered"),
        )
        .filter(col("pct_count") > 0)
        .join(hospitals, "hospital_id")
        .select(
            "hospital_id",
            "bed_count",
            col("patients").alias("total_patients"),
            "procedures_offered",
            avg_compliance(rounded=False).alias("avg_benchmark"),
        )
    )
    if profiles.isEmpty():
        return profiles.withColumn("peer_group", lit(1))

    # Standardize each feature to zero mean and unit variance. Constant features become 0.
    features = [
        log("bed_count"),
        log1p("total_patients"),
        col("procedures_offered"),
        col("avg_benchmark"),
    ]
    scales = (
        when(F.min(feature) < F.max(feature), 1 / stddev_pop(feature)).otherwise(0)
        for feature in features
    )
    means, scales = profiles.agg(array(*map(avg, features)), array(*scales)).first()
    standardized = (
        (feature - mean) * scale
        for feature, mean, scale in zip(features, means, scales)
    )
    points = profiles.withColumns(dict(zip(PEER_FEATURES, standardized)))

    vectors = VectorAssembler(inputCols=PEER_FEATURES, outputCol="features").transform(
        points
    )
    # The block solver fails when there are fewer distinct points than clusters.
    model = KMeans(k=num_groups, seed=seed, maxIter=50, tol=0.005, solver="row").fit(
        vectors
    )
    centroids = reseed_empty_clusters(
        points, [centroid.tolist() for centroid in model.clusterCenters()], num_groups
    )
    return _assign_clusters(points, sorted(centroids)).select(
        *profiles.columns, "peer_group"
    )


def reseed_empty_clusters(
    points: DataFrame, centroids: Sequence[Centroid], num_clusters: int
) -> list[Centroid]:
    """Reseed each cluster that k-means left empty with the point farthest from its assigned centroid."""
    while True:
        farthest_points = (
            _assign_clusters(points, centroids)
            .groupBy("peer_group")
            .agg(
                F.max("distance").alias("distance"),
                max_by(array(PEER_FEATURES), "distance").alias("point"),
            )
            .take(num_clusters)
        )
        centroids = [centroids[row.peer_group - 1] for row in farthest_points]
        outlier = max(farthest_points, key=lambda row: row.distance)
        if len(centroids) == num_clusters or outlier.distance < 1e-18:
            return centroids
        centroids.append(outlier.point)


def _assign_clusters(points: DataFrame, centroids: Sequence[Centroid]) -> DataFrame:
    """Add the 1-based index of the nearest centroid and the squared distance to it."""
    distances = (
        sum((col(name) - x) ** 2 for name, x in zip(PEER_FEATURES, centroid))
        for centroid in centroids
    )
    return (
        points.withColumn("distances", array(*distances))
        .withColumn("distance", array_min("distances"))
        .withColumn(
            "peer_group", array_position("distances", col("distance")).cast("int")
        )
    )
