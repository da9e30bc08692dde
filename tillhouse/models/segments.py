"""Customer segmentation by k-means on recency, frequency and monetary value (RFM).

A single k-means run can converge to a poor local optimum, and repeated runs over all customers are expensive.
Customers are therefore aggregated into a bounded grid of weighted cells. K-means runs several times on that
grid, and every customer is assigned to the nearest centroid of the best run.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.concurrency import map_concurrently
from tillhouse.functions.money import sum_eur
from tillhouse.sources.storage import materialise

NUM_SEGMENTS = 4
GRID_BINS = 32
NUM_KMEANS_RUNS = 5
# A run has converged once no centroid moves by more than this many standard deviations.
TOLERANCE = 0.02

RFM_FEATURES = ("recency_days", "orders", "clv_eur")


def segment_customers(sales: DataFrame) -> DataFrame:
    """Return each customer's RFM features and `segment_no`. Segment 1 has the highest monetary value."""
    max_sale_date = sales.agg(F.max("sale_date")).scalar()
    totals = (
        sales.filter("customer_ref IS NOT NULL")
        .groupBy("customer_ref")
        .agg(
            F.max("sale_date").alias("last"),
            F.count("*").alias("orders"),
            sum_eur("revenue_eur").alias("clv_eur"),
        )
    )
    customers = materialise(
        totals.select(
            "customer_ref",
            F.datediff(max_sale_date, "last").alias("recency_days"),
            "orders",
            "clv_eur",
        ),
        "customers",
    )
    scaled_features, bin_indices = _scale_and_bin_features(customers)
    grid = customers.groupBy(F.array(*bin_indices).alias("cell")).agg(
        F.count("*").alias("weight"),
        array_to_vector(F.array(*map(F.avg, scaled_features))).alias("features"),
    )
    cells = materialise(grid.orderBy("cell"), "cells")
    if cells.count() < 2:
        return customers.withColumn("segment_no", F.lit(1))

    centroids = _fit_best_centroids(cells)
    distances = F.array(
        *(
            sum(
                (x - coord) ** 2
                for x, coord in zip(scaled_features, centroid, strict=True)
            )
            for centroid in centroids
        )
    )
    return customers.withColumn(
        "segment_no", F.array_position(distances, F.array_min(distances)).cast("int")
    )


def _fit_best_centroids(cells: DataFrame) -> list[list[float]]:
    """Return the centroids of the k-means run with the lowest training cost, by descending monetary value."""

    def fit(seed: int) -> KMeansModel:
        return KMeans(k=NUM_SEGMENTS, weightCol="weight", tol=TOLERANCE, seed=seed).fit(
            cells
        )

    best_model = min(
        map_concurrently(cells.sparkSession, fit, range(NUM_KMEANS_RUNS)),
        key=lambda model: model.summary.trainingCost,
    )
    return sorted(
        (centroid.tolist() for centroid in best_model.clusterCenters()),
        key=lambda centroid: -centroid[-1],
    )


def _scale_and_bin_features(customers: DataFrame) -> tuple[list[Column], list[Column]]:
    """Return the log-transformed features, standardised over all customers, and their grid bin indices."""
    log_features = [F.log1p(F.greatest(feature, F.lit(0))) for feature in RFM_FEATURES]
    statistics = customers.agg(
        *(
            F.struct(F.min(col), F.max(col), F.avg(col), F.stddev_pop(col))
            for col in log_features
        )
    )
    scaled_features, bin_indices = [], []
    for col, (low, high, mean, stddev) in zip(
        log_features, statistics.collect()[0], strict=True
    ):
        has_variance = low != high
        scaled_features.append((col - mean) / stddev if has_variance else col * 0)
        bin_indices.append(
            F.floor((col - low) / (high - low) * GRID_BINS) if has_variance else col * 0
        )
    return scaled_features, bin_indices
