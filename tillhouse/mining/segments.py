"""Chain-wide customer segmentation using k-means on recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, lit, log1p, stddev_pop, struct

MEASURES = ("recency_days", "orders", "revenue")

# K-means has converged once centroids move less than this many standard deviations.
TOLERANCE = 0.01
MAX_ITERATIONS = 100


def segment_customers(
    activity: DataFrame, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Add a 0-based ``segment`` to each row of ``tillhouse.reports.customers.customer_activity``.

    The measures are heavily skewed, so they are log-transformed and standardised before clustering.
    """
    log_cols = [log1p(F.col(measure).cast("double")) for measure in MEASURES]
    stats = activity.agg(
        *(struct(avg(col), stddev_pop(col)) for col in log_cols)
    ).first()
    if not any(stddev for _, stddev in stats):
        return activity.withColumn("segment", lit(0))

    def standardise(col: Column, mean: float, stddev: float) -> Column:
        return (col - mean) / stddev if stddev else lit(0.0)

    features = array(
        *(standardise(col, *col_stats) for col, col_stats in zip(log_cols, stats))
    )
    features_df = activity.withColumn("features", array_to_vector(features))
    kmeans = KMeans(
        k=num_segments,
        seed=seed,
        tol=TOLERANCE,
        maxIter=MAX_ITERATIONS,
        predictionCol="segment",
    )
    return kmeans.fit(features_df).transform(features_df).drop("features")
