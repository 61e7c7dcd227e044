"""Cluster sensors into climate profiles."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, least, lit

from airtally.functions.values import finite
from airtally.models.learning import SEED, feature_vector, order_deterministically
from airtally.operators.readings import get_current_readings
from airtally.sources.scratch import materialize

CLIMATE_METRICS = ("temperature", "humidity", "co2_ppm", "pm2_5")


def cluster_climate_profiles(
    archive_df: DataFrame, num_clusters: int = 5, min_values: int = 24
) -> DataFrame:
    """Return the metric means and k-means `cluster` of each sensor with enough values, fitted on standardised means."""
    mean_cols = [f"avg_{metric}" for metric in CLIMATE_METRICS]
    means_df = materialize(
        get_current_readings(archive_df)
        .groupBy("sensor_id")
        .agg(
            *(
                avg(finite(metric)).alias(name)
                for metric, name in zip(CLIMATE_METRICS, mean_cols, strict=True)
            ),
            least(*(count(finite(metric)) for metric in CLIMATE_METRICS)).alias(
                "values"
            ),
        )
        .filter(col("values") >= min_values)
        .drop("values"),
        "sensor-means",
    )
    num_clusters = means_df.select(*mean_cols).distinct().limit(num_clusters).count()
    if num_clusters < 2:
        return means_df.withColumn("cluster", lit(0))
    vectors_df = order_deterministically(means_df, "sensor_id").withColumn(
        "means", feature_vector(mean_cols)
    )
    scaled_df = (
        StandardScaler(inputCol="means", outputCol="features", withMean=True)
        .fit(vectors_df)
        .transform(vectors_df)
    )
    model = KMeans(k=num_clusters, maxIter=100, seed=SEED, predictionCol="cluster").fit(
        scaled_df
    )
    return model.transform(scaled_df).select("sensor_id", *mean_cols, "cluster")
