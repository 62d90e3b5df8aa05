"""Models of the sensors' daily temperature cycles, trained on clean readings."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, cos, count, covar_pop, expr, sin, var_pop

from weirgate.functions.clock import SECONDS_PER_DAY, SECONDS_PER_HOUR
from weirgate.plans.clustering import kmeans
from weirgate.plans.joins import lookup_join
from weirgate.plans.workspace import materialize

_HOUR_OF_DAY = f"int(epoch_s % {SECONDS_PER_DAY} div {SECONDS_PER_HOUR})"


def forecast(cleaned: DataFrame, train_before: int, min_hours: int = 12) -> DataFrame:
    """Fit ``a + b sin + c cos`` of the time of day for each sensor, and predict its later readings.

    The least-squares fit is solved from covariances, which Spark aggregates in parallel, so a
    sensor's readings are never collected into one task. A sensor needs training readings in at
    least ``min_hours`` distinct hours of the day.
    """
    angle = expr(f"epoch_s % {SECONDS_PER_DAY}") * (2 * math.pi / SECONDS_PER_DAY)
    readings = materialize(cleaned).withColumns({"sin": sin(angle), "cos": cos(angle)})
    training = readings.filter(col("epoch_s") < train_before)
    models = materialize(_fit_daily_cycles(training, min_hours))

    def predict(features: DataFrame, coefficients: DataFrame) -> DataFrame:
        joined = lookup_join(
            features, coefficients, ["name"], spread_by=["epoch_s"], how="inner"
        )
        return joined.withColumn("predicted", expr("a + b * sin + c * cos"))

    # Sum the residuals directly; deriving them from the variances would cause catastrophic cancellation.
    scored_models = (
        predict(training, models)
        .groupBy(*models.columns)
        .agg(expr("sqrt(avg(pow(temperature - predicted, 2))) AS train_rmse"))
    )
    predictions = predict(
        readings.filter(col("epoch_s") >= train_before), scored_models
    )
    return predictions.select(
        "name", "epoch_s", "temperature", "predicted", "train_rmse"
    )


def _fit_daily_cycles(training: DataFrame, min_hours: int) -> DataFrame:
    moments = training.groupBy("name").agg(
        expr(f"bit_count(bit_or(shiftleft(1L, {_HOUR_OF_DAY}))) AS hours"),
        *[avg(name).alias(f"mean_{name}") for name in ("temperature", "sin", "cos")],
        var_pop("sin").alias("ss"),
        var_pop("cos").alias("cc"),
        covar_pop("sin", "cos").alias("sc"),
        covar_pop("sin", "temperature").alias("st"),
        covar_pop("cos", "temperature").alias("ct"),
    )
    slopes = moments.filter(col("hours") >= min_hours).selectExpr(
        "*",
        "try_divide(st * cc - ct * sc, ss * cc - sc * sc) AS b",
        "try_divide(ct * ss - st * sc, ss * cc - sc * sc) AS c",
    )
    return slopes.selectExpr(
        "name", "mean_temperature - b * mean_sin - c * mean_cos AS a", "b", "c"
    )


def build_daily_profiles(cleaned: DataFrame, min_readings: int = 24) -> DataFrame:
    """Build each sensor's ``profile``: 24 hourly means minus the overall mean, with 0 for hours without readings."""
    hourly = cleaned.groupBy("name", expr(f"{_HOUR_OF_DAY} AS hour")).agg(
        count("*").alias("count"), F.sum("temperature").alias("total")
    )
    sensor_stats = hourly.groupBy("name").agg(
        F.sum("count").alias("readings"),
        expr("sum(total) / sum(count) AS mean"),
        expr("map_from_entries(collect_list(struct(hour, total / count))) AS by_hour"),
    )
    return sensor_stats.filter(col("readings") >= min_readings).selectExpr(
        "name",
        "readings",
        "transform(sequence(0, 23), hour -> coalesce(by_hour[hour] - mean, 0)) AS profile",
    )


def cluster_profiles(profiles: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Cluster daily profiles with k-means, returning each sensor's cluster and distance to its centroid."""
    return kmeans(
        materialize(profiles.withColumnRenamed("profile", "point")), num_clusters
    ).drop("point")
