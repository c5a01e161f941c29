"""Segment customers by order frequency and average order value."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.functions.money import finite_or_null
from loadbay.scratch import truncate_lineage
from loadbay.session import run_concurrently

NUM_RESTARTS = 4
_CONVERGENCE_PARAMS = {"tol": 0.01, "maxIter": 50}
_FEATURE_SOURCE_COLUMNS = {"frequency": "order_count", "value": "average_amount"}


def segment_customers(orders: DataFrame, n_segments: int = 4) -> DataFrame:
    """Cluster users by k-means on their standardised log order count and log mean amount.

    Refunds, free orders and orders without a user are excluded. Users with identical features are
    collapsed into a single training point, weighted by user count.
    """
    paid_orders = orders.filter(
        F.col("user_id").isNotNull() & (finite_or_null(F.col("total_amount")) > 0)
    )
    users = truncate_lineage(
        paid_orders.groupBy("user_id").agg(
            F.count("*").alias("order_count"),
            F.avg("total_amount").alias("average_amount"),
        )
    )
    features = _standardise(users)
    weighted_points = truncate_lineage(
        features.groupBy(*_FEATURE_SOURCE_COLUMNS).agg(F.count("*").alias("users"))
    )
    if weighted_points.count() < 2:
        return users.withColumn("segment", F.lit(0))

    assembler = VectorAssembler(
        inputCols=list(_FEATURE_SOURCE_COLUMNS), outputCol="features"
    )
    training_df = assembler.transform(weighted_points)
    estimators = [
        KMeans(
            k=n_segments,
            seed=seed,
            weightCol="users",
            predictionCol="segment",
            **_CONVERGENCE_PARAMS
        )
        for seed in range(NUM_RESTARTS)
    ]
    models = run_concurrently(
        orders.sparkSession,
        *[partial(estimator.fit, training_df) for estimator in estimators]
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(assembler.transform(features)).select(
        *users.columns, "segment"
    )


def _standardise(users: DataFrame) -> DataFrame:
    log_features = {
        name: F.log(source_col) for name, source_col in _FEATURE_SOURCE_COLUMNS.items()
    }
    stats = users.agg(
        *[F.struct(F.avg(expr), F.stddev_pop(expr)) for expr in log_features.values()]
    ).first()
    return users.withColumns(
        {
            name: (expr - mean) / stddev if stddev else F.lit(0.0)
            for (name, expr), (mean, stddev) in zip(log_features.items(), stats)
        }
    )
