"""Predict which previously purchased products a customer will reorder soon."""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.operators.joins import join_dimension
from loadbay.scratch import materialize

HALF_LIFE_DAYS = 21
_FEATURES = (
    "habit",
    "pair_activity",
    "user_activity",
    "user_absence",
    "product_loyalty",
)


def predict_reorders(
    items: DataFrame, cutoff: date, horizon_days: int = 7
) -> DataFrame:
    """Predict the `probability` of a reorder within the horizon for each user-product pair.

    A logistic regression is trained on labels from the last horizon before `cutoff`, with features
    as of the start of that period. The returned `bought_again` is the actual outcome from `cutoff`
    onward and is not used in training.
    """
    horizon = timedelta(days=horizon_days)
    purchases = items.select("user_id", "product_id", "date").dropna()
    # The set size is bounded by the date range, regardless of how many purchases a pair has.
    pairs = materialize(
        purchases.filter(F.col("date") < cutoff + horizon)
        .groupBy("user_id", "product_id")
        .agg(F.collect_set("date").alias("days"))
    )
    assembler = VectorAssembler(inputCols=list(_FEATURES), outputCol="features")
    label = F.col("bought_again").cast("double").alias("label")
    training_df = materialize(
        _build_features_and_labels(pairs, cutoff - horizon, horizon).select(
            label, *_FEATURES
        )
    )
    inference_df = _build_features_and_labels(pairs, cutoff, horizon)

    if training_df.isEmpty():
        scored = inference_df.withColumn("probability", F.col("habit"))
    else:
        estimator = LogisticRegression(regParam=0.001, tol=1e-4)
        model = estimator.fit(assembler.transform(training_df))
        scored = model.transform(assembler.transform(inference_df))
        scored = scored.withColumn(
            "probability", vector_to_array(F.col("probability"))[1]
        )
    return scored.select("user_id", "product_id", "probability", "bought_again")


def _build_features_and_labels(
    pairs: DataFrame, cutoff: date, horizon: timedelta
) -> DataFrame:
    """Build point-in-time features and reorder labels for pairs purchased before `cutoff`."""
    past_dates = F.filter("days", lambda day: day < cutoff)
    ages = F.transform(past_dates, lambda day: F.datediff(F.lit(cutoff), day))
    decayed_count = F.aggregate(
        ages, F.lit(0.0), lambda acc, age: acc + 0.5 ** (age / HALF_LIFE_DAYS)
    )
    is_reordered = F.exists(
        "days", lambda day: (day >= cutoff) & (day < cutoff + horizon)
    )
    pair_stats = pairs.filter(F.array_min("days") < cutoff).select(
        "user_id",
        "product_id",
        F.size(past_dates).alias("times"),
        F.array_min(ages).alias("age"),
        decayed_count.alias("weight"),
        is_reordered.alias("bought_again"),
    )
    user_stats = pair_stats.groupBy("user_id").agg(
        F.max("times").alias("user_times"),
        F.log1p(F.sum("weight")).alias("user_activity"),
        F.log1p(F.min("age")).alias("user_absence"),
    )
    product_stats = pair_stats.groupBy("product_id").agg(
        ((F.count_if(F.col("times") > 1) + 1) / (F.count("*") + 5)).alias(
            "product_loyalty"
        )
    )
    return join_dimension(
        join_dimension(pair_stats, product_stats, "product_id"), user_stats, "user_id"
    ).withColumns(
        {
            "habit": F.col("times") / (F.col("user_times") + 1),
            "pair_activity": F.log1p("weight"),
        }
    )
