"""Customer analytics: RFM scoring, cohort retention and behavioral segmentation."""

from __future__ import annotations

import math

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starload.analytics.measures import (
    replace_id_with_natural_key,
    get_sales_in_range,
    sum_columns,
)
from starload.functions import calendar
from starload.functions.clock import minute_of_day
from starload.model import CUSTOMER
from starload.operators.joins import star_join
from starload.operators.ordering import add_running_totals
from starload.plans.calendars import DEFAULT_DATE_RANGE, DateRange
from starload.scratch import checkpoint, written
from starload.sources.extracts import Source

_BEHAVIOR_FEATURES = ["weekend_share", "mean_minute", "mean_log_amount"]
_CUSTOMERS_PER_PARTITION = 250_000
_MIN_PARTITIONS = 8


def compute_rfm_scores(
    staging: Source, levels: int = 5, span: DateRange = DEFAULT_DATE_RANGE
) -> DataFrame:
    """Score each customer with sales on recency, frequency and monetary value by the share ranked strictly lower.

    Scores are computed per distinct metric value using a range-partitioned running count. This avoids
    sorting all customers in a single task and gives tied values the same score.
    """
    metrics = (
        get_sales_in_range(staging, *span)
        .groupBy("id_customer")
        .agg(
            F.max(F.unix_date("day")).cast("bigint").alias("last_day"),
            F.count_distinct("day").alias("frequency"),
            F.sum("price").alias("value"),
        )
    )
    customers = checkpoint(replace_id_with_natural_key(metrics, staging, CUSTOMER))
    num_customers, last_day = customers.agg(F.count("*"), F.max("last_day")).first()

    score_columns = {"last_day": "r_score", "frequency": "f_score", "value": "m_score"}
    exploded_metrics = F.posexplode(F.array(*score_columns)).alias("measure", "figure")
    value_counts = (
        customers.select(exploded_metrics).groupBy("measure", "figure").count()
    )
    # The running count spans all three metrics, so subtract num_customers for each preceding metric.
    lower_count = (
        F.col("place")
        - F.col("count")
        - F.col("measure") * F.lit(num_customers).cast("bigint")
    )
    value_scores = written(
        add_running_totals(value_counts, ["measure", "figure"], place=F.col("count"))
        .withColumn("worse", lower_count)
        .selectExpr(
            "measure",
            "figure",
            f"int(1 + {levels} * worse DIV {max(num_customers, 1)}) AS score",
        )
    )
    score_lookups = {
        metric: value_scores.filter(F.col("measure") == index)
        .drop("measure")
        .toDF(metric, score_column)
        for index, (metric, score_column) in enumerate(score_columns.items())
    }
    recency = (F.lit(last_day) - F.col("last_day")).cast("int")
    return star_join(customers, score_lookups).select(
        "customer_nk",
        recency.alias("recency_days"),
        "frequency",
        "value",
        *score_columns.values(),
    )


def compute_cohort_retention(
    staging: Source, span: DateRange = DEFAULT_DATE_RANGE
) -> DataFrame:
    """Compute monthly retention by first-purchase cohort. Months with no active customers are omitted."""
    monthly = (
        get_sales_in_range(staging, *span)
        .groupBy("id_customer", calendar.month_start(F.col("day")).alias("month"))
        .agg(F.sum("price").alias("value"))
        .withColumn("cohort", F.min("month").over(Window.partitionBy("id_customer")))
    )
    activity = (
        replace_id_with_natural_key(monthly, staging, CUSTOMER)
        .groupBy("cohort", "month")
        .agg(F.count("*").alias("active_customers"), *sum_columns("value"))
    )
    # Every customer is active in their cohort's first month, so the maximum is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort"))
    return activity.withColumn("cohort_size", cohort_size).select(
        calendar.year_month(F.col("cohort")).alias("cohort"),
        calendar.calendar_months_between(F.col("cohort"), F.col("month")).alias(
            "months_since"
        ),
        "cohort_size",
        "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"),
        "value",
    )


def compute_behavior_features(
    staging: Source, min_sales: int = 5, span: DateRange = DEFAULT_DATE_RANGE
) -> DataFrame:
    """Compute purchase time and quantity features for customers with at least ``min_sales``, excluding returns."""
    features = (
        get_sales_in_range(staging, *span)
        .filter("amount > 0")
        .groupBy("id_customer")
        .agg(
            F.count("*").alias("sales"),
            F.avg(calendar.is_weekend(F.col("day")).cast("int")).alias("weekend_share"),
            F.avg(minute_of_day(F.col("sale_date"))).alias("mean_minute"),
            F.avg(F.log("amount")).alias("mean_log_amount"),
        )
        .filter(F.col("sales") >= min_sales)
    )
    return replace_id_with_natural_key(features.drop("sales"), staging, CUSTOMER)


def segment_customers(
    staging: Source,
    num_segments: int = 4,
    seed: int = 7,
    span: DateRange = DEFAULT_DATE_RANGE,
) -> DataFrame:
    """Run k-means on the standardized ``compute_behavior_features`` output, numbering segments by mean time of day."""
    # K-means initialization samples per partition, so reproducibility needs partitioning that depends only on the data.
    features = written(compute_behavior_features(staging, span=span))
    num_partitions = max(
        math.ceil(features.count() / _CUSTOMERS_PER_PARTITION), _MIN_PARTITIONS
    )
    features = checkpoint(
        features.repartition(num_partitions, "customer_nk").sortWithinPartitions(
            "customer_nk"
        )
    )

    # Round first, or scaling would amplify floating-point summation error in a constant feature to unit variance.
    rounded_columns = {
        f"steady_{name}": F.round(name, 9) for name in _BEHAVIOR_FEATURES
    }
    if len(features.select(*rounded_columns.values()).distinct().take(2)) < 2:
        return features.withColumn("segment", F.lit(0))

    features = features.withColumns(rounded_columns)
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(rounded_columns), outputCol="habits"),
            StandardScaler(inputCol="habits", outputCol="features", withMean=True),
            KMeans(k=num_segments, seed=seed, initSteps=3, maxIter=100),
        ]
    ).fit(features)
    centroid_minutes = [
        centroid[_BEHAVIOR_FEATURES.index("mean_minute")]
        for centroid in model.stages[-1].clusterCenters()
    ]
    cluster_order = F.lit(
        sorted(range(len(centroid_minutes)), key=centroid_minutes.__getitem__)
    )
    segment = (F.array_position(cluster_order, F.col("prediction")) - 1).cast("int")
    return model.transform(features).select(
        "customer_nk", *_BEHAVIOR_FEATURES, segment.alias("segment")
    )
