"""Recommend articles to each customer based on the purchases of similar customers.

Customers and articles are clustered by label propagation on the purchase graph (based on Barber and
Clark, "Detecting network communities by propagating labels under constraints", 2009). Every step is a
join or aggregation that scales with the number of purchases: article pairs are never enumerated, and no
customer is scored against the full catalog.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starload.analytics.measures import get_sales_in_range, select_members
from starload.model import ARTICLE, CUSTOMER
from starload.operators.joins import lookup_join, star_join
from starload.operators.ordering import add_row_numbers
from starload.plans.calendars import FIRST_DAY
from starload.scratch import WorkTable, checkpoint, written
from starload.sources.extracts import Source

# Pseudocount added to each article's buyer count. Articles with few buyers are a weak signal, so they get less weight.
_SMOOTHING_WEIGHT = 5


def get_distinct_purchases(
    staging: Source, last_day: date, first_day: date = FIRST_DAY
) -> DataFrame:
    """Return the distinct (``customer_nk``, ``article_nk``) pairs in the date range, excluding returns."""
    pairs = (
        get_sales_in_range(staging, first_day, last_day)
        .filter("amount > 0")
        .select("id_customer", "id_article")
        .distinct()
    )
    matched = star_join(
        pairs,
        {spec.stage_id: select_members(staging, spec) for spec in (CUSTOMER, ARTICLE)},
    )
    return matched.select("customer_nk", "article_nk")


def recommend(
    purchases: DataFrame, top_n: int = 5, num_iterations: int = 2
) -> DataFrame:
    """Return the ``top_n`` articles that each customer has not yet bought, ranked by ``position``.

    The ``score`` is the number of buyers in the customer's cluster plus a fractional global popularity term,
    which breaks ties and provides a fallback when the cluster has too few new articles.
    """
    purchases = written(purchases)
    num_purchases = purchases.count()
    popularity = written(
        purchases.groupBy("article_nk").agg(F.count("*").alias("buyers"))
    )
    customer_clusters = cluster_customers_by_taste(
        purchases, popularity, num_purchases, num_iterations
    )

    global_score = F.col("buyers") / (num_purchases + 1)
    cluster_scores = lookup_join(
        _count_buyers_by_cluster(purchases, customer_clusters), popularity, "article_nk"
    ).select(
        F.lit(True).alias("personal"),
        "taste",
        "article_nk",
        (F.col("count") + global_score).alias("score"),
    )
    rankings = written(
        _add_rank(
            cluster_scores.union(
                popularity.select(F.lit(False), F.lit(0), "article_nk", global_score)
            )
        )
    )
    candidate_ranks = _generate_candidate_ranks(customer_clusters, rankings, top_n)
    rank_window = Window.partitionBy("customer_nk").orderBy(
        F.desc("score"), "article_nk"
    )
    return (
        lookup_join(candidate_ranks, rankings, ["personal", "taste", "rank"])
        .groupBy("customer_nk", "article_nk")
        .agg(F.max("score").alias("score"))
        .join(purchases, ["customer_nk", "article_nk"], "anti")
        .select(
            "customer_nk",
            F.row_number().over(rank_window).alias("position"),
            "article_nk",
            "score",
        )
        .filter(F.col("position") <= top_n)
    )


def cluster_customers_by_taste(
    purchases: DataFrame, popularity: DataFrame, num_purchases: int, num_iterations: int
) -> DataFrame:
    """Return each customer's cluster label (``taste``) and number of purchased articles (``bought``).

    A customer's initial label is the most popular article they bought. Each iteration assigns articles to the cluster
    whose buyer count most exceeds the expected count, then relabels customers by a weighted vote of their articles.
    """
    work_table = WorkTable()
    customer_clusters = work_table.save(
        lookup_join(purchases, popularity, "article_nk")
        .groupBy("customer_nk")
        .agg(
            _argmax("article_nk", by="buyers").alias("taste"),
            F.count("*").alias("bought"),
        )
    )
    for _ in range(num_iterations):
        cluster_shares = customer_clusters.groupBy("taste").agg(
            (F.sum("bought") / num_purchases).alias("share")
        )
        # Integer weights make the sums independent of row order, which keeps the clustering deterministic.
        weight = F.floor(1e6 * F.max("surplus") / (F.max("buyers") + _SMOOTHING_WEIGHT))
        article_votes = written(
            star_join(
                _count_buyers_by_cluster(purchases, customer_clusters),
                {"taste": cluster_shares, "article_nk": popularity},
            )
            .withColumn("surplus", F.col("count") - F.col("buyers") * F.col("share"))
            .groupBy("article_nk")
            .agg(_argmax("taste", by="surplus").alias("taste"), weight.alias("weight"))
        )
        customer_clusters = work_table.save(
            lookup_join(purchases, article_votes, "article_nk")
            .groupBy("customer_nk", "taste")
            .agg(F.sum("weight").alias("weight"), F.count("*").alias("bought"))
            .groupBy("customer_nk")
            .agg(
                _argmax("taste", by="weight").alias("taste"),
                F.sum("bought").alias("bought"),
            )
        )
    return customer_clusters


def _count_buyers_by_cluster(
    purchases: DataFrame, customer_clusters: DataFrame
) -> DataFrame:
    return checkpoint(
        lookup_join(purchases, customer_clusters, "customer_nk")
        .groupBy("taste", "article_nk")
        .count()
    )


def _generate_candidate_ranks(
    customer_clusters: DataFrame, rankings: DataFrame, top_n: int
) -> DataFrame:
    """Generate the candidate ranks that are guaranteed to include each customer's top unpurchased articles.

    For a customer who bought n articles, these are the first n + ``top_n`` ranks of their cluster's ranking,
    plus the same number from the global ranking if the cluster's ranking is shorter than that.
    """
    ranking_lengths = (
        rankings.filter("personal").groupBy("taste").agg(F.max("rank").alias("length"))
    )
    num_candidates = F.col("bought") + top_n
    ranks = lookup_join(customer_clusters, ranking_lengths, "taste").withColumn(
        "rank", F.explode(F.sequence(F.lit(1), num_candidates))
    )
    cluster_ranks = ranks.select(
        "customer_nk", F.lit(True).alias("personal"), "taste", "rank"
    )
    return cluster_ranks.union(
        ranks.filter(num_candidates > F.col("length")).select(
            "customer_nk", F.lit(False), F.lit(0), "rank"
        )
    )


def _argmax(column: str, by: str) -> Column:
    return F.max(F.struct(by, column))[column]


def _add_rank(scores: DataFrame) -> DataFrame:
    """Add each article's ``rank`` within its cluster or global ranking, without sorting a whole ranking in one task."""
    group_keys = ["personal", "taste"]
    numbered = add_row_numbers(scores, [*group_keys, F.desc("score"), "article_nk"])
    group_offsets = numbered.groupBy(*group_keys).agg(F.min("position").alias("top"))
    return lookup_join(numbered, group_offsets, group_keys).selectExpr(
        *group_keys, "position - top + 1 AS rank", "article_nk", "score"
    )
