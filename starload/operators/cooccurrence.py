"""Exact co-occurrence counts for item pairs that appear together in multiple baskets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starload.operators.joins import skew_join, lookup_join
from starload.scratch import written

# Baskets up to this size produce a bounded number of pairs per item.
_LARGE_BASKET_THRESHOLD = 64


def frequent_pairs(
    basket_items: DataFrame,
    basket_key: Sequence[str],
    min_baskets: int,
    large_basket_threshold: int = _LARGE_BASKET_THRESHOLD,
) -> DataFrame:
    """Return the pairs (``item`` < ``other``) found in at least ``min_baskets`` baskets, with their ``basket_count``.

    ``basket_items`` has one row per basket and ``item``, and is read several times. Infrequent items are
    pruned first, then baskets left with a single item, since neither can contribute to a frequent pair.

    Pair generation is quadratic in basket size, so each item is excluded from its ``min_baskets - 1`` largest
    baskets above ``large_basket_threshold``. A frequent pair is still generated from the smallest basket it
    shares, and only these candidate pairs are then looked up in the excluded baskets. The result is exact.
    """
    basket_key = list(basket_key)
    frequent_items = (
        basket_items.groupBy("item")
        .count()
        .filter(F.col("count") >= min_baskets)
        .select("item")
    )
    basket_items = written(
        lookup_join(basket_items, written(frequent_items), "item", "semi")
    )
    basket_sizes = (
        basket_items.groupBy(*basket_key)
        .agg(F.count("*").alias("size"))
        .filter("size > 1")
    )
    items_with_size = written(lookup_join(basket_items, basket_sizes, basket_key))
    basket_items = items_with_size.drop("size")
    size_window = Window.partitionBy("item").orderBy(F.desc("size"), *basket_key)
    excluded_items = written(
        items_with_size.filter(F.col("size") > large_basket_threshold)
        .withColumn("rank", F.row_number().over(size_window))
        .filter(F.col("rank") < min_baskets)
        .select(*basket_key, "item")
    )
    if excluded_items.isEmpty():
        pair_counts = _count_pairs(basket_items, basket_key)
    else:
        candidate_pairs = written(
            _count_pairs(
                written(
                    basket_items.join(excluded_items, [*basket_key, "item"], "anti")
                ),
                basket_key,
            )
        )
        pair_counts = (
            candidate_pairs.unionByName(
                _find_uncounted_cooccurrences(
                    candidate_pairs, excluded_items, basket_items, basket_key
                )
            )
            .groupBy("item", "other")
            .agg(F.sum("basket_count").alias("basket_count"))
        )
    return pair_counts.filter(F.col("basket_count") >= min_baskets)


def _count_pairs(basket_items: DataFrame, basket_key: list[str]) -> DataFrame:
    pairs = skew_join(
        basket_items, basket_items.withColumnRenamed("item", "other"), basket_key
    ).filter("item < other")
    return pairs.groupBy("item", "other").agg(F.count("*").alias("basket_count"))


def _find_uncounted_cooccurrences(
    candidate_pairs: DataFrame,
    excluded_items: DataFrame,
    basket_items: DataFrame,
    basket_key: list[str],
) -> DataFrame:
    """Return one row per candidate pair and shared basket from which at least one of its items was excluded."""
    directed_pairs = candidate_pairs.selectExpr(
        "item", "other", "stack(2, item, other, other, item) AS (absent, partner)"
    )
    candidate_baskets = lookup_join(
        directed_pairs, excluded_items.withColumnRenamed("item", "absent"), "absent"
    )
    shared_baskets = lookup_join(
        candidate_baskets,
        basket_items.withColumnRenamed("item", "partner"),
        [*basket_key, "partner"],
        "semi",
    )
    return (
        shared_baskets.select("item", "other", *basket_key)
        .distinct()
        .select("item", "other", F.lit(1).alias("basket_count"))
    )
