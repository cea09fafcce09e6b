"""Sample staging into a small development dataset that preserves referential integrity."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F

from starload.model import ARTICLE, STAGE_CUSTOMER, STAGE_SALE, STORE, DimensionSpec
from starload.operators.joins import lookup_join
from starload.session import side_by_side
from starload.sources.extracts import Source
from starload.sources.warehouse import Warehouse

_HASH_BUCKETS = 2**32


def is_sampled(key: Column, share: float, seed: int) -> Column:
    """Return a deterministic sampling predicate based on a hash of the key and seed.

    Unlike ``DataFrame.sample``, the result does not depend on partitioning or row order.
    """
    if not 0 <= share <= 1:
        raise ValueError("the share must lie between 0 and 1")
    return (
        F.pmod(F.xxhash64(F.lit(seed), key), F.lit(_HASH_BUCKETS))
        < share * _HASH_BUCKETS
    )


def sample_stage(
    staging: Source, target: Warehouse, share: float = 0.1, seed: int = 7
) -> None:
    """Write a sample of the customers, all their sales, and the articles and stores those sales reference."""
    sampled_customers = staging.read(STAGE_CUSTOMER).filter(
        is_sampled(F.col("nk_number"), share, seed)
    )
    target.table(STAGE_CUSTOMER).replace(sampled_customers).commit()
    customer_ids = target.read(STAGE_CUSTOMER).select(F.col("id").alias("id_customer"))
    target.table(STAGE_SALE).replace(
        lookup_join(staging.read(STAGE_SALE), customer_ids, "id_customer", "semi")
    ).commit()

    def copy_referenced_members(member: DimensionSpec) -> None:
        referenced_ids = (
            target.read(STAGE_SALE)
            .select(F.col(member.stage_id).alias("id"))
            .distinct()
        )
        target.table(member.stage).replace(
            staging.read(member.stage).join(referenced_ids, "id", "semi")
        ).commit()

    side_by_side(
        target.spark,
        [partial(copy_referenced_members, member) for member in (ARTICLE, STORE)],
    )
