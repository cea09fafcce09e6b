"""Validate incoming data against warehouse constraints. Redelivered rows are counted once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.functions.json_text import json_kind
from starload.model import (
    MASTER_FEED,
    MASTER_FEED_REQUIRED_COLUMNS,
    DIMENSION_SPECS,
    SALE_FEED,
    SALE_FEED_REQUIRED_COLUMNS,
    STAGE_CUSTOMER,
    STRICT_DIM_CUSTOMER,
)
from starload.operators.constraints import (
    length_violations,
    find_null_violations,
    find_unique_violations,
)
from starload.session import union_all
from starload.sources.extracts import Source


def find_duplicate_values(source: Source) -> DataFrame:
    """Return duplicate customer names and feed keys, which a strict dimension or a single upsert would reject."""
    violations = {
        STAGE_CUSTOMER: find_unique_violations(
            source.read(STAGE_CUSTOMER), "id", STRICT_DIM_CUSTOMER.unique
        )
    }
    for feed, keys in (
        (SALE_FEED, ["nk"]),
        (MASTER_FEED, [dim.feed_key for dim in DIMENSION_SPECS]),
    ):
        changes = (
            source.read(feed)
            .select("seq", *keys)
            .dropna(how="all", subset=keys)
            .distinct()
        )
        violations[feed] = find_unique_violations(changes, "seq", keys)
    labelled_dfs = (
        df.select(
            F.concat(F.lit(f"{spec.name}."), "column_name").alias("checked_column"),
            *df.columns[1:],
        )
        for spec, df in violations.items()
    )
    return union_all(labelled_dfs)


def find_missing_values(feeds: Source) -> DataFrame:
    """Return one row for each null in a required feed column."""
    entities_by_column: dict[str, list[str]] = {}
    for entity, columns in MASTER_FEED_REQUIRED_COLUMNS.items():
        for column in columns:
            entities_by_column.setdefault(column, []).append(entity)
    required_columns = {
        SALE_FEED: SALE_FEED_REQUIRED_COLUMNS,
        MASTER_FEED: {
            column: F.col("entity").isin(entities)
            for column, entities in entities_by_column.items()
        },
    }
    violations = (
        find_null_violations(feeds.read(feed), "seq", columns).select(
            F.lit(feed.name).alias("table_name"), "*"
        )
        for feed, columns in required_columns.items()
    )
    return union_all(violations).distinct()


def find_length_violations(feeds: Source) -> DataFrame:
    """Return one row for each master feed value that exceeds its column's maximum length."""
    return length_violations(
        feeds.read(MASTER_FEED), "seq", MASTER_FEED.limits
    ).distinct()


def validate_task_configs(feeds: Source) -> DataFrame:
    """Report whether each task config in the master feed is valid JSON, along with its JSON type."""
    configs = feeds.read(MASTER_FEED).filter("config IS NOT NULL")
    json_types = configs.select(
        "seq", json_kind(F.col("config")).alias("json_type")
    ).distinct()
    return json_types.select(
        "seq", F.col("json_type").isNotNull().alias("is_valid"), "json_type"
    )
