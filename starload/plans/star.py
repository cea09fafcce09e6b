"""Load the star schema: the three dimensions concurrently, then the fact table."""

from __future__ import annotations

from datetime import datetime
from functools import partial
from typing import Literal, get_args

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.model import FACT_SALE, DIMENSION_SPECS, STAGE_SALE, DimensionSpec
from starload.operators.constraints import enforce_keys, enforce_not_null
from starload.operators.joins import star_join
from starload.plans.dimensions import write_dimension
from starload.plans.facts import (
    IdMaps,
    raise_on_invalid_sales,
    build_natural_key_id_map,
    build_identity_id_map,
    validate_sales,
    upsert_facts,
)
from starload.scratch import discarding_work_tables
from starload.session import side_by_side
from starload.sources.extracts import Source
from starload.sources.tables import Run
from starload.sources.warehouse import Warehouse

MatchOn = Literal["number", "id"]


@discarding_work_tables()
def load_sale_star(
    staging: Source,
    warehouse: Warehouse,
    load_time: datetime,
    zone: str = "UTC",
    match_on: MatchOn = "number",
    strict: bool = False,
    run_id: str | None = None,
    only_sales: DataFrame | None = None,
) -> None:
    """Load or reload the star schema from staging.

    A reload preserves ids, applies corrections and deletes nothing. Each table commits independently, so after
    an interruption, a call with the same ``run_id`` (or load time) loads only the unfinished tables.

    Args:
        match_on: how sales are joined to dimension rows. ``number`` uses the staged member's natural key.
            ``id`` assumes that staging ids equal dimension ids, which is only correct while they happen to match.
        strict: fail the fact load on a null sale date or a fact key collision, instead of quarantining the sale.
        only_sales: a subset of the staged sales to load. It must include all sales that share a fact key with
            any sale in it, or collisions go undetected. Only the affected month partitions are rewritten.
    """
    if match_on not in get_args(MatchOn):
        raise ValueError(f"cannot match members on {match_on!r}")
    run = Run("load_sale_star", load_time, run_id)
    fact_table = warehouse.table(FACT_SALE)
    if fact_table.has_finished(run):
        return

    dimension_tables = {
        member: warehouse.table(member.dimension) for member in DIMENSION_SPECS
    }

    def read_sales() -> DataFrame:
        rows = staging.read(STAGE_SALE) if only_sales is None else only_sales
        enforce_not_null(rows, STAGE_SALE)
        return rows

    def read_members(member: DimensionSpec) -> DataFrame:
        rows = staging.read(member.stage)
        enforce_keys(rows, member.stage)
        return rows

    def load_dimension(member: DimensionSpec, rows: DataFrame) -> DataFrame:
        table = dimension_tables[member]
        if not table.has_finished(run):
            write_dimension(member, rows, table, run).commit(run)
        return _build_id_map(member, rows, table.read(), match_on)

    spark = warehouse.spark
    read_and_validate = partial(
        side_by_side,
        spark,
        [read_sales, *(partial(read_members, member) for member in DIMENSION_SPECS)],
    )
    # Each table caches its highest id, so prefetch the ids during validation to avoid blocking the loads later.
    (sales, *staged_members), *_ = side_by_side(
        spark,
        [
            read_and_validate,
            *(table.highest_id for table in (fact_table, *dimension_tables.values())),
        ],
    )
    id_maps = side_by_side(
        spark,
        (
            partial(load_dimension, *pair)
            for pair in zip(DIMENSION_SPECS, staged_members, strict=True)
        ),
    )
    validated = validate_sales(
        sales, dict(zip(DIMENSION_SPECS, id_maps, strict=True)), zone
    )
    if strict:
        raise_on_invalid_sales(validated)
    upsert_facts(validated, warehouse, fact_table, run)


def build_dimension_id_maps(
    staging: Source, warehouse: Warehouse, match_on: MatchOn = "number"
) -> IdMaps:
    """Map staging ids to the dimension ids of a loaded star schema, for incremental or streaming fact loads."""
    return {
        member: _build_id_map(
            member,
            staging.read(member.stage),
            warehouse.read(member.dimension),
            match_on,
        )
        for member in DIMENSION_SPECS
    }


def _build_id_map(
    member: DimensionSpec, staged: DataFrame, dimension: DataFrame, match_on: MatchOn
) -> DataFrame:
    return (
        build_identity_id_map(member, dimension)
        if match_on == "id"
        else build_natural_key_id_map(member, staged, dimension)
    )


def denormalize_facts(
    warehouse: Warehouse, *attributes: str, facts: DataFrame | None = None
) -> DataFrame:
    """Join dimension natural keys and the requested attributes, such as ``article_name``, to ``facts`` (default: all)."""

    def select_dimension_columns(member: DimensionSpec) -> DataFrame:
        aliases = {name: f"{member.role}_{name}" for name in member.attributes}
        attribute_columns = (
            F.col(name).alias(alias)
            for name, alias in aliases.items()
            if alias in attributes
        )
        dimension = warehouse.read(member.dimension)
        return dimension.select(
            F.col("id").alias(member.dimension_id),
            F.col("nk").alias(member.feed_key),
            *attribute_columns,
        )

    facts = warehouse.read(FACT_SALE) if facts is None else facts
    return star_join(
        facts,
        {
            member.dimension_id: select_dimension_columns(member)
            for member in DIMENSION_SPECS
        },
    )
