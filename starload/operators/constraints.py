"""Table constraint checks that report violations, reject invalid rows, or fail the load."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.errors import ConstraintViolationError
from starload.functions.json_text import is_json
from starload.functions.text import truncate_trailing_spaces, exceeds_length
from starload.session import union_all
from starload.specs import TableSpec

MAX_ERROR_EXAMPLES = 5


def find_null_violations(
    df: DataFrame, row_id: str, required: Sequence[str] | Mapping[str, Column]
) -> DataFrame:
    """Return ``row_id`` and ``column_name`` for each required value that is null.

    ``required`` lists the columns, or maps each column to the condition under which it is required.
    """
    conditions = (
        required
        if isinstance(required, Mapping)
        else dict.fromkeys(required, F.lit(True))
    )
    return _explode_violations(
        df,
        row_id,
        {
            name: F.col(name).isNull() & is_required
            for name, is_required in conditions.items()
        },
    )


def find_json_violations(
    df: DataFrame, row_id: str, columns: Sequence[str]
) -> DataFrame:
    """Return ``row_id`` and ``column_name`` for each non-null value that is not valid JSON."""
    return _explode_violations(
        df, row_id, {name: ~is_json(F.col(name)) for name in columns}
    )


def _explode_violations(
    df: DataFrame, row_id: str, conditions: Mapping[str, Column]
) -> DataFrame:
    invalid_columns = F.array_compact(
        F.array(*(F.when(is_invalid, name) for name, is_invalid in conditions.items()))
    )
    return df.filter(reduce(or_, conditions.values())).select(
        row_id, F.explode(invalid_columns).alias("column_name")
    )


def length_violations(
    df: DataFrame, row_id: str, max_lengths: Mapping[str, int]
) -> DataFrame:
    """Return one row per value that exceeds its maximum length.

    ``verdict`` is ``cut`` if the excess is only trailing spaces, and ``rejected`` otherwise.
    """
    violations = (
        F.when(
            F.length(name) > limit,
            F.struct(
                F.lit(name).alias("column_name"),
                F.length(name).alias("text_length"),
                F.when(exceeds_length(F.col(name), limit), "rejected")
                .otherwise("cut")
                .alias("verdict"),
            ),
        )
        for name, limit in max_lengths.items()
    )
    is_too_long = reduce(
        or_, (F.length(name) > limit for name, limit in max_lengths.items())
    )
    return df.filter(is_too_long).select(
        row_id, F.inline(F.array_compact(F.array(*violations)))
    )


def find_unique_violations(
    df: DataFrame, row_id: str, columns: Sequence[str]
) -> DataFrame:
    """Return one row per column and duplicated value. Columns are checked independently and nulls are ignored."""
    if len({df.schema[name].dataType for name in columns}) > 1:
        df = df.select(
            F.col(row_id).alias("_row"),
            *(F.col(name).cast("string") for name in columns),
        )
    else:
        df = df.select(F.col(row_id).alias("_row"), *columns)
    return (
        df.unpivot("_row", list(columns), "column_name", "key_value")
        .filter(F.col("key_value").isNotNull())
        .groupBy("column_name", "key_value")
        .agg(
            F.count("*").alias("occurrences"),
            F.min("_row").alias("first_row"),
            F.max("_row").alias("last_row"),
        )
        .filter("occurrences > 1")
        .withColumn("key_value", F.col("key_value").cast("string"))
    )


def validate_rows(df: DataFrame, spec: TableSpec, columns: Sequence[str]) -> DataFrame:
    """Validate ``columns`` against the table's field-level constraints and truncate excess trailing spaces.

    Adds ``reason``: the first of ``null_value``, ``too_long`` and ``invalid_json`` that applies, or null.
    """
    fields = [field for field in spec.fields if field.name in columns]
    max_lengths = {field.name: field.max_length for field in fields if field.max_length}
    reason = F.coalesce(
        *(
            F.when(F.col(field.name).isNull(), "null_value")
            for field in fields
            if field.required
        ),
        *(
            F.when(exceeds_length(F.col(name), limit), "too_long")
            for name, limit in max_lengths.items()
        ),
        *(
            F.when(~is_json(F.col(field.name)), "invalid_json")
            for field in fields
            if field.json
        ),
        F.lit(None).cast("string"),
    )
    truncated_columns = {
        name: truncate_trailing_spaces(F.col(name), limit)
        for name, limit in max_lengths.items()
    }
    return df.withColumns({**truncated_columns, "reason": reason})


def reject_where(validated_df: DataFrame, condition: Column, reason: str) -> DataFrame:
    """Set ``reason`` on rows that match ``condition`` and are not already rejected."""
    return validated_df.withColumn(
        "reason", F.coalesce("reason", F.when(condition, reason))
    )


def filter_accepted(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter(F.col("reason").isNull()).drop("reason")


def filter_rejected(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter(F.col("reason").isNotNull())


def enforce_not_null(df: DataFrame, spec: TableSpec) -> None:
    """Raise an error with examples if a required value is null. Parquet null-count statistics make this very cheap."""
    _raise_on_violations(spec, [_null_value_errors(df, spec)])


def enforce_keys(df: DataFrame, spec: TableSpec) -> None:
    """Raise an error with examples if an id or key is duplicated or a required value is null."""
    _raise_on_violations(
        spec, [_null_value_errors(df, spec), *_duplicate_key_errors(df, spec)]
    )


def enforce_constraints(df: DataFrame, spec: TableSpec) -> None:
    """Raise an error with examples if the columns present in ``df`` violate any table constraint."""
    row_id = spec.key[0]
    rejected_df = filter_rejected(validate_rows(df, spec, df.columns))
    error_dfs = [
        rejected_df.select(F.concat_ws(" ", "reason", F.lit(f"at {row_id}"), row_id)),
        *_duplicate_key_errors(df, spec),
        *(
            _duplicate_errors_for_key(df, [name])
            for name in spec.unique
            if name in df.columns
        ),
    ]
    _raise_on_violations(spec, error_dfs)


def _null_value_errors(df: DataFrame, spec: TableSpec) -> DataFrame:
    row_id = spec.key[0]
    violations = find_null_violations(
        df, row_id, [name for name in spec.required if name in df.columns]
    )
    return violations.select(
        F.concat_ws(" ", "column_name", F.lit(f"is null at {row_id}"), row_id)
    )


def _duplicate_key_errors(df: DataFrame, spec: TableSpec) -> list[DataFrame]:
    return [
        _duplicate_errors_for_key(df, key)
        for key in (["id"], spec.key)
        if set(key) <= set(df.columns)
    ]


def _duplicate_errors_for_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    duplicates = df.dropna(subset=list(key)).groupBy(*key).count().filter("count > 1")
    return duplicates.select(
        F.concat_ws(" ", F.lit(", ".join(key)), *key, F.lit("is repeated"))
    )


def _raise_on_violations(spec: TableSpec, error_dfs: Sequence[DataFrame]) -> None:
    examples = (
        union_all(error_dfs).toDF("problem").orderBy("problem").take(MAX_ERROR_EXAMPLES)
    )
    if examples:
        raise ConstraintViolationError(
            f"{spec.name}: {'; '.join(row.problem for row in examples)}"
        )
