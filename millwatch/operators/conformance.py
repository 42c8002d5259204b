"""Validate rows against a target table's constraints, so that one invalid row cannot fail a load."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    current_timestamp,
    length,
    lit,
    size,
    when,
)

from millwatch.schemas import Field, Schema

REJECTED_FOR = "rejected_for"
SET_TO_NULL = "set_to_null"


def conform(df: DataFrame, schema: Schema) -> DataFrame:
    """Fill missing columns with schema defaults (the current time for ``created_at``) and add ``rejected_for``.

    ``rejected_for`` names the first column that violates a not-null or length constraint, and is null for
    valid rows. Values are never truncated, and a default never replaces an explicit null. No serial ``id``
    is assigned: rows keep their original key.
    """
    input_columns = set(df.columns)
    fields = [field for field in schema.fields if field.name != "id"]
    defaults = {
        field.name: lit(field.default).cast(field.type)
        for field in fields
        if field.name not in input_columns
    }
    if "created_at" in defaults:
        defaults["created_at"] = current_timestamp()
    constrained_fields = [
        field for field in fields if field.required or field.max_length
    ]
    invalid_column = _first_invalid_column(
        constrained_fields, lambda field: _is_missing(field) | is_too_long(field)
    )
    return df.withColumns(defaults).withColumn(REJECTED_FOR, invalid_column)


def flag_unstorable_values(
    df: DataFrame, schema: Schema, overflows: Callable[[Field], Column]
) -> DataFrame:
    """Add ``rejected_for`` and ``set_to_null``, using ``overflows`` to detect values the target cannot store.

    An overflow or null in a required column rejects the row. Optional columns that overflow are listed in
    ``set_to_null``, so only the value is lost and the row is kept.
    """
    fields = [schema[name] for name in df.columns if name in schema.columns]
    invalid_column = _first_invalid_column(
        (field for field in fields if field.required),
        lambda field: _is_missing(field) | overflows(field),
    )
    columns_to_null = array_compact(
        array(
            *[
                when(overflows(field), field.name)
                for field in fields
                if not field.required
            ]
        )
    )
    return df.withColumns({REJECTED_FOR: invalid_column, SET_TO_NULL: columns_to_null})


def get_storable_rows(validated: DataFrame) -> DataFrame:
    """Return the rows accepted by ``flag_unstorable_values``, with flagged values replaced by null."""
    names = validated.drop(REJECTED_FOR, SET_TO_NULL).columns
    select_exprs = [
        f"if(array_contains({SET_TO_NULL}, '{name}'), NULL, `{name}`) AS `{name}`"
        for name in names
    ]
    return get_accepted_rows(validated).selectExpr(*select_exprs)


def get_flagged_rows(validated: DataFrame) -> DataFrame:
    """Return the rows flagged by ``flag_unstorable_values``, with their original values."""
    return validated.filter(col(REJECTED_FOR).isNotNull() | (size(SET_TO_NULL) > 0))


def get_accepted_rows(conformed: DataFrame) -> DataFrame:
    return conformed.filter(col(REJECTED_FOR).isNull()).drop(REJECTED_FOR)


def get_rejected_rows(conformed: DataFrame) -> DataFrame:
    return conformed.filter(col(REJECTED_FOR).isNotNull())


def is_too_long(field: Field) -> Column:
    return length(field.name) > field.max_length if field.max_length else lit(False)


def _is_missing(field: Field) -> Column:
    return col(field.name).isNull() & lit(field.required)


def _first_invalid_column(
    fields: Iterable[Field], is_invalid: Callable[[Field], Column]
) -> Column:
    """Return the name of the first invalid column, or null if all are valid.

    Derived columns are checked last: they are only invalid when their input is, so the input is reported instead.
    """
    return coalesce(
        *[
            when(is_invalid(field), field.name)
            for field in sorted(fields, key=lambda field: field.derived)
        ]
    )
